"""Brute-force reference implementations for inputs that fit on a single machine."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pandas as pd

from stargauge.operators.sampling import SampleSpec
from stargauge.queries.shared_sql import RESIDUAL_CELLS
from stargauge.sources.dataset import Dataset
from tests.comparison import run_sql


def sample(rows: list[tuple], spec: SampleSpec) -> list[tuple]:
    """Append the stratum and an is-sampled flag to each ``(user, item, rating, time)`` tuple."""
    boundaries = np.unique(
        np.quantile([row[2] for row in rows], [0, 0.25, 0.5, 0.75, 1])
    )[1:-1]
    strata = defaultdict(list)
    for row in rows:
        strata[int((boundaries < row[2]).sum())].append(row)

    def sort_key(row: tuple) -> tuple:
        user, item, rating, time = row
        digest = hashlib.md5(f"{spec.seed}:{user}:{item}".encode()).hexdigest()
        return digest, rating, time.timestamp() if time else -math.inf

    return [
        (*row, stratum, rank < math.ceil(spec.fraction * len(stratum_rows)))
        for stratum, stratum_rows in strata.items()
        for rank, row in enumerate(sorted(stratum_rows, key=sort_key))
    ]


def compute_residuals(dataset: Dataset) -> pd.DataFrame:
    """Return ``user_id, item_id, e``: the residuals after regularized item and user effects."""
    return run_sql(f"WITH {RESIDUAL_CELLS} FROM cells", dataset.folder).to_pandas()


def item_user_rmse(
    train: pd.DataFrame, held_out: pd.DataFrame, reg_param: float
) -> float:
    """Return the RMSE of the item and user bias model on the held-out rows it can score."""
    residual = train.rating - train.rating.mean()
    error = held_out.rating - train.rating.mean()
    for key in ("item_id", "user_id"):
        groups = residual.groupby(train[key])
        effect = groups.sum() / (groups.size() + reg_param)
        residual = residual - train[key].map(effect)
        error = error - held_out[key].map(effect)
    return math.sqrt((error**2).mean())
