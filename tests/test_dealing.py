"""Verify that packing rows and numeric arrays into batches is lossless."""

import numpy as np
import pytest

from stargauge.models.bias import ITEM_USER_MODEL, BiasModel
from stargauge.operators import dealing
from stargauge.operators.parcels import unpack_doubles, integers, pack_record_batch
from tests.comparison import assert_same_rows
from tests.traffic import create_large_tables


@pytest.mark.parametrize(
    "values", [[], [0, 0], [255, 256], [-(2**63), 2**63 - 1, -1, 5 << 33]]
)
def test_pack_unpack_round_trip_is_lossless(values):
    int_array = np.array(values, np.int64)
    packed = pack_record_batch(whole=int_array, thirds=int_array / 3)

    assert integers(packed["whole"][0]).tolist() == values
    assert unpack_doubles(packed["thirds"][0]).tolist() == (int_array / 3).tolist()


@pytest.mark.parametrize(
    ("null_safe", "n_listed"), [(False, 40), (True, 40), (False, 0)]
)
def test_lookup_and_repartition_matches_left_join(
    shuffling, monkeypatch, null_safe, n_listed
):
    monkeypatch.setattr(dealing, "DEALT_ROWS_PER_TASK", 500)
    df = shuffling.range(0, 20_000, 1, 3).selectExpr(
        "nullif(id % 90, 1) AS user_id",
        "int(IF(id % 2 = 0, 5, nullif(id % 50, 7))) AS item_id",
        "timestamp_seconds(nullif(id % 3, 0)) AS rated_at",
    )
    movie_exprs = (
        "nullif(id, 9) AS item_id",
        "nullif(concat('Film ', id), 'Film 3') AS title",
    )
    movies = shuffling.range(0, n_listed, 1, 1).selectExpr(*movie_exprs)
    condition = (
        df.item_id.eqNullSafe(movies.item_id)
        if null_safe
        else df.item_id == movies.item_id
    )

    partitioned = dealing.lookup_and_repartition(
        df, movies, "item_id", "user_id", 4, null_safe
    )
    assert_same_rows(
        partitioned.rows(), df.join(movies, condition, "left").drop(movies.item_id)
    )


def test_pair_residuals_match_with_and_without_broadcast(spark):
    def compute_residuals(df):
        key_exprs = "nullif(user_id, 7) AS user_id", "nullif(item_id, 7) AS item_id"
        df = df.selectExpr(*key_exprs, "rating")
        return BiasModel.fit(df, ITEM_USER_MODEL).pair_residuals(df)

    ratings, _ = create_large_tables(spark)
    assert_same_rows(
        compute_residuals(ratings),
        compute_residuals(spark.read.parquet(*ratings.inputFiles())),
    )
