"""NumPy aggregations of rating residuals. All rows of a user must be in the same partition."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from stargauge.operators.parcels import dictionary_encode, stable_argsort

KEY_TOTALS = "_by int, n bigint, n_scored bigint, residual_sum double"
GRID_TOTALS = (
    "slot int, n bigint, residual_sum double, n_scored bigint, squares_0 double, squares_1 double, "
    "n_errors bigint, mean_error double, spread double"
)


def pair_means(
    rows: pa.Table, mu: float, effects: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the mean residual ``e`` per ``user_id, item_id``, null if no row has every effect."""
    prediction, is_scored = _predict(rows, mu, effects)
    user_codes, item_codes = (
        dictionary_encode(rows[key])[0] for key in ("user_id", "item_id")
    )
    order = (item_order := stable_argsort(item_codes))[
        stable_argsort(user_codes[item_order])
    ]
    is_pair_start = np.append(
        True, (np.diff(user_codes[order]) != 0) | (np.diff(item_codes[order]) != 0)
    )
    first_indices = order[is_pair_start]
    residuals = (_to_float_array(rows["rating"]) - prediction)[order]
    n, sums = _totals(
        is_pair_start.cumsum() - 1, len(first_indices), residuals, is_scored[order]
    )
    means = pa.array(sums / np.maximum(n, 1), mask=n == 0)
    pairs = rows.select(["user_id", "item_id"]).take(first_indices)
    yield from pairs.append_column("e", means).to_batches()


def key_totals(
    rows: pa.Table,
    mu: float,
    effect: str,
    strength: float,
    keys: Sequence[str],
    null_is_group: bool,
) -> Iterator[pa.RecordBatch]:
    """Fit the first key's effect on top of ``effect``, then sum the residuals by each other key.

    Each output row has the ``keys``, of which only the one at index ``_by`` is populated, plus
    ``n``, ``n_scored`` and ``residual_sum``. For the first key, ``residual_sum`` is the sum used
    to fit its effect. For the other keys, it is net of both effects.
    """
    prediction, is_scored = _predict(rows, mu, [effect])
    for key_index, key in enumerate(keys):
        codes, key_values = dictionary_encode(rows[key])
        n = np.bincount(codes)
        n_scored, sums = _totals(
            codes, len(n), _to_float_array(rows["rating"]) - prediction, is_scored
        )
        key_columns = {
            name: key_values if name == key else pa.nulls(len(n), rows[name].type)
            for name in keys
        }
        counts = {
            "_by": np.full(len(n), key_index, np.int32),
            "n": n,
            "n_scored": n_scored,
        }
        yield pa.record_batch(
            key_columns | counts | {"residual_sum": pa.array(sums, mask=n_scored == 0)}
        )
        if key_index == 0:
            prediction = prediction + (sums / (n + strength))[codes]
            is_scored &= _is_valid(rows[key]) | null_is_group


def grid_totals(
    rows: pa.Table,
    mu: float,
    grid: Sequence[float],
    key: str,
    null_is_group: bool,
    group: str,
) -> Iterator[pa.RecordBatch]:
    """Fit the ``key`` effect per regularization strength and yield ``GRID_TOTALS`` by ``group``.

    Each input row carries the ``n`` and ``total`` used to fit its first effect. Training rows
    contribute a count and a residual sum. The ``held_out`` rows contribute the squared errors with
    no effect and with the first effect, plus the mean and the sum of squared deviations of the
    errors with both effects.
    """
    (key_codes, key_values), (group_codes, group_values) = dictionary_encode(
        rows[key]
    ), dictionary_encode(rows[group])
    is_held_out = np.asarray(rows["held_out"])
    n_groups = len(group_values)
    mu = mu or 0.0
    first_effect_counts = _to_float_array(rows["n"])
    row_stats = (
        _to_float_array(rows["rating"]) - mu,
        _to_float_array(rows["total"]) - first_effect_counts * mu,
        first_effect_counts,
    )
    n_train_by_key = np.bincount(key_codes[~is_held_out], minlength=len(key_values))
    has_effects = (
        _is_valid(rows["n"])
        & ((n_train_by_key > 0) & (_is_valid(key_values) | null_is_group))[key_codes]
    )
    is_rated = has_effects & _is_valid(rows["rating"])

    def select_split(mask: np.ndarray) -> list[np.ndarray]:
        codes = (column[mask].astype(np.int64) for column in (key_codes, group_codes))
        return [*codes, *(column[mask] for column in row_stats)]

    train_keys, train_groups, *train_stats = select_split(is_rated & ~is_held_out)
    test_keys, test_groups, *test_stats = select_split(is_rated & is_held_out)
    has_prediction = (np.bincount(train_keys, minlength=len(key_values)) > 0)[test_keys]
    error_groups = test_groups[has_prediction]
    codes_to_count = (
        group_codes[~is_held_out],
        train_groups,
        group_codes[has_effects & is_held_out],
        test_groups,
        error_groups,
    )
    n, n_train_rated, n_scored, n_test_rated, n_errors = (
        np.bincount(codes, minlength=n_groups) for codes in codes_to_count
    )
    baseline_sse = pa.array(
        _sums(test_groups, test_stats[0] ** 2, n_groups), mask=n_test_rated == 0
    )

    for grid_index, strength in enumerate(grid):
        train_residuals, test_residuals = (
            centred - total / (count + strength)
            for centred, total, count in (train_stats, test_stats)
        )
        effects = _sums(train_keys, train_residuals, len(key_values)) / (
            np.maximum(n_train_by_key, 1) + strength
        )
        train_residuals -= effects[train_keys]
        errors = (test_residuals - effects[test_keys])[has_prediction]
        mean_errors = _sums(error_groups, errors, n_groups) / np.maximum(n_errors, 1)
        yield pa.record_batch(
            {
                group: group_values,
                "slot": np.full(n_groups, grid_index, np.int32),
                "n": n,
                "residual_sum": pa.array(
                    _sums(train_groups, train_residuals, n_groups),
                    mask=n_train_rated == 0,
                ),
                "n_scored": n_scored,
                "squares_0": baseline_sse,
                "squares_1": pa.array(
                    _sums(test_groups, test_residuals**2, n_groups),
                    mask=n_test_rated == 0,
                ),
                "n_errors": n_errors,
                "mean_error": pa.array(mean_errors, mask=n_errors == 0),
                "spread": _sums(
                    error_groups, (errors - mean_errors[error_groups]) ** 2, n_groups
                ),
            }
        )


def _predict(
    rows: pa.Table, mu: float, effects: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the predictions and a mask of the rows whose rating and effects are all non-null."""
    prediction = sum((_to_float_array(rows[effect]) for effect in effects), mu or 0.0)
    return prediction, np.all(
        [_is_valid(rows[name]) for name in ("rating", *effects)], axis=0
    )


def _totals(
    codes: np.ndarray, size: int, values: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and sum per code of the values selected by ``mask``."""
    codes = codes[mask]
    return np.bincount(codes, minlength=size), _sums(codes, values[mask], size)


def _sums(codes: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(codes, values, size).astype(np.float64, copy=False)


def _to_float_array(column: pa.ChunkedArray) -> np.ndarray:
    return np.asarray(column.cast(pa.float64()))


def _is_valid(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(column.is_valid())
