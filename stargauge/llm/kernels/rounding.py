"""Round the sampling rates of one source to integer copy counts."""

import math

import pyarrow as pa


def round_cells(cells: pa.Table) -> pa.Table:
    """Add the ``total`` copy count for the ``n`` documents of each ``size`` sampled at ``rate``.

    There is one row per distinct size, regardless of the source's document count. Sizes are
    processed in descending order, each compensating for the accumulated rounding error in words.
    """
    cells, residual, totals = cells.sort_by([("size", "descending")]), 0.0, []
    for size, n, rate in zip(
        *(cells[name].to_pylist() for name in ("size", "n", "rate"))
    ):
        target_count = round(n * rate + residual / max(size, 1))
        totals.append(min(max(target_count, n * math.floor(rate)), n * math.ceil(rate)))
        residual += (n * rate - totals[-1]) * size
    return cells.append_column("total", pa.array(totals, pa.int64()))
