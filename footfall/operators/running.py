"""Running totals over window partitions that may be too large for one task.

Both functions add sums and maxima over the *preceding* rows of the same key, under the given names.
With no preceding rows, a sum is 0 and a maximum is null. Keys must be non-null, and ``order`` must
consist of non-null integers that uniquely identify each row within a key.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.blocks import BLOCK, with_block_id
from footfall.operators.skew import transform_by_skew

Totals = Mapping[str, Column]


def with_running_totals(
    rows: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[Column],
    sums: Totals | None = None,
    maxima: Totals | None = None,
    sampled_from: DataFrame | None = None,
) -> DataFrame:
    """Add running totals per key, using a plain window for regular keys and blocks for hot keys."""
    kwargs = {"keys": keys, "order": order, "sums": sums or {}, "maxima": maxima or {}}
    return transform_by_skew(
        rows,
        keys,
        ordinary=partial(_with_window_totals, **kwargs),
        busy=partial(with_running_totals_in_blocks, **kwargs),
        sampled_from=sampled_from,
    )


def with_running_totals_in_blocks(
    rows: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[Column],
    sums: Totals | None = None,
    maxima: Totals | None = None,
    sampled_from: DataFrame | None = None,
) -> DataFrame:
    """Add running totals for a few very large keys, or across the whole table.

    Rows are split by sort order into similarly sized blocks. Each block is scanned independently,
    and the cross-block scan reads one summary row per block. See ``with_block_id`` for sampling.
    """
    sums, maxima = sums or {}, maxima or {}
    block_keys = [*keys, BLOCK]
    blocked = with_block_id(rows, order, sampled_from)
    summaries = blocked.groupBy(block_keys).agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(F.max(value).alias(name) for name, value in maxima.items()),
    )
    prior_block_totals = _with_window_totals(
        summaries,
        keys,
        [F.col(BLOCK)],
        sums={f"_carried_{name}": F.col(name) for name in sums},
        maxima={f"_carried_{name}": F.col(name) for name in maxima},
    ).drop(*sums, *maxima)
    local_totals = _with_window_totals(blocked, block_keys, order, sums, maxima)
    return local_totals.join(prior_block_totals.hint("merge"), block_keys).select(
        *rows.columns,
        *((F.col(name) + F.col(f"_carried_{name}")).alias(name) for name in sums),
        *(F.greatest(name, f"_carried_{name}").alias(name) for name in maxima),
    )


def _with_window_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    sums: Totals,
    maxima: Totals,
) -> DataFrame:
    # Order the window by named columns rather than expressions so all totals share one sort.
    sort_cols = {f"_order_{index}": expr for index, expr in enumerate(order)}
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumns(sort_cols).select(
        *rows.columns,
        *(
            F.zeroifnull(F.sum(value).over(preceding)).alias(name)
            for name, value in sums.items()
        ),
        *(F.max(value).over(preceding).alias(name) for name, value in maxima.items()),
    )
