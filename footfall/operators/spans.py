"""Merge and join time spans, partitioned by time slice to distribute hot keys across tasks.

A *span* is a row with key columns, ``first_ts``, ``last_ts`` and any number of measures.
Timestamps are integers in any consistent unit.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import floor_to

BY_USER = ("user_id",)

# Builds an aggregate expression from a measure's column name. The aggregate must ignore nulls.
Merge = Callable[[str], Column]


def merge_spans(
    spans: DataFrame,
    gap: int | Column,
    merge_funcs: Mapping[str, Merge],
    *,
    slice_width: int | Column,
    keys: Sequence[str] = BY_USER,
) -> DataFrame:
    """Merge spans with the same key that overlap or are at most ``gap`` apart.

    Spans are first merged within each time slice, so choose ``slice_width`` to suit their
    density. Only the spans at slice boundaries, at most two per slice, are then merged per key.
    """
    group_cols = [*keys, "_slice"]
    partial_spans = _merge_adjacent_spans(
        _split_at_slices(spans, keys, slice_width, merge_funcs),
        group_cols,
        gap,
        merge_funcs,
    )
    slice_start = F.col("_slice")
    is_interior = (F.col("first_ts") - slice_start > gap) & (
        slice_start + slice_width - F.col("last_ts") > gap
    )
    # Interior spans are final and stay partitioned by slice; boundary spans share a null slice.
    regrouped = partial_spans.withColumn("_slice", F.when(is_interior, slice_start))
    return _merge_adjacent_spans(regrouped, group_cols, gap, merge_funcs).drop("_slice")


def join_spans(
    df: DataFrame,
    spans: DataFrame,
    time_col: str,
    *,
    slice_width: int,
    keys: Sequence[str] = BY_USER,
) -> DataFrame:
    """Inner join each row to the span that has the same key and contains ``time_col``.

    Uses an equi-join on key and time slice, so each row is only compared with spans in its slice.
    """
    sliced_df = df.withColumn("_slice", floor_to(time_col, slice_width))
    return (
        sliced_df.join(_with_slices(spans, slice_width), [*keys, "_slice"])
        .where(F.col(time_col).between(F.col("first_ts"), F.col("last_ts")))
        .drop("_slice")
    )


def _with_slices(spans: DataFrame, slice_width: int | Column) -> DataFrame:
    slice_starts = F.sequence(
        floor_to("first_ts", slice_width),
        floor_to("last_ts", slice_width),
        F.lit(slice_width),
    )
    return spans.withColumn("_slice", F.explode(slice_starts))


def _split_at_slices(
    spans: DataFrame,
    keys: Sequence[str],
    slice_width: int | Column,
    merge_funcs: Mapping[str, Merge],
) -> DataFrame:
    """Split spans into contiguous segments, one per slice. Only the first keeps the measures."""
    slice_start = F.col("_slice")
    return _with_slices(spans, slice_width).select(
        *keys,
        slice_start,
        F.greatest("first_ts", slice_start).alias("first_ts"),
        F.least("last_ts", slice_start + slice_width).alias("last_ts"),
        *(
            F.when(F.col("first_ts") >= slice_start, F.col(name)).alias(name)
            for name in merge_funcs
        ),
    )


def _merge_adjacent_spans(
    spans: DataFrame,
    group_cols: Sequence[str],
    gap: int | Column,
    merge_funcs: Mapping[str, Merge],
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy("first_ts")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    idle_time = F.col("_pause")
    new_span_start = F.when(idle_time.isNull() | (idle_time > gap), F.col("first_ts"))
    return (
        spans.withColumn(
            "_pause",
            F.try_subtract("first_ts", F.max("last_ts").over(preceding_window)),
        )
        .withColumn("first_ts", F.max(new_span_start).over(running_window))
        .groupBy(*group_cols, "first_ts")
        .agg(
            F.max("last_ts").alias("last_ts"),
            *(merge(name).alias(name) for name, merge in merge_funcs.items()),
        )
    )
