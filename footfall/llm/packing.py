"""Bin packing of document pieces into training sequences, without splitting pieces further.

A piece longer than a third of the capacity is *large*, so at most two fit in a sequence. Large
pieces are processed longest first, each paired with the longest other that still fits. Smaller
pieces are then packed best-fit decreasing: into the smallest gap that fits, or a new sequence.

Pieces of equal length are interchangeable, so the plan is computed from the length histogram, for
whole ranges of sequences at a time. Its size depends on the capacity rather than the corpus, and
the result is identical to packing pieces one at a time. Each piece's position is derived from its
rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.tokenizing import SEQUENCE_TOKENS
from footfall.operators.running import with_running_totals_in_blocks
from footfall.runtime.shared import materialize


class Run(NamedTuple):
    """An assignment of equal-length pieces, from ``first_rank`` on, to consecutive sequences."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _OpenSequenceRange(NamedTuple):
    """A range of sequences with the same remaining capacity (``gap``)."""

    gap: int
    first: int
    sequences: int


def pack_pieces(
    pieces: DataFrame, *, id_column: str = "doc_id", capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign each row from ``tokenize_into_pieces`` a ``sequence_id`` and an ``offset`` within it.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are
    ordered by a hash of id and piece, so the result is deterministic. Duplicate rows are packed
    separately. Existing ``sequence_id`` and ``offset`` columns are replaced and all others are
    preserved. Empty input returns an empty DataFrame.
    """
    input_df = pieces.drop("sequence_id", "offset")
    sort_hash = F.xxhash64(id_column, "piece").alias("draw")
    materialized = materialize(
        input_df.select("length", sort_hash, F.struct("*").alias("row"))
    )
    # Group all out-of-range lengths under null so the histogram size is bounded by the capacity.
    length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(length).count().collect())
    if None in histogram:
        raise ValueError(f"pieces must have between 1 and {capacity} tokens")
    schema = pa.schema([(name, pa.int64()) for name in Run._fields])
    runs = pa.Table.from_pylist(
        [run._asdict() for run in plan_runs(histogram, capacity)], schema
    )

    ranked = with_running_totals_in_blocks(
        materialized,
        keys=["length"],
        order=[F.col("length"), F.col("draw")],
        sums={"rank": F.lit(1)},
    )
    index_in_run = F.col("rank") - F.col("first_rank")
    per_sequence = F.col("per_sequence")
    return (
        ranked.join(F.broadcast(pieces.sparkSession.createDataFrame(runs)), "length")
        .where((index_in_run >= 0) & (index_in_run < F.col("pieces")))
        .select(
            "row.*",
            (
                F.col("first_sequence")
                + F.call_function("div", index_in_run, per_sequence)
            ).alias("sequence_id"),
            (
                F.col("first_offset") + index_in_run % per_sequence * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame, *, id_column: str = "doc_id") -> DataFrame:
    """Concatenate ``token_ids`` per ``sequence_id`` and list its ``pieces`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", id_column, "piece", "token_ids"))
    )
    empty_bytes = F.lit(b"")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.token_ids", empty_bytes, lambda acc, x: F.concat(acc, x)
            ).alias("token_ids"),
            F.transform("parts", lambda piece: piece.dropFields("token_ids")).alias(
                "pieces"
            ),
        )
    )


def plan_runs(histogram: Mapping[int, int], capacity: int) -> list[Run]:
    """Compute the packing plan from a histogram of piece lengths.

    Each length splits at most two ranges, and nearly every run halves its range's remaining
    capacity, so the number of runs is ``O(capacity * log(capacity))``.
    """
    plan = _PackingPlan(histogram, capacity)
    plan.match_large_pieces()
    for length in sorted(histogram, reverse=True):
        plan.best_fit(length)
    return plan.runs


class _PackingPlan:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.runs: list[Run] = []
        self._capacity = capacity
        self._histogram = histogram
        self._left = Counter(histogram)
        self._rooms: list[_OpenSequenceRange] = []
        self._sequences = 0

    def match_large_pieces(self) -> None:
        """Open a sequence for each large piece, paired with the longest large piece that fits."""
        remaining = self._left
        lengths = sorted(length for length in +remaining if 3 * length > self._capacity)
        while lengths:
            longest = lengths[-1]
            num_candidates = len(lengths) - (remaining[longest] == 1)
            num_fitting = bisect_left(
                lengths, self._capacity - longest + 1, hi=num_candidates
            )
            pair = Counter([longest, *lengths[num_fitting - 1 : num_fitting]])
            seq_range = self._open(
                min(
                    remaining[length] // per_sequence
                    for length, per_sequence in pair.items()
                )
            )
            for length, per_sequence in pair.items():
                seq_range = self._fill(seq_range, length, per_sequence)
                if not remaining[length]:
                    del lengths[bisect_left(lengths, length)]
            insort(self._rooms, seq_range)

    def best_fit(self, length: int) -> None:
        """Pack the remaining pieces of one length. The best-fit gap stays best until it is full."""
        while remaining := self._left[length]:
            best_index = bisect_left(self._rooms, (length,))
            if best_index < len(self._rooms):
                seq_range = self._rooms.pop(best_index)
            else:
                seq_range = self._open(-(-remaining // (self._capacity // length)))
            per_sequence = min(seq_range.gap // length, remaining)
            num_used = min(seq_range.sequences, remaining // per_sequence)
            insort(
                self._rooms,
                self._fill(
                    seq_range._replace(sequences=num_used), length, per_sequence
                ),
            )
            if num_used < seq_range.sequences:
                insort(
                    self._rooms,
                    _OpenSequenceRange(
                        seq_range.gap,
                        seq_range.first + num_used,
                        seq_range.sequences - num_used,
                    ),
                )

    def _open(self, num_sequences: int) -> _OpenSequenceRange:
        self._sequences += num_sequences
        return _OpenSequenceRange(
            self._capacity, self._sequences - num_sequences, num_sequences
        )

    def _fill(
        self, seq_range: _OpenSequenceRange, length: int, per_sequence: int
    ) -> _OpenSequenceRange:
        """Add ``per_sequence`` pieces to each sequence in a range and return the updated range."""
        first_rank = self._histogram[length] - self._left[length]
        num_pieces = per_sequence * seq_range.sequences
        self.runs.append(
            Run(
                length,
                first_rank,
                num_pieces,
                seq_range.first,
                per_sequence,
                self._capacity - seq_range.gap,
            )
        )
        self._left[length] -= num_pieces
        return seq_range._replace(gap=seq_range.gap - per_sequence * length)
