"""Weighted, evenly interleaved source mixing using only built-in DataFrame functions.

The mix is a sequence of *slots*, each holding a fixed-size block of words from one source. Slot
``n`` is assigned to the source whose interval of the cumulative targets contains the ``n``-th van
der Corput point. Because this is a low-discrepancy sequence, the target proportions hold over any
long run of slots, not just over the whole mix.

Each source's documents are randomly ordered, concatenated, repeated if needed, and split into
blocks. The source's ``k``-th block goes to its ``k``-th slot. Only ids and sizes are shuffled.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.joins import skew_join
from footfall.operators.running import with_running_totals_in_blocks
from footfall.runtime.shared import materialize

BLOCK_WORDS = 2_048
MAX_EPOCHS = 3

# Points are binned into 2**20 cells so that a point's source can be found with an equi-join.
_CELL_BITS = 20


@dataclass(frozen=True)
class Mix:
    """A weighted mix of documents.

    ``documents`` has ``id``, ``source``, ``size``, ``source_size`` and the source's ``target``.
    ``spans``, ordered by ``slot`` and ``offset``, defines the mix: each row selects ``words``
    words, starting at ``first_word``, from the document keyed by (``id``, ``source``, ``size``) in
    a given ``epoch``. Slot numbers are increasing but not consecutive.
    """

    documents: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with the number of words ``taken`` from each, including repeats."""
        words_taken = self.spans.groupBy(_document_struct()).agg(
            F.sum("words").alias("taken")
        )
        return (
            self.documents.select("*", _document_struct())
            .join(words_taken, "document", "left")
            .select(*self.documents.columns, F.zeroifnull("taken").alias("taken"))
        )

    def blocks(
        self,
        documents: DataFrame,
        *,
        id_column: str = "doc_id",
        source_column: str = "source",
        text_column: str = "text",
    ) -> DataFrame:
        """Return the mix as text, one row per ``slot`` with its ``source`` and ``passages``.

        ``documents`` is the input that was passed to ``compute_document_sizes``. Each passage has
        an ``offset``, the document ``id`` and a ``text`` that preserves the whitespace after each
        word. Rows with the same document key are deduplicated to the first text in code point
        order. Each text is shuffled and split only once, however many blocks it spans.
        """
        text = F.col(text_column)
        texts = (
            documents.select(id_column, source_column, word_count(text), text)
            .toDF("id", "source", "size", "text")
            .groupBy(_document_struct())
            .agg(F.min("text").alias("text"))
        )
        span = F.struct("slot", "offset", "first_word", "words")
        doc_spans = self.spans.groupBy(_document_struct()).agg(
            F.collect_list(span).alias("spans")
        )
        passages = F.sort_array(F.collect_list(F.struct("offset", "id", "text")))
        return (
            texts.join(doc_spans, "document")
            .select(
                "document.*",
                F.inline_outer(_extract_passages(F.col("text"), F.col("spans"))),
            )
            .groupBy("slot", "source")
            .agg(passages.alias("passages"))
        )


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"\S+"))).cast("long")


def compute_document_sizes(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Return a materialized DataFrame of each document's ``id``, ``source`` and ``size`` in words.

    Rows are deduplicated on these three columns. Other columns are ignored.
    """
    return materialize(
        documents.select(
            F.col(id_column).alias("id"),
            F.col(source_column).alias("source"),
            word_count(F.col(text_column)).alias("size"),
        ).distinct()
    )


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    *,
    budget_ratio: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> Mix:
    """Mix the output of ``compute_document_sizes`` by ``weights`` (``source``, ``weight``).

    A budget of ``budget_ratio`` times the corpus size is allocated to sources by weight. Each
    target is capped at ``max_epochs`` times the source's size, and the excess is redistributed to
    the other sources. Each source contributes its target, rounded to a whole word. The result is
    deterministic for a given input and seed.

    Null sources and ids are treated as regular values. Multiple weights for a source are summed.
    Empty documents and sources without a positive weight contribute nothing. Empty input returns
    an empty mix.
    """
    if block_words < 1 or max_epochs < 1 or budget_ratio < 0:
        raise ValueError(
            "blocks and epochs must be positive, and the budget not negative"
        )
    # Wrap the source in a struct to make the join key null-safe.
    key = F.struct("source").alias("key")
    totals = sizes.groupBy(key).agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    weighted = totals.join(
        weights.groupBy(key).agg(F.sum("weight").alias("weight")), "key", "left"
    )
    sources = _with_targets(materialize(weighted), budget_ratio, max_epochs)
    quota = F.round("target").cast("long")
    sources = materialize(
        with_running_totals_in_blocks(
            sources.withColumns(
                {"quota": quota, "blocks": F.ceil(quota / block_words)}
            ),
            keys=[],
            order=source_sort_keys(F.col("key.source")),
            sums={"first_point": F.col("blocks")},
        )
    )

    shuffled = with_running_totals_in_blocks(
        sizes.select("id", "source", "size", key),
        keys=["key"],
        order=[F.xxhash64("source"), F.xxhash64(F.lit(seed), "id"), F.col("size")],
        sums={"start": F.col("size")},
    )
    documents = materialize(
        skew_join(shuffled, sources, ["key"], load="rows", spread_by="id")
    )
    spans = _block_spans(documents, block_words).join(
        _rank_slots(sources), ["key", "block"]
    )
    return Mix(
        documents.select("id", "source", "size", "source_size", "target"),
        spans.select(
            "slot", "offset", "id", "source", "size", "epoch", "first_word", "words"
        ),
    )


def source_sort_keys(source: Column) -> list[Column]:
    """Return non-null sort keys that order sources by code point, with nulls last."""
    return [source.isNull().cast("int"), F.coalesce(source.cast("string"), F.lit(""))]


def _with_targets(
    sources: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target``: its weight times a common scale factor, limited to its cap.

    Sources reach their caps in order of cap-to-weight ratio. Capping a source raises the scale for
    the rest if and only if it exceeded its cap, so the final scale is the maximum along that order.
    """
    weight = F.col("weight").cast("double")
    cap = F.col("source_size") * max_epochs
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum(F.when(weight > 0, weight))
    ).first()
    running_totals = with_running_totals_in_blocks(
        sources.where(weight > 0),
        keys=[],
        order=[cap / weight, *source_sort_keys(F.col("key.source"))],
        sums={"caps_before": cap, "weights_before": weight},
    )
    remaining_budget = budget_ratio * (total_size or 0) - F.col("caps_before")
    candidate_scales = F.try_divide(
        remaining_budget, (total_weight or 0) - F.col("weights_before")
    )
    scale = running_totals.agg(F.max(candidate_scales)).first()[0] or 0.0
    target = F.when(weight > 0, F.least(weight * scale, cap)).otherwise(0.0)
    return sources.withColumn("target", target)


def _rank_slots(sources: DataFrame) -> DataFrame:
    """Return each ``slot`` with its source ``key`` and its rank within that source as ``block``.

    Scaled by ``2**bits``, the first ``2**bits`` points are a permutation of ``range(2**bits)``, so
    each source gets exactly one slot per block. Points beyond the last source leave slots unused.
    """
    bits = max(sources.agg(F.sum("blocks")).first()[0] or 0, 1).bit_length()
    shift = max(bits - _CELL_BITS, 0)
    first_point = F.col("first_point")
    last_point = F.col("first_point") + F.col("blocks") - 1
    cells = F.sequence(
        F.shiftright(first_point, shift), F.shiftright(last_point, shift)
    )
    source_intervals = sources.where(F.col("blocks") > 0).withColumn(
        "cell", F.explode(cells)
    )
    point = van_der_corput(F.col("id"), bits)
    slots = (
        sources.sparkSession.range(2**bits)
        .select(F.col("id").alias("slot"), point.alias("point"))
        .withColumn("cell", F.shiftright("point", shift))
        .join(source_intervals, "cell")
        .where(F.col("point").between(first_point, last_point))
    )
    return with_running_totals_in_blocks(
        materialize(slots.select("key", "first_point", "slot")),
        keys=["key"],
        order=[first_point, F.col("slot")],
        sums={"block": F.lit(1)},
    )


def van_der_corput(index: Column, bits: int) -> Column:
    """Bit-reverse an index below ``2**bits``, giving its van der Corput point times ``2**bits``."""
    reversed_bits = (
        F.shiftleft(F.getbit(index, F.lit(bit)).cast("long"), bits - 1 - bit)
        for bit in range(bits)
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), reversed_bits)


def _block_spans(documents: DataFrame, block_words: int) -> DataFrame:
    """Split documents into spans at ``block`` boundaries, up to each source's quota."""
    start = F.col("start")
    quota = F.col("quota")
    source_size = F.col("source_size")
    doc_start = F.col("epoch") * source_size + start
    doc_end = F.least(doc_start + F.col("size"), quota)
    block_start = F.col("block") * block_words
    span_start = F.greatest(doc_start, block_start)
    epochs = F.sequence(F.lit(0), _integer_divide(quota - start - 1, source_size))
    block_size = F.lit(block_words)
    blocks = F.sequence(
        _integer_divide(doc_start, block_size), _integer_divide(doc_end - 1, block_size)
    )
    return (
        documents.where((F.col("size") > 0) & (start < quota))
        .withColumn("epoch", F.explode(epochs))
        .withColumn("block", F.explode(blocks))
        .withColumns(
            {
                "offset": span_start - block_start,
                "first_word": span_start - doc_start,
                "words": F.least(doc_end, block_start + block_words) - span_start,
            }
        )
    )


def _document_struct() -> Column:
    return F.struct("id", "source", "size").alias("document")


def _extract_passages(text: Column, spans: Column) -> Column:
    """Return the ``slot``, ``offset`` and ``text`` of each span in a document."""

    def extract_passage(words: Column, span: Column) -> Column:
        span_words = F.slice(
            words, (span["first_word"] + 1).cast("int"), span["words"].cast("int")
        )
        return span.withField("text", F.array_join(span_words, "")).dropFields(
            "first_word", "words"
        )

    # Bind the words to a lambda argument so the text is split once rather than once per span.
    wrapped_words = F.array(F.regexp_extract_all(text, F.lit(r"\S+\s*"), 0))
    return F.transform(
        wrapped_words,
        lambda words: F.transform(spans, lambda span: extract_passage(words, span)),
    )[0]


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
