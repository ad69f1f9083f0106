"""Exact deduplication with content-defined chunking, using only DataFrame functions.

Chunk boundaries depend on content, so identical passages produce identical chunks at any offset.
Each distinct chunk gets an identifier, and a text's *recipe* is its ordered list of chunk
identifiers. Texts are equal if and only if their recipes are: an identifier is a hash verified
against the bytes, plus a variant number that resolves hash collisions.

Text is shuffled only once, for verification, as small chunks deduplicated within each task. The
subsequent aggregations and joins shuffle recipes, which are about 1% of the size.
"""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.joins import skew_join
from footfall.runtime.shared import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
MIN_CHUNK_BYTES = 512
MAX_CHUNK_BYTES = 8_192
# Each byte in the window matches with probability 1/2, so one window in 2**10 is a chunk boundary.
WINDOW_BYTES = 10

_ONE_CHARACTER_PER_BYTE = "ISO-8859-1"


def find_exact_duplicates(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each document's id with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they are identical after removing ASCII whitespace; ``text_sha256``
    hashes this normalized form. Each group keeps the text with the most code points, breaking ties
    by smallest id, nulls last.

    Null text is treated as empty. Rows with the same id, length and normalized text count as one
    document. Other columns are ignored. Empty input produces empty output.
    """
    text = F.coalesce(text_column, F.lit(""))
    normalized_docs = documents.select(
        F.col(id_column).alias("id"),
        F.length(text).alias("length"),
        _remove_whitespace(text).cast("binary").alias("content"),
    ).withColumn("text_sha256", F.sha2("content", 256))
    recipes = materialize(_with_chunk_recipes(normalized_docs))

    sort_key = F.struct(
        (-F.col("length")).alias("brevity"), F.isnull("id").alias("no_id"), "id"
    )
    duplicate_groups = materialize(
        recipes.groupBy("recipe")
        .agg(F.min(sort_key).alias("best"), F.count("*").alias("group_size"))
        .where(F.col("group_size") > 1)
    )
    best_key = F.coalesce("best", sort_key)
    joined = skew_join(
        recipes,
        duplicate_groups,
        ["recipe"],
        load="group_size",
        spread_by="id",
        how="left",
    )
    return joined.select(
        F.col("id").alias(id_column),
        best_key["id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (best_key == sort_key).alias("kept"),
        "text_sha256",
    )


def split_into_chunks(content: Column) -> Column:
    """Split bytes into an array of content-defined chunks. Empty content yields one empty chunk."""
    boundary_pattern = "".join(
        _boundary_byte_class(place) for place in range(WINDOW_BYTES)
    )
    prefix_pattern = (
        f".{{{MIN_CHUNK_BYTES - WINDOW_BYTES},{MAX_CHUNK_BYTES - WINDOW_BYTES}}}?"
    )
    chunk_pattern = (
        rf"(?s){prefix_pattern}{boundary_pattern}|.{{1,{MAX_CHUNK_BYTES}}}|\A\z"
    )
    chunks = F.regexp_extract_all(
        F.decode(content, _ONE_CHARACTER_PER_BYTE), F.lit(chunk_pattern), 0
    )
    return F.transform(chunks, lambda chunk: F.encode(chunk, _ONE_CHARACTER_PER_BYTE))


def _with_chunk_recipes(normalized_docs: DataFrame) -> DataFrame:
    """Replace each document's ``content`` with its ``recipe`` of chunk identifiers."""
    doc_columns = [name for name in normalized_docs.columns if name != "content"]
    chunks = normalized_docs.select(
        *doc_columns,
        F.posexplode_outer(split_into_chunks(F.col("content"))).alias("place", "chunk"),
    ).withColumn("hash", _chunk_hash(F.col("chunk")))

    # On a hash collision, every chunk but the first gets a non-zero variant number. Collisions are
    # rare, so Spark broadcasts the materialized table based on its size statistics.
    variants = materialize(
        chunks.groupBy("hash")
        .agg(F.collect_set("chunk").alias("contents"))
        .where(F.size("contents") > 1)
        .select(
            "hash", F.posexplode(F.sort_array("contents")).alias("variant", "chunk")
        )
    )
    recipe_entry = F.struct(
        "place", F.array("hash", F.zeroifnull("variant")).alias("identifier")
    )
    return (
        chunks.join(variants, ["hash", "chunk"], "left")
        .groupBy(doc_columns)
        .agg(
            F.flatten(F.sort_array(F.collect_set(recipe_entry))["identifier"]).alias(
                "recipe"
            )
        )
    )


def _chunk_hash(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def _remove_whitespace(text: Column) -> Column:
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character))
    return text


def _boundary_byte_class(place: int) -> str:
    """Build a regex class with one of each adjacent pair of byte values, seeded by ``place``."""
    random_bytes = hashlib.shake_128(bytes([place])).digest(128)
    return (
        "["
        + "".join(
            rf"\x{2 * pair + byte % 2:02x}" for pair, byte in enumerate(random_bytes)
        )
        + "]"
    )
