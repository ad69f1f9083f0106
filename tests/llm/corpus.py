"""Helpers for generating synthetic text and edge-case inputs for the corpus operators."""

from collections.abc import Hashable, Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.layouts import Layout
from tests.tables import make_df

DOCUMENTS = Layout(
    "documents",
    dict(
        doc_id="bigint", text="string", lang="string", source="string", n_chars="bigint"
    ),
)
LABELS = Layout("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
PAGES = Layout("pages", {"page_id": "bigint", "url": "string"})

# Column names that the operators use internally.
CLASHING_NAMES = """
    id key row page site line pages count size length weight group bucket kept score label token
    rule host path piece start offset rank block vector content _block _position
""".split()

_SYLLABLES = "ka lo mi re su ten var on el ib ur pa né ßo".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, a few of which occur frequently."""
    rng, words = Random(seed), []
    for position in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 2, 3, 4])))
        starts_sentence = position == 0 or words[-1].endswith(".")
        punctuation = rng.choice([*[""] * 9, ".", ","])
        words.append((word.capitalize() if starts_sentence else word) + punctuation)
    return " ".join(words)


def replace_words(text: str, positions: Iterable[int], prefix: str) -> str:
    """Replace the word at each given position with the prefix followed by that position."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows and add the clashing columns."""
    rows_with_source = [(*row, "site")[:3] for row in rows]
    df = make_df(
        spark, rows_with_source, doc_id="bigint", text="string", source="string"
    )
    return with_clashing_columns(df)


def reference_components(nodes: Iterable[Hashable], edges: Iterable[Sequence]) -> dict:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
