"""Sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.joins import MAX_BROADCAST_IDS

MAX_EXAMPLES = 20_000


def sample_labelled_examples(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return ``text`` and ``label`` for a deterministic sample of up to ``max_examples`` documents.

    Labels other than 0 and 1 are ignored, as are null ids and ids with conflicting labels. If an id
    has several texts, the first in code point order is used. Null text is treated as empty.
    """
    if not 0 < max_examples <= MAX_BROADCAST_IDS:
        raise ValueError(f"max_examples must be between 1 and {MAX_BROADCAST_IDS}")
    label = F.col(label_column).cast("int")
    sampled_labels_df = (
        labels.where(label.isin(0, 1) & F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias("id"))
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .where(F.col("label") == F.col("highest"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    return (
        documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .join(F.broadcast(sampled_labels_df), "id")
        .groupBy("id", "label")
        .agg(F.make_valid_utf8(F.coalesce(F.min("text"), F.lit(""))).alias("text"))
        .select("text", "label")
    )
