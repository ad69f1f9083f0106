"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the data directory.
All but the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import jobs
from footfall.llm.boilerplate import strip_boilerplate
from footfall.llm.joins import deduplicate_by_key
from footfall.llm.near_duplicates import near_duplicates
from footfall.runtime.shared import materialize


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    return docs.where(
        jobs.train_corpus_quality_model(spark, sf_dir).score(F.col("text"))
        >= jobs.QUALITY_THRESHOLD
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many documents of a source. Rows left empty are kept."""
    return jobs.recompute_n_chars(strip_boilerplate(docs, count_column=None))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Rows are first deduplicated by id, keeping the longest text. Rows with a null id are not
    clustered and are always kept.
    """
    docs = deduplicate_by_key(docs, F.col("doc_id"), F.length("text"))
    duplicate_ids = materialize(
        near_duplicates(docs).where("NOT kept").select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target weight.

    A document appears once per time it is sampled, with its original id. Text is never truncated:
    the one partially sampled document per source counts if at least half of it is sampled.
    Documents with no words are dropped. Rows are deduplicated by source and id, keeping the
    longest text; rows with a null id are keyed by a hash of their text.
    """
    effective_id = F.coalesce("doc_id", F.xxhash64("text"))
    key = F.struct(effective_id.alias("id"), "source")
    docs = deduplicate_by_key(docs, key, F.length("text"))
    usage = jobs.build_weighted_mix(
        docs.select(effective_id.alias("doc_id"), "source", "text")
    ).usage()
    num_copies = F.round(F.try_divide("taken", "size")).cast("int")
    copies_by_key = (
        usage.select(F.struct("id", "source"), num_copies)
        .toDF("key", "times")
        .where("times > 0")
    )
    return (
        docs.select(key, F.struct("*"))
        .toDF("key", "document")
        .join(materialize(copies_by_key), "key")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "times")))
        .select("document.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 2048-token sequence.

    Every row is packed, so the chunks of a repeated document appear at several positions. Null
    text is treated as empty.
    """
    return jobs.build_packing_manifest(docs)


STAGES = [
    ("quality", drop_junk),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_by_weight),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to the shared directory."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
