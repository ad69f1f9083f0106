"""Jobs that run the corpus operators on a data directory's tables with production settings.

The tables are ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``,
``quality``, ``toxic``), ``pages`` (``page_id``, ``url``) and ``embeddings`` (``vec_id``,
``embedding``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.boilerplate import strip_boilerplate
from footfall.llm.exact_duplicates import find_exact_duplicates
from footfall.llm.licenses import scan_licenses
from footfall.llm.mixing import (
    Mix,
    compute_document_sizes,
    mix_sources,
    source_sort_keys,
)
from footfall.llm.near_duplicates import near_duplicates
from footfall.llm.packing import assemble_sequences, pack_pieces
from footfall.llm.quality import QualityModel, fit_quality_model
from footfall.llm.similar_vectors import link_similar_vectors
from footfall.llm.tokenizing import tokenize_into_pieces, resolve_tokenizer_path
from footfall.llm.toxicity import fit_toxicity_model
from footfall.llm.training import sample_labelled_examples
from footfall.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from footfall.operators.running import with_running_totals_in_blocks
from footfall.runtime.shared import materialize
from footfall.sources.tables import table_path

URL_RULES = (
    ("com/", ALLOW),
    ("example.com/en/", BLOCK),
    ("www.example.com/en/", ALLOW),
    ("net/es/", BLOCK),
    ("net/fr/", BLOCK),
)
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3
# Assigned round-robin to the sources in code point order.
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER = "byte_bpe_50k.json"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, defaulting to allow."""
    rules = [F.struct(F.lit(rule), F.lit(verdict)) for rule, verdict in URL_RULES]
    rules_df = spark.range(1).select(F.inline(F.array(*rules))).toDF("rule", "verdict")
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules_df)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out a third of the labels for evaluation."""
    score = train_corpus_quality_model(spark, data_dir).score(F.col("text"))
    return _classify_documents(
        spark, data_dir, _is_quality_holdout(), score, QUALITY_THRESHOLD
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are repeated across many documents from the same source."""
    return recompute_n_chars(
        strip_boilerplate(read_corpus_table(spark, data_dir, "documents"))
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep one per cluster."""
    return near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece a position in a 2048-token sequence."""
    return build_packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``packed_pieces``, but return the assembled sequences with their token ids."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return assemble_sequences(
        pack_pieces(tokenize_into_pieces(documents, resolve_tokenizer_path(TOKENIZER)))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a quarter of the labels for evaluation."""
    is_holdout = _fold(4) == 2
    model = fit_toxicity_model(
        _load_training_examples(spark, data_dir, "toxic", is_holdout)
    )
    return _classify_documents(
        spark, data_dir, is_holdout, model.score(F.col("text")), TOXICITY_THRESHOLD
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document and report how restrictive they are."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace and keep the longest per group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings with cosine similarity >= 0.95 and keep one per connected component."""
    return link_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and report the number of words taken from each document."""
    usage = build_weighted_mix(read_corpus_table(spark, data_dir, "documents")).usage()
    return usage.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source"
    )


def mixed_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``source_mix``, but return the mixed text as blocks to be read by slot."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return build_weighted_mix(documents).blocks(documents)


JOBS = (
    url_verdicts,
    quality_scores,
    documents_without_boilerplate,
    near_duplicate_classes,
    packed_pieces,
    packed_sequences,
    toxicity_scores,
    document_licenses,
    exact_duplicate_groups,
    embedding_components,
    source_mix,
    mixed_blocks,
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def train_corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the data directory's labels, excluding the holdout set."""
    return fit_quality_model(
        _load_training_examples(spark, data_dir, "quality", _is_quality_holdout())
    )


def recompute_n_chars(documents: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text, if the column exists."""
    if "n_chars" not in documents.columns:
        return documents
    data_type = documents.schema["n_chars"].dataType
    return documents.withColumn("n_chars", F.length("text").cast(data_type))


def build_weighted_mix(documents: DataFrame) -> Mix:
    """Build a corpus-sized mix, assigning ``SOURCE_WEIGHTS`` to the sources round-robin."""
    sizes = compute_document_sizes(documents)
    numbered_sources = with_running_totals_in_blocks(
        materialize(sizes.select("source").distinct()),
        keys=[],
        order=source_sort_keys(F.col("source")),
        sums={"number": F.lit(1)},
    )
    weight = F.lit(list(SOURCE_WEIGHTS))[F.col("number") % len(SOURCE_WEIGHTS)]
    return mix_sources(sizes, numbered_sources.select("source", weight.alias("weight")))


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each document piece's packed position, with a checksum in place of its token ids."""
    pieces = tokenize_into_pieces(documents, resolve_tokenizer_path(TOKENIZER))
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def _fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _is_quality_holdout() -> Column:
    return _fold(3) == 1


def _load_training_examples(
    spark: SparkSession, data_dir: str, label_column: str, is_holdout: Column
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_holdout)
    return sample_labelled_examples(
        read_corpus_table(spark, data_dir, "documents"), labels, label_column
    )


def _classify_documents(
    spark: SparkSession,
    data_dir: str,
    is_holdout: Column,
    score: Column,
    threshold: float,
) -> DataFrame:
    return (
        read_corpus_table(spark, data_dir, "documents")
        .select(
            "doc_id",
            is_holdout.eqNullSafe(True).alias("held_out"),
            score.alias("score"),
        )
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    )
