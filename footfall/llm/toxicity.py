"""Toxicity scoring with calibrated boosted trees over a few dense features.

The main features are densities of words from a lexicon, which is learned from the examples because
no fixed list covers every language and community. Featurising an example with a lexicon fitted on
it would leak its label and make the trees overfit. The examples are therefore split into folds,
and the lexicon has one out-of-fold *version* per fold, plus a final version for scoring.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.abuse_features import (
    FEATURE_NAMES,
    STRENGTH_THRESHOLDS,
    Lexicon,
    extract_dense_features,
    extract_normalized_words,
    hash_word_terms,
)
from footfall.llm.batches import limit_arrow_batches
from footfall.llm.boosting import CalibratedTrees, fit_calibrated_trees
from footfall.llm.probminhash import Shingles, compute_signatures
from footfall.llm.words import iter_text_slices
from footfall.runtime.shared import shuffle_partitions, staged

NUM_FOLDS = 5
MAX_TERMS = 100_000

# Caps a term's count per example. Also added as a non-toxic pseudocount, so that rare terms get a
# low strength.
_USES_PER_EXAMPLE = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon and the calibrated trees trained on its features."""

    lexicon: Lexicon
    trees: CalibratedTrees

    def score(self, text: Column) -> Column:
        """Return the toxicity probability from the full text alone. Null is treated as empty."""
        spark = SparkSession.active()
        lexicon = self.lexicon
        trees = self.trees
        limit_arrow_batches(spark)
        lexicon_broadcast = spark.sparkContext.broadcast(
            (lexicon.terms, lexicon.strengths[:, NUM_FOLDS:])
        )

        @F.arrow_udf("double")
        def toxicity_score(texts: pa.Array) -> pa.Array:
            features = _featurize(
                texts, Lexicon(*lexicon_broadcast.value), np.zeros(len(texts), int)
            )
            return pa.array(trees.probability(features))

        return toxicity_score(F.make_valid_utf8(text))


def fit_toxicity_model(
    examples: DataFrame, *, max_terms: int = MAX_TERMS
) -> ToxicityModel:
    """Fit a model on ``text`` and ``label`` from ``sample_labelled_examples``, where 1 means toxic.

    Spark counts the terms, keeps the ``max_terms`` strongest and computes the dense features that
    the trees are fitted on. Exact duplicates and most near-duplicates are reduced to one example;
    otherwise every rare word in a heavily duplicated toxic text would appear toxic. If either class
    is missing, the model is constant: toxic if there are only toxic examples, otherwise non-toxic.
    """
    deduplicated_df = (
        examples.groupBy(
            F.arrow_udf(_minhash_key, "long")("text").alias("family"), "label"
        )
        .agg(F.min("text").alias("text"))
        .withColumn("fold", F.pmod("family", NUM_FOLDS))
    )
    spark = examples.sparkSession
    limit_arrow_batches(spark)
    with staged(
        deduplicated_df.repartition(shuffle_partitions(spark), "family")
    ) as staged_df:
        lexicon = _fit_lexicon(staged_df, max_terms)
        lexicon_broadcast = spark.sparkContext.broadcast(
            (lexicon.terms, lexicon.strengths)
        )

        @F.arrow_udf("array<double>")
        def extract_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
            features = _featurize(
                texts, Lexicon(*lexicon_broadcast.value), folds.to_numpy()
            )
            return pa.array(list(features), pa.list_(pa.float64()))

        features_df = staged_df.select(
            "family", "label", "fold", extract_features("text", "fold").alias("row")
        )
        training_table = features_df.toArrow().sort_by(
            [("family", "ascending"), ("label", "ascending")]
        )
    features = _lists_to_matrix(training_table["row"], len(FEATURE_NAMES))
    trees = fit_calibrated_trees(
        features, training_table["label"].to_numpy(), training_table["fold"].to_numpy()
    )
    return ToxicityModel(lexicon, trees)


def _fit_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Score terms by their smoothed toxic fraction, or 0 if in fewer than two toxic examples."""

    def compute_strength(is_included: Column) -> Column:
        is_toxic = is_included & (F.col("label") == 1)
        capped_count = F.least("uses", F.lit(_USES_PER_EXAMPLE))
        toxic_fraction = F.sum(F.when(is_toxic, capped_count)) / (
            F.sum(F.when(is_included, capped_count)) + _USES_PER_EXAMPLE
        )
        return F.when(F.count_if(is_toxic) > 1, toxic_fraction).otherwise(0.0)

    strengths = [
        compute_strength(F.col("fold") != held_out) for held_out in range(NUM_FOLDS + 1)
    ]
    top_terms = (
        examples.select("label", "fold", "text")
        .mapInArrow(_count_terms, "label int, fold long, term long, uses long")
        .groupBy("term")
        .agg(F.array(*strengths).alias("strengths"))
        .where(F.array_max("strengths") >= min(STRENGTH_THRESHOLDS))
        .orderBy(F.array_max("strengths").desc(), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )
    return Lexicon(
        top_terms["term"].to_numpy(),
        _lists_to_matrix(top_terms["strengths"], NUM_FOLDS + 1),
    )


def _featurize(
    texts: pa.Array, lexicon: Lexicon, lexicon_versions: np.ndarray
) -> np.ndarray:
    feature_chunks = (
        extract_dense_features(texts[chunk], lexicon, lexicon_versions[chunk])
        for chunk in iter_text_slices(texts)
    )
    return np.concatenate(list(feature_chunks))


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per example and term, with the term frequency and all columns but ``text``."""
    for batch in batches:
        for examples in (batch[chunk] for chunk in iter_text_slices(batch["text"])):
            words, _ = extract_normalized_words(examples["text"])
            term_counts = []
            for term_hashes in np.split(
                hash_word_terms(words), np.cumsum(words.counts), axis=1
            )[:-1]:
                stems = term_hashes[1:][term_hashes[1:] != term_hashes[0]]
                term_counts.append(
                    np.unique(np.append(term_hashes[0], stems), return_counts=True)
                )
            terms, counts = zip(*term_counts, strict=True)
            example_indices = np.repeat(np.arange(len(examples)), list(map(len, terms)))
            yield (
                examples.drop_columns("text")
                .take(example_indices)
                .append_column("term", pa.array(np.concatenate(terms)))
                .append_column("uses", pa.array(np.concatenate(counts)))
            )


def _minhash_key(texts: pa.Array) -> pa.Array:
    """Return one MinHash per text; two texts collide with probability equal to their similarity."""
    hash_chunks = (
        compute_signatures(Shingles.of(texts[chunk]), 1)[:, 0]
        for chunk in iter_text_slices(texts)
    )
    return pa.array(np.concatenate(list(hash_chunks)).view(np.int64))


def _lists_to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, width)
