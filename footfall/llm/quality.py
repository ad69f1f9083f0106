"""Text quality classification using a support vector machine with naive Bayes features (NBSVM).

Each text is represented as a set of word n-grams and word *shape* n-grams. A shape encodes case,
digits, punctuation and whether the word repeats the previous one, so it generalises to unseen words
and languages. Each indicator feature is scaled by its log-count ratio between good and bad
examples, and a linear hinge-loss model is fitted by dual coordinate descent.

See Wang and Manning, "Baselines and bigrams" (2012), and Hsieh et al., "A dual coordinate
descent method for large-scale linear SVM" (2008).
"""

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.batches import limit_arrow_batches
from footfall.llm.words import (
    Words,
    to_list_array,
    mix64,
    hash_ngrams,
    iter_text_slices,
)
from footfall.runtime.shared import staged

WORD_NGRAMS = (1, 2)
SHAPE_NGRAMS = (1, 2, 3)
NUM_WORD_FEATURES = 1 << 18
NUM_SHAPE_FEATURES = 1 << 16
NUM_FEATURES = NUM_WORD_FEATURES + NUM_SHAPE_FEATURES
EXAMPLES_PER_SHARD = 2_500

_MAX_PASSES = 50
_TOLERANCE = 0.01
# A text on the margin scores 0.95 or 0.05.
_SIGMOID_SCALE = 3.0

_BYTE_SHAPE = np.arange(256, dtype=np.uint64)
_BYTE_SHAPE[[*ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_BYTE_SHAPE[list(ascii_uppercase.encode())] = ord("A")
_BYTE_SHAPE[list(digits.encode())] = ord("0")


@dataclass(frozen=True)
class QualityModel:
    """A linear model over hashed n-grams, with the log-count ratios folded into its weights."""

    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return a quality score between 0 and 1 for the whole text; 0.5 or above means good.

        The score depends only on the text. Null and empty texts are scored by the bias alone.
        """
        spark = SparkSession.active()
        limit_arrow_batches(spark)
        model_broadcast = spark.sparkContext.broadcast((self.weights, self.bias))

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            weights, bias = model_broadcast.value
            margins = np.full(len(texts), bias)
            for chunk in iter_text_slices(texts):
                text_indices, features = _extract_indicator_features(texts[chunk])
                contributions = weights[features] * _l2_scale_factors(
                    text_indices, features
                )
                margins[chunk] += np.bincount(
                    text_indices, contributions, chunk.stop - chunk.start
                )
            return pa.array(0.5 + 0.5 * np.tanh(_SIGMOID_SCALE / 2 * margins))

        return quality_score(text)


def fit_quality_model(examples: DataFrame, *, cost: float = 1.0) -> QualityModel:
    """Fit a model on ``text`` and ``label`` from ``sample_labelled_examples``, where 1 means good.

    ``cost`` trades off hinge loss against margin width. Spark aggregates the feature counts; each
    task then fits one shard of the examples, and the per-shard weights are averaged. If either
    class is missing, the model is constant: bad if there are only bad examples, otherwise good.
    """
    limit_arrow_batches(examples.sparkSession)
    features_df = examples.select(
        "label",
        F.xxhash64("text").alias("place"),
        F.arrow_udf(_extract_feature_lists, "array<int>")("text").alias("features"),
    )
    with staged(features_df) as staged_df:
        num_examples, num_good = staged_df.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if num_good in (0, num_examples):
            return QualityModel(
                np.zeros(NUM_FEATURES, np.float32),
                1.0 if num_good == num_examples else -1.0,
            )
        ratios = _log_count_ratios(staged_df)
        ratios_broadcast = staged_df.sparkSession.sparkContext.broadcast(ratios)

        def fit_shard(shard: pa.Table) -> pa.Table:
            sorted_shard = shard.sort_by(
                [("place", "ascending"), ("label", "ascending")]
            )
            weights = (
                _dual_coordinate_descent(sorted_shard, ratios_broadcast.value, cost)
                * len(shard)
                / num_examples
            )
            nonzero_indices = np.flatnonzero(weights)
            return pa.table(
                {"feature": nonzero_indices, "weight": weights[nonzero_indices]}
            )

        averaged_weights = (
            staged_df.withColumn(
                "shard", F.pmod("place", math.ceil(num_examples / EXAMPLES_PER_SHARD))
            )
            .groupBy("shard")
            .applyInArrow(fit_shard, "feature long, weight double")
            .groupBy("feature")
            .agg(F.sum("weight").alias("weight"))
            .toArrow()
        )
    weights = np.zeros(NUM_FEATURES + 1)
    weights[averaged_weights["feature"].to_numpy()] = averaged_weights[
        "weight"
    ].to_numpy()
    return QualityModel(
        (weights[:-1] * ratios).astype(np.float32), round(weights[-1].item(), 9)
    )


def _log_count_ratios(examples: DataFrame) -> np.ndarray:
    """Return the log ratio of each feature's smoothed frequency in good versus bad examples.

    Each class is smoothed in proportion to its size, so that a feature unseen in both has ratio 0.
    """
    counts_table = (
        examples.select("label", F.explode("features").alias("feature"))
        .groupBy("feature", "label")
        .count()
        .toArrow()
    )
    counts = np.zeros((2, NUM_FEATURES))
    counts[counts_table["label"].to_numpy(), counts_table["feature"].to_numpy()] = (
        counts_table["count"]
    )
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_freq_bad, log_freq_good = np.log(counts / totals + 1 / totals.min())
    return log_freq_good - log_freq_bad


def _dual_coordinate_descent(
    shard: pa.Table, ratios: np.ndarray, cost: float
) -> np.ndarray:
    """Return the weights (bias last) that minimise ``0.5 * ||w||^2 + cost * hinge_loss``.

    Each step optimises one example's dual variable within ``[0, cost]``, holding the others fixed.
    """
    features = [row.values.to_numpy() for row in shard["features"]]
    values = [
        ratios[indices] * _l2_scale_factors(np.zeros_like(indices), indices)
        for indices in features
    ]
    hessian_diag = [row_values @ row_values + 1 for row_values in values]
    signs = 2.0 * shard["label"].to_numpy() - 1

    weights = np.zeros(NUM_FEATURES + 1)
    alphas = np.zeros(len(shard))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_PASSES):
        max_update = 0.0
        for i in rng.permutation(len(shard)):
            indices, row_values = features[i], values[i]
            residual = 1 - signs[i] * (weights[indices] @ row_values + weights[-1])
            new_alpha = min(max(alphas[i] + residual / hessian_diag[i], 0.0), cost)
            if step := (new_alpha - alphas[i]) * signs[i]:
                alphas[i] = new_alpha
                weights[indices] += step * row_values
                weights[-1] += step
                max_update = max(max_update, abs(step) * hessian_diag[i])
        if max_update < _TOLERANCE:
            break
    return weights


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            to_list_array(
                *_extract_indicator_features(texts[chunk]), chunk.stop - chunk.start
            )
            for chunk in iter_text_slices(texts)
        ]
    )


def _extract_indicator_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs as two parallel arrays."""
    words = Words.between_spaces(texts)
    text_indices = words.owners()
    hashes = words.hashes()
    packed_pairs = []
    for tokens, ngram_sizes, offset, num_features in (
        (hashes, WORD_NGRAMS, 0, NUM_WORD_FEATURES),
        (
            _hash_word_shapes(words, hashes, text_indices),
            SHAPE_NGRAMS,
            NUM_WORD_FEATURES,
            NUM_SHAPE_FEATURES,
        ),
    ):
        for n in ngram_sizes:
            ngram_hashes, ngram_text_indices = hash_ngrams(tokens, text_indices, n)
            packed_pairs.append(
                (ngram_text_indices << 32)
                + offset
                + (ngram_hashes.view(np.int64) & (num_features - 1))
            )
    sorted_pairs = np.sort(np.concatenate(packed_pairs))
    distinct_pairs = sorted_pairs[np.diff(sorted_pairs, prepend=-1) != 0]
    return distinct_pairs >> 32, distinct_pairs.astype(np.int32)


def _hash_word_shapes(
    words: Words, hashes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Hash the character classes of each word's first two and last two bytes, and a repeat flag."""
    first, last = words.starts, words.ends - 1
    shapes = np.zeros(len(hashes), np.uint64)
    shapes[1:] = (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
    for position in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        shapes = (shapes << 8) | _BYTE_SHAPE.take(words.data[position])
    return mix64(shapes)


def _l2_scale_factors(text_indices: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return factors that L2-normalise each text's word and shape features separately.

    Otherwise a long text's many word features would dominate its few shape features.
    """
    group_ids = 2 * text_indices + (features >= NUM_WORD_FEATURES)
    return (np.maximum(np.bincount(group_ids), 1) ** -0.5)[group_ids]
