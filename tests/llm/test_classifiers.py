"""Held-out evaluation of the quality and toxicity models, and unit tests for their components."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm import jobs
from footfall.llm.abuse_features import FEATURE_NAMES, Lexicon, extract_dense_features
from footfall.llm.boosting import fit_calibrated_trees, fit_isotonic_curve
from footfall.llm.quality import fit_quality_model
from footfall.llm.toxicity import fit_toxicity_model
from footfall.llm.training import sample_labelled_examples
from tests.llm.corpus import DOCUMENTS, LABELS, documents, generate_text, replace_words
from tests.tables import make_df, collect_sorted, write_table

JOBS = {"quality": (jobs.quality_scores, 3, 1), "toxic": (jobs.toxicity_scores, 4, 2)}


def made_up_example(number: int) -> tuple[str, int, int]:
    """Generate a (text, quality, toxic) example, with "zorg" plus a number as placeholder slurs."""
    text, is_toxic = generate_text(number, 60 + number % 90), number % 7 == 0
    if number % 10 == 1:
        text = " | ".join(text.split())
    if number % 10 == 2:
        text = " ".join(word for word in text.split()[:9] for _ in range(9))
    if is_toxic:
        text = replace_words(text, range(number % 20, 60, 20), "zorg")
    return text, int(number % 10 not in (1, 2)), int(is_toxic)


@pytest.mark.parametrize(
    ("label", "least_accuracy"), [("quality", 0.98), ("toxic", 0.93)]
)
def test_held_out_accuracy(spark, shop_dir, label, least_accuracy):
    labels_df = jobs.read_corpus_table(spark, shop_dir, "labels")
    held_out_df = (
        JOBS[label][0](spark, shop_dir).where("held_out").join(labels_df, "doc_id")
    )
    y_true, y_pred = np.array(held_out_df.select(label, "predicted").collect()).T
    assert np.mean(y_true == y_pred) >= least_accuracy
    assert all(
        np.mean(y_pred[y_true == class_id] == class_id) > 0.7 for class_id in (0, 1)
    )


@pytest.mark.parametrize("label", JOBS)
def test_predictions_depend_only_on_training_labels_and_full_text(
    spark, tmp_path, label
):
    job, num_folds, held_out_fold = JOBS[label]
    examples = dict(enumerate(map(made_up_example, range(400))))
    examples[1_000] = (generate_text(1, 100_000), 1, 0)
    examples[1_001] = (
        f"{generate_text(2, 80)} zorg9 {generate_text(3, 20)} zorg88 zorg62",
        1,
        1,
    )
    edge_cases = [
        (None, "no id"),
        (-1, None),
        (-2, ""),
        (-3, "$ @ \x00 🙂"),
        (5, examples[5][0]),
    ]
    rows = [*((n, text) for n, (text, *_) in examples.items()), *edge_cases]
    write_table(tmp_path, DOCUMENTS, [(*row, None, None, None) for row in rows])

    def is_held_out(doc_id):
        return (
            doc_id is not None
            and zlib.crc32(str(doc_id).encode()) % num_folds == held_out_fold
        )

    # Flip all held-out labels to check that they do not leak into training.
    labels = [
        (n, *(value ^ is_held_out(n) for value in examples[n][1:])) for n in range(400)
    ]
    write_table(
        tmp_path, LABELS, [*labels, (-1, None, None), (None, 1, 1), (999, 0, 1)]
    )

    scored = job(spark, str(tmp_path)).collect()
    by_id = {row.doc_id: row for row in scored}
    assert len(scored) == len(rows) and len(set(scored)) == len(by_id)
    assert all(
        0 <= row.score <= 1 and row.held_out == is_held_out(row.doc_id)
        for row in scored
    )
    assert by_id[-1].score == by_id[-2].score
    label_index = 1 + list(JOBS).index(label)
    assert [
        n
        for n, example in examples.items()
        if by_id[n].predicted != example[label_index]
    ] == []


@pytest.mark.parametrize(
    ("fit", "labels", "is_high"),
    [
        (fit_quality_model, [], True),
        (fit_quality_model, [0], False),
        (fit_toxicity_model, [], False),
        (fit_toxicity_model, [1], True),
    ],
)
def test_score_is_constant_when_a_class_has_no_examples(spark, fit, labels, is_high):
    model = fit(
        make_df(
            spark, [("text", label) for label in labels], text="string", label="int"
        )
    )
    docs_df = documents(spark, [(1, None), (2, "text"), (3, generate_text(1, 50))])
    ((score,),) = set(docs_df.select(model.score(F.col("text"))).collect())
    assert (score > 0.5) == is_high
    assert docs_df.limit(0).select(model.score(F.col("text"))).collect() == []


def test_sample_is_bounded_and_excludes_conflicting_or_invalid_labels(spark):
    docs_df = documents(
        spark, [(1, "b"), (1, "a"), (2, "c"), (3, None), (4, "d"), (None, "e")]
    )
    rows = [(1, 1), (1, 1), (2, 0), (2, 1), (3, 0), (4, 7), (None, 1)]
    labels_df = make_df(spark, rows, doc_id="bigint", toxic="int")
    assert collect_sorted(sample_labelled_examples(docs_df, labels_df, "toxic")) == [
        ("", 0),
        ("a", 1),
    ]
    assert (
        sample_labelled_examples(docs_df, labels_df, "toxic", max_examples=1).count()
        == 1
    )


def test_extracts_dense_features():
    # The insults are synthetic test data.
    texts = pa.array(
        ["“You”, 1D10T!!", "an idiot is far from you", "sooo s i l l y", None]
    )
    empty_lexicon = Lexicon(np.zeros(0, np.int64), np.zeros((0, 1)))
    feature_matrix = extract_dense_features(texts, empty_lexicon, np.zeros(4, int))
    features = dict(zip(FEATURE_NAMES, feature_matrix.T, strict=True))
    expected = {
        "insult_density": [1 / 2, 1 / 6, 0, 0],
        "second_person_proximity": [1, 1 / 4, 0, 0],
        "stretch_rate": [0, 0, 1 / 6, 0],
        "spelling_out_rate": [0, 0, 3 / 6, 0],
        "disguise_rate": [1 / 2, 0, 0, 0],
        "capital_rate": [3 / 19, 0, 0, 0],
        "exclamation_rate": [2 / 19, 0, 0, 0],
    }
    for name, values in expected.items():
        assert features[name] == pytest.approx(values), name


def test_isotonic_regression_pools_adjacent_violators():
    knots, probabilities = fit_isotonic_curve(
        np.array([1.0, 2, 3, 4, 4, 5]), np.array([0, 1, 0, 0, 1, 1])
    )
    assert np.interp([1, 2, 3, 4, 5], knots, probabilities) == pytest.approx(
        [0, 0.5, 0.5, 0.5, 1]
    )


def test_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    features = rng.uniform(size=(6_000, 3))
    true_probs = np.where((features[:, 0] > 0.5) & (features[:, 1] < 0.5), 0.8, 0.1)
    labels = (rng.uniform(size=len(features)) < true_probs).astype(int)
    model = fit_calibrated_trees(features[:4_000], labels[:4_000], np.arange(4_000) % 4)
    assert (
        np.abs(model.probability(features[4_000:]) - true_probs[4_000:]).mean() < 0.04
    )
