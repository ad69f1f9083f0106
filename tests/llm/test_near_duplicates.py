"""Tests for near-duplicate detection, checked against brute-force pairwise similarity."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.near_duplicates import near_duplicates
from footfall.llm.probminhash import Shingles, compute_signatures
from footfall.runtime.shared import materialize
from tests.llm.corpus import (
    documents,
    generate_text,
    reference_components,
    replace_words,
)
from tests.tables import collect_sorted


def shingles(text: str) -> Counter:
    words = text.lower().encode().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def probability_jaccard(x: Counter, y: Counter) -> float:
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    return sum(
        count
        / sum(n * max(x_j / x_i, y_j / y_i) for (x_j, y_j), n in weight_pairs.items())
        for (x_i, y_i), count in weight_pairs.items()
        if x_i and y_i
    )


@settings(database=None, derandomize=True, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "B", "b", "é" * 9]), max_size=40), min_size=1
    )
)
def test_exact_similarity_matches_reference(word_lists):
    texts = [" \n".join(words) for words in word_lists]
    actual = Shingles.of(pa.array(texts)).similarities(0, np.arange(len(texts)))
    assert actual == pytest.approx(
        [probability_jaccard(shingles(texts[0]), shingles(t)) for t in texts]
    )


def test_signatures_estimate_weighted_similarity():
    prefix = f"{generate_text(1, 20)} "
    body = generate_text(2, 200)
    texts = [prefix * 30 + body, prefix * 2 + body, prefix * 30, body[:700], "short"]
    signatures = compute_signatures(Shingles.of(pa.array(texts)), 4_096)
    for i, j in combinations(range(len(texts)), 2):
        expected = probability_jaccard(shingles(texts[i]), shingles(texts[j]))
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(
            expected, abs=0.03
        )
    assert (
        compute_signatures(Shingles.of(pa.array(texts[1:2])), 4_096) == signatures[1]
    ).all()


def test_clusters_match_all_pairs_comparison(spark, busy_from):
    busy_from(20)
    rng, texts = Random(3), []
    for seed in range(4):
        original = generate_text(seed, 120)
        for variant in range(35):
            positions = rng.sample(range(0, 120, 12), rng.randrange(2, 6))
            texts.append(replace_words(original, positions, "xy"[variant % 2]))
    mutated_text = generate_text(9, 200)
    for step in range(12):
        mutated_text = replace_words(
            mutated_text, range(step * 15, step * 15 + 15, 5), "z"
        )
        texts.append(mutated_text)
    texts += [
        *[texts[0].upper()] * 30,
        *(generate_text(seed, 50) for seed in range(20, 40)),
    ]
    rng.shuffle(texts)

    shingle_counts = list(map(shingles, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if probability_jaccard(shingle_counts[a], shingle_counts[b]) >= 0.8 - 1e-9
    ]
    clusters = reference_components(range(len(texts)), edges)
    assert 30 < len(set(clusters.values())) < 150
    result_df = near_duplicates(documents(spark, enumerate(texts)), block_weight=4)
    assert collect_sorted(result_df) == [
        (n, cluster_id, n == cluster_id) for n, cluster_id in clusters.items()
    ]


def test_handles_edge_case_documents(spark):
    long_text = generate_text(1, 100_000)
    numbers = [str(n) for n in range(104)]
    rows = [
        (None, "two words"),
        (1, None),
        (2, ""),
        (3, " \n"),
        *[(4, "two words")] * 2,
        (5, "Two\twords "),
        (6, "two words more"),
        (7, long_text),
        (-8, replace_words(long_text, range(0, 100_000, 100), "x")),
        (9, f"{long_text[:300_000]} {generate_text(2, 50_000)}"),
        (10, " ".join(numbers)),
        (11, " ".join(numbers[:84])),
        (12, " ".join(numbers[21:])),
    ]
    assert collect_sorted(near_duplicates(documents(spark, rows))) == [
        (None, None, True),
        (-8, -8, True),
        (1, 1, True),
        (2, 1, False),
        (3, 1, False),
        *[(4, 4, True)] * 2,
        (5, 4, False),
        (6, 6, True),
        (7, -8, False),
        (9, 9, True),
        (10, 10, True),
        (11, 10, False),
        (12, 12, True),
    ]


def test_lsh_bands_are_shuffled_once(spark, monkeypatch, capsys):
    plans = []

    def explain_and_materialize(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return materialize(df)

    monkeypatch.setattr(
        "footfall.llm.near_duplicates.materialize", explain_and_materialize
    )
    texts = [
        generate_text(1, 200),
        replace_words(generate_text(1, 200), [50], "x"),
        generate_text(2, 200),
    ]
    result_df = near_duplicates(documents(spark, enumerate(texts)))
    assert collect_sorted(result_df) == [(0, 0, True), (1, 0, False), (2, 2, True)]
    assert (
        sum(plan.count("Exchange") for plan in plans if "substring(signature" in plan)
        == 1
    )


@pytest.mark.parametrize("busy_rows", [1, 3, 1_000])
def test_handles_edge_cases_in_large_and_small_buckets(spark, busy_from, busy_rows):
    busy_from(busy_rows)
    common_text = generate_text(1, 200)
    rare_text = generate_text(2, 200)
    rows = [
        *((n, replace_words(common_text, [20 * n], "x")) for n in range(4)),
        *[(4, rare_text)] * 2,
        (5, replace_words(rare_text, [50], "x")),
        (6, generate_text(3, 200)),
        (6, generate_text(4, 200)),
        (7, None),
        (8, ""),
        (None, common_text),
    ]
    assert collect_sorted(near_duplicates(documents(spark, rows))) == [
        (None, None, True),
        *((n, 0, n == 0) for n in range(4)),
        *[(4, 4, True)] * 2,
        (5, 4, False),
        *[(6, 6, True)] * 2,
        (7, 7, True),
        (8, 7, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(near_duplicates(documents(spark, []))) == []
