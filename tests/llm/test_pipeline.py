"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from footfall.llm.jobs import read_corpus_table
from footfall.runtime.shared import materialize
from tests.llm.corpus import (
    DOCUMENTS,
    LABELS,
    documents,
    generate_text,
    with_clashing_columns,
    replace_words,
)
from tests.tables import collect_sorted, write_table

FOOTER = "Back to top"


def test_every_stage_takes_effect(spark, tmp_path):
    clean = [(n, f"{generate_text(n, 200)}\n{FOOTER}", "ab"[n % 2]) for n in range(100)]
    low_quality = [
        (n, " | ".join(generate_text(n, 80).split()), "a") for n in range(100, 130)
    ]
    duplicates = [
        (130, clean[0][1], "b"),
        (131, replace_words(clean[1][1], [50], "x"), "a"),
    ]
    edge_cases = [
        clean[2],
        (None, generate_text(900, 200), "b"),
        (140, generate_text(901, 3_000), None),
        (141, None, "a"),
    ]
    rows = [*clean, *low_quality, *duplicates, *edge_cases]
    write_table(
        tmp_path, DOCUMENTS, [(n, t, None, s, t and len(t)) for n, t, s in rows]
    )
    write_table(tmp_path, LABELS, [(n, int(n < 100), 0) for n in range(130)])

    docs_df, results = (
        with_clashing_columns(read_corpus_table(spark, str(tmp_path), "documents")),
        [],
    )
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        results.append([row for row in docs_df.collect() if row.doc_id != 141])
    filtered, stripped, deduplicated, mixed, packed = results

    def count_ids(stage_rows):
        return Counter(row.doc_id for row in stage_rows)

    assert (
        count_ids(filtered)
        == count_ids(stripped)
        == Counter([*range(100), 130, 131, 2, None, 140])
    )
    assert all(
        FOOTER not in row.text and row.n_chars == len(row.text) for row in stripped
    )
    assert count_ids(deduplicated) == Counter([*range(100), None, 140])
    assert set(mixed) < set(deduplicated)
    # The null source is capped at three times its size; the other sources split the remainder 1:2.
    assert Counter(row.source for row in mixed) == {None: 3, "a": 24, "b": 47}
    assert count_ids(row for row in packed if row.piece == 0) == count_ids(mixed)


@pytest.mark.parametrize("arrange", [list, reversed])
def test_drops_near_duplicate_that_shares_id_with_another_text(spark, arrange):
    original = generate_text(1, 200)
    unrelated = generate_text(2, 300)
    rows = [
        (1, original),
        (2, replace_words(original, [50], "x")),
        (2, unrelated),
        (2, None),
    ]
    deduplicated_df = corpus_pipeline.drop_near_copies(
        spark, documents(spark, arrange(rows)), ""
    )
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == [
        (1, original),
        (2, unrelated),
    ]


def test_duplicate_ids_do_not_inflate_source_size(spark):
    rows = [(n, "w " * 10, "ab"[n // 3]) for n in range(6)]
    shorter_rows = [(0, "w " * num_words, "a") for num_words in range(1, 10)]
    mixed = corpus_pipeline.mix_by_weight(
        spark, documents(spark, [*shorter_rows, *rows]), ""
    ).collect()
    assert Counter((row.source, len(row.text)) for row in mixed) == {
        ("a", 20): 2,
        ("b", 20): 4,
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, None, None), (2, "", None, None, 0)]]
)
def test_corpus_without_words_produces_no_sequences(spark, tmp_path, rows):
    write_table(tmp_path, DOCUMENTS, rows)
    write_table(tmp_path, LABELS, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
