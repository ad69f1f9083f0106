"""Tests for source mixing: targets match iterative water-filling and sources interleave evenly."""

from collections import Counter, defaultdict
from random import Random

import pytest

from footfall.llm.jobs import build_weighted_mix
from footfall.llm.mixing import compute_document_sizes, mix_sources
from tests.llm.corpus import documents, generate_text
from tests.tables import make_df, collect_sorted


def reference_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if weight * scale > 3 * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= over_cap


def test_sources_reach_target_word_counts(spark, busy_from):
    busy_from(100)
    rng = Random(7)
    doc_counts = {
        "": 30,
        "B": 2,
        "a": 40,
        "z": 400,
        "é": 20,
        "\uffff": 50,
        "🙂": 1,
        None: 25,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (n, "word\t" * rng.randrange(80), source) for n, source in enumerate(sources)
    ]
    rows += [(None, "no\u00a0id", "a"), (-1, None, "a"), (-2, "w " * 20_000, "z")]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    expected = reference_targets(
        sizes, {source: 1 + n % 3 for n, source in enumerate(doc_counts)}
    )
    assert (
        1
        < sum(expected[source] == 3 * sizes[source] for source in doc_counts)
        < len(doc_counts)
    )

    usage = collect_sorted(
        build_weighted_mix(documents(spark, [*rows, rows[0]])).usage()
    )
    assert len(usage) == len(rows)
    sampled_words = Counter()
    for _, source, size, source_size, target, num_words in usage:
        assert (source_size, target) == (sizes[source], pytest.approx(expected[source]))
        assert round(target) // source_size * size <= num_words <= 3 * size
        sampled_words[source] += num_words
    assert sampled_words == {
        source: round(target) for source, target in expected.items()
    }


def test_schedule_is_evenly_interleaved_and_deterministic(spark):
    rows = [(n, "w " * (1 + n % 50), "abcd"[n % 4]) for n in range(800)]
    ratios = {"a": 0.1, "b": 0.3, "c": 0.6}
    weights_df = make_df(
        spark, [*ratios.items(), ("absent", 5.0)], source="string", weight="double"
    )

    def collect_spans(input_rows):
        return collect_sorted(
            mix_sources(
                compute_document_sizes(documents(spark, input_rows)),
                weights_df,
                block_words=16,
            ).spans
        )

    spans = collect_spans(rows)
    slots = defaultdict(list)
    words_read = Counter()
    for slot, offset, doc_id, source, size, epoch, first_word, num_words in spans:
        assert (
            offset == len(slots[slot])
            and first_word == words_read[doc_id, epoch] <= size - num_words
        )
        slots[slot] += [source] * num_words
        words_read[doc_id, epoch] += num_words
    assert all(len(set(block)) == 1 for block in slots.values())
    assert sum(len(block) != 16 for block in slots.values()) <= len(ratios)

    block_counts = Counter()
    for num_blocks, block in enumerate(slots.values(), start=1):
        block_counts[block[0]] += 1
        assert all(
            abs(block_counts[source] - ratio * num_blocks) < 5
            for source, ratio in ratios.items()
        )
    assert set(block_counts) == set(ratios)
    assert collect_spans(reversed(rows)) == spans


def test_blocks_in_slot_order_reconstruct_documents(spark):
    rows = [(n, generate_text(n, 50).replace(". ", ".\n\n"), "a") for n in range(60)]
    rows += [
        (None, generate_text(60, 1_000), None),
        (61, None, None),
        (62, generate_text(61, 2_000), "b"),
    ]
    docs_df = documents(spark, [*rows, rows[0]])
    weights_df = make_df(spark, [("a", 1), (None, 1)], source="string", weight="int")
    blocks_df = mix_sources(
        compute_document_sizes(docs_df), weights_df, block_words=120
    ).blocks(docs_df)

    reconstructed = defaultdict(str)
    for block in blocks_df.orderBy("slot").collect():
        assert sum(len(passage.text.split()) for passage in block.passages) == 120
        for passage in block.passages:
            reconstructed[passage.id, block.source] += passage.text
    epochs = {"a": 1, None: 3}
    assert reconstructed == {
        (n, s): text * epochs[s] for n, text, s in rows if text and s in epochs
    }


def test_handles_documents_without_words(spark):
    docs_df = documents(spark, [(1, None, "a"), (2, " ", None)])
    mix = build_weighted_mix(docs_df)
    assert collect_sorted(mix.usage()) == [
        (1, "a", 0, 0, 0.0, 0),
        (2, None, 0, 0, 0.0, 0),
    ]
    assert mix.blocks(docs_df).collect() == []
