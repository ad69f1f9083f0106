"""Tests for tokenization and packing, checked against the raw tokenizer and a sequential packer."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm.jobs import TOKENIZER
from footfall.llm.packing import assemble_sequences, pack_pieces, plan_runs
from footfall.llm.tokenizing import (
    CachingEncoder,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from tests.llm.corpus import documents, generate_text
from tests.tables import make_df, sort_rows, collect_sorted

EDGE_CASE_CHARS = [*"aZs't1.<|é日à🙂 \n\t\x00\x1c\x85\xa0\u2003\u2028\u3000\u0301"]
EDGE_CASE_CHARS += ["'re", "  ", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = resolve_tokenizer_path(request.param).read_text("utf-8")
    return CachingEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(database=None, derandomize=True, deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=30).map("".join), min_size=1
    )
)
def test_caching_encoder_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    ids, counts = encoder.encode(pa.array(texts))
    actual = [token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts))[:-1]]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def pack_sequentially(lengths: list[int], capacity: int) -> list[int]:
    """Pack pieces one at a time and return the sorted sequence lengths."""
    remaining = sorted(lengths, reverse=True)
    sequences = []
    while remaining and 3 * remaining[0] > capacity:
        sequences.append(remaining.pop(0))
        if candidates := [
            n for n in remaining if 3 * n > capacity >= n + sequences[-1]
        ]:
            remaining.remove(candidates[0])
            sequences[-1] += candidates[0]
    for length in remaining:
        if best_fit := max(
            (used for used in sequences if used + length <= capacity), default=0
        ):
            sequences.remove(best_fit)
        sequences.append(best_fit + length)
    return sorted(sequences)


@settings(database=None, derandomize=True, deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 9)))
def test_packing_plan_matches_sequential_packing(histogram):
    used, placed = Counter(), Counter()
    for run in plan_runs(histogram, 30):
        assert run.first_rank == placed[run.length]
        placed[run.length] += run.pieces
        for index in range(run.pieces):
            sequence_id = run.first_sequence + index // run.per_sequence
            assert (
                used[sequence_id]
                == run.first_offset + index % run.per_sequence * run.length
            )
            used[sequence_id] += run.length
    assert placed == histogram
    assert sorted(used.values()) == pack_sequentially(list(placed.elements()), 30)


def test_packing_plan_for_large_corpus_is_compact_with_high_utilization():
    histogram = {length: 10**12 // (length + 200) for length in range(1, 2_049)}
    runs = plan_runs(histogram, 2_048)
    num_sequences = max(
        run.first_sequence + run.pieces // run.per_sequence for run in runs
    )
    assert len(runs) < 20_000
    assert (
        sum(length * count for length, count in histogram.items())
        > 0.999 * 2_048 * num_sequences
    )


def test_packed_sequences_preserve_all_document_tokens(spark):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        *[(3, generate_text(3, 30))] * 2,
        *((4 + extra, " a" * (62 + extra)) for extra in range(3)),
        (9, generate_text(9, 30_000)),
        *((n, generate_text(n, n % 23)) for n in range(10, 200)),
    ]
    tokenizer, expected = (
        Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER))),
        [],
    )
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = range(len(ids) % 64 or 64, len(ids) + 1, 64)
        starts = [max(end - 64, 0) for end in ends]
        expected += [
            (doc_id, n, start, ids[start:end])
            for n, (start, end) in enumerate(zip(starts, ends))
        ]

    pieces_df = tokenize_into_pieces(
        documents(spark, rows), resolve_tokenizer_path(TOKENIZER), capacity=64
    )
    packed_df = pack_pieces(pieces_df, capacity=64)
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    actual, sequence_lengths = [], defaultdict(int)
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        actual.append((row.doc_id, row.piece, row.start, ids))
    assert sort_rows(actual) == sort_rows(expected)
    assert sorted(sequence_lengths.values()) == pack_sequentially(
        [len(ids) for *_, ids in expected], 64
    )
    assert collect_sorted(
        pack_pieces(pieces_df.repartition(3), capacity=64)
    ) == collect_sorted(packed_df)


def test_rejects_piece_exceeding_capacity(spark):
    pieces_df = make_df(
        spark, [(1, 0, 65)], doc_id="bigint", piece="int", length="bigint"
    )
    with pytest.raises(ValueError, match="64 tokens"):
        pack_pieces(pieces_df, capacity=64)
