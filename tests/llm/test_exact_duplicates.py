"""Tests for chunk-based exact deduplication, checked against grouping by the full text."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from footfall.llm import exact_duplicates as exact
from tests.llm.corpus import documents, generate_text
from tests.tables import make_df, sort_rows, collect_sorted

LONG_TEXT = generate_text(1, 40_000)
ROWS = [
    (None, "a b"),
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "ab"),
    *[(5, "a b")] * 2,
    (6, "a\tb"),
    (6, "another text"),
    (7, "a\u00a0b"),
    (8, "AB"),
    (9, "🙂 日本語"),
    (10, "🙂日本語  "),
    (11, LONG_TEXT),
    (12, LONG_TEXT.replace(" ", "\n\n")),
    (13, LONG_TEXT + "!"),
    (14, LONG_TEXT[:100_000] + "x" + LONG_TEXT[100_000:]),
    *((20 + n, "z" * exact.MAX_CHUNK_BYTES * n) for n in range(1, 4)),
    *((100 + n, generate_text(n % 7, 300)) for n in range(40)),
]


def reference_deduplicate(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in set(rows):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (doc_id, len(text or ""))
        )
    expected = []
    for content, group in groups.items():
        keep_id, _ = min(group, key=lambda row: (-row[1], row[0] is None, row[0]))
        digest = hashlib.sha256(content.encode()).hexdigest()
        expected += [
            (member_id, keep_id, len(group), member_id == keep_id, digest)
            for member_id, _ in group
        ]
    return sort_rows(expected)


def test_duplicate_groups_match_reference(spark, either_plan):
    assert collect_sorted(
        exact.find_exact_duplicates(documents(spark, ROWS))
    ) == reference_deduplicate(ROWS)


def test_handles_chunk_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(
        exact, "_chunk_hash", lambda chunk: F.pmod(F.xxhash64(chunk), 2)
    )
    assert collect_sorted(
        exact.find_exact_duplicates(documents(spark, ROWS))
    ) == reference_deduplicate(ROWS)


def test_empty_input_returns_no_rows(spark):
    assert exact.find_exact_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "text", [LONG_TEXT, "".join(chr(0x4E00 + ord(c) * 37) for c in LONG_TEXT)], ids=len
)
def test_insertion_changes_only_nearby_chunks(spark, text):
    contents = [text.encode(), f"new start {text}".encode()]
    df = make_df(spark, [(content,) for content in contents], content="binary")
    (before,), (after,) = df.select(exact.split_into_chunks(F.col("content"))).collect()
    assert [b"".join(before), b"".join(after)] == contents
    assert all(
        exact.MIN_CHUNK_BYTES <= len(chunk) <= exact.MAX_CHUNK_BYTES
        for chunk in before[:-1]
    )
    assert (
        len(before) > 50 and len(set(map(bytes, after)) - set(map(bytes, before))) <= 3
    )
