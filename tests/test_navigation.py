"""Tests for page graph algorithms and frequent sequence mining against brute-force references."""

import math
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.jobs import navigation
from footfall.layouts import ACTIVITY_EVENTS
from footfall.operators import sequences
from tests import plain
from tests.tables import make_df, sort_rows, collect_sorted, write_table


def as_events(paths: list[list[str]]) -> list[tuple]:
    return [
        (str(user), *click)
        for user, path in enumerate(paths)
        for click in enumerate(path)
    ]


@pytest.fixture(scope="module")
def traps_dir(tmp_path_factory):
    """Write graph edge cases: a long chain, dangling node, self-loop, cycle and isolated node."""
    paths = [
        ["/", *(f"/chain/{step}" for step in range(13)), "/pay/done", "/dead-end"],
        ["/", "/self", "/self"],
        ["/chain/3", "/ring/1", "/ring/2", "/ring/1"],
        ["/chain/9", "/chain/1"],
        ["/island"],
    ]
    directory = tmp_path_factory.mktemp("traps")
    write_table(directory, ACTIVITY_EVENTS, as_events(paths))
    return str(directory)


@pytest.fixture(params=["shop_dir", "traps_dir"])
def site_dir(request):
    return request.getfixturevalue(request.param)


def count_transitions_and_views(
    data_dir: str,
) -> tuple[list[str], np.ndarray, np.ndarray]:
    paths = plain.read_session_paths(data_dir)
    views = Counter(url for path in paths for url in path)
    url_to_index = {url: index for index, url in enumerate(views)}
    transitions = np.zeros((len(views), len(views)))
    for path in paths:
        for src, dst in pairwise(path):
            transitions[url_to_index[src], url_to_index[dst]] += 1
    return list(views), transitions, np.array(list(views.values()))


def reference_frequent_sequences(
    paths: list[list[str]], min_support: int, max_length: int
) -> list[tuple]:
    """Mine frequent sequences by extending each frequent prefix one URL at a time (PrefixSpan)."""
    patterns, frequent = [], {(): paths}
    for _ in range(max_length):
        projected = defaultdict(list)
        for prefix, suffixes in frequent.items():
            for suffix in suffixes:
                for url in set(suffix):
                    projected[(*prefix, url)].append(suffix[suffix.index(url) + 1 :])
        frequent = {
            prefix: seqs
            for prefix, seqs in projected.items()
            if len(seqs) >= min_support
        }
        patterns += [
            (list(prefix), len(seqs))
            for prefix, seqs in frequent.items()
            if len(prefix) > 1
        ]
    return sort_rows(patterns)


def test_page_importance_matches_exact_pagerank(spark, site_dir):
    urls, transitions, _ = count_transitions_and_views(site_dir)
    transitions[transitions.sum(axis=1) == 0] = 1
    damped = 0.85 * transitions / transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(urls)) - damped.T, np.full(len(urls), 0.15 / len(urls))
    )
    actual = dict(navigation.page_importance(spark, site_dir).collect())
    assert actual == pytest.approx(dict(zip(urls, scores, strict=True)), rel=1e-6)


def test_goal_reach_probability(spark, site_dir):
    urls, transitions, views = count_transitions_and_views(site_dir)
    probabilities = is_goal = np.array([url == "/pay/done" for url in urls])
    for _ in range(10):
        probabilities = np.where(is_goal, 1.0, transitions @ probabilities / views)
    actual = dict(navigation.goal_reach_probability(spark, site_dir).collect())
    assert actual == pytest.approx(
        dict(zip(urls, probabilities, strict=True)), rel=1e-9
    )


def test_click_depth(spark, site_dir):
    paths = plain.read_session_paths(site_dir)
    edges = sorted({edge for path in paths for edge in pairwise(path)})
    visited, frontier, depth = {"/": (0, None)}, {"/"}, 0
    while frontier:
        depth += 1
        for src, dst in edges:
            if src in frontier:
                visited.setdefault(dst, (depth, src))
        frontier = {url for url, (level, _) in visited.items() if level == depth}
    expected = {
        (url, *visited.get(url, (None, None))) for path in paths for url in path
    }
    assert collect_sorted(navigation.page_click_depth(spark, site_dir)) == sort_rows(
        expected
    )


def test_click_depth_traverses_very_long_path(spark, tmp_path):
    long_path = ["/", *(f"/page/{step}" for step in range(1, 3_001))]
    branches = [[long_path[-1], url, "/end"] for url in ("/b", "/a", "/c")]
    write_table(tmp_path, ACTIVITY_EVENTS, as_events([long_path, *branches]))
    depths_df = navigation.page_click_depth(spark, str(tmp_path))
    assert collect_sorted(depths_df.where("url = '/end'")) == [("/end", 3_002, "/a")]


def test_click_depth_uses_shortest_path_and_is_null_for_unreachable_cycles(
    spark, tmp_path
):
    long_path = ["/", *(f"/slow/{step}" for step in range(40)), "/end", "/beyond"]
    short_path = ["/", *(f"/rung/{step}" for step in range(9)), "/end"]
    cycle = ["/ring/a", "/ring/b", "/ring/c", "/ring/a", "/ring/exit"]
    write_table(
        tmp_path,
        ACTIVITY_EVENTS,
        as_events([long_path, short_path, short_path[::-1], cycle]),
    )
    depths_df = navigation.page_click_depth(spark, str(tmp_path))
    depths = {url: rest for url, *rest in depths_df.collect()}
    assert (depths["/end"], depths["/beyond"]) == ([10, "/rung/8"], [11, "/end"])
    assert all(depths[url] == [None, None] for url in cycle)


def test_click_depth_is_null_for_unknown_origin(spark, traps_dir):
    depths_df = navigation.page_click_depth(spark, traps_dir, origin="/missing")
    assert collect_sorted(depths_df.drop("url").distinct()) == [(None, None)]


def test_frequent_page_sequences(spark, shop_dir):
    paths = plain.read_session_paths(shop_dir)
    expected = reference_frequent_sequences(
        paths, max(5, math.ceil(len(paths) / 200)), 5
    )
    assert (
        collect_sorted(navigation.frequent_page_sequences(spark, shop_dir)) == expected
    )


def test_long_sessions_are_mined_without_truncation(spark, monkeypatch):
    monkeypatch.setattr(sequences, "CLICKS_PER_CHUNK", 8)
    monkeypatch.setattr(sequences, "CHUNKS_PER_MERGE", 4)
    rng = Random(6)
    paths = [
        rng.choices("abcd", [60, 4, 2, 1], k=length)
        for length in [1, 5, 9, 40, 200] * 3
    ]
    patterns_df = sequences.frequent_sequences(
        make_df(spark, as_events(paths)), min_sessions=2, min_share=0.0, max_length=4
    )
    assert collect_sorted(patterns_df) == reference_frequent_sequences(paths, 2, 4)


@settings(database=None, derandomize=True, deadline=None)
@given(st.lists(st.sampled_from("abc"), max_size=14), st.integers(1, 4))
def test_condense_preserves_subsequences_up_to_max_length(urls, max_length):
    def subsequences(items):
        return {
            seq
            for length in range(max_length + 1)
            for seq in combinations(items, length)
        }

    assert subsequences(sequences.condense(urls, max_length)) == subsequences(urls)
