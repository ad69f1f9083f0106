"""Tests for connected components, bucket tiling, skew joins and deduplication by key."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from footfall.llm.components import connected_components
from footfall.llm.joins import skew_join, deduplicate_by_key
from footfall.llm.tiles import assign_tiles
from tests.llm.corpus import reference_components
from tests.tables import make_df, collect_sorted


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = Random(4)
    edges = [
        *pairwise(rng.sample(range(100), 100)),
        *((500, leaf) for leaf in range(200, 400)),
        *((rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(120)),
        *[(900, 900), (901, 902), (902, 901)],
    ]
    expected = reference_components(range(1_000), edges)
    result_df = connected_components(
        make_df(spark, [*edges, (None, 1)], one="bigint", other="bigint")
    )
    assert collect_sorted(result_df) == [
        (node, root) for node, root in expected.items() if node != root
    ]


@pytest.mark.parametrize(
    "groups",
    [
        {n: 0 if n < 400 else n // 2 for n in range(420)},
        {n: 0 if n < 400 else n for n in range(401)},
        {n: n for n in range(40)},
    ],
    ids=["and_pairs", "and_one_loner", "loners_only"],
)
def test_tiles_cover_each_cross_group_pair_once_with_bounded_replication(spark, groups):
    rows = [
        *((1, n, group, 1) for n, group in groups.items()),
        (2, 0, 0, 1),
        (2, 1, 0, 1),
    ]
    members_df = make_df(
        spark, rows, bucket="bigint", id="bigint", group="bigint", weight="int"
    )
    tiles = defaultdict(list)
    for row in assign_tiles(members_df, block_weight=10).orderBy("id").collect():
        tiles[row.bucket, row.tile].append(row)

    pair_counts = Counter(
        (left.id, right.id)
        for tile in tiles.values()
        for left, right in combinations(tile, 2)
        if left.side + right.side == 0 and left.group != right.group
    )
    assert pair_counts == Counter(
        (a, b) for a, b in combinations(groups, 2) if groups[a] != groups[b]
    )
    assert max(map(len, tiles.values())) < 40 and sum(
        map(len, tiles.values())
    ) < 5 * len(groups)


def test_skew_join_spreads_hot_key_across_partitions(spark, busy_from):
    busy_from(100)
    skewed_df = spark.range(9_000).selectExpr("id", "if(id < 6000, id, 0) AS key")
    counts_df = skewed_df.groupBy("key").count().hint("merge")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = skew_join(
            skewed_df, counts_df, ["key"], load="count", spread_by="id"
        )
        partition_sizes = [
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(partition_sizes) == 9_000 and max(partition_sizes) < 2 * 9_000 / len(
        partition_sizes
    )


def test_deduplicate_by_key_is_order_independent_and_idempotent(spark):
    rows = [
        (1, 5, "a"),
        (1, 5, "b"),
        (1, None, "c"),
        *[(2, None, None)] * 2,
        *[(None, 0, "d")] * 2,
    ]

    def deduplicate(input_rows):
        df = make_df(spark, input_rows, key="int", preference="int", row="string")
        tagged_df = df.withColumn("tags", F.create_map(F.lit("row"), "row"))
        return collect_sorted(
            deduplicate_by_key(tagged_df, F.col("key"), F.col("preference")).drop(
                "tags"
            )
        )

    deduplicated = deduplicate(rows)
    assert [row[:2] for row in deduplicated] == [
        (None, 0),
        (None, 0),
        (1, 5),
        (2, None),
    ]
    assert deduplicate(rows[::-1]) == deduplicate(deduplicated) == deduplicated
