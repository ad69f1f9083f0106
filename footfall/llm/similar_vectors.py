"""Near-duplicate detection for embeddings by cosine similarity.

Identical vectors are deduplicated by a 128-bit fingerprint. Multi-probe cross-polytope LSH
generates candidate pairs and compact sign sketches prefilter them, so full vectors are shuffled
only to tiles with a remaining candidate. Cosine similarity is then computed in double precision.
Tiles emit link counts and a spanning forest instead of individual pairs.

By the triangle inequality, vectors within half the threshold angle of one point are all linked.
These *anchor* points are chosen from the densest regions of a sample, and links within their
cliques are counted without pairwise comparison.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.components import connected_components
from footfall.llm.cross_polytope import (
    SKETCH_BITS,
    CrossPolytope,
    has_bucket_collision,
    sign_sketch,
    l2_normalize,
)
from footfall.llm.joins import skew_join
from footfall.llm.tiles import (
    matrix_to_binary,
    binary_to_matrix,
    assign_tiles,
    map_tiles,
    merge_labels,
)
from footfall.runtime.shared import materialize

MIN_COSINE = 0.95
FALSE_NEGATIVE_RATE = 1e-4
VECTORS_PER_BUCKET = 128
# Sampling is only an optimisation. It finds groups with more than about 1/250 of the vectors.
ANCHOR_SAMPLE_SIZE = 1_024

_SAMPLES_PER_ANCHOR = 4
_PREFILTER_STDDEVS = 5.5
_ROUNDING_TOLERANCE = 1e-9
_ROWS_PER_BATCH = 1_024


@dataclass(frozen=True)
class _SimilaritySearch:
    """Executor-side similarity search operations on vector batches and tiles."""

    min_cosine: float
    hashing: CrossPolytope
    anchors: dict[int, np.ndarray]

    def describe(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the ``buckets``, ``sketch`` and nullable ``anchor`` columns for each vector."""
        for batch in _batch_by_dimension(batches):
            unit_vectors = _to_unit_vectors(batch["vector"])
            anchors = self.anchors.get(unit_vectors.shape[1], unit_vectors[:1] * 0)
            is_near = (
                unit_vectors @ anchors.T
                >= math.cos(math.acos(self.min_cosine) / 2) + _ROUNDING_TOLERANCE
            )
            buckets = self.hashing.buckets(unit_vectors).reshape(len(unit_vectors), -1)
            yield (
                batch.append_column("buckets", pa.array(list(buckets)))
                .append_column("sketch", matrix_to_binary(sign_sketch(unit_vectors)))
                .append_column(
                    "anchor", pa.array(is_near.argmax(1), mask=~is_near.any(axis=1))
                )
            )

    def screen(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Filter a tile to the rows that appear in at least one candidate pair."""
        return tile.take(np.unique(np.concatenate(self._likely_pairs(tile))))

    def verify(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Return each linked row's count of new ``links`` and its merged group id, ``joined``.

        A pair that collides in several hash tables is counted only in the first.
        """
        left, right = self._likely_pairs(tile)
        unit_vectors = _to_unit_vectors(tile["vector"])
        is_link = (unit_vectors @ unit_vectors.T)[left, right] >= self.min_cosine
        buckets = (
            tile["buckets"]
            .flatten()
            .to_numpy()
            .reshape(len(tile), self.hashing.tables, -1)
        )
        for table in range(tile["table"][0].as_py()):
            left, right = left[is_link], right[is_link]
            is_link = ~has_bucket_collision(
                buckets[left, table : table + 1], buckets[right, table : table + 1]
            )
        adjacency = np.zeros((len(tile), len(tile)), bool)
        adjacency[left[is_link], right[is_link]] = adjacency[
            right[is_link], left[is_link]
        ] = True

        linked_rows = np.flatnonzero(adjacency.any(axis=1))
        labels = tile["group"].to_numpy().copy()
        for row in linked_rows:
            if (labels[adjacency[row]] != labels[row]).any():
                merge_labels(labels, np.append(np.flatnonzero(adjacency[row]), row))
        return (
            tile.select(["id", "group"])
            .take(linked_rows)
            .append_column("joined", pa.array(labels[linked_rows]))
            .append_column(
                "links", pa.array(adjacency[linked_rows] @ tile["copies"].to_numpy())
            )
        )

    def _likely_pairs(self, tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return this tile's cross-group pairs whose sketches are close in Hamming distance.

        To avoid duplicate pairs, a vector in its primary bucket is paired only with larger ids.
        """
        ids, groups, sides = (tile[name].to_numpy() for name in ("id", "group", "side"))
        primary_rows = np.flatnonzero(tile["probe"].to_numpy() == 0)
        signs = 1 - 2 * np.unpackbits(
            binary_to_matrix(tile["sketch"], np.uint8), 1
        ).astype(np.float32)
        flip_prob = math.acos(self.min_cosine) / math.pi
        max_hamming = (
            SKETCH_BITS * flip_prob
            + _PREFILTER_STDDEVS * math.sqrt(SKETCH_BITS * flip_prob)
            + 2
        )
        primary_indices, right = np.nonzero(
            signs[primary_rows] @ signs.T >= SKETCH_BITS - 2 * max_hamming
        )
        left = primary_rows[primary_indices]
        is_candidate = (ids[left] < ids[right]) & (sides[left] + sides[right] == 0)
        is_candidate &= groups[left] != groups[right]
        return left[is_candidate], right[is_candidate]


def link_similar_vectors(
    embeddings: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    min_cosine: float = MIN_COSINE,
    miss_chance: float = FALSE_NEGATIVE_RATE,
    block_rows: int = 1_024,
) -> DataFrame:
    """Link similar vectors; return each integer id with ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their cosine similarity is at least ``min_cosine``. There are no false
    positives. The false negative rate is about ``miss_chance`` at the threshold and much lower for
    closer pairs. Each component is identified by its smallest id, which is the row marked ``kept``.
    ``block_rows`` bounds per-task memory.

    Vectors of different dimensions are never linked. Nor are rows with a null id, or vectors that
    are null, empty or zero or contain a null or non-finite element. Rows are deduplicated by id,
    keeping the greatest valid vector. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must be between 0 and 1")
    vector = F.col(vector_column)
    fingerprinted_df = materialize(
        embeddings.groupBy(F.col(id_column).cast("long").alias("row_id"))
        .agg(
            F.max(
                F.when(F.isnotnull(id_column) & _is_valid_vector(vector), vector)
            ).alias("vector")
        )
        .withColumn("fingerprint", _fingerprint(F.col("vector")))
    )
    valid_df = fingerprinted_df.where(F.isnotnull("fingerprint"))
    invalid_df = fingerprinted_df.where(F.isnull("fingerprint"))
    distinct_df = materialize(_deduplicate_vectors(valid_df))
    lsh = CrossPolytope.tuned(
        distinct_df.count() / VECTORS_PER_BUCKET, min_cosine, miss_chance
    )
    search = _SimilaritySearch(
        min_cosine, lsh, _select_anchors(distinct_df, min_cosine)
    )
    vectors_df = _with_cliques(distinct_df, search)
    matches_df = materialize(_compare_in_tiles(vectors_df, search, block_rows))

    edges_df = matches_df.select("group", "joined").union(
        vectors_df.select("id", "group")
    )
    link_stats_df = materialize(
        vectors_df.join(
            matches_df.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(connected_components(edges_df).toDF("id", "component"), "id", "left")
        .select(
            "fingerprint",
            "copies",
            (F.col("group_rows") - 1 + F.zeroifnull("links")).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
        .where(F.col("n_links") > 0)
    )
    component = F.coalesce("component", "row_id")
    return (
        skew_join(
            valid_df,
            link_stats_df,
            ["fingerprint"],
            load="copies",
            spread_by="row_id",
            how="left",
        )
        .unionByName(invalid_df, allowMissingColumns=True)
        .select(
            F.col("row_id").alias(id_column),
            F.zeroifnull("n_links").alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(F.col("row_id")).alias("kept"),
        )
    )


def _is_valid_vector(vector: Column) -> Column:
    # Spark sorts NaN above infinity, so checking the min and max catches any non-finite element.
    max_abs = F.greatest(F.abs(F.array_max(vector)), F.abs(F.array_min(vector)))
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    return has_no_nulls & (max_abs > 0) & (max_abs < math.inf)


def _fingerprint(vector: Column) -> Column:
    hashes = (F.xxhash64(F.lit(seed), vector) for seed in range(2))
    return F.when(vector.isNotNull(), F.array(*hashes))


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Deduplicate vectors by fingerprint, keeping the smallest ``id`` and a count of ``copies``."""
    duplicates_df = materialize(
        df.groupBy("fingerprint")
        .agg(F.min("row_id").alias("first"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    return (
        skew_join(
            df,
            duplicates_df,
            ["fingerprint"],
            load="copies",
            spread_by="row_id",
            how="left",
        )
        .where(F.coalesce("first", "row_id") == F.col("row_id"))
        .selectExpr(
            "row_id AS id", "fingerprint", "vector", "ifnull(copies, 1) AS copies"
        )
    )


def _select_anchors(distinct_df: DataFrame, min_cosine: float) -> dict[int, np.ndarray]:
    """Return the normalised centroids of a sample's densest clusters, keyed by vector dimension."""
    sample = (
        distinct_df.orderBy(F.xxhash64("id"))
        .limit(ANCHOR_SAMPLE_SIZE)
        .select("vector")
        .toArrow()
    )
    anchors = {}
    for batch in _batch_by_dimension(sample.combine_chunks().to_batches()):
        unit_vectors = _to_unit_vectors(batch["vector"])
        is_near = unit_vectors @ unit_vectors.T >= min_cosine
        centroids = []
        while (
            cluster_mask := is_near[is_near.sum(axis=1).argmax()].copy()
        ).sum() >= _SAMPLES_PER_ANCHOR:
            centroids.append(unit_vectors[cluster_mask].mean(axis=0))
            is_near[:, cluster_mask] = False
        if centroids:
            anchors[unit_vectors.shape[1]] = l2_normalize(np.array(centroids))
    return anchors


def _with_cliques(distinct_df: DataFrame, search: _SimilaritySearch) -> DataFrame:
    """Hash the vectors and assign each to a ``group`` of ``group_rows`` mutually linked rows."""
    schema = (
        f"{distinct_df.schema.toDDL()}, buckets array<long>, sketch binary, anchor long"
    )
    hashed_df = materialize(
        distinct_df.mapInArrow(search.describe, schema).withColumn(
            "length", F.size("vector")
        )
    )
    clique_keys = ["length", "anchor"]
    anchored_df = hashed_df.where(F.isnotnull("anchor"))
    # Safe to broadcast: there are fewer anchors than sampled vectors.
    cliques_df = anchored_df.groupBy(clique_keys).agg(
        F.min("id").alias("first"), F.sum("copies").alias("all")
    )
    return hashed_df.join(
        F.broadcast(materialize(cliques_df)), clique_keys, "left"
    ).withColumns(
        {"group": F.coalesce("first", "id"), "group_rows": F.coalesce("all", "copies")}
    )


def _compare_in_tiles(
    vectors_df: DataFrame, search: _SimilaritySearch, block_rows: int
) -> DataFrame:
    num_probes = search.hashing.probes
    table = F.floor(F.col("place") / num_probes).cast("int")
    probes_df = vectors_df.select(
        "*", F.posexplode("buckets").alias("place", "code")
    ).select(
        F.xxhash64("length", table, "code").alias("bucket"),
        table.alias("table"),
        (F.col("place") % num_probes).alias("probe"),
        F.lit(1).alias("weight"),
        *("id", "group", "sketch"),
    )
    candidates_df = map_tiles(assign_tiles(probes_df, block_rows), search.screen)
    candidate_vectors_df = candidates_df.join(
        vectors_df.select("id", "vector", "copies", "buckets"), "id"
    )
    return map_tiles(
        candidate_vectors_df,
        search.verify,
        "id long, group long, joined long, links long",
    )


def _batch_by_dimension(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split the input into small batches, each containing vectors of the same dimension."""
    for batch in batches:
        dimensions = pc.list_value_length(batch["vector"])
        for dimension in dimensions.unique():
            rows = batch.filter(pc.equal(dimensions, dimension))
            yield from (
                rows.slice(offset, _ROWS_PER_BATCH)
                for offset in range(0, len(rows), _ROWS_PER_BATCH)
            )


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    return l2_normalize(vectors.flatten().to_numpy().reshape(len(vectors), -1))
