"""Near-duplicate clustering with ProbMinHash signatures, LSH banding and exact verification.

1. Compute a signature for each text, and deduplicate texts with identical weighted shingles.
2. Hash each signature band to a bucket. Texts that share a bucket are candidates.
3. Verify each candidate against the pivot (most central text) of each of its buckets. This resolves
   most clusters, regardless of size, with one comparison per text.
4. Compare candidates that are still in different clusters in tiles, so no edge is missed.

Every pair is prefiltered by signature. Full texts are shuffled only to tiles where a pair passed,
and every edge is verified with the exact similarity of the two texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.batches import limit_arrow_batches
from footfall.llm.components import connected_components
from footfall.llm.joins import skew_join, filter_by_ids
from footfall.llm.probminhash import SHINGLE_WORDS, Shingles, compute_signatures
from footfall.llm.tiles import (
    matrix_to_binary,
    binary_to_matrix,
    assign_tiles,
    map_tiles,
    merge_labels,
)
from footfall.llm.words import iter_text_slices
from footfall.operators.skew import transform_by_skew
from footfall.runtime.shared import materialize

# A text's weight in a block is 1, plus 1 for every full chunk of this many bytes.
_BYTES_PER_WEIGHT = 8_192
# A signature may underestimate a similarity by this many standard deviations and still pass.
_PREFILTER_STDDEVS = 4.5
_ROUNDING_TOLERANCE = 1e-9
_NO_BAND = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s**band_rows)**bands``. By
    default this false negative rate is 6 in 100,000 at the threshold, and 3 in 10 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    bands: int = 32
    band_rows: int = 6

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute each text's fingerprint and signature, truncated to 16 bits per slot."""
        fingerprints, signatures = [], []
        for text_slice in iter_text_slices(texts):
            shingles = Shingles.of(texts[text_slice], self.shingle_words)
            fingerprints.append(shingles.fingerprints())
            signatures.append(
                compute_signatures(shingles, self.bands * self.band_rows).astype(
                    np.uint16
                )
            )
        columns = [
            matrix_to_binary(np.concatenate(chunks))
            for chunks in (fingerprints, signatures)
        ]
        return pa.StructArray.from_arrays(columns, ["fingerprint", "signature"])

    def screen(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Filter a tile to the rows in at least one pair that passes the signature prefilter."""
        has_candidate = np.zeros(len(tile), bool)
        for row, candidates in self._likely_partners(tile, tile["group"].to_numpy()):
            has_candidate[row] = has_candidate[candidates] = True
        return tile.filter(has_candidate) if has_candidate.any() else tile.slice(0, 0)

    def verify(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Return edges between groups linked by verified near duplicates, at most one per group."""
        shingles = Shingles.of(tile["text"], self.shingle_words)
        groups = tile["group"].to_numpy()
        merged_groups = groups.copy()
        for row, candidates in self._likely_partners(tile, merged_groups):
            is_match = (
                shingles.similarities(row, candidates)
                >= self.threshold - _ROUNDING_TOLERANCE
            )
            merge_labels(merged_groups, np.append(candidates[is_match], row))
        is_changed = merged_groups != groups
        return pa.record_batch(
            {"one": groups[is_changed], "other": merged_groups[is_changed]}
        )

    def _likely_partners(
        self, tile: pa.RecordBatch, groups: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield rows with their candidates from other groups that pass the signature prefilter.

        A pair that shares several bands is handled only in the first. The caller may mutate
        ``groups`` during iteration.
        """
        signatures = binary_to_matrix(tile["signature"], np.uint16)
        sides = tile["side"].to_numpy()
        num_slots = signatures.shape[1]
        earlier_bands = max(tile["band"][0].as_py(), 0)
        stddev = math.sqrt(num_slots * self.threshold * (1 - self.threshold))
        min_matches = num_slots * self.threshold - _PREFILTER_STDDEVS * stddev
        is_pending = sides >= 0
        # Process the smallest groups first, so the largest has no comparisons left to make.
        _, group_indices, group_sizes = np.unique(
            groups, return_inverse=True, return_counts=True
        )
        for row in np.lexsort((groups, group_sizes[group_indices], sides))[
            : np.sum(sides <= 0)
        ]:
            is_pending[row] = False
            candidates = np.flatnonzero(is_pending & (groups != groups[row]))
            if len(candidates) == 0:
                continue
            slot_matches = signatures[candidates] == signatures[row]
            passing = np.flatnonzero(
                slot_matches.sum(axis=1, dtype=np.uint16) >= min_matches
            )
            if len(passing):
                banded = slot_matches[passing].reshape(
                    len(passing), self.bands, self.band_rows
                )
                is_new = ~banded[:, :earlier_bands].all(axis=2).any(axis=1)
                if is_new.any():
                    yield row, candidates[passing[is_new]]


def near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_weight: int = 256,
) -> DataFrame:
    """Return each row's integer id with its cluster (``class_id``) and a ``kept`` flag.

    Two texts share an edge if the probability Jaccard index of their lower-case word shingles meets
    the threshold. Each connected component is a cluster, labelled with its minimum id, which is the
    one kept. ``block_weight`` limits memory per task and does not affect the result.

    A text shorter than one shingle only matches texts with the same words, so null, empty and blank
    texts form one cluster. Each row is assigned its text's cluster, and clusters with the same
    label are merged. Rows with a null id are kept, with a null ``class_id``. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    limit_arrow_batches(documents.sparkSession)
    text = F.make_valid_utf8(F.coalesce(text_column, F.lit("")))
    texts = documents.select(F.col(id_column).cast("long"), text).toDF("id", "text")
    sketch = F.arrow_udf(config.sketch, "fingerprint binary, signature binary")("text")
    weight = 1 + F.floor(F.octet_length("text") / _BYTES_PER_WEIGHT)
    sketches = materialize(
        texts.select("id", weight.alias("weight"), sketch.alias("s")).select(
            "id", "weight", "s.*"
        )
    )
    unique_sketches = materialize(
        sketches.where(F.isnotnull("id"))
        .groupBy("fingerprint", "signature")
        .agg(
            F.min("id").alias("id"),
            F.max("weight").alias("weight"),
            F.count("*").alias("rows"),
        )
    )
    clusters = _cluster_near_duplicates(
        unique_sketches, texts, config, block_weight
    ).toDF("id", "component")
    labels = materialize(
        unique_sketches.join(clusters, "id", "left")
        .where((F.col("rows") > 1) | F.isnotnull("component"))
        .select("fingerprint", "rows", F.coalesce("component", "id").alias("label"))
    )
    labelled = skew_join(
        sketches, labels, ["fingerprint"], load="rows", spread_by="id", how="left"
    )
    class_id = F.when(F.isnotnull("id"), F.coalesce("label", "id"))
    return labelled.select(
        F.col("id").alias(id_column),
        class_id.alias("class_id"),
        class_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _cluster_near_duplicates(
    unique_sketches: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    block_weight: int,
) -> DataFrame:
    """Return the connected components of the distinct texts, each labelled with its minimum id."""
    members = _find_candidate_buckets(unique_sketches, config)
    # Texts near the centre of a cluster fall into its largest buckets.
    centrality = materialize(
        members.groupBy("id").agg(F.sum("size").alias("centrality"))
    )
    candidates = materialize(
        filter_by_ids(texts, centrality.select("id"))
        .join(unique_sketches.select("id", "signature"), "id")
        .distinct()
    )

    def find_edges(tiled: DataFrame) -> DataFrame:
        prefiltered = map_tiles(
            tiled.join(candidates.drop("text"), "id"), config.screen
        )
        with_texts = prefiltered.join(candidates, ["id", "signature"])
        return map_tiles(with_texts, config.verify, "one long, other long")

    components = connected_components(
        find_edges(_build_pivot_tiles(members, centrality, block_weight))
    )
    grouped = members.join(components.toDF("id", "component"), "id", "left").select(
        "bucket", "band", "id", "weight", F.coalesce("component", "id").alias("group")
    )
    new_edges = materialize(
        find_edges(assign_tiles(materialize(grouped), block_weight))
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges))
    )


def _find_candidate_buckets(
    unique_sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the members of each non-singleton LSH bucket, with its ``band`` and ``size``.

    There is one row per text and band, and nearly all buckets are singletons, so those rows are
    shuffled only once. Only buckets too large for one task are aggregated first and joined back.
    """
    band_width = 2 * config.band_rows
    band_bytes = F.substring("signature", F.col("band") * band_width + 1, band_width)
    banded = unique_sketches.withColumn(
        "band", F.explode(F.lit(list(range(config.bands))))
    ).select(F.xxhash64("band", band_bytes).alias("bucket"), "band", "id", "weight")

    def add_size_by_window(df: DataFrame) -> DataFrame:
        return df.withColumn("size", F.count("*").over(Window.partitionBy("bucket")))

    def add_size_by_join(df: DataFrame) -> DataFrame:
        sizes = materialize(df.groupBy("bucket").agg(F.count("*").alias("size")))
        return skew_join(df, sizes, ["bucket"], load="size", spread_by="id")

    with_sizes = transform_by_skew(
        banded, ["bucket"], ordinary=add_size_by_window, busy=add_size_by_join
    )
    return materialize(with_sizes.where(F.col("size") > 1))


def _build_pivot_tiles(
    members: DataFrame, centrality: DataFrame, block_weight: int
) -> DataFrame:
    """Build tiles that pair each bucket's pivot (most central text) with its other members."""
    pivot = F.max(F.struct("centrality", F.bitwise_not("id"), "id"))["id"]
    pivots = materialize(
        members.join(centrality, "id")
        .groupBy("bucket", "size")
        .agg(pivot.alias("pivot"))
    )
    candidates = materialize(
        skew_join(members.drop("size"), pivots, ["bucket"], load="size", spread_by="id")
        .where(F.col("id") != F.col("pivot"))
        .select(F.col("pivot").alias("bucket"), "id", "weight")
        .distinct()
    )
    bucket_weights = materialize(
        candidates.groupBy("bucket").agg(F.sum("weight").alias("crowd"))
    )
    num_tiles = F.ceil(F.col("crowd") / block_weight)
    candidate_rows = skew_join(
        candidates, bucket_weights, ["bucket"], load="crowd", spread_by="id"
    ).select("bucket", F.pmod(F.xxhash64("id"), num_tiles), F.lit(1), "id")
    pivot_rows = bucket_weights.select(
        "bucket",
        F.explode(F.sequence(F.lit(0), num_tiles - 1)),
        F.lit(-1),
        F.col("bucket").alias("id"),
    )
    tiled = candidate_rows.union(pivot_rows).toDF("bucket", "tile", "side", "id")
    return tiled.withColumns({"band": F.lit(_NO_BAND), "group": F.col("id")})
