"""Page graph algorithms implemented with joins and aggregations.

``links`` has ``from_url``, ``to_url`` and a transition ``probability``; ``pages`` has ``url``.
Iterative algorithms materialize their state to the shared directory every few steps.
"""

import math
import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.runtime.shared import materialize, shuffle_partitions

DAMPING = 0.85
RANK_TOLERANCE = 5e-7
STEPS_PER_PASS = 16
# Later passes skip acceleration to guarantee convergence for any damping factor and graph.
ACCELERATED_PASSES = 8
LEVELS_PER_PASS = 6


def page_rank(
    pages: DataFrame,
    links: DataFrame,
    damping: float = DAMPING,
    tolerance: float = RANK_TOLERANCE,
) -> DataFrame:
    """Compute each page's PageRank ``score`` to within a relative error of about ``tolerance``.

    Scores are proportional to the solution of ``visits = 1 + damping * inflow(visits)``. This form
    needs no special handling of dangling nodes, and so no global sum between the steps of a pass.
    The largest change in a step bounds the relative error of every page.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, got {damping}")
    vertices = materialize(pages.withColumn("page", F.monotonically_increasing_id()))
    # Co-partition the edges with the state and sort them once, so no step has to redo either.
    edges = (
        materialize(_build_weighted_edges(vertices, links, damping))
        .repartition(shuffle_partitions(pages.sparkSession), "source")
        .sortWithinPartitions("source")
        .persist()
    )
    visits = F.col("visits")
    delta = visits - F.col("previous")

    state = vertices.selectExpr("page", "1D AS visits", "0D AS previous")
    total = 1.0
    passes_to_full_precision = (
        math.log(sys.float_info.epsilon, damping) / STEPS_PER_PASS
    )
    for pass_index in range(ACCELERATED_PASSES + math.ceil(passes_to_full_precision)):
        state = _propagate_visits(state, edges, 2)
        if pass_index < ACCELERATED_PASSES:
            # In rank sinks the error decays slowly but at a known rate, so extrapolate the limit.
            extrapolated = (visits - damping**2 * F.col("before_previous")) / (
                1 - damping**2
            )
            state = state.withColumn("visits", extrapolated)
        state = materialize(_propagate_visits(state, edges, STEPS_PER_PASS - 2))
        stats = state.agg(F.sum(visits), F.max(F.abs(delta)), F.avg(delta))
        total, max_delta, mean_delta = stats.fillna(0).first()
        if max_delta <= tolerance:
            break
        if pass_index < ACCELERATED_PASSES:
            # Rescale the visits to remove the error component common to all pages.
            state = state.withColumn("visits", visits / (1 - mean_delta))
    edges.unpersist()
    return state.join(vertices, "page").select("url", (visits / total).alias("score"))


def _build_weighted_edges(
    vertices: DataFrame, links: DataFrame, damping: float
) -> DataFrame:
    """Build weighted edges between page IDs, plus a null-weight self-loop for each page."""
    sources = vertices.selectExpr("url AS from_url", "page AS source")
    targets = vertices.selectExpr("url AS to_url", "page AS target")
    return (
        links.join(sources, "from_url")
        .join(targets, "to_url")
        .select("source", "target", (F.col("probability") * damping).alias("weight"))
        .union(vertices.selectExpr("page", "page", "NULL"))
    )


def _propagate_visits(state: DataFrame, edges: DataFrame, steps: int) -> DataFrame:
    """Update ``visits`` for ``steps`` iterations. Null-weight self-loops carry the prior values."""
    join_condition = F.expr("page = source")
    target_page = F.col("target").alias("page")
    aggregates = [
        F.expr("1 + zeroifnull(sum(weight * visits)) AS visits"),
        F.expr("sum(visits) FILTER (WHERE weight IS NULL) AS previous"),
        F.expr("sum(previous) FILTER (WHERE weight IS NULL) AS before_previous"),
    ]
    for _ in range(steps):
        state = state.join(edges, join_condition).groupBy(target_page).agg(*aggregates)
    return state


def reach_probability(
    pages: DataFrame, links: DataFrame, goal: str, steps: int
) -> DataFrame:
    """Compute each page's ``probability`` of reaching ``goal`` by random walk within ``steps``.

    If a page's outgoing probabilities sum to less than 1, the remainder is its exit probability.
    """
    goal_state = pages.where(F.col("url") == goal).select(
        "url", F.lit(1.0).alias("chance")
    )
    goal_loop = goal_state.selectExpr(
        "url AS from_url", "url AS to_url", "chance AS probability"
    )
    edges = materialize(
        links.where(F.col("from_url") != goal)
        .select(goal_loop.columns)
        .unionByName(goal_loop)
    )
    state = goal_state
    for step in range(steps):
        if step > 0 and step % STEPS_PER_PASS == 0:
            state = materialize(state)
        state = (
            state.join(edges, F.col("url") == F.col("to_url"))
            .groupBy(F.col("from_url").alias("url"))
            .agg(F.sum(F.col("probability") * F.col("chance")).alias("chance"))
        )
    probability = F.least(F.coalesce("chance", F.lit(0.0)), F.lit(1.0))
    return pages.join(state, "url", "left").select(
        "url", probability.alias("probability")
    )


def shortest_depths(pages: DataFrame, links: DataFrame, origin: str) -> DataFrame:
    """Compute each page's shortest-path ``click_depth`` from ``origin`` and its predecessor.

    The predecessor is ``via_url``, with ties broken by smallest URL. Both are null if unreachable.

    Crawlers produce long chains of pages with in-degree 1, which a search would traverse at one
    shuffle per page. Each chain is therefore contracted to one weighted edge from the page where
    it begins (its ``junction``), and only the junctions are searched.
    """
    source = F.col("from_url")
    target = F.col("to_url")
    url = F.col("url")
    links = materialize(
        links.where((source != target) & (target != origin)).select(source, target)
    )
    chains = _compress_chains(links)
    edges = materialize(
        links.join(chains, target == url, "left_anti")
        .join(chains, source == url, "left")
        .groupBy(F.coalesce("junction", source).alias("from_url"), target)
        .agg((F.min(F.zeroifnull("distance")) + 1).alias("distance"))
    )
    junctions = pages.where(url == origin).selectExpr(
        "url", "0L AS depth", "true AS is_new"
    )
    while not junctions.where("is_new").isEmpty():
        for _ in range(LEVELS_PER_PASS):
            junctions = _relax_edges(junctions, edges)
        junctions = materialize(junctions)

    chain_pages = chains.join(
        junctions.withColumnRenamed("url", "junction"), "junction"
    )
    depths = junctions.select(url, "depth").union(
        chain_pages.selectExpr("url", "depth + distance")
    )
    predecessors = (
        links.join(depths, source == url)
        .groupBy(target.alias("url"))
        .agg(F.min(F.struct("depth", source)).alias("entry"))
    )
    depth = F.when(url == origin, 0).otherwise(F.col("entry.depth") + 1)
    return pages.join(predecessors, "url", "left").select(
        url,
        depth.cast("int").alias("click_depth"),
        F.col("entry.from_url").alias("via_url"),
    )


def _compress_chains(links: DataFrame) -> DataFrame:
    """Return each ``url`` with in-degree 1, its ``junction`` and its ``distance`` from it.

    Uses pointer jumping, which doubles the distance covered in each pass. Pages in an isolated
    cycle never reach a junction, so the loop stops once a pass resolves no more pages.
    """
    chains = materialize(
        links.groupBy(F.col("to_url").alias("url"))
        .agg(F.min("from_url").alias("junction"), F.count("*").alias("distance"))
        .where(F.col("distance") == 1)
    )
    unresolved = chains.count()
    prev_unresolved = math.inf
    while 0 < unresolved < prev_unresolved:
        chains = materialize(
            chains.join(chains.toDF("junction", "further", "more"), "junction", "left")
        )
        unresolved, prev_unresolved = (
            chains.where(F.isnotnull("further")).count(),
            unresolved,
        )
        chains = chains.selectExpr(
            "url",
            "ifnull(further, junction) AS junction",
            "distance + ifnull(more, 0) AS distance",
        )
    return chains


def _relax_edges(junctions: DataFrame, edges: DataFrame) -> DataFrame:
    """Relax the outgoing edges of junctions whose ``depth`` improved in the previous step."""
    current = F.struct("url", "depth", F.lit(False).alias("is_new"))
    candidate = F.struct(
        F.col("to_url").alias("url"),
        (F.col("depth") + F.col("distance")).alias("depth"),
        F.lit(True).alias("is_new"),
    )
    return (
        junctions.join(
            edges, (F.col("url") == F.col("from_url")) & F.col("is_new"), "left"
        )
        .select(F.inline(F.array(current, candidate)))
        .where(F.isnotnull("url"))
        .groupBy("url")
        .agg(F.min(F.struct("depth", "is_new")).alias("best"))
        .select("url", "best.*")
    )
