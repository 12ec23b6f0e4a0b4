"""Graph algorithms implemented as iterative joins.

Members that share a link (e.g. accounts that share an address) are never expanded into pairs, so
cost stays linear even for a link with millions of members. Each pass is checkpointed to shared
storage, which truncates the query plan and tolerates executor loss.
"""

import math
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from clicktide.operators.joins import enable_skew_join
from clicktide.session import (
    cached,
    materialize,
    new_scratch_path,
    settings,
    temporary_folder,
)

STEPS_PER_PASS = 3
# Up to this many nodes, scores are broadcast to avoid a shuffle on each step.
MAX_BROADCAST_NODES = 1_000_000
EDGES_PER_TASK = 3_000_000


def assign_components(memberships: DataFrame) -> DataFrame:
    """Add ``group``, the smallest member of the connected component, to ``member, link`` rows."""
    hubs = memberships.groupBy("link").agg(F.min("member").alias("hub"))
    roots = find_component_roots(
        memberships.join(enable_skew_join(hubs), "link").select("member", "hub")
    )
    labeled = memberships.join(roots.toDF("member", "group"), "member", "left")
    return labeled.withColumn("group", coalesce("group", "member"))


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node in a two-column edge list.

    The root is the smallest node of the component. Alternates the large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so a chain of n nodes
    takes about log n passes.
    """
    endpoints = greatest(*pairs.columns).alias("high"), least(*pairs.columns).alias(
        "low"
    )
    edges = pairs.select(*endpoints).where("high != low").distinct()
    with temporary_folder(pairs.sparkSession) as temp_dir:
        for iteration in count():
            edges = materialize(edges, f"{temp_dir}/{iteration}")
            if _is_star_forest(edges):
                return materialize(edges.toDF("node", "root"))
            edges = _small_star(
                materialize(_large_star(edges), f"{temp_dir}/{iteration}-large")
            )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest neighbour, if it is smaller."""
    parents = edges.groupBy("high").agg(F.min("low")).toDF("low", "parent")
    joined = edges.join(enable_skew_join(parents), "low", "left")
    return joined.select("high", coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the smallest of them."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    joined = edges.join(enable_skew_join(parents), "high")
    return joined.select(child.alias("high"), col("parent").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("is_child", "member")
    )
    degrees = endpoints.groupBy("member").agg(
        F.sum("is_child").alias("up"), F.count("*").alias("all")
    )
    return degrees.where((col("up") > 0) & (col("all") > 1)).count() == 0


def compute_shortest_hops(sources: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return each reachable member's distance to its nearest source as ``member, source, hops``.

    A hop is one shared link. ``sources`` must have a ``member`` column, and ties go to the smallest
    source. Uses breadth-first search with several hops per pass. Fully explored members are removed
    from the link table after each pass, so later passes are cheaper.
    """
    spark = memberships.sparkSession
    layers_dir = new_scratch_path(spark, "hops")
    seeds = sources.select(
        "member", col("member").alias("source"), lit(0).alias("hops")
    )
    frontier = materialize(seeds.distinct(), f"{layers_dir}/0")
    links = memberships.select("member", "link").distinct()
    with temporary_folder(spark) as temp_dir:
        for depth in count(0, STEPS_PER_PASS):
            if frontier.isEmpty():
                return spark.read.option("recursiveFileLookup", True).parquet(
                    layers_dir
                )
            links, visited = materialize(links, f"{temp_dir}/{depth}"), frontier
            for _ in range(STEPS_PER_PASS):
                visited = _expand_one_hop(visited, links)
            next_depth = depth + STEPS_PER_PASS
            discovered = materialize(
                visited.where(col("hops") > depth), f"{layers_dir}/{next_depth}"
            )
            explored = frontier.unionByName(discovered).where(col("hops") < next_depth)
            links = links.join(explored, "member", "left_anti")
            frontier = discovered.where(col("hops") == next_depth)


def _expand_one_hop(visited: DataFrame, links: DataFrame) -> DataFrame:
    nearest = F.min(struct("hops", "source")).alias("nearest")
    link_distances = visited.join(links, "member").groupBy("link").agg(nearest)
    neighbours = links.join(enable_skew_join(link_distances), "link").select(
        "member", "nearest.source", (col("nearest.hops") + 1).alias("hops")
    )
    min_distances = visited.unionByName(neighbours).groupBy("member").agg(nearest)
    return min_distances.select("member", "nearest.source", "nearest.hops")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute PageRank as ``node, score``, with each score's relative error within ``tolerance``.

    ``nodes`` lists every ``node`` once and ``edges`` has ``source, target, weight``. Dangling
    nodes distribute their score uniformly. The scores are then proportional to the solution of
    ``y = 1 + damping * inflow(y)``, and once no ``y`` changes by more than ``e`` in a step, each
    is within a factor ``1 +- e`` of that solution.

    Edges are partitioned once and never reshuffled. Each node propagates only the delta of its
    ``y`` and defers deltas well below ``e``, so steps get cheaper as nodes converge.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    spark = nodes.sparkSession
    with temporary_folder(spark) as temp_dir:
        edges = materialize(edges, f"{temp_dir}/edges")
        transitions = materialize(
            _build_transition_weights(nodes, edges, damping), f"{temp_dir}/flows"
        )
        num_nodes, total_share, num_rows = transitions.agg(
            count_if("stays"), F.sum("share"), F.count("*")
        ).first()
        scores = (
            transitions.where("stays")
            .select(col("source"), lit(0.0))
            .toDF("node", "score")
        )
        if num_nodes == 0:
            return materialize(scores)
        initial_scores = scores.withColumns(
            {"change": lit(1.0), "sent": lit(num_nodes / (num_nodes - total_share))}
        )
        is_large = num_nodes > MAX_BROADCAST_NODES
        partition_key, join_hint = (
            ("source", "shuffle_hash") if is_large else ("target", "broadcast")
        )
        num_cores = spark.sparkContext.defaultParallelism
        num_partitions = num_cores * math.ceil(num_rows / (num_cores * EDGES_PER_TASK))
        with (
            settings(spark, {"spark.sql.shuffle.partitions": num_partitions}),
            cached(
                transitions.repartition(num_partitions, partition_key)
            ) as partitioned,
        ):
            # Populate the cache first; Spark only plans with its partitioning once it is filled.
            partitioned.count()
            return _iterate_until_converged(
                initial_scores, partitioned, join_hint, num_nodes, tolerance, temp_dir
            )


def _iterate_until_converged(
    scores: DataFrame,
    transitions: DataFrame,
    join_hint: str,
    num_nodes: int,
    tolerance: float,
    temp_dir: str,
) -> DataFrame:
    """Propagate score deltas until convergence and return the normalized scores.

    ``change`` is the residual a full step would add to ``score``; ``sent`` is the amount the next
    step actually adds.
    """
    score = col("score")
    residual = col("change")
    threshold = tolerance / (2 + tolerance)
    delta_to_send = when(F.abs(residual) > threshold / 2, residual).otherwise(0.0)
    for iteration in count():
        for _ in range(STEPS_PER_PASS):
            scores = _propagate_scores(scores.hint(join_hint), transitions).withColumn(
                "sent", delta_to_send
            )
        observation = Observation()
        observed_scores = scores.observe(
            observation,
            F.sum(score + residual).alias("total"),
            F.sum(residual).alias("growth"),
            F.max(F.abs(residual)).alias("largest_change"),
        )
        scores = materialize(observed_scores.drop("sent"), f"{temp_dir}/{iteration}")
        metrics = observation.get
        if metrics["largest_change"] <= threshold:
            normalized_score = (score + residual) / metrics["total"]
            return materialize(scores.select("node", normalized_score.alias("score")))
        if abs(metrics["growth"]) > num_nodes * threshold / 2:
            # Rescale so the total is stationary, which removes the slowest-decaying error term.
            scale = num_nodes / (num_nodes - metrics["growth"])
            scaled_columns = {
                "score": score * scale,
                "change": 1 + (residual - 1) * scale,
            }
            scores = scores.withColumns(scaled_columns)
        scores = scores.withColumn("sent", delta_to_send)


def _build_transition_weights(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Return damped, normalized edge weights, plus a zero-weight self-loop to retain each node."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = edges.join(enable_skew_join(out_weights), "source").select(
        "source",
        "target",
        (damping * col("weight") / col("outgoing")).alias("share"),
        lit(False).alias("stays"),
    )
    return transitions.union(nodes.select("node", "node", lit(0.0), lit(True)))


def _propagate_scores(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    is_node_row, sent = col("stays"), col("sent")
    contribution = when(is_node_row, col("change") - sent).otherwise(
        sent * col("share")
    )
    messages = transitions.join(scores.withColumnRenamed("node", "source"), "source")
    return (
        messages.where(is_node_row | (sent != 0))
        .groupBy(col("target").alias("node"))
        .agg(
            F.max(when(is_node_row, col("score") + sent)).alias("score"),
            F.sum(contribution).alias("change"),
        )
    )
