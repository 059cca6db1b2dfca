"""Graph algorithms implemented as iterative joins and aggregations with reliable checkpoints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.operators.frames import cached, estimate_task_count
from hourlake.operators.salting import key_totals, lookup_join, required_salt_count
from hourlake.session import cut_lineage, save_working_copy

# Node ids are non-negative, so -1 is free for the virtual node that teleports are routed through.
_TELEPORT_NODE = -1
# Probability of staying on the teleport node for another step. Keeps the random walk from oscillating.
_SELF_LOOP_PROBABILITY = 0.5
_STEPS_PER_CHECKPOINT = 6
_HOPS_PER_PASS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` linked to another by undirected edges ``(a, b)``.

    In each pass, every node picks as its parent the node with the lowest hash among itself and its
    neighbours. Nodes that resolve to the same ancestor are contracted into one node of a smaller
    graph. As in Boruvka's algorithm, the number of passes is logarithmic in the component size.
    Hashing keeps parent chains short even on a long path, so a few hops are enough to resolve them.
    """
    passes: list[tuple[DataFrame, int]] = []
    edges = cut_lineage(_simplify_edges(edges, F.col("a"), F.col("b")))
    while (max_nodes := 2 * edges.count()) or not passes:
        components = parents = cut_lineage(_min_hash_neighbours(edges))
        for _ in range(_HOPS_PER_PASS):
            components = _relabel(components, parents, max_nodes)
        # A checkpoint would retain Spark's size estimate, which the joins multiply in every pass
        # until query planning stalls. Writing a table resets the estimate to the actual size.
        components = save_working_copy(components, "groups")
        passes.append((components, max_nodes))
        for end in ("a", "b"):
            edges = lookup_join(
                edges, components.toDF(end, f"group_{end}"), [end], max_nodes
            )
        edges = cut_lineage(_simplify_edges(edges, F.col("group_a"), F.col("group_b")))

    labels, max_labels = passes.pop()
    for components, max_nodes in reversed(passes):
        labels = _relabel(components, labels, max_labels)
        max_labels = max_nodes
    return labels


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges ``(source, target, weight)``.

    The random walk follows a weighted edge with probability ``damping`` and otherwise teleports to
    a random node; from a dangling node it always teleports. Iteration stops once the L1 distance
    between the scores at consecutive checkpoints is at most ``tolerance``.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )
    nodes = cut_lineage(nodes)
    if not (node_count := nodes.count()):
        return nodes.withColumn("score", F.lit(0.0))

    matrix = cut_lineage(_build_transitions(nodes, node_count, edges, damping))
    salts = cut_lineage(
        key_totals(matrix, ["source"]).select(
            "source", required_salt_count().alias("ways")
        )
    )
    salted = _salt_transitions(matrix, salts, node_count + 1)
    with cached(
        salted.repartition(estimate_task_count(matrix.count()), "source", "salt")
    ) as matrix:
        initial = salts.filter(F.col("source") != _TELEPORT_NODE).withColumn(
            "score", F.lit(1 / node_count)
        )
        scores = initial.withColumnRenamed("source", "node")
        while True:
            previous_scores, scores = scores, _propagate_scores(scores, matrix)
            if _l1_distance(previous_scores, scores) <= tolerance:
                break

    node_scores = scores.filter(F.col("node") != _TELEPORT_NODE).drop("ways")
    return node_scores.withColumn(
        "score", F.col("score") / node_scores.agg(F.sum("score")).first()[0]
    )


def _simplify_edges(edges: DataFrame, a: Column, b: Column) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    endpoints = (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    return edges.filter(a != b).select(*endpoints).distinct()


def _relabel(components: DataFrame, labels: DataFrame, max_labels: int) -> DataFrame:
    """Replace each ``component`` with its label from ``labels``, leaving unmatched ones unchanged."""
    joined = lookup_join(
        components, labels.toDF("component", "label"), ["component"], max_labels
    )
    return joined.select("node", F.coalesce("label", "component").alias("component"))


def _min_hash_neighbours(edges: DataFrame) -> DataFrame:
    """For each ``node``, set ``component`` to the lowest-hash node among itself and its neighbours."""
    hash_a, hash_b = F.xxhash64("a"), F.xxhash64("b")
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a < hash_b, F.col("a")).otherwise(F.col("b")).alias("first"),
        F.least(hash_a, hash_b).alias("rank"),
    )
    return endpoints.groupBy("node").agg(F.min_by("first", "rank").alias("component"))


def _build_transitions(
    nodes: DataFrame, node_count: int, edges: DataFrame, damping: float
) -> DataFrame:
    """Build the transition matrix ``(source, target, chance)``, routing teleports via a virtual node.

    This keeps the table linear in the graph size and makes each step a single join. Dropping the
    virtual node afterwards yields the same normalized scores.
    """
    teleport = F.lit(_TELEPORT_NODE)
    out_weight = F.col("outgoing")
    totals = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    edge_transitions = lookup_join(edges, totals, ["source"], node_count).select(
        "source", "target", (F.col("weight") / out_weight * damping).alias("chance")
    )
    to_teleport = lookup_join(
        nodes.toDF("source"), totals, ["source"], node_count
    ).select(
        "source", teleport, F.when(out_weight.isNull(), 1.0).otherwise(1 - damping)
    )
    from_teleport = nodes.select(
        teleport, "node", F.lit((1 - _SELF_LOOP_PROBABILITY) / node_count)
    )
    self_loop = nodes.sparkSession.range(0, 1, 1, 1).select(
        teleport, teleport, F.lit(_SELF_LOOP_PROBABILITY)
    )
    return edge_transitions.union(to_teleport).union(from_teleport).union(self_loop)


def _salt_transitions(matrix: DataFrame, salts: DataFrame, max_nodes: int) -> DataFrame:
    """Add a ``salt`` that spreads the transitions of a high-degree source over ``ways`` buckets.

    The graph is static, so this runs once. Each transition also carries its target's salt count
    (``ways``), which is propagated to the scores.
    """
    salt = F.pmod(F.xxhash64("target"), F.col("ways")).cast("int").alias("source_salt")
    by_source = lookup_join(matrix, salts, ["source"], max_nodes).select(
        *matrix.columns, salt
    )
    by_target = lookup_join(
        by_source, salts.toDF("target", "ways"), ["target"], max_nodes
    )
    return by_target.withColumnRenamed("source_salt", "salt")


def _propagate_scores(scores: DataFrame, matrix: DataFrame) -> DataFrame:
    """Run ``_STEPS_PER_CHECKPOINT`` power iterations and materialize the resulting scores."""
    salt = F.explode(F.sequence(F.lit(0), F.col("ways") - 1)).alias("salt")
    incoming_score = F.sum(F.col("score") * F.col("chance")).alias("score")
    for _ in range(_STEPS_PER_CHECKPOINT):
        replicated = scores.select(F.col("node").alias("source"), salt, "score").hint(
            "shuffle_hash"
        )
        contributions = matrix.join(replicated, ["source", "salt"])
        scores = contributions.groupBy(F.col("target").alias("node"), "ways").agg(
            incoming_score
        )
    return save_working_copy(scores, "scores")


def _l1_distance(before: DataFrame, after: DataFrame) -> float:
    """Return the sum of absolute differences between two sets of scores."""
    signed = after.union(before.withColumn("score", -F.col("score")))
    deltas = signed.groupBy("node").agg(F.abs(F.sum("score")).alias("change"))
    return deltas.agg(F.sum("change")).first()[0]
