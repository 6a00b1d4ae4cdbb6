"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.lookup import lookup_join
from playmart.operators.sizing import estimate_task_count
from playmart.sources.scratch import snapshot


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` in the edge list (``a``, ``b``) with its ``component`` label.

    Each iteration assigns every node to the lowest-hash node among itself and its neighbours. This
    removes a constant fraction of the nodes in expectation, so even a long chain converges in a
    logarithmic number of iterations. Neighbours are aggregated without building adjacency lists,
    and every iteration is materialised, so losing an executor costs at most one iteration.
    """
    edges = snapshot(edges.select("a", "b"))
    leader_mappings = []
    while True:
        # Reduce the partition count as the graph shrinks to avoid writing many small files.
        num_partitions = estimate_task_count(edges)
        leaders = snapshot(
            _choose_leaders(edges, seed=len(leader_mappings)).coalesce(num_partitions)
        )
        leader_mappings.append(leaders)
        edges = snapshot(_contract_edges(edges, leaders).coalesce(num_partitions))
        if edges.isEmpty():
            break

    # Later mappings are smaller, so propagate labels from the last iteration back to the first.
    labels = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        joined = lookup_join(leaders, labels.toDF("leader", "final"), "leader")
        resolved = joined.select("node", F.coalesce("final", "leader").alias("leader"))
        labels = snapshot(resolved.coalesce(estimate_task_count(leaders)))
    return labels.withColumnRenamed("leader", "component")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.select(
        F.expr("stack(4, a, a, a, b, b, a, b, b) AS (node, choice)")
    )
    priority = F.xxhash64(F.lit(seed), "choice")
    return candidates.groupBy("node").agg(F.min_by("choice", priority).alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = edges
    for endpoint in ("a", "b"):
        joined = lookup_join(
            joined,
            leaders.toDF(endpoint, f"leader_{endpoint}"),
            endpoint,
            "inner",
            traffic=edges,
        )
    leader_cols = ("leader_a", "leader_b")
    normalised = joined.select(
        F.least(*leader_cols).alias("a"), F.greatest(*leader_cols).alias("b")
    )
    return normalised.filter(F.col("a") != F.col("b")).distinct()
