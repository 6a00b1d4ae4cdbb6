"""Group documents by the connected components of their fingerprint graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.components import connected_components
from playmart.operators.lookup import lookup_join
from playmart.operators.sizing import estimate_task_count
from playmart.sources.scratch import snapshot


def with_component_min(
    members: DataFrame, edges: DataFrame, order_col: str
) -> DataFrame:
    """Add ``first``: the minimum of ``order_col`` within each row's connected component.

    ``members`` must be materialized. Rows are connected if they share a ``node`` or if a path of
    ``edges`` (``a``, ``b``) joins their nodes. Components are only aggregated and looked up, so a
    skewed component may safely hold most of the rows.
    """
    num_tasks = estimate_task_count(members)
    components = connected_components(edges.coalesce(num_tasks))
    labelled = lookup_join(members, components, "node")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    labelled = snapshot(labelled.coalesce(num_tasks))

    stats = labelled.groupBy("component").agg(
        F.min(order_col).alias("first"), F.count("*").alias("n")
    )
    component_mins = snapshot(
        stats.filter(F.col("n") > 1).drop("n").coalesce(num_tasks)
    )
    min_value = F.coalesce("first", order_col).alias("first")
    return lookup_join(labelled, component_mins, "component").select(
        *members.columns, min_value
    )


def build_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges (``a``, ``b``) to one star per connected component.

    Each returned edge joins a node to the smallest node in its component. This preserves
    connectivity with fewer edges than nodes.
    """
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]
