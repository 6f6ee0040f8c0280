"""Group customer ids that are connected through shared emails or phone numbers.

Groups are the connected components of the link graph, found by alternating large-star and
small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The number
of iterations is logarithmic in the path length, and the number of edges never grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custview.functions.text import trimmed
from custview.operators.skew import skew_aware_join
from custview.session import register_pickle_by_value
from custview.sizing import task_count
from custview.workspace import StagingArea, stage

EDGES_PER_TASK = 250_000

_EDGE_SCHEMA = "child bigint, parent bigint"

register_pickle_by_value(__name__)


def link_accounts(
    valid_customers: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each customer id with its group id (the group's minimum customer id) and group size."""
    email = F.lower(trimmed(F.col("email")))
    phone = F.regexp_replace("phone", "[^0-9]+", "")
    contacts = (
        valid_customers.select(
            "customer_id", F.posexplode(F.array(email, phone)).alias("kind", "contact")
        )
        .where(F.col("contact") != "")
        .distinct()
    )
    with StagingArea(valid_customers.sparkSession) as staging:
        contacts = staging.stage(contacts)
        # Link customers who share a contact only to the minimum id, so k customers produce k - 1 edges.
        shared_contacts = (
            contacts.groupBy("kind", "contact")
            .agg(F.min("customer_id").alias("parent"), F.count("*").alias("holders"))
            .where(F.col("holders") > 1)
        )
        edges = skew_aware_join(contacts, shared_contacts, ["kind", "contact"]).select(
            F.col("customer_id").alias("child"), "parent"
        )
        components = connected_components(edges, edges_per_task)

    groups = components.groupBy("parent").agg((F.count("*") + 1).alias("size"))
    members = skew_aware_join(components, groups, ["parent"]).unionByName(
        groups.withColumn("child", F.col("parent"))
    )
    return (
        valid_customers.select("customer_id")
        .distinct()
        .join(members.withColumnRenamed("child", "customer_id"), "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("parent", "customer_id").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Reduce edges with ``child`` >= ``parent`` to one edge from each node to its component's root.

    The root is the component's minimum node and has no outgoing edge. Each iteration is staged to
    truncate the lineage and limit recomputation after an executor is lost.
    """
    with StagingArea(edges.sparkSession) as staging:
        edges = staging.stage(edges.where(F.col("child") != F.col("parent")))
        # The first iteration has the most edges and uses every core. Later ones fill each task to compress longer paths.
        for min_edges in chain([1], repeat(edges_per_task)):
            num_tasks = task_count(
                edges.sparkSession,
                edges.count(),
                least_per_task=min_edges,
                most_per_task=edges_per_task,
            )
            compressed = edges.repartitionByRange(
                num_tasks, "parent", "child"
            ).mapInArrow(_compress_local_paths, _EDGE_SCHEMA)
            edges = staging.stage(compressed)
            if _has_converged(edges):
                return stage(edges)
            edges = staging.stage(_small_star(staging.stage(_large_star(edges))))


def _min_parent_per_child(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's children to that node's minimum parent, if it has one."""
    grandparents = _min_parent_per_child(edges).withColumnRenamed("child", "parent")
    with_grandparent = skew_aware_join(edges, grandparents, ["parent"], "left")
    return with_grandparent.select(
        "child", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other parents to its minimum parent."""
    new_child = F.when(F.col("parent") == F.col("least"), F.col("child")).otherwise(
        F.col("parent")
    )
    with_min_parent = skew_aware_join(edges, _min_parent_per_child(edges), ["child"])
    return with_min_parent.select(
        new_child.alias("child"), F.col("least").alias("parent")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return True if no child node appears in more than one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("child", "parent")).alias("end", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.bool_or(F.col("end") == 0).alias("is_child"), F.count("*").alias("degree")
    )
    return nodes.where(F.col("is_child") & (F.col("degree") > 1)).isEmpty()


def _compress_local_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply path compression within one partition, which eliminates most of the global iterations."""
    edge_arrays = [
        np.stack([batch["child"].to_numpy(), batch["parent"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1).ravel(), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_child = nodes[roots] != nodes
    yield pa.record_batch({"child": nodes[is_child], "parent": nodes[roots[is_child]]})
