"""Weighted PageRank using block-wise residual propagation."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, pmod, when, xxhash64

from tripyard.operators import kernels
from tripyard.operators.joins import lookup_join, get_shuffle_partitions
from tripyard.operators.ordering import with_running_totals
from tripyard.sources.scratch import Stored, materialize, materialize_with_metrics

BLOCK_SIZE = 4_000_000

_PASSES_PER_CHECK = 5
_STATE_SCHEMA = "block long, node long, visits double, waiting double"


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    with_group: Callable[[DataFrame], DataFrame] | None = None,
    tolerance: float = 1e-10,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute a ``score`` per ``node`` from distinct (``source``, ``target``, ``weight``) edges.

    With probability ``damping``, a random walk follows an edge chosen by weight; otherwise, and
    always at a dangling node, it teleports to a random node. Scores are proportional to the
    expected visits of walks that start once at every node and end at their first teleport, so
    dangling nodes need no special handling.

    Nodes are partitioned into blocks of up to about ``block_size`` edges. Each pass propagates
    residual mass within a block until it decays or leaves, then one shuffle moves the outgoing mass
    to its target blocks. This needs far fewer passes than power iteration if most edges stay within
    a block, so ``with_group`` may add a ``group`` column to the nodes to co-locate closely linked
    ones. ``tolerance`` bounds the relative error of every score.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be in [0, 1), not {damping}")
    stored_edges = materialize_with_metrics(edges.select("source", "target", "weight"))
    nodes = materialize(_node_stats(stored_edges.rows))
    grouped = with_group(nodes) if with_group else nodes.withColumn("group", lit(0))
    node_blocks = materialize_with_metrics(
        _assign_blocks(grouped, stored_edges.count, block_size)
    )
    transitions = materialize(
        _build_transitions(stored_edges.rows, node_blocks, damping)
    )

    def propagate(state, block_transitions):
        return kernels.walk_block(state, block_transitions, tolerance / 100)

    state = node_blocks.rows.select("block", "node", lit(0.0), lit(1.0))
    state = state.toDF("block", "node", "visits", "waiting")
    while True:
        for _ in range(_PASSES_PER_CHECK):
            blocks = state.groupBy("block").cogroup(transitions.groupBy("block"))
            state = blocks.applyInPandas(propagate, _STATE_SCHEMA)
        state = materialize(
            state.groupBy("block", "node").agg(
                *(F.sum(n).alias(n) for n in ("visits", "waiting"))
            )
        )
        if state.where(col("waiting") > tolerance / 2).isEmpty():
            break
    visits = state.join(node_blocks.rows, ["block", "node"], "left_semi")
    total = visits.agg(F.sum("visits")).first()[0]
    return visits.select("node", (col("visits") / lit(total)).alias("score"))


def _node_stats(edges: DataFrame) -> DataFrame:
    sources = edges.select(col("source").alias("node"), "weight")
    targets = edges.select(col("target").alias("node"))
    endpoints = sources.unionByName(targets, allowMissingColumns=True)
    return endpoints.groupBy("node").agg(
        F.sum("weight").alias("outflow"), count("*").alias("degree")
    )


def _assign_blocks(nodes: DataFrame, num_edges: int, block_size: int) -> DataFrame:
    """Hash-partition the groups into one block per task, then split oversized blocks."""
    num_tasks = get_shuffle_partitions(nodes.sparkSession)
    assigned = nodes.withColumn("block", pmod(xxhash64("group"), lit(num_tasks)))
    if 2 * num_edges <= block_size:
        return assigned
    cumulative = with_running_totals(
        assigned, ["block"], ["group", "node"], {"filled": col("degree")}
    )
    split_index = floor(col("filled") / block_size)
    return cumulative.withColumn("block", col("block") + split_index * num_tasks)


def _build_transitions(
    edges: DataFrame, node_blocks: Stored, damping: float
) -> DataFrame:
    """Return the edges with their transition probability (``share``) and assigned ``block``.

    Each edge is assigned to the block of its lower-degree endpoint, which spreads a hub's edges
    over many blocks. A source is mirrored in every other block that holds its outgoing edges, and
    forwards its full mass to each mirror.
    """
    sources = node_blocks.select(
        col("node").alias("source"), "outflow", "block", "degree"
    )
    targets = node_blocks.select(
        col("node").alias("target"),
        col("block").alias("target_block"),
        col("degree").alias("target_degree"),
    )
    joined = lookup_join(
        lookup_join(edges, sources, ["source"]), targets, ["target"], census=edges
    )
    source_block = col("block")
    target_block = col("target_block")
    edge_block = when(col("degree") > col("target_degree"), target_block).otherwise(
        source_block
    )
    probability = damping * col("weight") / col("outflow")
    transitions = joined.select(
        edge_block.alias("block"),
        "source",
        target_block,
        "target",
        probability.alias("share"),
    )
    mirror_edges = (
        joined.where(edge_block != source_block)
        .select(source_block, "source", target_block)
        .distinct()
    )
    return transitions.unionByName(
        mirror_edges.withColumns({"target": col("source"), "share": lit(1.0)})
    )
