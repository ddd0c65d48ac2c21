"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tripyard.operators import kernels
from tripyard.operators.joins import lookup_join
from tripyard.sources.scratch import Stored, materialize_with_metrics

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> Stored:
    """Label each ``node`` of the undirected edges ``a``-``b`` with its ``component``.

    A component's label is its minimum node id. That node gets no row, which ``relabel`` handles.

    Each task first reduces its edges to a forest, so dense subgraphs are never written or shuffled.
    Each node then merges into its neighbour with the lowest random priority. This shrinks the graph
    by a constant factor per iteration, regardless of its diameter, until it fits in one task.
    """
    remaining = materialize_with_metrics(_contract_to_stars(edges, edges_per_task))
    contractions: list[Stored] = []
    while remaining.count > edges_per_task:
        contractions.append(
            materialize_with_metrics(
                _choose_leaders(remaining.rows, seed=len(contractions))
            )
        )
        contracted = relabel(remaining.rows, contractions[-1], "a", "b")
        normalized = contracted.select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        )
        remaining = materialize_with_metrics(
            normalized.where(col("a") != col("b")).distinct()
        )

    labels = materialize_with_metrics(
        _contract_to_stars(remaining.rows.coalesce(1), edges_per_task).toDF(
            "node", "component"
        )
    )
    if not contractions:
        return labels
    for leaders in reversed(contractions):
        labels = materialize_with_metrics(relabel(leaders.rows, labels, "component"))
    min_nodes = (
        labels.rows.groupBy("component").agg(F.min("node")).toDF("node", "component")
    )
    relabelled = relabel(labels.rows, materialize_with_metrics(min_nodes), "component")
    return materialize_with_metrics(relabelled.where(col("node") != col("component")))


def relabel(df: DataFrame, labels: Stored, *node_cols: str) -> DataFrame:
    """Replace node ids in ``node_cols`` with their ``component``, keeping unlabelled ids as is."""
    result = df
    for name in node_cols:
        lookup = labels.select(
            col("node").alias(name), col("component").alias("_label")
        )
        joined = lookup_join(result, lookup, [name], "left", census=df)
        result = joined.withColumn(name, coalesce("_label", name)).drop("_label")
    return result


def _contract_to_stars(edges: DataFrame, limit: int) -> DataFrame:
    return edges.select("a", "b").mapInPandas(
        partial(kernels.to_stars, limit=limit), "a long, b long"
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    edge_leader = least(
        *(
            struct(
                xxhash64(lit(seed), endpoint).alias("priority"),
                col(endpoint).alias("leader"),
            )
            for endpoint in ("a", "b")
        )
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), edge_leader.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["leader"].alias("component"))
