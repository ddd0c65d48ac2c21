"""Grid-based analysis of trip data: pickup hotspots, cell PageRank and service zones."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    struct,
    when,
)

from tripyard.functions.geo import (
    cell_id,
    decode_cell_id,
    point_cell_id,
    adjacent_cell_ids,
)
from tripyard.operators.components import connected_components, relabel
from tripyard.operators.joins import lookup_join
from tripyard.operators.locating import filter_valid_points
from tripyard.operators.pagerank import pagerank
from tripyard.sources.inputs import read_input
from tripyard.sources.scratch import materialize, materialize_with_metrics

# Target fraction of a service zone's trip endpoints that belong to intra-zone trips.
TARGET_CONTAINMENT = 0.75
# Coarse grid size in degrees. Cells in adjacent coarse cells belong to the same town.
_TOWN_DEGREES = 0.25


def pickup_hotspots(
    trips: DataFrame, per_degree: int = 200, threshold_divisor: int = 20_000
) -> DataFrame:
    """Return each dense cell with its hotspot, a connected component of adjacent dense cells.

    A cell is dense if it has at least 2 pickups and at least ``1 / threshold_divisor`` of all
    pickups, so there are at most ``threshold_divisor`` dense cells regardless of input size. A
    hotspot is identified by its minimum cell ID.
    """
    pickups_by_cell = filter_valid_points(trips, "origin").groupBy(
        point_cell_id("origin", per_degree).alias("cell")
    )
    cell_counts = materialize(pickups_by_cell.agg(count("*").alias("trips")))
    trip_count = col("trips")
    total_trips = cell_counts.agg(F.sum(trip_count)).first()[0] or 0
    dense_cells = cell_counts.where(
        (trip_count >= 2) & (trip_count * threshold_divisor >= total_trips)
    )
    hotspots = connected_components(_adjacent_cell_pairs(dense_cells))
    hotspot_window = Window.partitionBy("hotspot")
    return relabel(
        dense_cells.withColumn("hotspot", col("cell")), hotspots, "hotspot"
    ).select(
        *decode_cell_id("cell", "cell"),
        "trips",
        *decode_cell_id("hotspot", "hotspot"),
        count("*").over(hotspot_window).alias("hotspot_cells"),
        F.sum(trip_count).over(hotspot_window).alias("hotspot_trips"),
    )


def cell_flow_rank(
    trips: DataFrame, per_degree: int = 100, damping: float = 0.85
) -> DataFrame:
    """Compute each cell's PageRank on the cell-to-cell flow graph, weighted by trip count."""
    flows = _cell_flows(trips, per_degree).toDF("source", "target", "weight")
    scores = pagerank(flows, damping, partial(_with_town, per_degree=per_degree))
    return scores.select(*decode_cell_id("node", "cell"), "score")


def service_zones(
    trips: DataFrame, per_degree: int = 20, target: float = TARGET_CONTAINMENT
) -> DataFrame:
    """Cluster origin and destination cells into contiguous zones where most trips are intra-zone.

    This follows the travel-to-work area method. Each cell starts as its own zone. A zone whose
    ``containment`` (the fraction of its trip endpoints from intra-zone trips) is below ``target``
    merges with the adjacent zone it exchanges the most trips with. Each iteration merges all such
    zones, at least halving their number, until every zone meets the target or has no adjacent zone.
    Returns one row per cell; a zone is identified by its minimum cell ID.
    """
    flows = materialize(_cell_flows(trips, per_degree))
    bidirectional_flows = flows.unionByName(flows.toDF("b", "a", "trips"))
    cells = bidirectional_flows.groupBy(col("a").alias("cell")).agg(
        F.sum("trips").alias("trip_ends")
    )
    adjacency_edges = _adjacent_cell_pairs(cells).withColumns(
        {"trips": lit(0), "touches": lit(True)}
    )
    edges = _sum_edge_weights(
        bidirectional_flows.withColumn("touches", lit(False)).unionByName(
            adjacency_edges
        )
    )
    cell_zones = cells.withColumn("zone", col("cell"))

    while True:
        zones_to_merge = _zone_summary(edges).where(
            (col("containment") < target) & isnotnull("partner")
        )
        merges = connected_components(
            zones_to_merge.select("zone", "partner").toDF("a", "b")
        )
        if not merges.count:
            break
        edges = _sum_edge_weights(relabel(edges, merges, "a", "b"))
        cell_zones = materialize(relabel(cell_zones, merges, "zone"))

    return lookup_join(
        cell_zones, materialize_with_metrics(_zone_summary(edges)), ["zone"]
    ).select(
        *decode_cell_id("cell", "cell"),
        "trip_ends",
        *decode_cell_id("zone", "zone"),
        "zone_trip_ends",
        "containment",
    )


def run_pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of high pickup density."""
    return pickup_hotspots(read_input(spark, data_dir, "trips_ldw"))


def run_cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score grid cells by PageRank over trip flows."""
    return cell_flow_rank(read_input(spark, data_dir, "trips_ldw"))


def run_service_zones(
    spark: SparkSession, data_dir: str, target: float = TARGET_CONTAINMENT
) -> DataFrame:
    """Build service zones so that most trips start and end in the same zone."""
    return service_zones(read_input(spark, data_dir, "trips_ldw"), target=target)


def _cell_flows(trips: DataFrame, per_degree: int) -> DataFrame:
    """Count ``trips`` from origin cell ``a`` to destination cell ``b``."""
    endpoint_cells = point_cell_id("origin", per_degree).alias("a"), point_cell_id(
        "destination", per_degree
    ).alias("b")
    return (
        filter_valid_points(trips)
        .groupBy(*endpoint_cells)
        .agg(count("*").alias("trips"))
    )


def _adjacent_cell_pairs(cells: DataFrame) -> DataFrame:
    """Return the ordered pairs ``a``, ``b`` of the given cells that share an edge or a corner."""
    neighbors = cells.select(
        col("cell").alias("a"), explode(adjacent_cell_ids("cell")).alias("b")
    )
    return neighbors.join(cells.select(col("cell").alias("b")), "b", "left_semi")


def _with_town(cells: DataFrame, per_degree: int) -> DataFrame:
    """Add a ``group`` column with the town of each cell ``node``. Few trips cross between towns."""
    coarse_cell_size = _TOWN_DEGREES * per_degree
    coarse_cell = cell_id(
        *(floor(index / coarse_cell_size) for index in decode_cell_id("node", "cell"))
    )
    towns = connected_components(
        _adjacent_cell_pairs(cells.select(coarse_cell.alias("cell")).distinct())
    )
    return relabel(cells.withColumn("group", coarse_cell), towns, "group")


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    aggregations = F.sum("trips").alias("trips"), bool_or("touches").alias("touches")
    return materialize(edges.groupBy("a", "b").agg(*aggregations))


def _zone_summary(edges: DataFrame) -> DataFrame:
    is_intra_zone = col("a") == col("b")
    intra_zone_trip_ends = F.sum(when(is_intra_zone, col("trips")).otherwise(0))
    top_neighbor = F.max(when(col("touches") & ~is_intra_zone, struct("trips", "b")))
    return edges.groupBy(col("a").alias("zone")).agg(
        F.sum("trips").alias("zone_trip_ends"),
        (intra_zone_trip_ends / F.sum("trips")).alias("containment"),
        top_neighbor["b"].alias("partner"),
    )
