"""Near-duplicate detection for trips metres and seconds apart, which the exact trip key misses.

Both jobs compare spots (groups of trips sharing a ``SPOT_KEY``; see
``tripyard.operators.proximity``), so a trip is compared once however many exact duplicates it has.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from tripyard.operators.components import connected_components, relabel
from tripyard.operators.joins import lookup_join
from tripyard.operators.lanes import build_lane_edges, count_lane_matches
from tripyard.operators.ordering import with_running_totals
from tripyard.operators.proximity import (
    SPOT_KEY,
    SimilarTrips,
    Tolerance,
    find_similar_trips,
)
from tripyard.sources.inputs import read_input
from tripyard.sources.scratch import Stored, materialize, materialize_with_metrics


def near_duplicate_trips(
    trips: DataFrame, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Return trips similar to a lower-id trip, with the lowest ``match_id`` and the match count."""
    similar = find_similar_trips(trips, tolerance)
    partials = _count_matches(similar)
    if similar.in_lanes is not None:
        partials = partials.unionByName(
            count_lane_matches(similar.in_lanes, tolerance.seconds)
        )
        partials = partials.unionByName(
            similar.in_crowds.where(col("matches") > 0).drop("root")
        )
    aggregations = F.min("match_id").alias("match_id"), F.sum("matches").alias(
        "matches"
    )
    return partials.groupBy("id").agg(*aggregations)


def similar_trip_clusters(
    trips: DataFrame, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Label each connected component of similar trips with its lowest id as ``cluster_id``."""
    similar = find_similar_trips(trips, tolerance)
    edges = similar.pairs.select("spot", "other_spot").toDF("a", "b")
    if similar.in_lanes is not None:
        edges = edges.unionByName(build_lane_edges(similar.in_lanes, tolerance.seconds))
        edges = edges.union(similar.in_crowds.select("id", "root"))
    clusters = connected_components(edges)

    initial_labels = lookup_join(
        similar.trips, similar.copied, SPOT_KEY, "left"
    ).select("id", coalesce("spot", "id").alias("cluster_id"))
    members = materialize(relabel(initial_labels, clusters, "cluster_id"))
    non_root_counts = (
        members.where(col("id") != col("cluster_id")).groupBy("cluster_id").count()
    )
    cluster_size = (coalesce("count", lit(0)) + 1).alias("cluster_size")
    joined = lookup_join(
        members, materialize_with_metrics(non_root_counts), ["cluster_id"], "left"
    )
    return joined.select("id", "cluster_id", cluster_size)


def run_near_duplicate_trips(
    spark: SparkSession,
    data_dir: str,
    seconds: int = Tolerance.seconds,
    km: float = Tolerance.km,
) -> DataFrame:
    """Find trips within ``seconds`` of a lower-id trip and within ``km`` at both endpoints."""
    return near_duplicate_trips(
        read_input(spark, data_dir, "trips_ldw"), Tolerance(seconds, km)
    )


def run_similar_trip_clusters(
    spark: SparkSession,
    data_dir: str,
    seconds: int = Tolerance.seconds,
    km: float = Tolerance.km,
) -> DataFrame:
    """Assign a shared cluster id to near-duplicate trips."""
    return similar_trip_clusters(
        read_input(spark, data_dir, "trips_ldw"), Tolerance(seconds, km)
    )


def _count_matches(similar: SimilarTrips) -> DataFrame:
    """Return partial counts of each trip's matches outside its own lane.

    In a pair of similar spots, ``host`` is the one with more duplicates (ties go to the higher id)
    and ``guest`` is the other. A single-trip host matches all its guests, so those pairs are
    aggregated directly.
    """
    spot_structs = [
        struct(
            col(f"{prefix}copies").alias("copies"), col(f"{prefix}spot").alias("spot")
        )
        for prefix in ("", "other_")
    ]
    host = greatest(*spot_structs)
    guest = least(*spot_structs)["spot"]
    grouped_pairs = similar.pairs.groupBy(
        host["spot"].alias("host"), when(host["copies"] > 1, guest).alias("guest")
    )
    pair_counts = materialize_with_metrics(
        grouped_pairs.agg(F.min(guest).alias("match_id"), count("*").alias("matches"))
    )
    singleton_counts = (
        pair_counts.rows.where(isnull("guest"))
        .drop("guest")
        .withColumnRenamed("host", "id")
    )
    counts_inside = isnull("lane").alias("counts_inside")
    duplicates = lookup_join(similar.trips, similar.copied, SPOT_KEY).select(
        "spot", "id", counts_inside
    )
    multi_trip_pairs = pair_counts.where(isnotnull("guest")).select("host", "guest")
    return singleton_counts.unionByName(
        _count_matches_with_duplicates(materialize(duplicates), multi_trip_pairs)
    )


def _count_matches_with_duplicates(
    duplicates: DataFrame, spot_pairs: Stored
) -> DataFrame:
    """Count matches for multi-trip host spots with running totals, avoiding a pairwise trip join.

    For each host, its own trips and those of its guest spots are ordered by id. A guest trip
    matches the preceding host trips. A host trip also matches the preceding guest trips.
    """
    host_lookup = spot_pairs.select("host", col("guest").alias("spot"))
    later_duplicates = duplicates.where(col("id") != col("spot"))
    guest_trips = host_lookup.rows.toDF("host", "id").unionByName(
        lookup_join(later_duplicates, host_lookup, ["spot"]).select("host", "id")
    )
    host_trips = duplicates.withColumnRenamed("spot", "host")
    combined_trips = host_trips.withColumn("is_own", lit(True)).unionByName(
        guest_trips.withColumns({"is_own": lit(False), "counts_inside": lit(True)})
    )

    is_host = col("is_own")
    include_host = col("counts_inside")
    weights = {
        "own_so_far": is_host.cast("int"),
        "guests_so_far": (~is_host).cast("int"),
    }
    running_counts = with_running_totals(combined_trips, ["host"], ["id"], weights)
    min_guest_ids = materialize_with_metrics(
        spot_pairs.rows.groupBy("host").agg(F.min("guest").alias("first_guest"))
    )
    match_id = least(when(include_host, col("host")), when(is_host, col("first_guest")))
    host_matches = when(
        include_host, col("own_so_far") - weights["own_so_far"]
    ).otherwise(0)
    guest_matches = when(is_host, col("guests_so_far")).otherwise(0)
    return (
        lookup_join(running_counts, min_guest_ids, ["host"], "left", census=host_trips)
        .select(
            "id",
            match_id.alias("match_id"),
            (host_matches + guest_matches).alias("matches"),
        )
        .where(col("matches") > 0)
    )
