"""Anomaly detection for trips and feeds, where a *feed* is one datasource in one region.

Each trip has four features: origin, destination, length and hour. The model is one histogram per
feature and feed. Small feeds are smoothed toward their region's histogram, and likelihoods are
leave-one-out, so an isolated outlier cannot inflate its own likelihood.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, hour, lit, log2, struct, weekday

from tripyard.functions.clock import to_calendar_date
from tripyard.functions.geo import point_cell_id
from tripyard.operators.joins import lookup_join
from tripyard.operators.locating import with_coordinates
from tripyard.schemas import LABELS
from tripyard.sources.inputs import read_input
from tripyard.sources.scratch import materialize, materialize_with_metrics

ROUTE_FEATURES = ("origin", "destination", "length")
FEATURES = (*ROUTE_FEATURES, "hour")

CELLS_PER_DEGREE = 10
# Weight, in trips, of the regional prior in each feed's histogram.
PRIOR_TRIPS = 20
# Pseudocount for a value that appears in no other trip.
UNSEEN_PSEUDOCOUNT = 0.5


def score_unusual_trips(trips: DataFrame) -> DataFrame:
    """Score each trip by how far its surprisal exceeds its feed's mean, in bits.

    ``score`` is ``route_score`` plus ``time_score``, and ``reason`` is the feature that contributes
    most. Ten bits means about a thousand times rarer than usual. Null timestamps and invalid
    coordinates are treated as ordinary values, so they only score high where they are rare.
    """
    trip_features = materialize(_extract_features(trips))
    surprisal = -log2("likelihood")
    mean_surprisal = F.sum(surprisal * col("count") / col("feed_trips")).over(
        _histogram_window()
    )
    model = materialize_with_metrics(
        _build_histograms(trip_features).withColumn(
            "excess", surprisal - mean_surprisal
        )
    )

    scored_df = trip_features
    for feature in FEATURES:
        histograms = model.where(col("trait") == feature).select(
            *LABELS, col("value").alias(feature), col("excess").alias(f"{feature}_bits")
        )
        scored_df = lookup_join(
            scored_df, histograms, [*LABELS, feature], census=trip_features
        )
    scores = {feature: col(f"{feature}_bits") for feature in FEATURES}
    route_score = sum(scores[feature] for feature in ROUTE_FEATURES)
    score_structs = (
        struct(scores[feature].alias("bits"), lit(feature).alias("trait"))
        for feature in FEATURES
    )
    return scored_df.select(
        "id",
        *LABELS,
        route_score.alias("route_score"),
        scores["hour"].alias("time_score"),
        (route_score + scores["hour"]).alias("score"),
        greatest(*score_structs)["trait"].alias("reason"),
    )


def suspect_feeds(trips: DataFrame) -> DataFrame:
    """Score each feed by its divergence from the other feeds in its region.

    This detects systematically wrong feeds, which look normal against their own distribution.
    ``divergence`` is in bits per trip and is near 0 for a typical feed; ``reason`` is the feature
    that contributes most. Each feed is smoothed with ``PRIOR_TRIPS`` normal trips to limit the
    effect of a few outliers. A region's only feed has nothing to compare against and is omitted.
    """
    peer_trip_count = col("region_trips") - col("feed_trips")
    peer_likelihood = (col("region_count") - col("count") + UNSEEN_PSEUDOCOUNT) / (
        peer_trip_count + 1
    )
    weight = col("count") / (col("feed_trips") + PRIOR_TRIPS)
    divergence = F.sum(log2(col("likelihood") / peer_likelihood) * weight)
    return (
        _build_histograms(_extract_features(trips))
        .where(peer_trip_count > 0)
        .groupBy(*LABELS, "feed_trips", "trait")
        .agg(divergence.alias("bits"))
        .groupBy(*LABELS, col("feed_trips").alias("trips"))
        .agg(
            F.sum("bits").alias("divergence"),
            F.max(struct("bits", "trait"))["trait"].alias("reason"),
        )
    )


def run_score_unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute route and time anomaly scores for the warehouse's trips."""
    return score_unusual_trips(read_input(spark, data_dir, "trips_ldw"))


def run_suspect_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each datasource by its divergence from the others in the same region."""
    return suspect_feeds(read_input(spark, data_dir, "trips_ldw"))


def _extract_features(trips: DataFrame) -> DataFrame:
    """Bucket trip features as integers: grid cells, log2 distance, and weekday or weekend hour."""
    is_weekend = weekday(to_calendar_date("datetime")) >= 5
    feature_exprs: dict[str, Column] = {
        "origin": point_cell_id("origin", CELLS_PER_DEGREE),
        "destination": point_cell_id("destination", CELLS_PER_DEGREE),
        "length": floor(log2(col("distance_km") + 0.01)),
        "hour": hour("datetime") + 24 * is_weekend.cast("int"),
    }
    feature_cols = (
        feature_exprs[feature].cast("long").alias(feature) for feature in FEATURES
    )
    return with_coordinates(trips).select("id", *LABELS, *feature_cols)


def _histogram_window() -> WindowSpec:
    return Window.partitionBy(*LABELS, "trait")


def _build_histograms(trip_features: DataFrame) -> DataFrame:
    """Compute the ``likelihood`` of each feature value per feed.

    The window functions run over aggregated counts rather than individual trips.
    """
    unpivoted_df = trip_features.unpivot(list(LABELS), list(FEATURES), "trait", "value")
    total = F.sum("count")
    counts = unpivoted_df.groupBy(*unpivoted_df.columns).count()
    totals = {
        "feed_trips": total.over(_histogram_window()),
        "region_trips": total.over(Window.partitionBy("region", "trait")),
        "region_count": total.over(Window.partitionBy("region", "trait", "value")),
    }
    region_prior = (col("region_count") - 1 + UNSEEN_PSEUDOCOUNT) / col("region_trips")
    smoothed_count = col("count") - 1 + PRIOR_TRIPS * region_prior
    likelihood = smoothed_count / (col("feed_trips") - 1 + PRIOR_TRIPS)
    return counts.withColumns(totals).withColumn("likelihood", likelihood)
