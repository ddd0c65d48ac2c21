"""Tests for the distributed operators' large-input code paths against brute-force results."""

import math
import random
from collections import defaultdict
from datetime import date
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from tests.brute_force import find_connected_components, compute_stationary_distribution
from tests.comparing import sort_rows, collect_sorted_rows
from tripyard.operators.boxes import BoxGrid
from tripyard.operators.components import connected_components
from tripyard.operators.counting import fill_gaps
from tripyard.operators.joins import null_safe_join, salted_join
from tripyard.operators.kmeans import fit_kmeans_by_group
from tripyard.operators.ordering import keep_first, with_position, with_running_totals
from tripyard.operators.pagerank import pagerank
from tripyard.operators.percentiles import summarize_with_percentiles

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(frame, how):
    keys = [None] * 300 + [7] * 300 + list(range(2000))
    fact_df = frame(
        [(key, index % 5) for index, key in enumerate(keys)], "key int, fact int"
    )
    lookup_df = frame(
        [(None, 0), (7, 1), *((key, 2) for key in range(1, 2500, 3))], "key int, v int"
    )
    salted_df = salted_join(fact_df, lookup_df, ["key"], how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        null_safe_join(fact_df, lookup_df, ["key"], how)
    )


def test_salting_spreads_hot_key_across_partitions(spark):
    fact_df = spark.range(8000).withColumn("key", when(col("id") < 400, col("id")))
    lookup_df = spark.range(400).toDF("key")
    joined_df = salted_join(fact_df, lookup_df, ["key"], "left")
    partition_sizes = collect_sorted_rows(
        joined_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert len(partition_sizes) == 4 and max(partition_sizes) < (2400,)


def test_keep_first_preserves_whole_rows_and_treats_null_keys_as_equal(frame):
    rows = [(None, 2, "late"), (None, 1, None), ("k", 5, "only")]
    deduplicated_df = keep_first(
        frame(rows, "key string, at int, v string"), ["key"], ["at"], "copies"
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (None, 1, None, 2),
        ("k", 5, "only", 1),
    ]


def test_fill_gaps_limits_days_added_for_outlier_date(frame):
    days = [date(1, 1, 1), date(2020, 1, 1), date(2020, 1, 5)]
    counts_df = frame(
        [("Aster", day, 9) for day in days], "region string, day date, trips long"
    )
    ordinals = [
        day.toordinal()
        for (day,) in collect_sorted_rows(
            fill_gaps(counts_df, "day", 1, reach=2), "day"
        )
    ]
    assert ordinals == [
        1,
        2,
        3,
        *range(days[1].toordinal() - 2, days[2].toordinal() + 1),
    ]


def test_positions_are_consecutive_across_range_partitions(frame):
    values = random.Random(0).sample(range(10**9), 2000)
    numbered_df = with_position(
        frame([(value,) for value in values], "v long"), [desc("v")]
    )
    assert collect_sorted_rows(numbered_df, "position", "v") == list(
        enumerate(sorted(values, reverse=True))
    )


def test_running_totals_accumulate_across_range_partitions(frame):
    group_sizes = {None: 1500, "a": 3, "b": 500}
    rows = [
        (group, index, index % 7)
        for group, size in group_sizes.items()
        for index in range(size)
    ]
    weighted_df = frame(rows, "g string, at int, w int")
    totals_df = with_running_totals(weighted_df, ["g"], ["at"], {"s": col("w")})
    expected = [
        (group, index, total)
        for group, size in group_sizes.items()
        for index, total in enumerate(accumulate(index % 7 for index in range(size)))
    ]
    assert collect_sorted_rows(totals_df, "g", "at", "s") == sort_rows(expected)


def test_percentiles_are_exact(frame):
    rng = random.Random(0)
    groups = {
        None: [rng.expovariate(1) for _ in range(120_001)],
        "ties": [1.0] * 19 + [9.0],
    }
    groups["narrow"] = [-1e9 + rng.random() for _ in range(5_000)]
    groups["extreme"] = [-math.inf, -1e-300, 0.0, 1e300, math.inf]
    df = frame(
        [(key, v) for key, values in groups.items() for v in values],
        "g string, v double",
    )
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert collect_sorted_rows(
        summarize_with_percentiles(df, ["g"], "v", percentiles, {})
    ) == sort_rows(expected)


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_connected_components_handles_long_chains_and_hubs(frame, edges_per_task):
    nodes = random.Random(0).sample(range(-(2**62), 2**62 - 1), 1200)
    chain = nodes[:700]
    star = nodes[700:1000]
    pairs = nodes[1000:]
    edges = [*zip(chain, chain[1:]), *((star[0], target) for target in star)]
    edges += zip(pairs[::2], pairs[1::2])
    edges_df = frame(edges, "a long, b long").repartition(4, "b")
    labels = connected_components(edges_df, edges_per_task)
    expected = [
        (node, min_node)
        for node, min_node in find_connected_components(edges).items()
        if node != min_node
    ]
    assert collect_sorted_rows(labels.rows) == sorted(expected)


@pytest.mark.parametrize("block_size", [170, 10_000])
def test_pagerank_matches_stationary_distribution(frame, block_size):
    rng = random.Random(0)
    weights = defaultdict(int, {(0, 100): 1, (100, 0): 1, (100, 999): 5})
    for cluster_start in (0, 100):
        for source in range(cluster_start, cluster_start + 12):
            for target in range(cluster_start, cluster_start + 12):
                weights[source, target] += rng.randint(1, 30)
    edges = [(*pair, weight) for pair, weight in weights.items()]
    scores_df = pagerank(
        frame(edges, "source long, target long, weight long"),
        tolerance=1e-7,
        block_size=block_size,
    )
    assert dict(collect_sorted_rows(scores_df)) == pytest.approx(
        compute_stationary_distribution(edges), rel=1e-6
    )


def test_pagerank_distributes_hub_across_neighbour_blocks(frame):
    edges = [(0, node, node) for node in range(1, 60)] + [
        (node, 99, 1) for node in range(1, 60, 2)
    ]
    scores_df = pagerank(
        frame(edges, "source long, target long, weight long"),
        with_group=lambda nodes_df: nodes_df.withColumn("group", col("node")),
    )
    assert dict(collect_sorted_rows(scores_df)) == pytest.approx(
        compute_stationary_distribution(edges), rel=1e-9
    )


def test_box_grid_finds_all_containing_boxes(frame):
    rng = random.Random(0)
    intervals = [sorted(rng.randint(-720, 720) / 4 for _ in "ab") for _ in range(160)]
    boxes = [(index, *intervals[index], *intervals[-index - 1]) for index in range(80)]
    points = [(rng.choice(box[1:3]), rng.choice(box[3:])) for box in boxes] + [
        (1e300, 0.0)
    ]
    schema = "box int, min_lon double, max_lon double, min_lat double, max_lat double"
    grid = BoxGrid(frame(boxes, schema), "box")
    matched_df = grid.join(frame(points, "p_lon double, p_lat double"), "p")
    assert collect_sorted_rows(matched_df) == sort_rows(
        (lon, lat, box)
        for lon, lat in points
        for box, west, east, south, north in boxes
        if west <= lon <= east and south <= lat <= north
    )


def test_kmeans_fits_clusters_per_group(frame):
    rng = np.random.default_rng(0)
    true_centroids = {1: [(0, 0), (0, 9), (9, 0)], 2: [(50, 50), (60, 60), (70, 50)]}
    rows = [
        (group, *map(float, rng.normal(centroid, 0.3)))
        for group, centroids in true_centroids.items()
        for centroid in centroids * 700
    ]
    points_df = frame(
        [*rows, (3, 1.0, 1.0), (3, 1.0, 1.0)], "g long, x double, y double"
    )
    fitted = dict(fit_kmeans_by_group(points_df, "g", ["x", "y"], k=3).rows.collect())
    rounded = {
        group: sorted(map(tuple, np.round(centroids)))
        for group, centroids in fitted.items()
    }
    assert rounded == {**true_centroids, 3: [(1, 1)]}


def test_kmeans_centroids_are_means_over_all_rows(frame):
    rng = np.random.default_rng(0)
    clusters = [
        rng.normal(centroid, 1, (4_000, 2)) for centroid in [(0, 0), (20, 40), (40, 0)]
    ]
    points_df = frame(
        [(1, *row) for row in np.vstack(clusters).tolist()],
        "g long, x double, y double",
    )
    [(_, centroids)] = fit_kmeans_by_group(
        points_df, "g", ["x", "y"], k=3
    ).rows.collect()
    assert np.allclose(sorted(centroids), np.mean(clusters, axis=1), rtol=0, atol=1e-10)
    with pytest.raises(RuntimeError, match="did not settle"):
        fit_kmeans_by_group(points_df, "g", ["x", "y"], k=3, max_passes=1)
