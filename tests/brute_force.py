"""Brute-force reference implementations of the graph operators and anomaly scores."""

from collections import Counter, defaultdict

import numpy as np


def find_connected_components(edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    component_ids = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def compute_stationary_distribution(edges: list[tuple], damping: float = 0.85) -> dict:
    """Compute PageRank over (source, target, weight) edges using 300 power iterations."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: i for i, node in enumerate(nodes)}
    source, target, weight = np.array(
        [(node_index[a], node_index[b], w) for a, b, w in edges]
    ).T
    transition_probs = damping * weight / np.bincount(source, weight)[source]
    ranks = np.full(len(nodes), 1 / len(nodes))
    for _ in range(300):
        contributions = np.bincount(
            target, transition_probs * ranks[source], len(nodes)
        )
        ranks = contributions + (1 - contributions.sum()) / len(nodes)
    return dict(zip(nodes, ranks))


def compute_surprise_scores(
    trips: list[tuple], prior: float, pseudocount: float
) -> tuple[dict, dict]:
    """The score of each trip (id, region, datasource, *traits) and the divergence of each feed."""
    trips_by_region = defaultdict(list)
    trips_by_feed = defaultdict(list)
    for trip in trips:
        trips_by_region[trip[1]].append(trip)
        trips_by_feed[trip[1:3]].append(trip)
    scores = defaultdict(float)
    divergences = defaultdict(float)
    for feed, feed_trips in trips_by_feed.items():
        region_trips = trips_by_region[feed[0]]
        for feature in range(3, len(feed_trips[0])):
            feed_counts, region_counts = (
                Counter(trip[feature] for trip in rows)
                for rows in (feed_trips, region_trips)
            )
            likelihood = {
                value: (
                    count
                    - 1
                    + prior
                    * (region_counts[value] - 1 + pseudocount)
                    / len(region_trips)
                )
                / (len(feed_trips) - 1 + prior)
                for value, count in feed_counts.items()
            }
            surprisal = -np.log2([likelihood[trip[feature]] for trip in feed_trips])
            for trip, excess in zip(feed_trips, surprisal - surprisal.mean()):
                scores[trip[0]] += excess
            if num_other_trips := len(region_trips) - len(feed_trips):
                for value, count in feed_counts.items():
                    ratio = (
                        likelihood[value]
                        * (num_other_trips + 1)
                        / (region_counts[value] - count + pseudocount)
                    )
                    divergences[feed] += (
                        np.log2(ratio) * count / (len(feed_trips) + prior)
                    )
    return scores, divergences
