"""Numeric kernels that run in Python workers on bounded chunks of data.

The module is pickled by value and shipped with its tasks, so executors need only numpy and pandas.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def to_stars(batches: Iterator[pd.DataFrame], limit: int) -> Iterator[pd.DataFrame]:
    """Replace edges ``a``-``b`` with one edge from each node to the minimum node in its component.

    Buffers about ``limit`` edges at a time. The result is final if all edges fit in one buffer.
    """
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(batch[["a", "b"]].to_numpy(np.int64))
        if sum(map(len, buffer)) > limit:
            yield _star_edges(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield _star_edges(np.concatenate(buffer))


def label_components(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node, indexed from 0, with the minimum node in its connected component."""
    root = np.arange(num_nodes)
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
    return root


def _star_edges(edges: np.ndarray) -> pd.DataFrame:
    nodes, node_indices = np.unique(edges, return_inverse=True)
    root = label_components(node_indices.reshape(edges.shape), len(nodes))
    is_leaf = root != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[is_leaf], "b": nodes[root[is_leaf]]})


def walk_block(
    state: pd.DataFrame, edges: pd.DataFrame, tolerance: float
) -> pd.DataFrame:
    """Propagate a block's residual mass (``waiting``) along its edges and accumulate ``visits``.

    Mass that crosses into another block is returned as that block's residual.
    """
    state = state.groupby(["block", "node"], as_index=False).sum()
    nodes = pd.Index(state["node"])
    edges = edges[edges["source"].isin(nodes)]
    is_internal = edges["target_block"] == edges["block"]
    internal = edges[is_internal]
    external = edges[~is_internal]
    source = nodes.get_indexer(internal["source"])
    target = nodes.get_indexer(internal["target"])
    probability = internal["share"].to_numpy(float)
    residual = state["waiting"].to_numpy(float)
    visits = np.zeros(len(nodes))
    while (residual > tolerance).any():
        visits += residual
        residual = np.bincount(target, probability * residual[source], len(nodes))
    outflow = external["share"] * visits[nodes.get_indexer(external["source"])]
    outflow_by_target = outflow.groupby(
        [external["target_block"], external["target"]]
    ).sum()
    remote_state = outflow_by_target.rename_axis(["block", "node"]).reset_index(
        name="waiting"
    )
    local_state = state.assign(visits=state["visits"] + visits, waiting=residual)
    return pd.concat([local_state, remote_state.assign(visits=0.0)], ignore_index=True)


def fit_centroids(
    vectors: np.ndarray,
    weights: np.ndarray,
    k: int,
    seed: int,
    max_iterations: int = 100,
) -> np.ndarray:
    """Fit up to ``k`` centroids to weighted points with k-means++ seeding and Lloyd's algorithm."""
    rng = np.random.default_rng(seed)
    centroids, seed_weights = vectors[:0], weights
    while len(centroids) < k and seed_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(vectors, p=seed_weights / seed_weights.sum())]
        )
        seed_weights = weights * _squared_distances(vectors, centroids).min(axis=1)
    labels = None
    for _ in range(max_iterations):
        previous_labels = labels
        labels = _squared_distances(vectors, centroids).argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        member_weights = (np.unique(labels)[:, None] == labels) * weights
        centroids = member_weights @ vectors / member_weights.sum(axis=1, keepdims=True)
    return centroids


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    offsets = vectors[:, None, :] - centroids[None, :, :]
    return np.einsum("ijk,ijk->ij", offsets, offsets)
