"""Near-duplicate detection for embeddings using cross-polytope LSH (Andoni et al., NeurIPS 2015).

Each hash rotates a vector with three rounds of random sign flips and a fast Hadamard transform,
then encodes the axis and sign of its largest coordinate. Several hashes combine into the vector's
primary bucket in each table, and multi-probe LSH adds the next closest buckets. Vectors that
collide in a bucket are verified by exact cosine similarity, so there are no false positives.

Candidate pairs exist only within a task, as the product of two tiles of bounded size. Each task
emits only per-vector link counts and a spanning forest.

Dense clusters of nearly identical vectors skip pairwise comparison. Vectors within half the
threshold angle of a pivot form a core, whose members are all linked by the triangle inequality.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tripyard.llm.arrays import lengths_to_offsets, splitmix64
from tripyard.llm.documents import numbered, with_components
from tripyard.operators.joins import lookup_join, get_shuffle_partitions
from tripyard.operators.kernels import to_stars
from tripyard.sources.scratch import materialize, materialize_with_metrics

_DIGEST_COLUMNS = ["digest_a", "digest_b"]
_ROUNDS = 3
_MIN_WIDTH = 64
_AXES_PROBED = 3
_COORDINATES_PER_BATCH = 1 << 18
_BUCKET_KEY = ["within", "bucket"]
# Tightens the core threshold so that rounding errors cannot create a false link.
_CORE_MARGIN = 1e-9


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters for candidate generation.

    The defaults give over 99.9% recall at cosine 0.98, with two million buckets per table for each
    group. Add a hash for every 128-fold increase in vectors, and add tables for a lower threshold.
    """

    tables: int = 6
    hashes: int = 3
    probes: int = 4
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the primary bucket, then the next most likely ones, for each vector and table."""
        rotated = self._rotate(_rescale_vectors(vectors).astype(np.float32))
        axes = np.argsort(-np.abs(rotated), axis=-1)[..., :_AXES_PROBED]
        top_coords = np.take_along_axis(rotated, axes, axis=-1)
        vertices = 2 * axes + (top_coords < 0)
        axis_costs = (np.abs(top_coords[..., :1]) - np.abs(top_coords)) ** 2

        candidates = np.array(list(product(range(_AXES_PROBED), repeat=self.hashes)))
        costs = axis_costs[..., np.arange(self.hashes), candidates].sum(axis=-1)
        best_probes = candidates[
            np.argsort(costs, axis=-1, kind="stable")[..., : self.probes]
        ]
        keys = splitmix64(vectors.shape[1] * self.tables + np.arange(self.tables))[
            :, None
        ]
        for index in range(self.hashes):
            keys = splitmix64(
                keys
                ^ np.take_along_axis(vertices[:, :, index], best_probes[..., index], -1)
            )
        return keys

    def _rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Pad vectors to a power of two and rotate. Output axes: vector, table, hash, coordinate."""
        width = max(_MIN_WIDTH, 1 << (vectors.shape[1] - 1).bit_length())
        shape = (_ROUNDS, width, self.tables, self.hashes, 1)
        rotated = np.pad(vectors.T, [(0, width - vectors.shape[1]), (0, 0)])[
            :, None, None, :
        ]
        for signs in np.random.default_rng(self.seed).choice(
            np.float32([-1, 1]), shape
        ):
            rotated = hadamard_transform(rotated * signs)
        return np.ascontiguousarray(rotated.transpose(3, 1, 2, 0))


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along the first axis in log2(length) steps."""
    result = np.ascontiguousarray(values * len(values) ** -0.5)
    for step in range(len(values).bit_length() - 1):
        halves = result.reshape(1 << step, 2, -1)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return result


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    lsh: LshConfig = LshConfig(),
    tile_size: int = 512,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least ``threshold``, in double precision.

    If ``within`` is set, only rows with the same non-null value in that column are compared. Returns
    one row per input row with ``vec_id``, ``n_links`` (links to other rows), ``component_id`` (the
    minimum id in the connected component) and ``kept`` (true for exactly one row per component).

    Null, empty and zero vectors are never linked, nor are vectors with null or non-finite values or
    pairs of different lengths. Identical vectors, including duplicate rows, are deduplicated before
    comparison and are all linked to each other. ``component_id`` is null only if every id in the
    component is null. Other columns are ignored, and empty input produces empty output.
    """
    vector = col("embedding")
    group = col(within) if within else lit(0)
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    is_valid = group.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    df = vectors.select(
        "vec_id", group.alias("within"), when(is_valid, vector).alias("vector")
    )
    digests = {
        name: xxhash64(lit(name), "within", "vector") for name in _DIGEST_COLUMNS
    }
    df = numbered(df.withColumns(digests))

    by_vector = df.dropna(subset="vector").groupBy(*_DIGEST_COLUMNS, "within", "vector")
    nodes = by_vector.agg(F.min("row").alias("node"), count("*").alias("copies"))
    buckets = arrow_udf(_make_bucket_function(lsh), "array<long>")("vector")
    nodes = materialize_with_metrics(nodes.withColumn("buckets", buckets))
    nodes_with_cores = _with_cores(nodes.rows, lsh, threshold, tile_size)
    verify = partial(_verify_cells, tables=lsh.tables, threshold=threshold)
    edges = _cells(nodes_with_cores, lsh, tile_size).mapInArrow(
        verify, "a long, b long, links long"
    )
    edges = materialize(edges.unionByName(_build_core_links(nodes_with_cores)))

    degrees = materialize_with_metrics(
        edges.groupBy(col("a").alias("node")).agg(F.sum("links").alias("links"))
    )
    members = df.select("vec_id", "row", *_DIGEST_COLUMNS)
    members = lookup_join(
        members,
        nodes.select(*_DIGEST_COLUMNS, "node", "copies"),
        _DIGEST_COLUMNS,
        "left",
    )
    members = members.withColumn("node", coalesce("node", "row"))
    n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))
    members = materialize(
        lookup_join(members, degrees, ["node"], "left").withColumn("n_links", n_links)
    )
    grouped = with_components(
        members, "node", edges.where("a != b"), "vec_id", _DIGEST_COLUMNS[0]
    )
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector losslessly by a power of two to prevent overflow when squaring."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(float), -exponents)


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _make_bucket_function(lsh: LshConfig):
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        buckets_per_vector = lsh.tables * min(lsh.probes, _AXES_PROBED**lsh.hashes)
        buckets = np.zeros((len(vectors), buckets_per_vector), np.int64)
        for length in np.unique(lengths).tolist():
            indices = np.flatnonzero(lengths == length)
            num_coords = (
                len(indices) * max(length, _MIN_WIDTH) * lsh.tables * lsh.hashes
            )
            num_chunks = min(len(indices), num_coords // _COORDINATES_PER_BATCH + 1)
            for chunk in np.array_split(indices, num_chunks):
                buckets[chunk] = lsh.buckets(_to_matrix(vectors.take(chunk))).reshape(
                    len(chunk), -1
                )
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * buckets_per_vector
        return pa.ListArray.from_arrays(offsets, buckets.ravel())

    return compute_buckets


def _cosine_similarities(left: pa.Array, right: pa.Array) -> pa.Array:
    lengths = left.value_lengths().to_numpy()
    similarities = np.zeros(len(left))
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        a, b = (
            _rescale_vectors(_to_matrix(side.take(indices))) for side in (left, right)
        )
        similarities[indices] = np.vecdot(a, b) / np.sqrt(
            np.vecdot(a, a) * np.vecdot(b, b)
        )
    return pa.array(similarities)


def _with_cores(
    nodes: DataFrame, lsh: LshConfig, threshold: float, tile_size: int
) -> DataFrame:
    """Add ``core``: the node id of a pivot within half the threshold angle, or null if none.

    Each first-table bucket larger than a tile gets one pivot. A vector checks the pivots of all its
    probed buckets and prefers the largest bucket, so a cluster on a bucket boundary is not split.
    """
    by_bucket = nodes.withColumn("bucket", col("buckets")[0]).groupBy(*_BUCKET_KEY)
    sizes = by_bucket.agg(
        count("*").alias("size"), min_by("node", _DIGEST_COLUMNS[0]).alias("core")
    )
    oversized = materialize_with_metrics(sizes.where(col("size") > tile_size))
    if not oversized.count:
        return nodes.withColumn("core", lit(None).cast("long"))
    pivots = materialize_with_metrics(
        lookup_join(
            nodes.select("node", "vector").toDF("core", "pivot"), oversized, ["core"]
        )
    )
    probed_bucket = explode(F.slice("buckets", 1, lsh.probes)).alias("bucket")
    candidates = lookup_join(
        nodes.select("node", "within", "vector", probed_bucket), pivots, _BUCKET_KEY
    )
    core_threshold = (max(1 + threshold, 0) / 2) ** 0.5 + _CORE_MARGIN
    matches = candidates.where(
        arrow_udf(_cosine_similarities, "double")("vector", "pivot") >= core_threshold
    )
    cores = matches.groupBy("node").agg(
        max_by("core", struct("size", "bucket")).alias("core")
    )
    return materialize(nodes.join(cores, "node", "left"))


def _build_core_links(nodes: DataFrame) -> DataFrame:
    """Link each core member ``a`` to its pivot ``b`` and count its ``links`` to other members."""
    members = nodes.dropna(subset="core").select("node", "core", "copies")
    totals = materialize_with_metrics(
        members.groupBy("core").agg(F.sum("copies").alias("total"))
    )
    link_count = col("total") - col("copies")
    return (
        lookup_join(members, totals, ["core"])
        .select("node", "core", link_count)
        .toDF("a", "b", "links")
    )


def _find_candidate_buckets(probes: DataFrame, tile_size: int) -> DataFrame:
    """Return buckets with candidate pairs, and tile counts for their ``main_core`` and other nodes."""
    has_primary = F.max("at_home").alias("used")
    bucket_sizes = probes.groupBy(*_BUCKET_KEY).agg(
        count("*").alias("size"), has_primary
    )
    core_sizes = probes.dropna(subset="core").groupBy(*_BUCKET_KEY, "core").count()
    main_cores = core_sizes.groupBy(*_BUCKET_KEY).agg(
        F.max(struct("count", "core")).alias("largest")
    )
    main_core_size = coalesce("largest.count", lit(0))
    candidates = bucket_sizes.where(col("used") & (col("size") > 1)).join(
        main_cores, _BUCKET_KEY, "left"
    )
    return candidates.where(col("size") > main_core_size).select(
        *_BUCKET_KEY,
        col("largest.core").alias("main_core"),
        ceil(main_core_size / tile_size).alias("core_tiles"),
        ceil((col("size") - main_core_size) / tile_size).alias("loose_tiles"),
    )


def _cells(nodes: DataFrame, lsh: LshConfig, tile_size: int) -> DataFrame:
    """Collect the ``members`` of each cell, which is a pair of tiles in a candidate bucket.

    Bucket sizes are computed from ids only, so the many vectors without a collision are not
    replicated. Tiles of a bucket's largest core are paired only with tiles outside that core.
    """
    num_probes = size("buckets") / lsh.tables
    probes = nodes.select(
        "node", "core", "within", num_probes.alias("probes"), posexplode("buckets")
    )
    probes = probes.select(
        "node",
        "core",
        "within",
        col("col").alias("bucket"),
        floor(col("pos") / col("probes")).alias("table"),
        (col("pos") % col("probes") == 0).alias("at_home"),
    )
    candidates = lookup_join(
        probes,
        materialize_with_metrics(_find_candidate_buckets(probes, tile_size)),
        _BUCKET_KEY,
    )
    candidates = candidates.join(
        nodes.select("node", "copies", "vector", "buckets"), "node"
    )

    in_core = col("core") == col("main_core")
    node_hash = xxhash64("node")
    other_tiles = col("loose_tiles")
    core_tiles = col("core_tiles")
    tile = when(in_core, other_tiles + pmod(node_hash, core_tiles)).otherwise(
        pmod(node_hash, other_tiles)
    )
    paired_tiles = sequence(
        lit(0), when(in_core, other_tiles).otherwise(other_tiles + core_tiles) - 1
    )
    candidates = candidates.withColumn("tile", tile).withColumn(
        "partner", explode(paired_tiles)
    )
    tile_cols = "tile", "partner"
    candidates = candidates.withColumns(
        {"low": least(*tile_cols), "high": greatest(*tile_cols)}
    )
    cell_key = [*_BUCKET_KEY, "table", "low", "high"]
    core_id = coalesce("core", -1 - col("node")).alias("core")
    member = struct("node", core_id, "copies", "tile", "at_home", "vector", "buckets")
    partitioned = candidates.repartition(
        get_shuffle_partitions(candidates.sparkSession), *cell_key
    )
    cells = partitioned.groupBy(*cell_key).agg(collect_list(member).alias("members"))
    return cells.select(
        "table", (col("low") == col("high")).alias("one_tile"), "members"
    )


def _verify_cells(
    batches: Iterator[pa.RecordBatch], tables: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield the new ``links`` and minimum reachable node ``b`` for each linked node ``a`` in a cell."""
    for batch in batches:
        members = batch["members"].flatten()
        offsets = lengths_to_offsets(batch["members"].value_lengths().to_numpy())
        cells = zip(
            batch["table"].to_pylist(),
            batch["one_tile"].to_pylist(),
            offsets,
            offsets[1:],
        )
        pairs_by_cell = (
            start
            + _find_new_pairs(
                members[start:end], table, tables, is_single_tile, threshold
            )
            for table, is_single_tile, start, end in cells
        )
        nodes, copies = (members.field(name).to_numpy() for name in ("node", "copies"))
        link_counts = np.zeros(len(nodes), np.int64)

        def count_and_build_edges(pairs: np.ndarray) -> pd.DataFrame:
            np.add.at(link_counts, pairs.ravel(), copies[pairs[::-1].ravel()])
            return pd.DataFrame(nodes[pairs.T], columns=["a", "b"])

        for forest in to_stars(
            (count_and_build_edges(pairs) for pairs in pairs_by_cell if pairs.size),
            len(nodes),
        ):
            yield pa.RecordBatch.from_pandas(
                forest.assign(links=0), preserve_index=False
            )
        linked = np.flatnonzero(link_counts)
        yield pa.record_batch(
            {"a": nodes[linked], "b": nodes[linked], "links": link_counts[linked]}
        )


def _find_new_pairs(
    members: pa.StructArray,
    table: int,
    tables: int,
    is_single_tile: bool,
    threshold: float,
) -> np.ndarray:
    """Return verified pairs that first collide in this cell, as two rows of indices into ``members``.

    Members for which this is the primary bucket are compared against all members. Each member has
    its full bucket list, so a task can skip pairs that another cell counts. Pairs within a core are
    excluded from every cell.
    """
    nodes, cores, tiles = (
        members.field(name).to_numpy() for name in ("node", "core", "tile")
    )
    primaries = np.flatnonzero(members.field("at_home").to_numpy(zero_copy_only=False))
    vectors = _rescale_vectors(_to_matrix(members.field("vector")))
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    is_similar = (
        vectors[primaries] @ vectors.T / np.sqrt(sq_norms[primaries, None] * sq_norms)
        >= threshold
    )
    sides = nodes if is_single_tile else tiles
    primary, probe = np.nonzero(
        is_similar
        & (sides[primaries, None] != sides)
        & (cores[primaries, None] != cores)
    )
    pairs = np.stack([primaries[primary], probe])

    buckets = _to_matrix(members.field("buckets")).reshape(len(members), tables, -1)

    def collides(primary: np.ndarray, probe: np.ndarray, table: int) -> np.ndarray:
        return (buckets[probe, table] == buckets[primary, table, :1]).any(axis=1)

    for earlier_table in range(table):
        pairs = pairs[:, ~collides(*pairs, earlier_table)]
        pairs = pairs[:, ~collides(*pairs[::-1], earlier_table)]
    return pairs[
        :, (nodes[pairs[0]] < nodes[pairs[1]]) | ~collides(*pairs[::-1], table)
    ]
