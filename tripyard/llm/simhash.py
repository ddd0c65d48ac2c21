"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and exact tiled comparison.

A tile holds distinct fingerprints with the same popcount. The popcount difference is a lower bound
on the Hamming distance, so tile pairs whose popcounts differ by more than the radius are pruned.
The remaining pairs are compared exhaustively using XOR and bit count.

Pruning alone would leave almost half of all pairs, so tiles are built per bucket (the ``lane``
column). Fingerprints within radius r match on at least k of any r + k disjoint bit bands, and a
bucket holds those that match on the same k. Bucket keys use more bits as the corpus grows, which
keeps buckets small without missing any matches.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)
from xxhash import xxh64_digest

from tripyard.llm import documents
from tripyard.llm.tasks import annotate
from tripyard.operators.components import EDGES_PER_TASK
from tripyard.operators.joins import lookup_join, get_shuffle_partitions
from tripyard.operators.kernels import to_stars
from tripyard.sources.scratch import Stored, materialize, materialize_with_metrics

_SHINGLES_PER_BATCH = 1 << 15
_PAIRS_PER_BATCH = 1 << 16
_MIN_BAND_BITS = 3
_MAX_MASKS = 64


def with_fingerprint(
    docs: DataFrame, shingle_words: int = 3, seed: int = 42
) -> DataFrame:
    """Add or replace ``fingerprint``, the SimHash of the full ``text`` as a signed long.

    A bit is set if it is set in over half of the shingles' XXH64 hashes. A shingle is
    ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces; repeated shingles
    count each time. Shorter texts form a single shingle. Null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: list[bytes]) -> dict:
        return {
            "fingerprint": [
                _compute_fingerprint(text, shingle_words, seed) for text in texts
            ]
        }

    return annotate(docs, compute_fingerprints, "fingerprint long")


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tile_size: int = 16384
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``radius`` bits.

    Returns one row per input row with ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id``
    (the group's lowest id) and ``kept``. Exactly one row per group is kept, even with duplicate ids
    or rows. Null and empty texts are duplicates of each other. Null ids are grouped but ignored
    when choosing ``component_id``. Other columns are ignored, and empty input gives empty output.
    """
    hashed_df = documents.with_text_hash(docs.select("doc_id", "text"))
    fingerprinted_df = documents.numbered(
        with_fingerprint(hashed_df, shingle_words).drop("text")
    )
    distinct_fingerprints = materialize_with_metrics(
        fingerprinted_df.select("fingerprint").distinct()
    )
    # Materialize so that no task needs two Python workers for tile comparison and component search.
    edges = materialize(link_fingerprints(distinct_fingerprints, radius, tile_size))
    return documents.with_components(
        fingerprinted_df, "fingerprint", edges, "doc_id", "text_hash"
    ).drop("row")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``group_near_duplicates`` group, with all columns."""
    return documents.filter_kept_documents(
        docs, group_near_duplicates(docs, shingle_words, radius)
    )


def link_fingerprints(fingerprints: Stored, radius: int, tile_size: int) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints.

    The edges form the same connected components as all pairs within Hamming distance ``radius``.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63 bits")
    target_bits = max(_MIN_BAND_BITS, (fingerprints.count // tile_size).bit_length())
    masks = (
        np.array(build_band_masks(radius, target_bits), np.uint64)
        .view(np.int64)
        .tolist()
    )
    bucket_ids = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    bucketed_df = fingerprints.rows.select(
        "fingerprint",
        bit_count("fingerprint").alias("population"),
        explode(array(*bucket_ids)).alias("lane"),
    )

    group_keys = ["lane", "population"]
    tile_keys = ["lane", "population", "slot"]
    tile_counts = materialize_with_metrics(
        bucketed_df.groupBy(*group_keys).agg(
            ceil(count("*") / tile_size).alias("slots")
        )
    )
    tiles = (
        lookup_join(bucketed_df, tile_counts, group_keys)
        .withColumn("slot", pmod(xxhash64("fingerprint"), col("slots")))
        .groupBy(*tile_keys)
        .agg(collect_list("fingerprint").alias("hosts"))
    )
    candidates = tiles.select(
        "lane",
        col("slot").alias("own_slot"),
        col("hosts").alias("guests"),
        posexplode(sequence("population", col("population") + radius)),
    ).withColumnsRenamed({"pos": "gap", "col": "population"})
    first_slot = when(col("gap") == 0, col("own_slot")).otherwise(0)
    probes = lookup_join(candidates, tile_counts, group_keys).select(
        *group_keys,
        "guests",
        explode(sequence(first_slot, col("slots") - 1)).alias("slot")
    )
    # Tiles are small but CPU-intensive, so their partitions must not be coalesced by size.
    num_partitions = get_shuffle_partitions(tiles.sparkSession)
    tile_pairs = (
        probes.repartition(num_partitions, *tile_keys)
        .join(tiles, tile_keys)
        .select("guests", "hosts")
    )
    return tile_pairs.mapInPandas(partial(_link_tiles, radius=radius), "a long, b long")


def build_band_masks(radius: int, target_bits: int) -> list[int]:
    """Build masks such that any two fingerprints within ``radius`` match under at least one.

    Each mask combines the fewest bands needed to cover ``target_bits`` bits. Fingerprints are
    replicated once per mask, so masks cover fewer bits if needed to stay within ``_MAX_MASKS``.
    """
    bands_per_mask = 1
    while bands_per_mask * (64 // (radius + bands_per_mask)) < target_bits:
        if comb(radius + bands_per_mask + 1, radius) > _MAX_MASKS:
            break
        bands_per_mask += 1
    width = min(64 // (radius + bands_per_mask), -(-target_bits // bands_per_mask))
    bands = [
        ((1 << width) - 1) << index * width for index in range(radius + bands_per_mask)
    ]
    return list(map(sum, combinations(bands, bands_per_mask)))


def _compute_fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        shifted_words = [
            words[offset : offset + _SHINGLES_PER_BATCH]
            for offset in range(start, start + width)
        ]
        digests = b"".join(
            map(xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(seed))
        )
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _link_tiles(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Incrementally reduce matches to a spanning forest, so dense groups do not emit all pairs."""
    for batch in batches:
        for left, right in zip(batch["guests"], batch["hosts"]):
            yield from to_stars(
                _find_matching_pairs(left, right, radius), EDGES_PER_TASK
            )


def _find_matching_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[pd.DataFrame]:
    chunk_size = max(1, _PAIRS_PER_BATCH // len(right))
    for start in range(0, len(left), chunk_size):
        left_chunk = left[start : start + chunk_size]
        distances = np.bitwise_count((left_chunk[:, None] ^ right).view(np.uint64))
        left_indices, right_indices = np.divmod(
            np.flatnonzero((distances <= radius) & (distances > 0)), len(right)
        )
        if len(left_indices):
            yield pd.DataFrame(
                {"a": left_chunk[left_indices], "b": right[right_indices]}
            )
