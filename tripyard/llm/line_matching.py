"""Match each distinct line in a parse tree leaf to a template shared by enough distinct texts.

Lines share a template with wildcards at every position where they differ, provided that no line
has more tokens masked than the similarity threshold allows. There is no other limit on the number
or position of wildcards. Two lines that share a template are neighbors (``relatives``).

A line matches too many templates to enumerate, but one is enough to classify it. Each line
therefore searches its neighbors for a group that covers enough texts, preferring a group with a
text earlier than its own. The search is exhaustive, so the result does not depend on row order or
partitioning.

Large leaves are split into tiles. Near-duplicates are resolved within their own tile. The remaining
lines are compared with every tile of the leaf, then with their combined neighbors from all tiles.
"""

from collections.abc import Iterator
from fractions import Fraction
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    first,
    flatten,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tripyard.llm.tasks import (
    CHUNK_BYTES,
    chunk_by_size,
    materialize_pass,
    release_memory,
)
from tripyard.operators.joins import lookup_join
from tripyard.sources.scratch import Stored, materialize, materialize_with_metrics

WILDCARD = 0

_TILE_LINES = 256
_TILE_TOKENS = 1 << 16
_MEMBER_COLUMNS = ("variant", "first", "texts", "needed", "hashes")
_MATCH_COLUMNS = ("leaf", "variant", "first", "template", "preceded")


def find_shared_templates(
    lines: DataFrame, variants: DataFrame, similarity: float
) -> DataFrame:
    """Return at least one ``template`` for each variant that recurs together with other variants.

    ``variants`` holds each distinct line's ``first`` text, the number of texts ``needed``, and its
    own ``texts``, capped at that number. ``preceded`` flags a template that occurs in a text earlier
    than the variant's first. If the variant matches any such template, one of them is returned.
    """
    tile_count = greatest(count("*") / _TILE_LINES, F.sum("tokens") / _TILE_TOKENS)
    is_candidate = (count("*") > 1) & (F.sum(size("texts")) >= F.min("needed"))
    leaf_stats = variants.groupBy("leaf").agg(
        ceil(tile_count).alias("tiles"), is_candidate.alias("promising")
    )
    leaves = materialize_with_metrics(leaf_stats.where("promising").drop("promising"))
    local_matches = _find_similar_lines(
        _group_by_tile(_get_leaf_members(lines, variants, leaves), "known"), similarity
    )
    multi_tile_leaves = leaves.where(col("tiles") > 1)
    if multi_tile_leaves.rows.isEmpty():
        return local_matches.select(*_MATCH_COLUMNS)

    members = materialize(_get_leaf_members(lines, variants, multi_tile_leaves))
    unresolved = members.join(local_matches.where("preceded"), "variant", "left_anti")
    all_tiles = explode(sequence(lit(0), col("tiles") - 1))
    replicated_queries = _group_by_tile(unresolved, "visitors").withColumn(
        "tile", all_tiles
    )
    tile_pairs = replicated_queries.join(
        _group_by_tile(members, "known"), ["leaf", "tiles", "tile"]
    )
    cross_tile_matches = _find_similar_lines(
        tile_pairs, similarity, with_relatives=True
    )

    can_improve = ~F.max("preceded") & (F.max("has_earlier") | (count("template") == 0))
    pending_variants = (
        cross_tile_matches.groupBy("variant")
        .agg(can_improve.alias("open"))
        .where("open")
    )
    pending_matches = cross_tile_matches.join(pending_variants, "variant", "left_semi")
    neighbors = pending_matches.groupBy("variant").agg(
        flatten(collect_list("relatives")).alias("known")
    )
    variant_queries = members.select(
        "leaf", "variant", array(struct(*_MEMBER_COLUMNS)).alias("visitors")
    )
    leaf_matches = _find_similar_lines(
        variant_queries.join(neighbors, "variant"), similarity
    )
    return (
        local_matches.union(cross_tile_matches)
        .union(leaf_matches)
        .dropna(subset="template")
        .select(*_MATCH_COLUMNS)
    )


def _get_leaf_members(
    lines: DataFrame, variants: DataFrame, leaves: Stored
) -> DataFrame:
    """Return the variants in the given leaves, with their token hashes and assigned tile."""
    leaf_lines = lookup_join(lines, leaves, ["leaf"], "left_semi")
    hashes = leaf_lines.groupBy("variant").agg(first("hashes").alias("hashes"))
    members = lookup_join(variants, leaves, ["leaf"]).join(hashes, "variant")
    return members.withColumn("tile", pmod("variant", "tiles"))


def _group_by_tile(members: DataFrame, name: str) -> DataFrame:
    member_list = collect_list(struct(*_MEMBER_COLUMNS)).alias(name)
    return members.groupBy("leaf", "tiles", "tile").agg(member_list)


def _find_similar_lines(
    tiles: DataFrame, similarity: float, with_relatives: bool = False
) -> DataFrame:
    """Return one row for each query line in ``visitors`` that has a neighbor in ``known``.

    If there is no ``visitors`` column, the ``known`` lines are compared with each other.
    """
    schema = tiles.select(
        "leaf",
        col("known")[0]["variant"].alias("variant"),
        col("known")[0]["first"].alias("first"),
        lit(None).cast("binary").alias("template"),
        lit(False).alias("preceded"),
        lit(False).alias("has_earlier"),
        col("known").alias("relatives"),
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    max_diff_ratio = 1 - Fraction(str(similarity))

    def estimate_bytes(match: dict) -> int:
        return len(match["hashes"]) * (1 + len(match["relatives"])) + 1000

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        matches = (
            match
            for row in rows
            for match in _match_tile_lines(row, max_diff_ratio, with_relatives)
        )
        for chunk in chunk_by_size(matches, estimate_bytes, CHUNK_BYTES):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)
        release_memory()

    return materialize_pass(tiles.mapInArrow(match_batches, schema))


def _match_tile_lines(
    tile: dict, share: Fraction, with_relatives: bool
) -> Iterator[dict]:
    candidates = sorted(tile["known"], key=itemgetter("variant"))
    hashes = np.frombuffer(b"".join(line["hashes"] for line in candidates), np.uint32)
    hashes = hashes.reshape(len(candidates), -1)
    is_word = hashes != WILDCARD
    max_distance = hashes.shape[1] * share.numerator // share.denominator
    for line in tile.get("visitors", candidates):
        line_hashes = np.frombuffer(line["hashes"], np.uint32)
        differs = hashes != line_hashes
        line_word_mask = line_hashes != WILDCARD
        distances = np.maximum(
            (differs & line_word_mask).sum(axis=1), (differs & is_word).sum(axis=1)
        )
        neighbor_indices = np.flatnonzero(distances <= max_distance).tolist()
        neighbor_indices = [
            i for i in neighbor_indices if candidates[i]["variant"] != line["variant"]
        ]
        if not neighbor_indices:
            continue
        earlier_indices = {
            i for i in neighbor_indices if _rank(candidates[i]) < _rank(line)
        }
        neighbor_indices.sort(key=lambda i: (i not in earlier_indices, distances[i]))
        neighbors = [candidates[i] for i in neighbor_indices]
        search_args = (
            line,
            line_word_mask,
            neighbors,
            differs[neighbor_indices],
            is_word[neighbor_indices],
            max_distance,
        )
        wildcard_mask = _find_wildcard_positions(
            *search_args, openers=len(earlier_indices)
        )
        preceded = wildcard_mask is not None
        if not preceded:
            wildcard_mask = _find_wildcard_positions(
                *search_args, openers=len(neighbor_indices)
            )
        yield line | {
            "leaf": tile["leaf"],
            "template": (
                None
                if wildcard_mask is None
                else np.where(wildcard_mask, WILDCARD, line_hashes).tobytes()
            ),
            "preceded": preceded,
            "has_earlier": bool(earlier_indices),
            "relatives": neighbors if with_relatives and not preceded else [],
        }


def _rank(line: dict) -> tuple:
    return tuple(line["first"].values())


def _find_wildcard_positions(
    line: dict,
    line_word_mask: np.ndarray,
    relatives: list[dict],
    differs: np.ndarray,
    is_word: np.ndarray,
    max_distance: int,
    openers: int,
) -> np.ndarray | None:
    """Return the wildcard mask of a group that covers enough texts, or None if there is none.

    The group must contain ``line`` and one of the first ``openers`` entries of ``relatives``. Every
    subset of a group also shares a template, so a depth-first search adds one neighbor at a time,
    skipping neighbors that contribute no new text.
    """
    initial_state = np.zeros_like(line_word_mask), [line_word_mask], set(line["texts"])
    stack = [(*initial_state, np.arange(len(relatives)), openers)]
    while stack:
        wildcard_mask, word_masks, texts, candidates, branches_left = stack.pop()
        if not branches_left:
            continue
        current, remaining = candidates[0], candidates[1:]
        stack.append((wildcard_mask, word_masks, texts, remaining, branches_left - 1))
        wildcard_mask, word_masks = wildcard_mask | differs[current], [
            *word_masks,
            is_word[current],
        ]
        texts = texts.union(relatives[current]["texts"])
        if len(texts) >= line["needed"]:
            return wildcard_mask
        merged_masks = wildcard_mask | differs[remaining]
        distances = np.max(
            [
                (merged_masks & mask).sum(axis=1)
                for mask in [*word_masks, is_word[remaining]]
            ],
            axis=0,
        )
        viable = [
            i
            for i in remaining[distances <= max_distance]
            if set(relatives[i]["texts"]) - texts
        ]
        if len(texts.union(*(relatives[i]["texts"] for i in viable))) >= line["needed"]:
            stack.append(
                (wildcard_mask, word_masks, texts, np.array(viable), len(viable))
            )
    return None
