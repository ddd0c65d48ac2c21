"""A split-block Bloom filter stored as a table, so it can scale beyond a single machine.

Each key hashes to one row of four 64-bit words and sets two bits in each. At 16 keys per row, the
filter uses at most 2.5 bytes per key and has a false positive rate of about 1 in 700.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit, pmod, xxhash64

from tripyard.functions.keys import all_of, key_hash
from tripyard.operators.joins import lookup_join
from tripyard.schemas import LONG, schema
from tripyard.sources.scratch import Stored, measure

_KEYS_PER_BLOCK = 16
# Size of one row in a broadcast hash table.
_BYTES_PER_BLOCK = 64
_WORDS = tuple(f"word_{index}" for index in range(4))

FILTER_SCHEMA = schema(blocks=LONG, block=LONG, **dict.fromkeys(_WORDS, LONG))


def filter_size_bytes(capacity: int) -> int:
    """Return the maximum in-memory size, in bytes, of a filter for ``capacity`` keys."""
    return _num_blocks(capacity) * _BYTES_PER_BLOCK


def build_filter(rows: DataFrame, key: Sequence[str], capacity: int) -> DataFrame:
    """Build a Bloom filter over the ``key`` columns, sized for ``capacity`` distinct keys."""
    blocks = _num_blocks(capacity)
    words = [bit_or(_bits(index)).alias(word) for index, word in enumerate(_WORDS)]
    filter_df = _with_filter_positions(rows, key, blocks).groupBy("block").agg(*words)
    return filter_df.withColumn("blocks", lit(blocks).cast("long"))


def probe_filter(
    rows: DataFrame, key: Sequence[str], filter_df: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: true for every key in ``filter_df`` and for rare false positives."""
    first_block = filter_df.select("blocks").first()
    hashed = _with_filter_positions(rows, key, first_block.blocks if first_block else 1)
    joined = lookup_join(hashed, measure(filter_df.drop("blocks")), ["block"], "left")
    return joined.select(
        *rows.columns, coalesce(_might_contain(), lit(False)).alias(output_col)
    )


def sift(
    rows: DataFrame, wanted: DataFrame, key: Sequence[str], capacity: int
) -> DataFrame:
    """Semi-join ``rows`` to ``wanted`` (at most ``capacity`` keys), with rare false positives."""
    blocks = _num_blocks(capacity)
    filter_df = build_filter(wanted, key, capacity).drop("blocks")
    lookup = Stored(filter_df, blocks, filter_size_bytes(capacity))
    candidates = lookup_join(
        _with_filter_positions(rows, key, blocks),
        lookup,
        ["block"],
        "left_semi",
        _might_contain(),
    )
    return candidates.select(*rows.columns)


def _num_blocks(capacity: int) -> int:
    return capacity // _KEYS_PER_BLOCK + 1


def _with_filter_positions(
    rows: DataFrame, key: Sequence[str], blocks: int
) -> DataFrame:
    hash_col = col("_key_hash")
    positions = {"block": pmod(hash_col, lit(blocks)), "_picks": xxhash64(hash_col)}
    return rows.withColumn("_key_hash", key_hash(key)).withColumns(positions)


def _might_contain() -> Column:
    return all_of(
        col(word).bitwiseAND(_bits(index)) == _bits(index)
        for index, word in enumerate(_WORDS)
    )


def _bits(index: int) -> Column:
    """Return a key's two-bit mask for a word; each position uses six bits of its second hash."""
    positions = (
        f"int(shiftright(_picks, {6 * i}) & 63)" for i in (2 * index, 2 * index + 1)
    )
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))
