"""Pack documents into training sequences, in order, using dynamic programming.

Document tokens are concatenated into one stream. Cuts are free between documents, penalized between
sentences, and penalized more inside an overlong sentence. The cuts that minimize padding plus
penalties are found in linear time, one run (a chunk of a few megabytes of text) at a time.
"""

from collections import Counter, deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    length,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from tripyard.llm.arrays import slices
from tripyard.llm.tasks import iter_arrow_values, chunk_by_size, cache_per_worker
from tripyard.llm.vocabularies import (
    TOKEN_ID_DTYPE,
    BytePairTokenizer,
    WordCache,
    encode_texts,
    read_vocabulary,
)
from tripyard.operators.joins import get_shuffle_partitions
from tripyard.operators.ordering import with_running_totals
from tripyard.sources.scratch import materialize

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "padding long, ids binary"
)

_MAX_SHARDS = 1 << 17
# Added to each row's text size so that a run of empty documents is also bounded.
_ROW_OVERHEAD_BYTES = 64
# Fractions of max_tokens: a sentence longer than _OVERLONG may be cut every _TRUNCATION_STEP.
_OVERLONG = 1 / 8
_TRUNCATION_STEP = 1 / 128


@dataclass(frozen=True)
class PackingCosts:
    """Sequence length and the penalties for splitting a document, in equivalent padding tokens."""

    max_tokens: int = 2048
    between_sentences: int = 32
    within_sentence: int = 128


class _Document(NamedTuple):
    shard: int
    doc_id: int | None
    text: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer: str = "byte_bpe_50k.json",
    costs: PackingCosts = PackingCosts(),
    end_id: int = 1,
    defer_repeats: bool = False,
    run_bytes: int = 2 << 20,
) -> DataFrame:
    """Tokenize ``text``, append ``end_id`` to each document and pack them in ``doc_id`` order.

    Returns one row per document piece, with schema ``PIECES_SCHEMA``. ``start`` is the piece's token
    offset in the document, ``offset`` is its offset in the sequence, and ``ids`` are little-endian
    32-bit integers. ``padding`` is ``max_tokens`` minus the sequence length, or 0 if that length is
    a power of two. Sequence ids are increasing but not consecutive. The text is shuffled once, and
    the result is independent of input partitioning, unless a single id fills several runs.

    A null text is treated as empty and yields only ``end_id``; a long text spans multiple sequences.
    Null ids sort first, ties are broken by text, and duplicate rows are all packed. With
    ``defer_repeats``, rows that repeat an id move to the end of their run to separate duplicates.
    Other columns are ignored, and empty input gives no pieces.
    """
    if costs.max_tokens < 1 or min(costs.between_sentences, costs.within_sentence) < 0:
        raise ValueError("max_tokens must be positive and no penalty negative")
    spark = docs.sparkSession
    definition = BytePairTokenizer.check(read_vocabulary(tokenizer))
    packer = cache_per_worker(spark, partial(_RunPacker, definition, costs, end_id))
    doc_id = col("doc_id").cast("long")
    rows = docs.select(
        doc_id,
        coalesce(doc_id, lit(-(1 << 63))).alias("order"),
        coalesce("text", lit("")).cast("binary").alias("text"),
    )
    boundaries = _compute_shard_boundaries(rows, run_bytes)
    num_partitions = min(get_shuffle_partitions(spark), len(boundaries) + 1)
    partition_id = floor(col("shard") * num_partitions / (len(boundaries) + 1)).cast(
        "int"
    )
    sorted_docs = (
        rows.withColumn("shard", _assign_shard(boundaries))
        .repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("shard", "order", "text")
        .select(*_Document._fields)
    )
    # About half the shards slightly exceed their target size; leave headroom to avoid an extra run.
    pack = partial(
        _pack_shards, packer=packer, run_bytes=2 * run_bytes, defer=defer_repeats
    )
    return sorted_docs.mapInArrow(pack, PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Concatenate the pieces from ``pack_documents`` into one row per training sequence.

    ``ids`` holds ``length`` token ids followed by one ``pad_id`` per padding token. ``doc_ids`` and
    ``offsets`` give each piece's document and start position, for masking cross-document attention.
    Each group is a single sequence, so its size is bounded. Empty input gives no sequences.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    size_aggs = F.sum("length").alias("length"), F.max("padding").alias("padding")
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    total_bytes = ((col("length") + col("padding")) * TOKEN_ID_DTYPE.itemsize).cast(
        "int"
    )
    padded_ids = rpad(
        token_ids, total_bytes, lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    )
    boundary_columns = col("parts.doc_id").alias("doc_ids"), col("parts.offset").alias(
        "offsets"
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces, *size_aggs)
    return sequences.select(
        "sequence_id", "length", *boundary_columns, padded_ids.alias("ids")
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], max_tokens: int
) -> list[int]:
    """Return the cut positions, including both endpoints, that minimize padding plus penalties.

    Total padding is ``max_tokens`` per sequence minus the fixed token count, so every sequence has
    the same cost. The best predecessor of a position is therefore the cheapest one within
    ``max_tokens``, a sliding window minimum tracked with a monotonic queue.
    """
    predecessors = {}
    queue = deque([(0, positions[0])])
    for position, penalty in zip(positions[1:], penalties[1:]):
        while queue[0][1] < position - max_tokens:
            queue.popleft()
        cost, predecessors[position] = queue[0]
        cost += max_tokens + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position))
    cuts = [positions[-1]]
    while cuts[-1] in predecessors:
        cuts.append(predecessors[cuts[-1]])
    return cuts[::-1]


def _compute_shard_boundaries(rows: DataFrame, min_shard_bytes: int) -> np.ndarray:
    """Return at most ``_MAX_SHARDS`` values of ``order``, evenly spaced by cumulative byte size."""
    key_bytes = F.sum(length("text").cast("long") + _ROW_OVERHEAD_BYTES).alias("bytes")
    sizes = materialize(rows.groupBy("order").agg(key_bytes))
    total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 0
    shard_bytes = max(min_shard_bytes, total_bytes // _MAX_SHARDS + 1)
    running_totals = with_running_totals(sizes, [], ["order"], {"upto": col("bytes")})
    boundary_count = expr(
        f"int(upto div {shard_bytes} - (upto - bytes) div {shard_bytes})"
    )
    boundaries = running_totals.select(
        explode(array_repeat("order", boundary_count))
    ).collect()
    return np.array(sorted(order for order, in boundaries), np.int64)


def _assign_shard(boundaries: np.ndarray) -> Column:
    """Assign each row a shard. Rows of a hot id that fills whole shards are hashed across them."""

    def find_shard(order: pa.Array, salt: pa.Array) -> pa.Array:
        first = np.searchsorted(boundaries, order.to_numpy(), "left")
        last = np.searchsorted(boundaries, order.to_numpy(), "right")
        num_dedicated = last - first - 1
        return pa.array(
            np.where(
                num_dedicated > 0,
                first + 1 + salt.to_numpy() % np.maximum(num_dedicated, 1),
                last,
            )
        )

    return arrow_udf(find_shard, "long")(
        "order", xxhash64("text", spark_partition_id())
    )


def _pack_shards(
    batches: Iterator[pa.RecordBatch],
    packer: Callable[[], "_RunPacker"],
    run_bytes: int,
    defer: bool,
) -> Iterator[pa.RecordBatch]:
    documents = (
        _Document(*row)
        for batch in batches
        for row in zip(
            batch[0].to_pylist(), batch[1].to_pylist(), iter_arrow_values(batch[2])
        )
    )
    for shard, shard_docs in groupby(documents, attrgetter("shard")):
        next_sequence_id = shard << 32
        for run in chunk_by_size(
            shard_docs,
            lambda document: len(document.text) + _ROW_OVERHEAD_BYTES,
            run_bytes,
        ):
            pieces = packer().pack(
                _defer_duplicates(run) if defer else run, next_sequence_id
            )
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces


def _defer_duplicates(run: list[_Document]) -> list[_Document]:
    id_counts, occurrences = Counter(), []
    for document in run:
        occurrences.append(id_counts[document.doc_id])
        id_counts[document.doc_id] += 1
    return [run[index] for index in np.argsort(occurrences, kind="stable")]


class _RunPacker:
    """Tokenizes a run of documents and packs it into sequences."""

    def __init__(self, definition: bytes, costs: PackingCosts, end_id: int):
        tokenizer = BytePairTokenizer(definition)
        token_texts = tokenizer.spellings()
        self._memo = WordCache(tokenizer.encode)
        self._costs = costs
        self._end_id = end_id
        self._is_break = np.array(
            [text.endswith(tuple("\n。！？")) for text in token_texts]
        )
        self._is_stop = np.array(
            [text.rstrip("\"')").endswith(tuple(".!?")) for text in token_texts]
        )
        self._has_gap = np.array([text[:1].isspace() for text in token_texts])

    def pack(self, run: list[_Document], first_sequence_id: int) -> pa.RecordBatch:
        """Pack the run and return its document pieces in order."""
        ids, offsets = encode_texts([doc.text for doc in run], self._memo)
        stream = np.insert(ids, offsets[1:], self._end_id)
        offsets = offsets + np.arange(len(offsets))
        cuts = np.array(
            find_optimal_cuts(*self._places(stream, offsets), self._costs.max_tokens)
        )
        sequence_lengths = np.diff(cuts)
        padding = np.where(
            np.bitwise_count(sequence_lengths) == 1,
            0,
            self._costs.max_tokens - sequence_lengths,
        )

        piece_offsets = np.union1d(cuts, offsets)
        doc_indices = np.searchsorted(offsets, piece_offsets[:-1], "right") - 1
        sequence_indices = np.searchsorted(cuts, piece_offsets[:-1], "right") - 1
        return pa.record_batch(
            {
                "doc_id": pa.array([doc.doc_id for doc in run], pa.int64()).take(
                    doc_indices
                ),
                "start": piece_offsets[:-1] - offsets[doc_indices],
                "length": np.diff(piece_offsets),
                "doc_tokens": np.diff(offsets)[doc_indices],
                "sequence_id": first_sequence_id + sequence_indices,
                "offset": piece_offsets[:-1] - cuts[sequence_indices],
                "padding": padding[sequence_indices],
                "ids": slices(stream, piece_offsets).cast(pa.binary()),
            }
        )

    def _places(
        self, stream: np.ndarray, offsets: np.ndarray
    ) -> tuple[list[int], list[int]]:
        """Return the candidate cut positions in the stream and the penalty for each."""
        costs = self._costs
        prev_ids, next_ids = stream[:-1], stream[1:]
        is_sentence_end = self._is_stop.take(
            prev_ids, mode="clip"
        ) & self._has_gap.take(next_ids, mode="clip")
        penalties = np.full(len(stream) + 1, -1, np.int32)
        penalties[1:-1][
            is_sentence_end | self._is_break.take(prev_ids, mode="clip")
        ] = costs.between_sentences
        penalties[offsets] = 0

        boundaries = np.flatnonzero(penalties >= 0)
        step = max(1, int(costs.max_tokens * _TRUNCATION_STEP))
        for index in np.flatnonzero(np.diff(boundaries) > costs.max_tokens * _OVERLONG):
            penalties[boundaries[index] + step : boundaries[index + 1] : step] = (
                costs.within_sentence
            )
        positions = np.flatnonzero(penalties >= 0)
        return positions.tolist(), penalties[positions].tolist()
