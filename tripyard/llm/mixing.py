"""Mix sources to target weights, with the same proportions in every shard.

The mix is a sequence of fixed-size blocks of words. The Sainte-Laguë method assigns each block to
a source, giving an integer quota of blocks per source and shard. Each source's documents are then
shuffled using the seed, separately for each epoch, and concatenated into a stream. The stream is
split into blocks, and the shards consume their quotas from it in order. The seed therefore
determines what is sampled, and no document is repeated until its source is exhausted.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from tripyard.llm.apportionment import allocate_capped_shares, sainte_lague
from tripyard.llm.documents import (
    DOCUMENT_KEY,
    numbered,
    select_documents,
    unwrap_documents,
)
from tripyard.llm.documents import with_text_hash, wrap_documents
from tripyard.llm.tasks import annotate
from tripyard.operators.joins import lookup_join, get_shuffle_partitions
from tripyard.operators.ordering import with_running_totals
from tripyard.sources.scratch import Stored, materialize_with_metrics

# The allocation table, one row per source, is computed on the driver.
MAX_SOURCES = 1_000_000

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix of sources.

    ``sized`` has one row per document, with its ``size`` and its source's ``source_size`` and
    ``target``. ``quotas`` has ``first_block`` and ``blocks`` for each ``shard`` and source
    ``rank``. ``slices`` gives the word range each shard takes from each document, as ``first_word``
    and ``words``. Documents are split only at quota boundaries.
    """

    sized: DataFrame
    quotas: DataFrame
    slices: DataFrame
    seed: int

    def by_document(self) -> DataFrame:
        """Return ``sized`` with the number of words ``taken`` per document, including repeats."""
        sampled_words = self.slices.groupBy("row").agg(F.sum("words").alias("taken"))
        return (
            self.sized.join(sampled_words, "row", "left")
            .fillna({"taken": 0})
            .drop("row")
        )

    def whole_documents(
        self, docs: DataFrame, shard_as: str | None = "shard"
    ) -> DataFrame:
        """Return the sampled ``docs`` unsplit, with their shard, once per slice containing their midpoint.

        Without ``shard_as``, no text is shuffled: a row's shuffle key determines whether it falls
        before the end of its source's last quota. A join is needed only if that cutoff falls
        between duplicate rows.
        """
        midpoint = floor(col("size") / 2) - col("first_word")
        selected = self.slices.where((midpoint >= 0) & (midpoint < col("words")))
        if not shard_as:
            cutoffs = self._last_turns(selected)
            if not self._parts_twins(cutoffs):
                return self._taken_until(docs, cutoffs)
        shard_columns = [col("shard").alias(shard_as)] if shard_as else []
        selected = selected.select(*DOCUMENT_KEY, "source", *shard_columns)
        return select_documents(docs, self.sized, selected, also=["source"])

    def _last_turns(self, selected: DataFrame) -> Stored:
        """Return each source's cutoff: the stream position of its last selected document."""
        last_position = F.max(
            struct("epoch", _shuffle_key(self.seed, "epoch"), "row")
        ).alias("last")
        cutoffs = (
            selected.groupBy("source").agg(last_position).select("source", "last.*")
        )
        return materialize_with_metrics(
            cutoffs.toDF("source", "last_epoch", "last_draw", "last_row")
        )

    def _parts_twins(self, cutoffs: Stored) -> bool:
        is_duplicate = _shuffle_key(self.seed, "last_epoch") == col("last_draw")
        is_excluded = is_duplicate & (col("row") > col("last_row"))
        return not lookup_join(
            self.sized, cutoffs, ["source"], "left_semi", is_excluded
        ).isEmpty()

    def _taken_until(self, docs: DataFrame, cutoffs: Stored) -> DataFrame:
        non_blank_docs = wrap_documents(
            docs.where(col("text").rlike(r"[^\x20\x09-\x0D]")), "source"
        )
        is_after_cutoff = _shuffle_key(self.seed, "last_epoch") > col("last_draw")
        repeats = array_repeat(
            lit(0), col("last_epoch").cast("int") - is_after_cutoff.cast("int")
        )
        rows = lookup_join(non_blank_docs, cutoffs, ["source"], census=self.sized)
        return unwrap_documents(rows.select("document", explode(repeats)), {})


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 16,
    shard_blocks: int = 1 << 20,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the total word count, allocated by ``source``.

    ``weights`` is a mapping from source to weight (0 if missing), or a function that computes the
    weights from the list of sources in code point order, null last. A source contributes at most
    ``max_epochs`` times its word count; any shortfall is redistributed to the others by weight.
    Each source meets its target to within about one block, and the plan is deterministic.

    Words are delimited by ASCII whitespace, so null and empty texts have size 0 and are never
    sampled. A null source is treated like any other. Rows with null ids and duplicate rows count as
    separate documents. Other columns are ignored, and empty input gives an empty mix. Raises
    ``ValueError`` if there are more than ``MAX_SOURCES`` sources.
    """
    spark = docs.sparkSession
    keyed = with_text_hash(docs.select("doc_id", "source", "text"))
    doc_sizes = numbered(annotate(keyed, _count_words, "size long").drop("text"))
    names, sizes = _collect_source_sizes(doc_sizes)
    targets = allocate_capped_shares(
        budget_share * sizes.sum(), _resolve_weights(names, weights), max_epochs * sizes
    )
    num_blocks = round(targets.sum() / block_words)
    num_shards = -(-num_blocks // shard_blocks)

    allocation = {
        "source": pa.array(names, pa.string()),
        "rank": np.arange(len(names)),
        "source_size": sizes,
        "target": targets,
        "stride": (targets / max(num_shards, 1)).astype(np.int64) + block_words,
    }
    sources = materialize_with_metrics(spark.createDataFrame(pa.table(allocation)))
    sized = lookup_join(doc_sizes, sources, ["source"])
    quotas = _compute_quotas(spark, targets, num_blocks, num_shards, shard_blocks)
    slices = _slice_by_quota(
        _compute_document_offsets(sized, max_epochs, seed), quotas, sources, block_words
    )
    return MixPlan(sized.drop("stride"), quotas, slices, seed)


def _count_words(texts: list[bytes]) -> dict:
    return {"size": [len(text.split()) for text in texts]}


def _collect_source_sizes(doc_sizes: DataFrame) -> tuple[list[str | None], np.ndarray]:
    sizes = dict(
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"a mix can have at most {MAX_SOURCES:,} sources")
    names = sorted(sizes, key=lambda name: (name is None, name))
    return names, np.array([sizes[name] for name in names], np.int64)


def _resolve_weights(names: list[str | None], weights: Weights) -> np.ndarray:
    raw_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    values = np.array(raw_weights, float)
    if not (np.isfinite(values) & (values >= 0)).all():
        raise ValueError("weights must be finite and not negative")
    return values


def _compute_quotas(
    spark: SparkSession,
    targets: np.ndarray,
    blocks: int,
    num_shards: int,
    shard_blocks: int,
) -> DataFrame:
    apportion = partial(
        _apportion, targets=targets, blocks=blocks, shard_blocks=shard_blocks
    )
    shard_ids = spark.range(
        num_shards, numPartitions=max(1, min(num_shards, get_shuffle_partitions(spark)))
    )
    return shard_ids.mapInArrow(
        apportion, "shard long, rank long, first_block long, blocks long"
    )


def _apportion(
    batches: Iterator[pa.RecordBatch],
    targets: np.ndarray,
    blocks: int,
    shard_blocks: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's quotas: the change in cumulative allocation from its start to its end."""
    for shard in (
        shard_id for batch in batches for shard_id in batch["id"].to_pylist()
    ):
        first_blocks = sainte_lague(targets, shard * shard_blocks)
        quotas = (
            sainte_lague(targets, min((shard + 1) * shard_blocks, blocks))
            - first_blocks
        )
        ranks = np.flatnonzero(quotas)
        columns = [
            np.full(len(ranks), shard),
            ranks,
            first_blocks[ranks],
            quotas[ranks],
        ]
        yield pa.record_batch(columns, ["shard", "rank", "first_block", "blocks"])


def _shuffle_key(seed: int, epoch_col: str) -> Column:
    return xxhash64(lit(seed), epoch_col, *DOCUMENT_KEY)


def _compute_document_offsets(
    sized: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Return one row per document and required epoch, with its end word offset in the source's stream."""
    num_epochs = least(floor(col("target") / col("source_size")) + 1, lit(max_epochs))
    doc_epochs = (
        sized.where((col("size") > 0) & (col("target") > 0))
        .withColumn("epoch", explode(sequence(lit(1), num_epochs)))
        .withColumn("draw", _shuffle_key(seed, "epoch"))
        .drop("target", "source_size")
    )
    return with_running_totals(
        doc_epochs, ["rank"], ["epoch", "draw", "row"], {"upto": col("size")}
    )


def _slice_by_quota(
    doc_offsets: DataFrame, quotas: DataFrame, sources: Stored, block_words: int
) -> DataFrame:
    """Intersect documents and quotas with a binned range join, using bins about one quota long."""

    def explode_bins(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        bins = expr(
            f"explode(sequence({start_col} div stride, ({end_col} - 1) div stride))"
        )
        return df.withColumn("cell", bins)

    quota_ranges = lookup_join(
        quotas, sources.select("rank", "stride"), ["rank"]
    ).withColumns(
        {
            "opens": col("first_block") * block_words,
            "closes": (col("first_block") + col("blocks")) * block_words,
        }
    )
    doc_bins = explode_bins(
        doc_offsets.withColumn("start", col("upto") - col("size")), "start", "upto"
    )
    quota_bins = materialize_with_metrics(
        explode_bins(quota_ranges, "opens", "closes").drop("stride")
    )
    overlap_start = greatest("start", "opens")
    overlap_end = least("upto", "closes")
    starts_in_bin = expr("greatest(start, opens) div stride = cell")
    overlaps = lookup_join(
        doc_bins,
        quota_bins,
        ["rank", "cell"],
        also=(overlap_start < overlap_end) & starts_in_bin,
    )
    return overlaps.select(
        "row",
        *DOCUMENT_KEY,
        "source",
        "size",
        "epoch",
        "shard",
        (overlap_start - col("start")).alias("first_word"),
        (overlap_end - overlap_start).alias("words"),
    )
