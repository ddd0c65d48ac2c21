"""Report queries that run each operator on a data directory with production settings.

The directory holds ``documents``, ``pages`` and ``embeddings`` as ``<name>.parquet``. Reports have
flat schemas and replace large results with digests, so runs are easy to compare.
"""

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    flatten,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)
from pyspark.sql.types import StructType

from tripyard.llm.embedding_dedup import group_similar_vectors
from tripyard.llm.language_id import fit_language_model, with_language
from tripyard.llm.licenses import scan_licenses
from tripyard.llm.line_templates import drop_recurring_lines
from tripyard.llm.mixing import MixPlan, plan_mix
from tripyard.llm.packing import pack_documents
from tripyard.llm.personal_data import PATTERN_KINDS, find_personal_data
from tripyard.llm.quality import apply_quality_rules, with_quality_metrics
from tripyard.llm.simhash import group_near_duplicates
from tripyard.llm.url_filter import ALLOW, BLOCK, RULES_SCHEMA, filter_urls
from tripyard.sources.literals import create_literal_df

URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]
BASE_NOTICES = ("mit license", "apache license", "general public license")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores. Large tables are unaffected."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    evaluated_df = filter_urls(
        pages, create_literal_df(spark, URL_RULES, StructType.fromDDL(RULES_SCHEMA))
    )
    return evaluated_df.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_chance"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of the pattern matches."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one of five folds from training."""
    fold = crc32(col("doc_id").cast("string")) % 5
    model = fit_language_model(
        read_table(spark, data_dir, "documents").where(fold != 0)
    )
    predictions = with_language(_read_texts(spark, data_dir), model)
    return predictions.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors within each label using a cosine similarity threshold of 0.98."""
    groups = group_similar_vectors(
        read_table(spark, data_dir, "embeddings"), 0.98, within="label"
    )
    return groups.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def plan_production_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with a budget of 150% of all words and at most two epochs per source.

    Source weights cycle through 5, 2 and 1.
    """

    def get_weights(sources: Sequence[str | None]) -> list[int]:
        return list(islice(cycle([5, 2, 1]), len(sources)))

    return plan_mix(docs, get_weights, budget_share=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the production mix takes from each document."""
    plan = plan_production_mix(read_table(spark, data_dir, "documents")).by_document()
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, whether it is kept and any rejection reason."""
    evaluated_df = apply_quality_rules(
        with_quality_metrics(_read_texts(spark, data_dir, "lang"))
    )
    return evaluated_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "reason"),
        *("script", "chars_per_token", "fallback_share", "token_entropy"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with recurring lines removed, plus the dropped line numbers."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs).select(
        "doc_id",
        "text",
        size("dropped_lines").cast("long").alias("n_dropped"),
        array_join(col("dropped_lines").cast("array<string>"), ",").alias(
            "dropped_lines"
        ),
    )


def compute_piece_checksums(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Return packed pieces with a CRC32 checksum in place of their token ids."""
    return pieces.select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32")),
        *("doc_tokens", "sequence_id", "offset", "padding", *extra_cols),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return compute_piece_checksums(
        pack_documents(read_table(spark, data_dir, "documents"))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates using three-word shingles and a maximum Hamming distance of 3."""
    groups = group_near_duplicates(
        _read_texts(spark, data_dir), shingle_words=3, radius=3
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's licenses and locate the three most common notices."""

    def format_labels(notices: Column) -> Column:
        return array_join(sort_array(array_distinct(flatten(notices["labels"]))), ",")

    base_notices = F.filter("notices", lambda notice: notice.phrase.isin(*BASE_NOTICES))
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices["word"]).alias("first_word"),
        array_max(base_notices["word"]).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(col("notices")).alias("labels"),
        col("confidence").alias("score"),
        "terms",
    )


def _read_texts(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return repartition_to_cores(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *extra_cols)
    )
