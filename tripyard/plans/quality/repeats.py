"""Reports on duplicate records and their sources.

In this module a trip is identified by its raw, unparsed origin, destination and datetime, compared
with null-safe equality.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_set,
    concat_ws,
    conv,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    substring,
    to_json,
    when,
)

from tripyard.functions.keys import any_null, key_hash
from tripyard.operators.cleaning import DEFAULT_CHUNK_SIZE, LOAD_CHUNK_SIZE, chunk_index
from tripyard.operators.joins import lookup_join, salted_join
from tripyard.operators.ordering import with_running_totals
from tripyard.schemas import ARRIVAL_ORDER, RECORD_FIELDS, RECORD_KEY
from tripyard.sources.inputs import read_input
from tripyard.sources.scratch import materialize, materialize_with_metrics


def duplicate_key_report(records: DataFrame) -> DataFrame:
    """Return each duplicated trip with its record, file and label counts and first occurrence."""
    first_occurrence = F.min(struct(*ARRIVAL_ORDER, "datasource"))
    return (
        _find_duplicate_candidates(records, RECORD_KEY)
        .groupBy(*RECORD_KEY)
        .agg(
            count("*").alias("copies"),
            count_distinct("file_id").alias("files"),
            count_distinct("region").alias("regions"),
            count_distinct("datasource").alias("datasources"),
            *(
                first_occurrence[name].alias(f"first_{name}")
                for name in (*ARRIVAL_ORDER, "datasource")
            ),
            F.max("file_id").alias("last_file_id"),
        )
        .where(col("copies") > 1)
    )


def chunk_dedup_leak(
    records: DataFrame,
    chunk_sizes: Sequence[int] = (10, DEFAULT_CHUNK_SIZE, LOAD_CHUNK_SIZE),
) -> DataFrame:
    """Count records kept and duplicates missed by per-chunk deduplication, by file and chunk size.

    A trip that is unique within its file is kept at any chunk size, so only duplicate candidates
    are grouped by record key.
    """
    offset = col("line_no") - 1
    chunk_structs = [
        struct(lit(size).alias("chunk_size"), chunk_index(offset, size).alias("chunk"))
        for size in chunk_sizes
    ]
    chunk_cols = inline(array(*chunk_structs))
    group_keys = ["file_id", "chunk_size"]
    file_counts = (
        records.select("file_id", chunk_cols)
        .groupBy(*group_keys)
        .agg(count("*").alias("records"), count_distinct("chunk").alias("chunks"))
    )
    duplicate_counts = (
        _find_duplicate_candidates(records, ["file_id", *RECORD_KEY])
        .select("file_id", *RECORD_KEY, chunk_cols)
        .groupBy(*group_keys, *RECORD_KEY)
        .agg(count("*").alias("copies"), count_distinct("chunk").alias("survivors"))
        .groupBy(*group_keys)
        .agg(
            F.sum(col("copies") - col("survivors")).alias("removed"),
            F.sum(col("survivors") - 1).alias("leaked"),
        )
    )
    kept_count = (col("records") - col("removed")).alias("kept")
    joined = file_counts.join(duplicate_counts, group_keys, "left").fillna(
        0, ["removed", "leaked"]
    )
    return joined.select(*group_keys, "records", "chunks", kept_count, "leaked")


def find_duplicate_files(records: DataFrame) -> DataFrame:
    """Find files with the same sequence of records as an earlier file, ``first_file_id``.

    An order-independent checksum narrows the candidates without a sort. Only their records are
    ranked, and two files match if their sums of SHA-256(rank, record), truncated to 120 bits, match.
    """
    checksum = F.sum(key_hash(RECORD_FIELDS).cast("decimal(20,0)")).alias("checksum")
    file_checksums = materialize(records.groupBy("file_id").agg(checksum))
    duplicate_checksums = (
        file_checksums.groupBy("checksum")
        .count()
        .where(col("count") > 1)
        .select("checksum")
    )
    candidate_files = materialize_with_metrics(
        salted_join(
            file_checksums, duplicate_checksums, ["checksum"], "left_semi"
        ).select("file_id")
    )

    record_hashes = lookup_join(
        records, candidate_files, ["file_id"], "left_semi"
    ).select(*ARRIVAL_ORDER, sha2(to_json(struct(*RECORD_FIELDS)), 256).alias("record"))
    ranked = with_running_totals(
        record_hashes, ["file_id"], ["line_no"], {"rank": lit(1)}
    )
    digest = sha2(concat_ws(":", "rank", "record"), 256)
    digest_parts = {
        name: conv(substring(digest, start, 15), 16, 10).cast("decimal(20,0)")
        for name, start in (("high", 1), ("low", 16))
    }
    file_digests = ranked.groupBy("file_id").agg(
        count("*").alias("records"),
        *(F.sum(part).alias(name) for name, part in digest_parts.items()),
    )
    fingerprint_cols = ["records", *digest_parts]
    fingerprints = materialize(file_digests)
    first_files = fingerprints.groupBy(*fingerprint_cols).agg(
        F.min("file_id").alias("first_file_id")
    )
    return (
        salted_join(fingerprints, first_files, fingerprint_cols)
        .where(col("file_id") > col("first_file_id"))
        .select("file_id", "first_file_id", "records")
    )


def file_overlap(records: DataFrame) -> DataFrame:
    """Count each file's distinct trips by the file they first appeared in, with their ``share``.

    The row where ``file_id`` equals ``first_file_id`` counts the file's new trips. Most trips occur
    in only one file and are just counted; only the rest are joined back to the records.
    """
    first_file_id = col("first_file_id")
    is_recurring = col("last_file_id") > first_file_id
    recurring_key = (when(is_recurring, col(name)).alias(name) for name in RECORD_KEY)
    first_occurrences = materialize_with_metrics(
        records.groupBy(*RECORD_KEY)
        .agg(
            F.min("file_id").alias("first_file_id"),
            F.max("file_id").alias("last_file_id"),
        )
        .groupBy(first_file_id, is_recurring.alias("recurs"), *recurring_key)
        .agg(count("*").alias("trips"))
    )
    recurring_trips = first_occurrences.where(col("recurs")).select(
        *RECORD_KEY, first_file_id
    )
    later_occurrences = lookup_join(
        records, recurring_trips, RECORD_KEY, also=col("file_id") > first_file_id
    )
    pair_keys = ["file_id", "first_file_id"]
    duplicates = (
        later_occurrences.select(*pair_keys, *RECORD_KEY)
        .distinct()
        .select(*pair_keys, lit(1).alias("trips"))
    )
    all_occurrences = duplicates.unionByName(
        first_occurrences.rows.select(
            first_file_id.alias("file_id"), first_file_id, "trips"
        )
    )
    pair_counts = materialize(
        all_occurrences.groupBy(*pair_keys).agg(F.sum("trips").alias("trips"))
    )
    file_totals = pair_counts.groupBy("file_id").agg(F.sum("trips").alias("total"))
    share = (col("trips") / col("total")).alias("share")
    return salted_join(pair_counts, file_totals, ["file_id"]).select(
        *pair_counts.columns, share
    )


def source_overlap(records: DataFrame) -> DataFrame:
    """Return trip counts and the Jaccard index for each pair of datasources that share a trip.

    Trips are pre-aggregated by datasource combination, so pairs are generated once per combination
    rather than once per trip.
    """
    complete_records = records.where(~any_null([*RECORD_KEY, "datasource"]))
    sources = sort_array(collect_set("datasource")).alias("sources")
    combinations = materialize_with_metrics(
        complete_records.groupBy(*RECORD_KEY).agg(sources).groupBy("sources").count()
    )
    exploded = combinations.rows.select(
        "*", posexplode("sources").alias("index", "source_a")
    )
    source_counts = exploded.groupBy("source_a").agg(F.sum("count").alias("trips_a"))
    remaining_sources = F.slice("sources", col("index") + 2, array_size("sources"))
    shared_counts = (
        exploded.select(
            "source_a", explode(remaining_sources).alias("source_b"), "count"
        )
        .groupBy("source_a", "source_b")
        .agg(F.sum("count").alias("shared"))
    )
    jaccard = col("shared") / (col("trips_a") + col("trips_b") - col("shared"))
    return (
        shared_counts.join(source_counts, "source_a")
        .join(source_counts.toDF("source_b", "trips_b"), "source_b")
        .select(
            "source_a",
            "source_b",
            "trips_a",
            "trips_b",
            "shared",
            jaccard.alias("jaccard"),
        )
    )


def run_duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips delivered more than once."""
    return duplicate_key_report(read_input(spark, data_dir, "raw_trips"))


def run_chunk_dedup_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates left after deduplicating in chunks of 10, 10,000 and 100,000."""
    return chunk_dedup_leak(read_input(spark, data_dir, "raw_trips"))


def run_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that fully duplicate an earlier file."""
    return find_duplicate_files(read_input(spark, data_dir, "raw_trips"))


def run_file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each file's trips to the files they first appeared in."""
    return file_overlap(read_input(spark, data_dir, "raw_trips"))


def run_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the trip overlap between datasources."""
    return source_overlap(read_input(spark, data_dir, "raw_trips"))


def _find_duplicate_candidates(
    records: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return records with a duplicate key hash. Hash collisions may add a few false positives."""
    hashed = records.withColumn("hash", key_hash(key_cols))
    duplicate_hashes = materialize_with_metrics(
        hashed.groupBy("hash").count().where(col("count") > 1).select("hash")
    )
    return lookup_join(hashed, duplicate_hashes, ["hash"], "left_semi").drop("hash")
