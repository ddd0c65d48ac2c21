"""From raw documents to packed training sequences, in five stages.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the shared
checkpoint directory, so losing an executor only recomputes part of one stage. All stages except the
last preserve their input columns, regardless of name, and empty input produces empty output.

When run as a script, takes an input data directory and a new output directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tripyard.llm.line_templates import drop_recurring_lines
from tripyard.llm.packing import assemble_sequences, pack_documents
from tripyard.llm.quality import drop_low_quality
from tripyard.llm.queries import (
    repartition_to_cores,
    compute_piece_checksums,
    plan_production_mix,
    read_table,
)
from tripyard.llm.simhash import drop_near_duplicates
from tripyard.session import build_session
from tripyard.sources.scratch import materialize, create_scratch_folder, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, too repetitive or badly tokenised.

    Null and empty texts count as too short. Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(repartition_to_cores(docs))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines matching a recurring template, and drop documents left with no words.

    Null and empty texts pass through, and duplicate rows get the same result. Long lines shared by
    only two texts are left for the next stage: removing them here would hide near-duplicate pairs.
    """
    return drop_recurring_lines(docs, report_as=None, drop_emptied=True, long_line=None)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per near-duplicate group.

    Exact duplicates form a group, as do all null and empty texts. A long line shared by two of the
    remaining texts is then kept only in the first, and documents left with no words are dropped.
    """
    deduplicated_df = drop_near_duplicates(docs, shingle_words=3, radius=3)
    return drop_recurring_lines(deduplicated_df, report_as=None, drop_emptied=True)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times according to the source mix, preserving its id.

    A null source is weighted like any other. Texts with no words are never sampled.
    """
    return plan_production_mix(docs).whole_documents(docs, shard_as=None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences, returning the pieces with their token ``ids``.

    Repeats of a document are packed separately from the original. A null or empty text produces
    only its end marker.
    """
    return compute_piece_checksums(pack_documents(docs, defer_repeats=True), "ids")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in the data directory.

    Once a stage's output is written, its intermediate tables and the previous output are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), f"{folder.path}/rows")
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    parser.add_argument(
        "--sequences", action="store_true", help="write padded sequences instead"
    )
    args = parser.parse_args()
    pieces_df = run(build_session(), args.data_dir)
    (assemble_sequences(pieces_df) if args.sequences else pieces_df).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
