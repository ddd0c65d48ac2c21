"""Helpers for joining operator results back to the source documents.

Operators work on narrow rows to avoid shuffling text. Documents are keyed by id and text hash, so
null or duplicate ids cannot cause incorrect matches.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tripyard.llm.tasks import materialize_pass
from tripyard.operators.components import connected_components, relabel
from tripyard.operators.joins import lookup_join
from tripyard.sources.scratch import materialize_with_metrics

DOCUMENT_KEY = ("doc_id", "text_hash")


def with_text_hash(docs: DataFrame) -> DataFrame:
    """Add the ``text_hash`` column used in ``DOCUMENT_KEY``."""
    return docs.withColumn("text_hash", xxhash64("text"))


def numbered(df: DataFrame) -> DataFrame:
    """Materialize narrow rows with a unique ``row`` id that distinguishes exact duplicates."""
    return materialize_pass(df.withColumn("row", monotonically_increasing_id()))


def wrap_documents(docs: DataFrame, *also: str) -> DataFrame:
    """Nest each row in a ``document`` struct alongside its key, avoiding column name collisions."""
    wrapped = docs.select(struct("*").alias("document"), "doc_id", "text", *also)
    return with_text_hash(wrapped).drop("text")


def unwrap_documents(df: DataFrame, result_columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``document`` struct, adding or replacing the given result columns."""
    document = col("document")
    for name, value in result_columns.items():
        document = document.withField(name, value)
    return df.select(document.alias("document")).select("document.*")


def select_documents(
    docs: DataFrame, doc_keys: DataFrame, selected: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Return one document per row of ``selected``, with that row's non-key columns added.

    The join key is ``DOCUMENT_KEY`` plus the columns in ``also``. ``doc_keys`` must hold the key of
    every row in ``docs``. Documents that share a key are deduplicated to one arbitrary row.
    """
    keys = [*DOCUMENT_KEY, *also]
    wrapped = wrap_documents(docs, *also)
    duplicate_keys = materialize_with_metrics(
        doc_keys.groupBy(*keys).count().where(col("count") > 1)
    )
    if duplicate_keys.count:
        deduped = lookup_join(
            wrapped, duplicate_keys, keys, "left_semi", census=doc_keys
        ).dropDuplicates(keys)
        wrapped = lookup_join(
            wrapped, duplicate_keys, keys, "left_anti", census=doc_keys
        ).unionByName(deduped)
    joined = lookup_join(
        wrapped, materialize_with_metrics(selected), keys, census=doc_keys
    )
    return unwrap_documents(
        joined, {name: col(name) for name in selected.columns if name not in keys}
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one document per ``DOCUMENT_KEY`` marked ``kept`` in any row of ``decisions``.

    Only rejected or duplicate keys are looked up, since a filter leaves most keys unaffected.
    """
    by_key = decisions.groupBy(*DOCUMENT_KEY).agg(
        F.max("kept").alias("kept"), count("*").alias("n")
    )
    affected_keys = materialize_with_metrics(
        by_key.where(~col("kept") | (col("n") > 1)).drop("n")
    )
    wrapped = wrap_documents(docs)
    duplicate_keys = affected_keys.where(col("kept"))
    retained = lookup_join(
        wrapped, affected_keys, DOCUMENT_KEY, "left_anti", census=decisions
    )
    if not duplicate_keys.rows.isEmpty():
        duplicates = lookup_join(
            wrapped, duplicate_keys, DOCUMENT_KEY, "left_semi", census=decisions
        )
        retained = retained.unionByName(duplicates.dropDuplicates(list(DOCUMENT_KEY)))
    return unwrap_documents(retained, {})


def with_components(
    df: DataFrame, node_col: str, edges: DataFrame, id_col: str, tiebreak_col: str
) -> DataFrame:
    """Group ``numbered`` rows whose ``node_col`` values are equal or connected by ``a``-``b`` edges.

    ``component_id`` is the component's minimum ``id_col``, null only if all its ids are null.
    ``kept`` marks one row per component: the first by ``id_col`` (nulls last), then ``tiebreak_col``.
    """
    labelled = relabel(
        df.withColumn("group", col(node_col)), connected_components(edges), "group"
    )
    first_row = F.min(struct(col(id_col).isNull(), id_col, tiebreak_col, "row")).alias(
        "first"
    )
    components = labelled.groupBy("group").agg(first_row, count("*").alias("members"))
    representatives = components.where(col("members") > 1).select(
        "group",
        col("first")[id_col].alias("leader"),
        col("first.row").alias("leader_row"),
    )
    return lookup_join(
        labelled, materialize_with_metrics(representatives), ["group"], "left"
    ).select(
        *df.columns,
        coalesce("leader", id_col).alias("component_id"),
        (coalesce("leader_row", "row") == col("row")).alias("kept"),
    )
