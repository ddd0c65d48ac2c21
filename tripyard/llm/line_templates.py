"""Remove boilerplate lines that recur across documents, including lines with variable fields.

Lines are parsed like log messages, with a fixed-depth tree (He et al., "Drain", ICWS 2017):

1. Tokens with a digit become the wildcard ``<*>``, unless that would leave no word in the line.
2. The token count and then the leading tokens determine the leaf.
3. Lines in a leaf share a template with wildcards wherever they differ, as long as each line
   retains the fraction of its tokens required by the similarity threshold.

A log parser does step 3 by comparing each line with its leaf's existing templates. That depends on
line order and puts a hot leaf in a single task. Here identical lines are deduplicated into a
variant, and each variant searches its leaf (see ``line_matching``), so the result is independent
of partitioning. Tokens are compared by hash, so no text is shuffled to find templates.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    expr,
    first,
    get,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tripyard.llm import arrays
from tripyard.llm.documents import (
    DOCUMENT_KEY,
    unwrap_documents,
    with_text_hash,
    wrap_documents,
)
from tripyard.llm.line_matching import WILDCARD, find_shared_templates
from tripyard.llm.tasks import annotate, materialize_pass
from tripyard.operators.joins import lookup_join
from tripyard.sources.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    materialize_with_metrics,
)

_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
_LINE_FIELD_TYPES = {
    "line_no": "int",
    "tokens": "int",
    "leaf": "long",
    "variant": "long",
    "hashes": "binary",
}

_LETTER, _DIGIT = 1, 2
_BYTE_KINDS = np.array(
    [
        _DIGIT * chr(byte).isdigit() + _LETTER * chr(byte).isalpha()
        for byte in range(128)
    ]
    + [_LETTER] * 128,
    np.uint8,
)


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 3,
    leading_tokens: int = 2,
    similarity: float = 0.7,
    keep_first: bool = True,
    drop_emptied: bool = False,
    report_as: str | None = "dropped_lines",
    long_line: int | None = 50,
) -> DataFrame:
    """Remove lines from ``text`` whose template occurs in at least ``min_documents`` documents.

    Lines longer than ``long_line`` tokens do not match by chance, so they need only two documents.
    If ``long_line`` is None, ``min_documents`` applies to all lines.

    Any token after the leading ones may vary, as long as a ``similarity`` fraction of the line's
    tokens is retained. With ``keep_first``, the lowest ``doc_id`` keeps its lines for each template,
    so a passage is not removed from the corpus entirely. The ``report_as`` column is added or
    replaced with the zero-based numbers of the dropped lines. All other columns are preserved. All
    rows are too, unless ``drop_emptied`` filters out those that had all their words removed.

    Rows with identical text count as one document and get the same result, leaving exact duplicates
    to document-level deduplication. Null ids sort last, and ties are broken by text hash. Null
    texts, empty texts and blank lines are unchanged. Texts and lines are never truncated.
    """
    spark = docs.sparkSession
    dropped_lines_path = new_scratch_path(spark, "rows")
    # Parsed lines are about as large as the texts, so only the line numbers to drop outlive this scope.
    with scratch_scope(spark):
        lines = materialize_pass(parse_lines(docs, leading_tokens))
        templates = find_recurring_templates(
            lines, min_documents, similarity, long_line
        )
        retained_text_hash = when(~F.max("preceded"), F.min("first.text_hash")).alias(
            "keeper"
        )
        recurring = materialize_with_metrics(
            templates.groupBy("variant").agg(retained_text_hash)
        )
        lines_to_drop = lookup_join(lines.drop("hashes"), recurring, ["variant"])
        if keep_first:
            lines_to_drop = lines_to_drop.where(
                ~col("text_hash").eqNullSafe(col("keeper"))
            )
        line_numbers = sort_array(collect_set("line_no")).alias("dropped")
        drops_by_doc = materialize_with_metrics(
            lines_to_drop.groupBy(*DOCUMENT_KEY).agg(line_numbers), dropped_lines_path
        )

    text = col("document.text")
    dropped = col("dropped")
    rows = lookup_join(wrap_documents(docs), drops_by_doc, DOCUMENT_KEY, "left")
    rows = rows.withColumn("lines", when(dropped.isNotNull(), split(text, "\n")))
    retained_line_numbers = array_except(sequence(lit(0), size("lines") - 1), dropped)
    cleaned_text = array_join(
        transform(retained_line_numbers, lambda line_no: get("lines", line_no)), "\n"
    )
    if drop_emptied:
        non_blank_lines = F.filter("lines", lambda line: line.rlike(_TOKEN_PATTERN))
        rows = rows.where(dropped.isNull() | (size(non_blank_lines) > size(dropped)))
    output_columns = {"text": when(dropped.isNull(), text).otherwise(cleaned_text)}
    if report_as:
        output_columns[report_as] = coalesce(dropped, array().cast("array<int>"))
    return unwrap_documents(rows, output_columns)


def list_templates(
    docs: DataFrame,
    min_documents: int = 3,
    leading_tokens: int = 2,
    similarity: float = 0.7,
    long_line: int | None = 50,
) -> DataFrame:
    """Return each recurring template's ``text`` and ``documents`` count for manual review.

    ``<*>`` marks positions where a template's lines differ. Every recurring line matches at least
    one template, and ``documents`` counts all distinct texts with a matching line.
    """
    lines = materialize_pass(parse_lines(docs, leading_tokens))
    templates = find_recurring_templates(lines, min_documents, similarity, long_line)
    hashes = lines.groupBy("variant").agg(first("hashes").alias("hashes"))
    patterns = templates.join(hashes, "variant").select(
        "leaf", coalesce("template", "hashes").alias("pattern")
    )
    matched_lines = lookup_join(
        lines,
        materialize_with_metrics(patterns.distinct()),
        ["leaf"],
        also=_matches_pattern(similarity),
    )
    template_id = xxhash64("leaf", "pattern").alias("template")
    matches = materialize(matched_lines.select(*DOCUMENT_KEY, "line_no", template_id))
    doc_counts = matches.groupBy("template").agg(
        count_distinct("text_hash").alias("documents")
    )
    matches_with_counts = materialize_with_metrics(
        lookup_join(matches, materialize_with_metrics(doc_counts), ["template"])
    )
    exploded_lines = posexplode(split("text", "\n")).alias("line_no", "line")
    line_texts = with_text_hash(docs.select("doc_id", "text")).select(
        *DOCUMENT_KEY, exploded_lines
    )
    tokens = lookup_join(
        line_texts, matches_with_counts, [*DOCUMENT_KEY, "line_no"], census=lines
    ).select(
        "template",
        "documents",
        posexplode(regexp_extract_all("line", lit(_TOKEN_PATTERN), 0)),
    )
    token = (
        when(F.min("col") == F.max("col"), F.min("col")).otherwise("<*>").alias("token")
    )
    template_tokens = tokens.groupBy("template", "documents", "pos").agg(token)
    text = array_join(sort_array(collect_list(struct("pos", "token")))["token"], " ")
    rendered_templates = template_tokens.groupBy("template", "documents").agg(
        text.alias("text")
    )
    return rendered_templates.groupBy("text").agg(F.max("documents").alias("documents"))


def parse_lines(docs: DataFrame, leading_tokens: int) -> DataFrame:
    """Return one row per non-blank line: document key, line number, leaf, variant and token hashes."""
    schema = (
        f"lines array<struct<{', '.join(map(': '.join, _LINE_FIELD_TYPES.items()))}>>"
    )
    keyed = with_text_hash(docs.select("doc_id", "text"))
    parsed = annotate(
        keyed, partial(_parse_texts, leading_tokens=leading_tokens), schema
    )
    return parsed.select(*DOCUMENT_KEY, inline("lines"))


def find_recurring_templates(
    lines: DataFrame, min_documents: int, similarity: float, long_line: int | None
) -> DataFrame:
    """Return one or more rows for each ``variant`` in ``lines`` that matches a recurring template.

    A null ``template`` means the variant is its own template. ``first`` is the variant's earliest
    text. One of its rows is flagged ``preceded`` if it shares any recurring template with an
    earlier text.
    """
    variant_key = ["variant", "leaf", "tokens"]
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)
    row_number = F.row_number().over(
        Window.partitionBy("variant").orderBy(asc_nulls_last("doc_id"), "text_hash")
    )
    texts = lines.groupBy(*variant_key, "text_hash").agg(
        F.min("doc_id").alias("doc_id")
    )
    # min_documents texts already make any template of the variant recur; more cannot change the result.
    earliest_texts = texts.withColumn("place", row_number).where(
        col("place") <= max(min_documents, 1)
    )
    texts_by_variant = earliest_texts.groupBy(*variant_key).agg(
        F.min(sort_key).alias("first"), collect_list("text_hash").alias("texts")
    )
    is_long = lit(False) if long_line is None else col("tokens") > long_line
    min_texts = when(is_long, min(min_documents, 2)).otherwise(min_documents)
    variants = materialize(texts_by_variant.withColumn("needed", min_texts))
    exact_matches = variants.where(size("texts") >= col("needed")).select(
        "leaf", "variant", "first", lit(False).alias("preceded")
    )
    shared_templates = find_shared_templates(lines, variants, similarity)
    return shared_templates.unionByName(exact_matches, allowMissingColumns=True)


def _matches_pattern(similarity: float) -> Column:
    """Check that a line differs from ``pattern`` only at wildcards and meets the similarity threshold."""
    line_token, pattern_token = (
        f"substring({name}, 4 * at + 1, 4)" for name in ("hashes", "pattern")
    )
    mismatches = (
        f"filter(sequence(0, tokens - 1), at -> {line_token} != {pattern_token})"
    )
    meets_threshold = f"tokens - size({mismatches}) >= {min(similarity, 1)} * tokens"
    return expr(
        f"{meets_threshold} AND forall({mismatches}, at -> {pattern_token} = X'{WILDCARD:08x}')"
    )


def _parse_texts(texts: list[bytes], leading_tokens: int) -> dict:
    data, offsets = arrays.flatten_to_bytes(texts)
    starts, ends = arrays.find_word_bounds(data)
    line_starts = np.append(0, np.flatnonzero(data == arrays.NEWLINE) + 1)
    token_offsets = np.searchsorted(starts, line_starts)
    line_ids = arrays.offsets_to_segment_ids(token_offsets)

    positions = np.arange(len(starts)) - token_offsets[line_ids]
    hashes = arrays.hash_spans(data, starts, ends)
    kinds = np.bitwise_or.reduceat(_BYTE_KINDS.take(data), starts)
    has_word = arrays.sums(kinds == _LETTER, token_offsets) > 0
    hashes[(kinds >= _DIGIT) & has_word[line_ids]] = WILDCARD
    prefix_xor = np.append(
        0, np.bitwise_xor.accumulate(arrays.splitmix64(positions << 32 | hashes))
    )

    non_blank_lines = np.flatnonzero(np.diff(token_offsets))
    first_tokens = token_offsets[non_blank_lines]
    token_counts = np.diff(token_offsets)[non_blank_lines]
    leading_counts = np.minimum(token_counts, leading_tokens)
    root = arrays.splitmix64(-token_counts) ^ prefix_xor[first_tokens]
    leaf = root ^ prefix_xor[first_tokens + leading_counts]
    variant = root ^ prefix_xor[first_tokens + token_counts]
    line_hashes = arrays.slices(hashes, arrays.lengths_to_offsets(token_counts)).cast(
        pa.binary()
    )

    first_lines = np.searchsorted(line_starts, offsets)
    text_offsets = np.searchsorted(non_blank_lines, first_lines)
    line_no = non_blank_lines - first_lines[arrays.offsets_to_segment_ids(text_offsets)]
    columns = [
        line_no.astype(np.int32),
        token_counts.astype(np.int32),
        leaf,
        variant,
        line_hashes,
    ]
    parsed = pa.StructArray.from_arrays(columns, list(_LINE_FIELD_TYPES))
    return {"lines": pa.ListArray.from_arrays(text_offsets.astype(np.int32), parsed)}
