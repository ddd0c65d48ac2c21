"""Rule-based URL filtering, with a Markov model classifier for URLs that match no rule.

Two character-level Markov models are trained, one on allowed and one on blocked URLs. Each
interpolates all context lengths up to its order with Witten-Bell smoothing, favouring the longest
context with enough observations. A URL's score is the log-likelihood ratio per character.

Implemented entirely with DataFrame expressions; no Python runs on the executors.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    left,
    lit,
    log,
    md5,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    translate,
    try_divide,
    unhex,
    var_pop,
    when,
    xxhash64,
)

from tripyard.llm.documents import unwrap_documents
from tripyard.operators.joins import lookup_join
from tripyard.sources.scratch import Stored, materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
# Base character probability for smoothing: uniform over printable ASCII.
_UNIFORM_CHAR_PROBABILITY = 1 / 96
# One in this many labelled hosts is held out from training for calibration.
_FOLDS = 5
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class MarkovModels:
    """N-gram statistics per verdict: the count of each ``gram``, and the total and distinct
    continuation counts of each ``context`` (an n-gram without its last character)."""

    order: int
    grams: Stored
    contexts: Stored


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    order: int = 4,
    block_threshold: float = 0.5,
    examples: DataFrame | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``log_ratio``, ``block_chance`` and ``verdict`` to pages.

    ``rules`` follows ``RULES_SCHEMA`` and may be of any size. A rule matches URLs on its host or
    subdomains by path prefix. The longest matching rule applies, and ties resolve to block.
    Matched URLs train and calibrate the models; unmatched URLs are blocked if ``block_chance``
    exceeds ``block_threshold``. That probability is 0 unless the training data has both verdicts.
    ``examples`` supplies extra training rows of ``url`` and ``verdict``, such as reviewed pages
    from an earlier crawl. They do not act as rules, and those with a null are ignored.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or
    ``#``. If ``url`` is null or has no ``://``, both are empty and no rule matches. Each distinct
    URL is counted once and never truncated. All rows are preserved, and existing columns with an
    output name are replaced.
    """
    url = coalesce("url", lit(""))
    keyed = pages.select(
        struct("*").alias("document"), url.alias("url"), _key(url).alias("key")
    )
    urls = materialize(
        _with_matching_rule(keyed.select("key", "url").distinct(), rules)
    )
    if examples is not None:
        urls = urls.unionByName(
            materialize(_deduplicate_examples(examples)), allowMissingColumns=True
        )
    is_labelled = col("verdict").isNotNull()
    held_out = col("held_out")
    urls = urls.withColumn("held_out", _is_held_out(urls.where(is_labelled)))
    models = fit_models(urls.where(is_labelled & ~held_out), order)
    scored = materialize_with_metrics(
        compute_log_ratios(urls, models).join(urls.drop("url"), "key")
    )

    block_prob = _calibrated_probability(scored.rows.where(is_labelled), held_out)
    output_cols = {
        "host": _extract_host(col("url")),
        "path": _path(col("url")),
        "rule": col("rule"),
        "log_ratio": col("log_ratio"),
        "block_chance": block_prob,
        "verdict": coalesce(
            "verdict", when(block_prob > block_threshold, BLOCK).otherwise(ALLOW)
        ),
    }
    return unwrap_documents(lookup_join(keyed, scored, ["key"]), output_cols)


def fit_models(labelled: DataFrame, order: int) -> MarkovModels:
    """Count character n-grams per ``verdict``, with contexts of up to ``order`` characters."""
    by_ngram = labelled.select("verdict", _char_ngrams(order).alias("gram")).groupBy(
        "gram"
    )
    counts = by_ngram.agg(
        *(count_if(col("verdict") == v).alias(v) for v in (ALLOW, BLOCK))
    )
    suffixes = counts.select(
        ALLOW, BLOCK, explode(_ngram_suffixes(order)).alias("gram")
    )
    ngrams = materialize_with_metrics(
        suffixes.groupBy("gram").agg(*(F.sum(v).alias(v) for v in (ALLOW, BLOCK)))
    )
    contexts = ngrams.rows.groupBy(_ngram_context().alias("context")).agg(
        *(F.sum(v).alias(f"{v}_total") for v in (ALLOW, BLOCK)),
        *(count_if(col(v) > 0).alias(f"{v}_kinds") for v in (ALLOW, BLOCK)),
    )
    return MarkovModels(order, ngrams, materialize_with_metrics(contexts))


def compute_log_ratios(urls: DataFrame, models: MarkovModels) -> DataFrame:
    """Compute each URL's ``log_ratio`` by ``key``, in nats per character; positive favours block.

    Smoothing is computed once per distinct n-gram, so each character costs a single lookup.
    """
    url_ngrams = urls.select("key", _char_ngrams(models.order).alias("gram"))
    suffixes = url_ngrams.select("gram").distinct()
    suffixes = suffixes.select(
        col("gram").alias("longest"), posexplode(_ngram_suffixes(models.order))
    )
    suffixes = suffixes.withColumnRenamed("col", "gram").withColumn(
        "context", _ngram_context()
    )
    counts = lookup_join(suffixes, models.grams, ["gram"], "left")
    counts = lookup_join(
        counts, models.contexts, ["context"], "left", census=suffixes
    ).fillna(0)

    count_cols = [
        f"{v}{suffix}" for v in (ALLOW, BLOCK) for suffix in ("", "_total", "_kinds")
    ]
    counts_by_order = sort_array(collect_list(struct("pos", *count_cols)))
    ratio = log(
        _smoothed_probability(counts_by_order, BLOCK)
        / _smoothed_probability(counts_by_order, ALLOW)
    )
    # Decimal sums are order-independent, so scores do not depend on the partitioning.
    ratios = (
        counts.groupBy("longest").agg(ratio.cast("decimal(8, 5)")).toDF("gram", "ratio")
    )
    by_url = lookup_join(
        url_ngrams, materialize_with_metrics(ratios), ["gram"]
    ).groupBy("key")
    return by_url.agg((F.sum("ratio").cast("double") / count("*")).alias("log_ratio"))


def _key(url: Column) -> Column:
    return unhex(md5(url))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Return distinct valid examples, with the verdict appended to the key so no page joins one."""
    valid = examples.where(col("url").isNotNull() & col("verdict").isin(ALLOW, BLOCK))
    key = concat(_key(col("url")), col("verdict").cast("binary"))
    return valid.select(key.alias("key"), "url", "verdict").distinct()


def _is_held_out(labelled: DataFrame) -> Column:
    """Build the holdout predicate, splitting by host because the models classify unseen hosts.

    One host per verdict is always kept for training, so a small dataset leaves neither model empty.
    """
    host_hash = xxhash64(_extract_host(col("url")))
    reserved_hashes = [
        min_hash
        for _, min_hash in labelled.groupBy("verdict").agg(F.min(host_hash)).collect()
    ]
    return (pmod(host_hash, lit(_FOLDS)) == 0) & ~host_hash.isin(reserved_hashes)


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_host(url: Column) -> Column:
    return _lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))


def _path(url: Column) -> Column:
    return regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching ``rule`` and its ``verdict`` by joining on each host suffix."""
    rule_lookup = materialize_with_metrics(
        rules.where((col("host") != "") & col("verdict").isin(ALLOW, BLOCK)).select(
            _lower_ascii(col("host")).alias("domain"),
            coalesce("path", lit("")).alias("prefix"),
            "verdict",
        )
    )
    max_depth = (
        rule_lookup.rows.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    )
    domains = array(
        *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
    )
    url_parts = urls.select(
        "key", _extract_host(col("url")).alias("host"), _path(col("url")).alias("path")
    )
    candidates = url_parts.withColumn("domain", explode(array_distinct(domains)))
    matches = lookup_join(
        candidates, rule_lookup, ["domain"], also=col("path").startswith(col("prefix"))
    )
    rule = concat("domain", "prefix")
    best_rule = F.max(struct(F.length(rule), "verdict", rule.alias("rule"))).alias(
        "best"
    )
    best_matches = (
        matches.groupBy("key").agg(best_rule).select("key", "best.rule", "best.verdict")
    )
    return urls.join(best_matches, "key", "left")


def _char_ngrams(order: int) -> Column:
    """Explode ``url`` into n-grams of length ``order + 1``, one per character and end marker."""
    padded = concat(lit(_START * order), _lower_ascii(col("url")), lit(_END))
    return explode(regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}})).")))


def _ngram_suffixes(order: int) -> Column:
    return array(
        *(substring("gram", -length, length) for length in range(1, order + 2))
    )


def _ngram_context() -> Column:
    return left("gram", F.length("gram") - 1)


def _smoothed_probability(counts_by_order: Column, verdict: str) -> Column:
    """Apply Witten-Bell smoothing: more distinct continuations give the lower order more weight."""

    def interpolate(backoff_prob: Column, counts: Column) -> Column:
        total = counts[f"{verdict}_total"]
        distinct = counts[f"{verdict}_kinds"]
        return coalesce(
            try_divide(counts[verdict] + distinct * backoff_prob, total + distinct),
            backoff_prob,
        )

    return aggregate(counts_by_order, lit(_UNIFORM_CHAR_PROBABILITY), interpolate)


def _calibrated_probability(labelled: DataFrame, held_out: Column) -> Column:
    """Estimate the block probability given ``log_ratio``, assuming equal class priors.

    Held-out scores for each verdict are modelled as normal with a shared variance, which gives a
    logistic curve. A verdict with no held-out URLs falls back to its training scores.
    """
    groups = labelled.groupBy("verdict", held_out)
    rows = groups.agg(avg("log_ratio"), var_pop("log_ratio")).collect()
    moments = {(verdict, is_held_out): stats for verdict, is_held_out, *stats in rows}
    if (ALLOW, False) not in moments or (BLOCK, False) not in moments:
        return lit(0.0)
    (allow_mean, allow_variance), (block_mean, block_variance) = (
        moments.get((verdict, True), moments[verdict, False])
        for verdict in (ALLOW, BLOCK)
    )
    slope = max(block_mean - allow_mean, 0) / max(
        (allow_variance + block_variance) / 2, _MIN_VARIANCE
    )
    return 1 / (
        1
        + exp(
            -round(slope, 6)
            * (col("log_ratio") - round((allow_mean + block_mean) / 2, 9))
        )
    )
