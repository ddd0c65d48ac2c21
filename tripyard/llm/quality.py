"""Filter low-quality documents using tokenizer fertility and related metrics.

Public tokenizers are trained on ordinary text. Symbol-heavy text, all caps, mojibake and lists
yield more, rarer or more repetitive tokens than prose in the same script and language.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    map_from_arrays,
    percentile,
    sqrt,
    struct,
    try_divide,
    when,
)

from tripyard.llm import arrays
from tripyard.llm.documents import unwrap_documents
from tripyard.llm.tasks import annotate, materialize_pass, cache_per_worker
from tripyard.llm.vocabularies import (
    BytePairTokenizer,
    SentencePieceTokenizer,
    WordCache,
    read_vocabulary,
    sanitize_utf8,
)
from tripyard.operators.joins import lookup_join
from tripyard.sources.scratch import materialize_with_metrics

METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "script string, chars_per_token double, fallback_share double, token_entropy double"
)


class QualityThresholds(NamedTuple):
    """Accepted metric ranges for text in one script."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_token_entropy: float


OTHER_SCRIPT = "Other"
# Loose bounds around typical prose metrics for each script, using the two default vocabularies.
SCRIPT_THRESHOLDS = {
    OTHER_SCRIPT: QualityThresholds(0.2, 4.0, 1.0, 0.45),
    "Latin": QualityThresholds(1.0, 7.0, 0.25, 0.65),
    "Cyrillic": QualityThresholds(0.7, 4.0, 0.25, 0.65),
    "Greek": QualityThresholds(0.45, 3.0, 0.5, 0.55),
    "Arabic": QualityThresholds(0.5, 3.0, 0.35, 0.55),
    "Hebrew": QualityThresholds(0.45, 3.0, 0.35, 0.55),
    "Devanagari": QualityThresholds(0.4, 3.0, 0.55, 0.55),
    "Thai": QualityThresholds(0.4, 3.0, 0.45, 0.55),
    "Hangul": QualityThresholds(0.3, 3.0, 0.7, 0.55),
    "Han": QualityThresholds(0.35, 3.0, 0.75, 0.6),
    "Hiragana": QualityThresholds(0.45, 3.0, 0.55, 0.6),
    "Katakana": QualityThresholds(0.45, 3.0, 0.55, 0.6),
}

_SYMBOL_MASK = np.isin(np.arange(256), list(b"#*$%&|<>"))
_ENTROPY_WINDOW = 64
# Metric -> (1 if higher is better or -1 if lower is better, minimum standard deviation).
_FITTED_METRICS = {
    "chars_per_token": (1, 0.02),
    "fallback_share": (-1, 0.02),
    "token_entropy": (1, 0.005),
}
# The distance from the median to a quartile of a normal distribution, in standard deviations.
_QUARTILE_Z_SCORE = 0.6745


def with_quality_metrics(
    docs: DataFrame,
    byte_pairs: str = "byte_bpe_50k.json",
    pieces: str = "piece_bpe_32k.model",
) -> DataFrame:
    """Add ``METRICS_SCHEMA`` columns for the full ``text``, splitting words on ASCII whitespace.

    - ``word_chars``, ``n_symbols``: the number of characters in words, and of ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated trigram.
    - ``script``: the Unicode script with the most letters in the text.
    - ``chars_per_token``: ``word_chars`` divided by the mean token count of the two tokenizers.
    - ``fallback_share``: the fraction of SentencePiece tokens that are byte fallbacks.
    - ``token_entropy``: normalized entropy over windows of 64 SentencePiece tokens.
      Unlike whole-text entropy, it does not grow with document length.

    Null text is treated as empty, with all numeric metrics 0. Rows are processed independently,
    and existing columns with the same names are replaced.
    """
    vocabularies = BytePairTokenizer.check(
        read_vocabulary(byte_pairs)
    ), read_vocabulary(pieces)
    script_codes = {
        rf"\p{{{name}}}": code
        for code, name in enumerate(list(SCRIPT_THRESHOLDS)[1:], 2)
    }
    script_table = arrays.build_character_table({r"\p{L}": 1, **script_codes})
    get_calculator = cache_per_worker(
        docs.sparkSession, partial(_MetricsCalculator, *vocabularies, script_table)
    )
    return annotate(docs, lambda texts: get_calculator().measure(texts), METRICS_SCHEMA)


def apply_quality_rules(
    metrics_df: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    script_thresholds: Mapping[str, QualityThresholds] = SCRIPT_THRESHOLDS,
    deviations: float = 4.0,
    min_peers: int = 20,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``base_failed``, the first rejection ``reason`` and ``kept`` based on quality metrics.

    A document fails the base rules if it is too short or too repetitive. Otherwise it must meet
    its script's fixed thresholds and be at most ``deviations`` standard deviations worse than the
    median of its peers: the distinct documents with the same ``lang`` and script that pass the base
    rules. The standard deviation is estimated from the better half, so low-quality outliers do not
    inflate it. The tolerance widens for short documents and small peer groups, whose metrics are
    noisier. The peer check is skipped for groups smaller than ``min_peers``.

    A null ``lang`` is treated as its own language, identical rows get identical results, and empty
    input gives empty output. Only ``lang``, the metrics and the ``carry`` columns pass through.
    """
    passthrough_cols = {
        *carry,
        "lang",
        *(field.split()[0] for field in METRICS_SCHEMA.split(",")),
    }
    too_short = col("n_words") < min_words
    repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    df = materialize_pass(
        metrics_df.select(
            [name for name in metrics_df.columns if name in passthrough_cols]
        )
    )
    df = df.withColumn("base_failed", too_short | repetitive)

    peer_stats = materialize_with_metrics(
        _fit_language_thresholds(df.where(~col("base_failed"))).where(
            col("peers") >= min_peers
        )
    )
    length_factor = sqrt(greatest(lit(1.0), try_divide("usual_words", "n_words")))
    max_z_score = deviations * length_factor * (1 + 2 / sqrt("peers"))
    script_violations = _check_script_thresholds(script_thresholds)
    reason = when(too_short, "too_short").when(repetitive, "repetitive")
    for name, (sign, min_stddev) in _FITTED_METRICS.items():
        median = col(f"{name}_marks")[0]
        upper_quartile = col(f"{name}_marks")[1]
        stddev = greatest(
            (upper_quartile - median) / _QUARTILE_Z_SCORE, lit(min_stddev)
        )
        is_outlier = sign * col(name) < median - max_z_score * stddev
        reason = reason.when(script_violations[name] | is_outlier, name)
    return lookup_join(df, peer_stats, ["lang", "script"], "left").select(
        *df.columns, reason.alias("reason"), reason.isNull().alias("kept")
    )


def drop_low_quality(docs: DataFrame, **thresholds) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules`` with these thresholds, with all columns.

    Rows are materialized with their metrics and joined only to the peer statistics, so no text is
    shuffled.
    """
    wrapped_df = docs.select(struct("*").alias("document"), "lang", "text")
    evaluated_df = apply_quality_rules(
        with_quality_metrics(wrapped_df), carry=["document"], **thresholds
    )
    return unwrap_documents(evaluated_df.where("kept"), {})


def _fit_language_thresholds(df: DataFrame) -> DataFrame:
    """Compute the median and upper quartile of each signed metric per language and script.

    Values are rounded to keep the histograms behind the exact percentiles small.
    """
    quantile_cols = [
        percentile(F.round(sign * col(name), 3), [0.5, 0.75]).alias(f"{name}_marks")
        for name, (sign, _) in _FITTED_METRICS.items()
    ]
    median_words = exp(F.median(F.round(log("n_words"), 1))).alias("usual_words")
    distinct_df = df.select("lang", "script", "n_words", *_FITTED_METRICS).distinct()
    return distinct_df.groupBy("lang", "script").agg(
        count("*").alias("peers"), median_words, *quantile_cols
    )


def _check_script_thresholds(
    thresholds: Mapping[str, QualityThresholds],
) -> dict[str, Column]:
    threshold_map = map_from_arrays(
        lit(list(thresholds)), lit([list(bounds) for bounds in thresholds.values()])
    )
    bounds = QualityThresholds(
        *(
            threshold_map[col("script")][index]
            for index in range(len(QualityThresholds._fields))
        )
    )
    in_range = col("chars_per_token").between(
        bounds.min_chars_per_token, bounds.max_chars_per_token
    )
    return {
        "chars_per_token": ~in_range,
        "fallback_share": col("fallback_share") > bounds.max_fallback_share,
        "token_entropy": col("token_entropy") < bounds.min_token_entropy,
    }


class _MetricsCalculator:
    """Computes quality metrics, caching each word's ids from both tokenizers as one list."""

    def __init__(self, byte_pairs: bytes, pieces: bytes, script_table: np.ndarray):
        self._pairs = BytePairTokenizer(byte_pairs)
        self._pieces = SentencePieceTokenizer(pieces)
        self._script_of = script_table
        self._memo = WordCache(partial(_encode_both, self._pairs, self._pieces))

    def measure(self, texts: list[bytes]) -> dict:
        """Compute the ``METRICS_SCHEMA`` values for each text."""
        data, offsets = arrays.flatten_to_bytes(sanitize_utf8(texts))
        starts, ends = arrays.find_word_bounds(data)
        word_offsets = np.searchsorted(starts, offsets)
        words_and_gaps = arrays.slices(
            data, np.append(np.stack([starts, ends], 1), len(data))
        )
        words = words_and_gaps.take(2 * np.arange(len(starts))).dictionary_encode()

        def count_per_text(mask: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

        word_chars = arrays.sums(ends - starts, word_offsets) - count_per_text(
            data & 0xC0 == 0x80
        )
        ids, id_offsets = self._memo.ids(words)
        id_offsets = id_offsets[word_offsets]
        piece_indices = np.flatnonzero(ids >= self._pairs.size)
        piece_ids = ids[piece_indices] - self._pairs.size
        piece_offsets = np.searchsorted(piece_indices, id_offsets)
        fallback_counts = arrays.sums(self._pieces.is_byte[piece_ids], piece_offsets)
        return {
            "n_words": np.diff(word_offsets),
            "word_chars": word_chars,
            "n_symbols": count_per_text(_SYMBOL_MASK.take(data)),
            "n_dup_lines": list(map(_count_duplicate_lines, texts)),
            "n_repeat_words": _count_repeated_words(
                words.indices.to_numpy(), word_offsets
            ),
            "script": list(map(self._script, texts)),
            "chars_per_token": 2 * word_chars / np.maximum(np.diff(id_offsets), 1),
            "fallback_share": fallback_counts / np.maximum(np.diff(piece_offsets), 1),
            "token_entropy": _windowed_entropy(piece_ids, piece_offsets),
        }

    def _script(self, text: bytes) -> str:
        code_points = arrays.to_code_points(text.decode(errors="replace"))
        letter_counts = np.bincount(
            self._script_of.take(code_points, mode="clip"), minlength=2
        )[1:]
        return list(SCRIPT_THRESHOLDS)[letter_counts.argmax()]


def _encode_both(
    pairs: BytePairTokenizer, pieces: SentencePieceTokenizer, words: pa.Array
) -> pa.Array:
    space, empty = (pa.scalar(text, pa.large_binary()) for text in (b" ", b""))
    space_prefixed = pc.binary_join_element_wise(space, words, empty)
    encodings = pairs.encode(space_prefixed), pieces.encode(words, first_id=pairs.size)
    return pc.binary_join_element_wise(*encodings, empty)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the words covered by a repeated trigram in each text.

    ``words`` holds dense ids, so a text id and a trigram combine into a collision-free integer key.
    """
    text_ids = arrays.offsets_to_segment_ids(offsets)
    vocab_size = int(words.max(initial=0)) + 1
    bigrams = pd.factorize(
        (text_ids[:-2] * vocab_size + words[:-2]) * vocab_size + words[1:-1]
    )[0]
    trigrams = pd.factorize(bigrams * vocab_size + words[2:])[0]
    in_same_text = text_ids[:-2] == text_ids[2:]
    repeat_starts = np.flatnonzero(
        in_same_text & (np.bincount(trigrams, in_same_text)[trigrams] > 1)
    )
    covered = np.zeros(len(words), bool)
    covered[repeat_starts[:, None] + np.arange(3)] = True
    return arrays.sums(covered, offsets)


def _windowed_entropy(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    lengths = np.diff(offsets)
    text_ids = arrays.offsets_to_segment_ids(offsets)
    position = np.arange(len(ids))
    window_start = position - (position - offsets[text_ids]) % _ENTROPY_WINDOW
    keys, counts = np.unique(window_start << 32 | ids, return_counts=True)
    keys = keys[counts > 1]
    counts = counts[counts > 1]
    redundant_bits = np.bincount(
        text_ids[keys >> 32], counts * np.log2(counts), len(lengths)
    )
    remainder = lengths % _ENTROPY_WINDOW
    max_bits = (lengths - remainder) * np.log2(_ENTROPY_WINDOW) + remainder * np.log2(
        np.maximum(remainder, 1)
    )
    return (max_bits - redundant_bits) / np.maximum(max_bits, 1)
