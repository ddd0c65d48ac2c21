"""Language identification using kernel ridge regression with a string kernel.

The blended spectrum presence kernel counts the character n-grams, up to a maximum length, that two
passages share, normalised to 1 for identical passages (Ionescu, Popescu and Cahill, EMNLP 2014).
Feature hashing reduces it to a product of presence matrices. Each language gets a one-vs-rest
regression on the kernel values against a few landmark passages (Nyström approximation).

N-gram presence is less informative for longer texts, so each text is split into passages of bounded
length and their scores are averaged, weighted by letter count.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_instr, substring, xxhash64

from tripyard.llm.arrays import build_character_table, to_code_points
from tripyard.llm.tasks import annotate, chunk_by_size, cache_per_worker, arrow_to_list
from tripyard.operators.joins import lookup_join
from tripyard.operators.ordering import top_k_per_group
from tripyard.sources.scratch import materialize, materialize_with_metrics

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_COLUMN_BITS = 15
_HASH_FACTOR = np.uint32(0x9E3779B1)
_PASSAGE_CHARS = 2048
_PASSAGES_PER_BATCH = 32
_FITTING_TASKS = 8


class NgramVectorizer:
    """Converts texts to n-gram presence matrices, ignoring case and treating non-letters as spaces."""

    def __init__(self, max_ngram_length: int):
        self._longest_gram = max_ngram_length
        self._kinds = build_character_table({r"\p{M}": 1, r"\p{L}": 2})

    def batches(self, texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield text indices, letter counts and unit-norm features for each batch of passages."""
        for batch in chunk_by_size(
            self._passages(texts), lambda _: 1, _PASSAGES_PER_BATCH
        ):
            text_indices, letter_counts, passages = zip(*batch)
            features = np.zeros((len(batch), 1 << _COLUMN_BITS), np.float32)
            for row, passage in zip(features, passages):
                columns = self._columns(passage)
                row[columns] = len(columns) ** -0.5
            yield np.array(text_indices), np.array(letter_counts), features

    def _passages(
        self, texts: Iterable[bytes]
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        for text_index, text in enumerate(texts):
            code_points = to_code_points(f" {text.decode(errors='replace').lower()} ")
            for passage in np.array_split(
                code_points, -(-len(code_points) // _PASSAGE_CHARS)
            ):
                char_classes = self._kinds.take(passage, mode="clip")
                if letter_count := np.count_nonzero(char_classes == 2):
                    yield text_index, letter_count, np.where(
                        char_classes, passage, np.uint32(ord(" "))
                    )

    def _columns(self, passage: np.ndarray) -> np.ndarray:
        present = np.zeros(1 << _COLUMN_BITS, bool)
        hashes = np.zeros(len(passage) + 1, np.uint32)
        for offset in range(self._longest_gram):
            hashes = (hashes[:-1] + passage[offset:]) * _HASH_FACTOR
            present.put(hashes >> (32 - _COLUMN_BITS), True)
        return np.flatnonzero(present)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model with landmark presence vectors and a coefficient per landmark and language."""

    spectrum: NgramVectorizer
    languages: list[str]
    landmarks: np.ndarray
    coefficients: np.ndarray


def fit_language_model(
    training_df: DataFrame,
    sample_per_language: int = 400,
    landmarks: int = 256,
    max_ngram_length: int = 4,
    ridge: float = 0.1,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model of ``lang`` from ``text`` on up to ``sample_per_language`` distinct texts each.

    Sampling uses a seeded hash of the text only, so the model is independent of other columns and
    of partitioning. Landmarks are split evenly across languages, with at least one each. Rows with
    a null language or no letters are excluded; if none remain, the model has no languages. Raises
    ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    spectrum = NgramVectorizer(max_ngram_length)
    sample = materialize(_sample_training_texts(training_df, sample_per_language, seed))
    language_rows = (
        sample.where(col("position") == 1)
        .select("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    languages = sorted(row.lang for row in language_rows)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"a model can tell at most {MAX_LANGUAGES} languages apart")
    if not languages:
        return LanguageModel(
            spectrum, [], np.zeros((0, 1 << _COLUMN_BITS)), np.zeros((0, 0))
        )

    landmark_df = sample.where(col("position") <= max(1, landmarks // len(languages)))
    first_letter_pos = regexp_instr("text", lit(r"\p{L}"))
    passages = landmark_df.select(
        substring("text", first_letter_pos, _PASSAGE_CHARS - 2)
    )
    passages = sorted(row[0].encode() for row in passages.collect())
    basis = _build_presence_matrix(spectrum, passages)

    accumulate = partial(
        _accumulate_normal_equations,
        spectrum=spectrum,
        passages=passages,
        languages=languages,
    )
    partitioned = sample.repartitionById(
        _FITTING_TASKS, "position"
    ).sortWithinPartitions("draw", "lang")
    partial_sums = partitioned.select("lang", col("text").cast("binary")).mapInArrow(
        accumulate, "sums binary"
    )
    sums = sum(np.frombuffer(row.sums) for row in partial_sums.collect()).reshape(
        len(basis), -1
    )
    gram, moments = np.hsplit(sums, [len(basis)])
    penalty = ridge * (basis @ basis.T + 1e-4 * np.eye(len(basis)))
    return LanguageModel(
        spectrum, languages, basis, np.linalg.solve(gram + penalty, moments)
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, the predicted language of the full ``text``, and its ``score``.

    The score is that language's regression output clipped to [0, 1]; ties are broken by language
    name. Texts that are null or have no letters get ``und`` with score 0, as do all texts if the
    model has no languages. Rows are scored independently, without a shuffle.
    """
    # Precompute landmarks' x coefficients so that scoring cost is independent of the landmark count.
    weights = model.landmarks.T @ model.coefficients.astype(np.float32)
    build_predictor = partial(
        partial, _predict, model.spectrum, model.languages, weights
    )
    get_predictor = cache_per_worker(docs.sparkSession, build_predictor)
    return annotate(
        docs, lambda texts: get_predictor()(texts), "lang_pred string, score double"
    )


def _sample_training_texts(training_df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample each language by ranking text hashes alone, so only the sampled texts are shuffled."""
    valid_df = training_df.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    hashed_df = valid_df.select(
        "lang", "text", xxhash64(lit(seed), "text").alias("draw")
    )
    sampled_keys = materialize_with_metrics(
        top_k_per_group(
            hashed_df.select("lang", "draw").distinct(), ["lang"], ["draw"], size
        )
    )
    return lookup_join(hashed_df, sampled_keys, ["lang", "draw"]).distinct()


def _build_presence_matrix(
    spectrum: NgramVectorizer, passages: list[bytes]
) -> np.ndarray:
    return np.vstack([features for _, _, features in spectrum.batches(passages)])


def _accumulate_normal_equations(
    batches: Iterator[pa.RecordBatch],
    spectrum: NgramVectorizer,
    passages: list[bytes],
    languages: list[str],
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sums of [K'K | K'Y], for kernel values K and one-hot targets Y."""
    basis = _build_presence_matrix(spectrum, passages)
    sums = np.zeros((len(basis), len(basis) + len(languages)))
    for batch in batches:
        targets = np.array(arrow_to_list(batch["lang"]))[:, None] == np.array(languages)
        for text_indices, _, features in spectrum.batches(arrow_to_list(batch["text"])):
            kernel = (features @ basis.T).astype(float)
            sums += kernel.T @ np.hstack([kernel, targets[text_indices]])
    yield pa.record_batch({"sums": [sums.tobytes()]})


def _predict(
    spectrum: NgramVectorizer,
    languages: list[str],
    weights: np.ndarray,
    texts: list[bytes],
) -> dict:
    score_sums = np.zeros((len(texts), len(languages)))
    total_letters = np.zeros(len(texts))
    for text_indices, letter_counts, features in spectrum.batches(texts):
        np.add.at(
            score_sums, text_indices, letter_counts[:, None] * (features @ weights)
        )
        np.add.at(total_letters, text_indices, letter_counts)
    predictions = (
        np.array(languages)[score_sums.argmax(axis=1)] if languages else UNDETERMINED
    )
    scores = score_sums.max(axis=1, initial=0) / np.maximum(total_letters, 1)
    return {
        "lang_pred": np.where(total_letters > 0, predictions, UNDETERMINED).tolist(),
        "score": np.minimum(scores, 1).round(4),
    }
