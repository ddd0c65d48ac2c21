"""License detection in document text.

An Aho-Corasick automaton finds all notice phrases and SPDX identifier tags in a single pass over
each text, regardless of the number of phrases. The expression following each tag is then evaluated.
"""

import re
import string
from collections.abc import Mapping
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from tripyard.llm.license_terms import (
    FAMILIES,
    LicenseCategory,
    evaluate_license_expression,
)
from tripyard.llm.tasks import annotate, rows_to_columns

FINDINGS_SCHEMA = (
    "n_words long, notices array<struct<word: long, phrase: string, labels: array<string>>>, "
    "terms string, confidence double"
)

# Maps each license notice phrase to its license family.
NOTICES = {
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license": "apache",
    "apache licence": "apache",
    "apache org licenses": "apache",
    "general public license": "gpl",
    "general public licence": "gpl",
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "open database license": "odbl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "business source license": "busl",
    "server side public license": "sspl",
    "free and unencumbered software": "unlicense",
    "released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
    "cc0 1 0": "cc0",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "all rights reserved": "proprietary",
    "alle rechte vorbehalten": "proprietary",
    "tous droits réservés": "proprietary",
    "todos los derechos reservados": "proprietary",
}
SPDX_TAG = "spdx license identifier"
# Phrases that indicate a license grant; a license name on its own may be just a mention.
_GRANT_PHRASES = (
    "licensed under",
    "released under",
    "distributed under",
    "under the terms of",
)
_MAX_GRANT_DISTANCE = 8
_MENTIONED, _GRANTED, _TAGGED = 0.5, 0.9, 1.0

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()


class _PhraseMatch(NamedTuple):
    word: int
    end: int
    phrase: str


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Scan the full ``text`` for licenses and add the ``FINDINGS_SCHEMA`` columns, without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so phrases
    match across punctuation and line breaks. The ``notices`` column lists every phrase or tag match,
    including overlaps, with its zero-based starting word index and license families.

    ``terms`` is the lowercase name of the most restrictive ``LicenseCategory`` found, ignoring phrases
    nested in a longer match and treating malformed tags as ``unknown``. ``confidence`` is 1 for a
    well-formed tag, 0.9 for a phrase following a grant such as "licensed under", and 0.5 otherwise.

    Texts without findings, including null or empty ones, get null terms and confidence 0. Rows are
    scanned independently, and existing columns with the same names as the outputs are replaced.
    """
    scanner = _LicenseScanner(notices)
    return annotate(
        docs,
        lambda texts: rows_to_columns(list(map(scanner.scan, texts))),
        FINDINGS_SCHEMA,
    )


def _join_padded_words(words: list[bytes]) -> str:
    """Join and pad words with spaces so only whole words match, decoding one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


class _LicenseScanner:
    """Matches license phrases with an Aho-Corasick automaton and classifies the matches."""

    def __init__(self, notices: Mapping[str, str]):
        self._labels = dict(notices)
        self._automaton = ahocorasick.Automaton()
        for phrase in (*_GRANT_PHRASES, *notices, SPDX_TAG):
            words = phrase.encode().translate(_NORMALIZATION_TABLE).split()
            self._automaton.add_word(_join_padded_words(words), (len(words), phrase))
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> dict:
        """Scan one text and return a record matching ``FINDINGS_SCHEMA``."""
        normalized = text.translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        matches = self._hits(_join_padded_words(words))
        expressions = _extract_expressions(
            text, normalized, [match for match in matches if match.phrase == SPDX_TAG]
        )
        notices = []
        classifications = []
        grant_window_end = -1
        last_match_end = 0
        for match in matches:
            if match.phrase == SPDX_TAG:
                category, labels, confidence = _parse_spdx_tag(expressions[match])
            elif label := self._labels.get(match.phrase):
                category = FAMILIES.get(label, LicenseCategory.UNKNOWN)
                labels = [label]
                confidence = _GRANTED if match.word <= grant_window_end else _MENTIONED
            else:
                grant_window_end = match.end + _MAX_GRANT_DISTANCE
                continue
            notices.append((match.word, match.phrase, labels))
            if match.end > last_match_end:
                classifications.append((category, confidence))
                last_match_end = match.end
        return {
            "n_words": len(words),
            "notices": notices,
            "terms": max(classifications)[0].name.lower() if classifications else None,
            "confidence": max(
                (confidence for _, confidence in classifications), default=0.0
            ),
        }

    def _hits(self, padded_text: str) -> list[_PhraseMatch]:
        """Return all matches sorted by starting word index, then longest first."""
        matches, position, word_count = [], 0, 0
        for last_space, (length, phrase) in self._automaton.iter(padded_text):
            word_count += padded_text.count(" ", position, last_space)
            position = last_space
            matches.append(_PhraseMatch(word_count - length, word_count, phrase))
        return sorted(matches, key=lambda match: (match.word, -match.end))


def _extract_expressions(
    text: bytes, normalized: bytes, tags: list[_PhraseMatch]
) -> dict[_PhraseMatch, str]:
    """Map each SPDX tag to the text following it, up to the next tag or the end of the text."""
    spans = [word.span() for word in re.finditer(b"[^ ]+", normalized)] if tags else []
    end_offsets = [spans[tag.word][0] for tag in tags[1:]] + [len(text)]
    return {
        tag: text[spans[tag.end - 1][1] : end_offset]
        .decode("latin-1")
        .lstrip(" \t:=\"'")
        for tag, end_offset in zip(tags, end_offsets)
    }


def _parse_spdx_tag(expression: str) -> tuple[LicenseCategory, list[str], float]:
    try:
        category, families = evaluate_license_expression(expression)
    except ValueError:
        return LicenseCategory.UNKNOWN, ["unknown"], _MENTIONED
    return category, sorted(families), _TAGGED
