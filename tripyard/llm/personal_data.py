"""Detect and mask personally identifiable information (PII).

Fixed-format values are detected with regular expressions and validation rules. Names, addresses,
personal numbers and secrets have no fixed format, so they are detected from context by a skip-chain
conditional random field (CRF).
"""

from collections.abc import Iterator
from functools import cache, partial

import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, xxhash64

from tripyard.llm.skip_chain import SkipChainTagger, Span
from tripyard.llm.tagged_examples import generate_tagged_examples
from tripyard.llm.tasks import annotate

SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long>>"

# The lookbehinds do not change what matches. They stop the regex engine from retrying at every
# character in a long run of letters or digits.
_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9]++)++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
PATTERN_KINDS = tuple(_PATTERNS)

_VALUE_SUFFIX_PATTERN = regex.compile(r"(?:-?\w++)*+")
_PREFILTER_BYTES = b"@0123456789"
# Digit sum of each digit after doubling, for the Luhn checksum.
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def find_personal_data(
    docs: DataFrame, tagger: SkipChainTagger | None = None
) -> DataFrame:
    """Add or replace ``spans`` with the PII detected in each ``text``, without a shuffle.

    Spans use end-exclusive code point offsets and are ordered by kind, then start. The
    ``PATTERN_KINDS`` come first, matched left to right without overlap within a kind: email
    addresses, IP addresses with octets up to 255, card numbers of 13 to 19 digits that pass the Luhn
    check, and phone numbers of 9 to 15 digits after a plus sign. Tagger spans follow, unless they
    overlap a pattern match. The default tagger emits ``address``, ``name``, ``number`` and ``secret``.

    Null and empty texts have no spans. Each row is tagged independently and without chunking,
    regardless of length, so that mentions at any distance provide context for each other.
    """
    return annotate(
        docs,
        partial(_find_spans, tagger or default_tagger()),
        SPANS_SCHEMA,
        piece_bytes=1 << 18,
    )


def mask_personal_data(
    docs: DataFrame, tagger: SkipChainTagger | None = None
) -> DataFrame:
    """Like ``find_personal_data``, but also add ``masked``: the text with each span replaced by ``[kind]``."""
    mask = partial(_find_and_mask, tagger or default_tagger())
    return annotate(docs, mask, f"{SPANS_SCHEMA}, masked string", piece_bytes=1 << 18)


@cache
def default_tagger() -> SkipChainTagger:
    """Return a tagger trained on synthetic examples. Training takes a few seconds on first use."""
    return SkipChainTagger(generate_tagged_examples())


def fit_tagger(
    labelled: DataFrame, max_examples: int = 2000, max_chars: int = 5000
) -> SkipChainTagger:
    """Train a tagger on sampled ``text`` and ``spans`` rows, skipping texts longer than ``max_chars``."""
    eligible = labelled.where(length("text").between(1, max_chars)).select(
        "text", "spans"
    )
    rows = eligible.orderBy(xxhash64("text")).limit(max_examples).collect()
    if not rows:
        raise ValueError("there are no labelled texts to learn from")
    return SkipChainTagger(
        [(text, list(map(tuple, spans or []))) for text, spans in rows]
    )


def _find_spans(tagger: SkipChainTagger, texts: list[bytes]) -> dict:
    decoded = [text.decode(errors="replace") for text in texts]
    spans_per_text = []
    for raw, text, tagged_spans in zip(texts, decoded, tagger.tag(decoded)):
        pattern_spans = (
            list(_find_pattern_spans(text))
            if any(byte in raw for byte in _PREFILTER_BYTES)
            else []
        )
        spans_per_text.append(
            pattern_spans + sorted(_extend_new_spans(text, tagged_spans, pattern_spans))
        )
    return {"spans": spans_per_text}


def _extend_new_spans(
    text: str, tagged_spans: list[Span], existing_spans: list[Span]
) -> Iterator[Span]:
    """Yield tagged spans that overlap no previous span, extended so no value suffix is left unmasked."""
    covered = bytearray(len(text))
    for _, start, end in existing_spans:
        covered[start:end] = b"\x01" * (end - start)
    for kind, start, end in tagged_spans:
        if not any(covered[start:end]):
            end = _VALUE_SUFFIX_PATTERN.match(text, end).end()
            covered[start:end] = b"\x01" * (end - start)
            yield kind, start, end


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for kind, pattern in _PATTERNS.items():
        for match in pattern.finditer(text):
            if _is_valid(kind, match[0]):
                yield kind, *match.span()


def _is_valid(kind: str, value: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in value.split(".")]
        return all((len(octet), octet) <= (3, "255") for octet in octets)
    digits = [int(character) for character in value if character.isdigit()]
    if kind == "phone":
        return 9 <= len(digits) <= 15
    checksum = sum(digits[-1::-2]) + sum(
        _LUHN_DOUBLED_DIGITS[digit] for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


def _find_and_mask(tagger: SkipChainTagger, texts: list[bytes]) -> dict:
    annotations = _find_spans(tagger, texts)
    return annotations | {"masked": list(map(_mask_text, texts, annotations["spans"]))}


def _mask_text(raw: bytes, spans: list[Span]) -> str:
    text = raw.decode(errors="replace")
    parts = []
    cursor = 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
