"""Synthetic texts and tables for the tests."""

import re
from random import Random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

SYLLABLES = {
    "en": "the ing er an st wh ly ed on sh tion ble nd or at".split(),
    "de": "sch ung keit ein ge ver tz pf ü ä lich au ber ie ß".split(),
    "fr": "eau ou é è aux ier ment que ç oi elle eux tre ai ê".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ая ет пр ж".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "a\xa0 b\u2003  c\x85 d \u3000 e\x1c f  \n\n g.\nH, it's <|endoftext|>  <|endoftext|>x",
    "İstanbul ẞ 𝔘𝔫𝔦 😀😀 日本語のテキスト。次の文。 nul\x00byte \ufeff \ufffd",
    "same line\nsame line\n \n \nsame line\r\nsame line\r",
    "12345 67.89 --- ???",
]


def generate_text(seed: int, num_words: int = 120, lang: str = "en") -> str:
    """Generate sentences of synthetic words, a few sentences per line."""
    rng, sentences = Random(f"{lang}{seed}"), []
    while num_words > 0:
        length = min(num_words, rng.randint(6, 18))
        word_syllables = (
            rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)) for _ in range(length)
        )
        sentences.append(
            " ".join(map("".join, word_syllables)).capitalize()
            + rng.choice([". ", ".\n"])
        )
        num_words -= length
    return "".join(sentences).strip()


def generate_edge_case_documents() -> list[tuple]:
    """Generate typical, edge-case and very long documents, plus nulls and duplicate ids and rows."""
    texts = [*(generate_text(n, 60 + 9 * n) for n in range(24)), *EDGE_CASE_TEXTS]
    texts += [generate_text(99, 70_000), "x" * 50_000]
    rows = [(n, text, "en", f"s{n % 3}") for n, text in enumerate(texts)]
    return rows + [
        rows[2],
        (3, generate_text(50), "en", "s0"),
        (None, generate_text(51), None, None),
        (None, generate_text(52), None, None),
        (None, None, None, None),
    ]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return WORD_PATTERN.findall(text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return (text or "").encode().lower().decode()
