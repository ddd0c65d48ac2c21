"""Synthetic texts with labeled PII spans, used to train the default tagger.

Names, addresses, numbers and secrets are randomly generated so the tagger cannot memorize them.
It learns context cues, token shapes, and that repeated mentions tend to share a label.
"""

import re
import string
from collections.abc import Iterator
from random import Random

from tripyard.llm.skip_chain import Example

# Context templates for each kind of PII, in English, German, French and Spanish.
CUE_TEMPLATES = {
    "name": [
        *(
            "Mr. {}",
            "Mrs. {}",
            "Ms. {}",
            "Dr. {}",
            "Prof. {}",
            "Mr {}",
            "Mrs {}",
            "Dr {}",
        ),
        *(
            "Dear {},",
            "my name is {}",
            "Name: {}",
            "Author: {}",
            "signed by {}",
            "regards, {}",
        ),
        *(
            "contact {} at",
            "patient {}",
            "Herr {}",
            "Frau {}",
            "Monsieur {}",
            "Madame {}",
        ),
        *("Señor {}", "Señora {}", "me llamo {}", "je m'appelle {}"),
    ],
    "address": ["lives at {}", "Address: {}", "ship to {}", "{}", "at {}", "in {}"],
    "number": [
        *(
            "SSN {}",
            "SSN: {}",
            "passport {}",
            "passport number {}",
            "account number {}",
        ),
        *(
            "phone: {}",
            "phone {}",
            "Tel. {}",
            "call {}",
            "IBAN {}",
            "security number is {}",
        ),
    ],
    "secret": [
        f"{key}{separator}{quote}{{}}{quote}"
        for key in ("token", "password", "secret", "api_key", "access_token", "api key")
        for separator in (" = ", "=", ": ", " is ")
        for quote in ('"', "'", "")
    ]
    + ["Bearer {}"] * 4,
}
# Hard negatives: contexts in which values with the same shapes are not PII.
NEGATIVE_TEMPLATES = {
    "name": [
        "the {} License",
        "in {}",
        "the {}",
        "{}",
        "of {}",
        "a {}",
        "under the {}",
        '"{}"',
    ],
    "number": ["order {}", "ISBN {}", "{}", "page {}", "part number {}", "total: {}"],
    "secret": ["commit {}", "checksum {}", "{}", 'id = "{}"', "sha1: {}"],
}
_STREETS = ("Street", "Road", "Avenue", "Lane", "Drive", "Boulevard", "Ave")
_COMMON_WORDS = (
    "the of and to a in is it that was for on at by with as this from are be we said "
    "der die und das le la les de des el los que en un una "
    "name number call contact token secret password phone account key street dear patient"
).split()
_SYLLABLES = [
    consonant + ending
    for consonant in "bdfghklmnprstvwz"
    for ending in "a el in o ur".split()
]
_NUMBER_FORMATS = (
    "###-##-####",
    "###-###-####",
    "### ####",
    "#########",
    "X########",
    "#" * 16,
)

_Part = tuple[str, str | None]


def generate_tagged_examples(count: int = 1500, seed: int = 0) -> list[Example]:
    """Generate texts with their labeled (kind, start, end) spans."""
    rng, examples = Random(seed), []
    for _ in range(count):
        text, spans = "", []
        for fragment, kind in _parts(rng):
            if kind:
                spans.append((kind, len(text), len(text) + len(fragment)))
            text += fragment
        examples.append((text.upper() if rng.random() < 0.06 else text, spans))
    return examples


def _parts(rng: Random) -> Iterator[_Part]:
    """Yield filler text around a few entities and hard negatives, some repeated without a cue."""
    mentions: list[list[_Part]] = []
    for _ in range(3):
        is_pii = rng.random() < 0.55
        templates = CUE_TEMPLATES if is_pii else NEGATIVE_TEMPLATES
        kind = rng.choice(["name"] * (3 if is_pii else 1) + list(templates))
        value = _generate_value(rng, kind)
        label = kind if is_pii else None
        prefix, suffix = rng.choice(templates[kind]).split("{}")
        mentions.append([(prefix, None), (value, label), (suffix, None)])
        for _ in range(rng.choice([0, 0, 1, 2, 3]) if kind != "address" else 0):
            repeated_value = (
                rng.choice([value, *value.split()]) if kind == "name" else value
            )
            mentions.append(
                [
                    (
                        (
                            repeated_value.upper()
                            if rng.random() < 0.15
                            else repeated_value
                        ),
                        label,
                    )
                ]
            )
    if rng.random() < 0.3:
        mentions.append([(_generate_repeated_text(rng), None)])
    rng.shuffle(mentions)
    for index, mention in enumerate(mentions):
        if index or rng.random() < 0.7:
            yield _generate_text(rng, starts_sentence=not index), None
        yield from mention
        yield rng.choice(
            [" ", " ", " ", ", ", f". {_generate_word(rng).title()} ", ".\n"]
        ), None
    yield _generate_text(rng, starts_sentence=False), None


def _generate_value(rng: Random, kind: str) -> str:
    if kind == "name":
        return " ".join(
            _generate_pseudoword(rng, 2).title() for _ in range(rng.choice([1, 2, 2]))
        )
    if kind == "address":
        house_number = rng.randrange(1, 10 ** rng.randint(1, 4))
        return f"{house_number} {_generate_value(rng, 'name')} {rng.choice(_STREETS)}"
    if kind == "number":
        return re.sub(
            "#", lambda _: rng.choice(string.digits), rng.choice(_NUMBER_FORMATS)
        )
    alphabet = rng.choice(
        ["0123456789abcdef", string.ascii_letters + string.digits * 2]
    )
    return "".join(rng.choices(alphabet, k=rng.choice([8, 12, 16, 32, 40])))


def _generate_pseudoword(rng: Random, min_syllables: int = 1) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(min_syllables, 3)))


def _generate_word(rng: Random) -> str:
    draw = rng.random()
    if draw < 0.03:
        number = rng.randrange(10 ** rng.choice([1, 2, 4, 4, 16]))
        return rng.choice(
            [str(number), str(number), f"{rng.random() * 9:.1f}", "|", "-"]
        )
    if draw < 0.45:
        return rng.choice(_COMMON_WORDS)
    return _generate_pseudoword(rng) * (1 if draw < 0.95 else 3)


def _generate_repeated_text(rng: Random) -> str:
    """Generate a spam-like repeated word or phrase, so repetition alone does not imply a name."""
    words = [
        _generate_word(rng).title(),
        *(_generate_word(rng) for _ in range(rng.choice([0, 0, 1, 2, 3]))),
    ]
    phrase = rng.choice([" ", ", "]).join(words)
    return rng.choice([" ", " ", ". ", ".\n", " | "]).join(
        [phrase] * rng.randint(3, 14)
    )


def _generate_text(rng: Random, starts_sentence: bool) -> str:
    text = ""
    for _ in range(rng.randint(1, 10)):
        separator = rng.choices(
            [" ", ", ", ". ", ".\n", "! ", ": "], [40, 3, 5, 2, 1, 1]
        )[0]
        text += (
            _generate_word(rng).title() if starts_sentence else _generate_word(rng)
        ) + separator
        starts_sentence = separator[0] in ".!"
    return text
