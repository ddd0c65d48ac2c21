"""Tests for tokenizer fertility metrics and the quality thresholds that filter documents."""

import math
import re
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    generate_edge_case_documents,
    generate_text,
    split_words,
)
from tripyard.llm.quality import (
    drop_low_quality,
    apply_quality_rules,
    with_quality_metrics,
)
from tripyard.llm.vocabularies import read_vocabulary

# From the first article of the Universal Declaration of Human Rights.
TEXT_BY_SCRIPT = {
    "Latin": "All human beings are born free and equal in dignity and rights.",
    "Cyrillic": "Все люди рождаются свободными и равными в своем достоинстве и правах.",
    "Greek": "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια και τα δικαιώματα.",
    "Arabic": "يولد جميع الناس أحرارًا متساوين في الكرامة والحقوق.",
    "Hebrew": "כל בני אדם נולדו בני חורין ושווים בערכם ובזכויותיהם.",
    "Devanagari": "सभी मनुष्यों को गौरव और अधिकारों के मामले में जन्मजात स्वतन्त्रता प्राप्त है।",
    "Thai": "มนุษย์ทั้งหลายเกิดมามีอิสระและเสมอภาคกันในเกียรติศักดิ์และสิทธิ",
    "Hangul": "모든 인간은 태어날 때부터 자유로우며 그 존엄과 권리에 있어 동등하다.",
    "Han": "人人生而自由，在尊严和权利上一律平等。他们赋有理性和良心，并应以兄弟关系的精神相对待。",
    "Hiragana": "すべての人間は、生まれながらにして自由であり、かつ、尊厳と権利とについて平等である。",
    "Other": "ყველა ადამიანი დაბადებულია თავისუფალი და თანასწორი თავისი ღირსებითა და უფლებებით.",
}


def compute_reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(odd_docs):
    bpe_tokenizer = Tokenizer.from_buffer(read_vocabulary("byte_bpe_50k.json"))
    sp_tokenizer = SentencePieceProcessor(
        model_proto=read_vocabulary("piece_bpe_32k.model")
    )
    rows = with_quality_metrics(odd_docs).collect()
    assert len(rows) == len(generate_edge_case_documents())
    for row in rows:
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == compute_reference_counts(row.text)
        words = split_words(row.text)
        ids = [token_id for word in words for token_id in sp_tokenizer.encode(word)]
        token_count = len(ids) + sum(
            len(bpe_tokenizer.encode(f" {word}")) for word in words
        )
        windows = [ids[start : start + 64] for start in range(0, len(ids), 64)]
        entropy_bits = sum(
            n * math.log2(len(w) / n) for w in windows for n in Counter(w).values()
        )
        max_entropy_bits = sum(
            len(window) * math.log2(len(window)) for window in windows
        )
        assert row.chars_per_token == pytest.approx(
            2 * row.word_chars / max(token_count, 1)
        )
        assert row.fallback_share == pytest.approx(
            sum(map(sp_tokenizer.is_byte, ids)) / max(len(ids), 1)
        )
        assert row.token_entropy == pytest.approx(
            entropy_bits / max(max_entropy_bits, 1), abs=1e-9
        )


def test_repeated_ngrams_are_counted_per_document(texts):
    metrics_df = with_quality_metrics(
        texts("a b c a b", "c a b c", "x x x x", "").coalesce(1)
    )
    assert collect_sorted_rows(metrics_df, "doc_id", "n_repeat_words") == [
        (0, 0),
        (1, 0),
        (2, 4),
        (3, 0),
    ]


def test_prose_in_every_script_passes_quality_thresholds(texts):
    result_df = apply_quality_rules(
        with_quality_metrics(texts(*TEXT_BY_SCRIPT.values())), min_words=1
    )
    expected = [(doc_id, script, None) for doc_id, script in enumerate(TEXT_BY_SCRIPT)]
    assert collect_sorted_rows(result_df, "doc_id", "script", "reason") == expected


def test_rejects_low_quality_text_with_per_language_thresholds(frame, as_if_large):
    languages = ["en", "fr", "ru"] * 60
    clean_rows = [
        (n, generate_text(n, 60 + 3 * n, lang), lang, "s")
        for n, lang in enumerate(languages)
    ]
    # Deliberately corrupted synthetic text.
    words = split_words(generate_text(1000, 300))
    reason_by_text = {
        " ".join(words[:49]): "too_short",
        " ".join(words[:20] * 5): "repetitive",
        " | ".join(dict.fromkeys(words)): "token_entropy",
        " ".join(
            f"{hash(n * 0.37) % 99991:x}Qz" for n in range(300)
        ): "chars_per_token",
    }
    rows = clean_rows + [
        (1000 + n, text, "en", "s") for n, text in enumerate(reason_by_text)
    ]
    rejected_df = apply_quality_rules(
        with_quality_metrics(frame(rows, DOCUMENTS_SCHEMA))
    ).where("NOT kept")
    actual = collect_sorted_rows(rejected_df, "doc_id", "base_failed", "reason")
    assert [row[:2] for row in actual] == [
        (1000, True),
        (1001, True),
        (1002, False),
        (1003, False),
    ]
    assert {row[2] for row in actual} <= set(reason_by_text.values())


def test_rejects_unknown_characters_by_fallback_share(texts):
    # Deliberately corrupted synthetic text.
    corrupted_text = " ".join(
        f"{n} international understanding\ue000" for n in range(100, 160)
    )
    [row] = apply_quality_rules(with_quality_metrics(texts(corrupted_text))).collect()
    assert row.reason == "fallback_share"


def test_drop_low_quality_preserves_columns_and_duplicates(odd_docs):
    filtered_df = drop_low_quality(odd_docs)
    expected = [
        row for row in generate_edge_case_documents() if len(split_words(row[1])) >= 50
    ]
    assert filtered_df.schema.simpleString() == odd_docs.schema.simpleString()
    assert Counter(
        collect_sorted_rows(filtered_df, "doc_id", "text", "lang", "source")
    ) == Counter(expected)
    assert (
        "hashpartitioning"
        not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input_returns_no_rows(no_docs):
    assert drop_low_quality(no_docs).collect() == []
