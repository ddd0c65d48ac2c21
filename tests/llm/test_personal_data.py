"""Tests for PII patterns against reference regexes and for tagger label consistency.

All names, addresses, numbers and secrets here are synthetic test data.
"""

import re
from itertools import product
from random import Random

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.made_up import generate_edge_case_documents, generate_text
from tripyard.llm import personal_data
from tripyard.llm.personal_data import (
    default_tagger,
    find_personal_data,
    mask_personal_data,
)
from tripyard.llm.skip_chain import propagate_beliefs
from tripyard.llm.tagged_examples import generate_tagged_examples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
        )
        return {
            "ip": kind == "ip" and all(int(octet) <= 255 for octet in value.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }.get(kind, True)

    matches = (
        (k, m)
        for k, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_pattern_spans_match_reference_regexes(texts):
    rng = Random(0)
    fragments = [
        *"@..._-+ ()aé😀٣",
        "b.c",
        "a@b",
        "0",
        "0255",
        "256",
        "1.2",
        "+49",
        "4111 1111",
        "0000",
    ]
    samples = ["".join(rng.choices(fragments, k=40)) for _ in range(3000)]
    seen_kinds = set()
    for row in find_personal_data(texts(*samples)).collect():
        actual = [tuple(span) for span in row.spans if span.kind in REFERENCE_PATTERNS]
        assert actual == find_reference_spans(row.text)
        seen_kinds.update(kind for kind, _, _ in actual)
    assert seen_kinds == set(REFERENCE_PATTERNS)


def test_long_character_runs_are_scanned_in_linear_time(texts):
    samples = (
        "a" * 400_000 + "@",
        "1" * 400_000,
        "+1" + " " * 400_000,
        "0" * 5_000 + ".1.1.1",
    )
    spans_df = find_personal_data(texts(*samples)).selectExpr("doc_id", "inline(spans)")
    assert collect_sorted_rows(
        spans_df.where(spans_df.kind.isin(*REFERENCE_PATTERNS))
    ) == [(3, "ip", 0, 5_006)]


@pytest.mark.parametrize("skips, error", [([], 0.02), ([(0, 3), (3, 5)], 0.06)])
def test_beliefs_approximate_exact_marginals(skips, error):
    rng = np.random.default_rng(0)
    unary_scores = rng.normal(size=(3, 6))
    pairwise_scores = rng.normal(size=(2, 3, 3)) / 2
    links = [(i, i + 1) for i in range(5)], skips
    exact = np.zeros_like(unary_scores)
    for labels in product(range(3), repeat=6):
        link_score = sum(
            t[labels[a], labels[b]]
            for t, pairs in zip(pairwise_scores, links)
            for a, b in pairs
        )
        exact[labels, range(6)] += np.exp(
            unary_scores[labels, range(6)].sum() + link_score
        )
    beliefs, _ = propagate_beliefs(
        unary_scores,
        [np.array(pairs, int).reshape(-1, 2).T for pairs in links],
        pairwise_scores,
    )
    marginals = np.exp(beliefs) / np.exp(beliefs).sum(axis=0)
    assert marginals == pytest.approx(exact / exact.sum(axis=0), abs=error)


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("kind", [0, 1])
def test_label_propagates_to_end_of_long_chain(kind):
    unary_scores = np.repeat([[0], [-0.1]], 500, axis=1)
    unary_scores[1, 0] = 20
    links = [np.empty((2, 0), int)] * 2
    links[kind] = np.arange(499), np.arange(1, 500)
    # Penalize label changes so that a token is an entity exactly when the previous one is.
    transition_scores = np.array([[0, -30], [-30, 0.1]])
    beliefs, _ = propagate_beliefs(
        unary_scores, links, np.array([transition_scores, transition_scores])
    )
    assert beliefs.argmax(axis=0).sum() == 500


def test_warns_when_belief_propagation_does_not_converge():
    rng = np.random.default_rng(7)
    unary_scores = rng.normal(size=(3, 9))
    pairwise_scores = 8 * rng.normal(size=(2, 3, 3))
    links = [(np.arange(9 - step), np.arange(step, 9)) for step in (1, 3)]
    with pytest.warns(RuntimeWarning, match="did not settle"):
        propagate_beliefs(unary_scores, links, pairwise_scores)


def test_skip_links_improve_held_out_recall():
    examples = generate_tagged_examples(300, seed=1)
    expected = {(n, *span) for n, (_, spans) in enumerate(examples) for span in spans}

    def compute_precision_recall(skip_links: bool) -> tuple[float, float]:
        spans_per_text = default_tagger().tag(
            [text for text, _ in examples], skip_links
        )
        predicted = {
            (n, *span) for n, spans in enumerate(spans_per_text) for span in spans
        }
        return len(predicted & expected) / len(predicted), len(
            predicted & expected
        ) / len(expected)

    assert (
        min(compute_precision_recall(True)) > 0.88
        and compute_precision_recall(False)[1] < 0.7
    )


def test_context_cue_propagates_to_distant_mentions_only_within_document(texts):
    uncued_text = f"{generate_text(1, 2000)} We thanked Okafor twice."
    cued_text = f'Ask Mrs. Okafor 😀 or ann@mail.example.com, token = "9f86d081884c7d659a2f". {uncued_text}'
    masked_df = mask_personal_data(texts(cued_text, uncued_text).coalesce(1))
    masked_prefix = 'Ask Mrs. [name] 😀 or [email], token = "[secret]". '
    expected = [
        (0, masked_prefix + uncued_text.replace("Okafor", "[name]")),
        (1, uncued_text),
    ]
    assert collect_sorted_rows(masked_df, "doc_id", "masked") == expected


def test_masks_entire_value(texts):
    masked_df = mask_personal_data(texts("On the form. SSN: 000-12-3456"))
    assert collect_sorted_rows(masked_df, "masked") == [("On the form. SSN: [number]",)]


def test_edge_case_documents_without_pii_have_no_spans(odd_docs, no_docs):
    assert collect_sorted_rows(find_personal_data(odd_docs), "spans") == [([],)] * len(
        generate_edge_case_documents()
    )
    assert find_personal_data(no_docs).collect() == []


def test_tagger_learns_custom_entity_types_from_dataframe(frame, texts):
    rows = [
        (f"badge Q{n:04} {generate_text(n, 12)}", [("badge", 6, 11)])
        for n in range(200)
    ]
    training_df = frame(
        [*rows, (None, None), ("plain", None)],
        f"text string, {personal_data.SPANS_SCHEMA}",
    )
    tagger = personal_data.fit_tagger(training_df, max_examples=150)
    [row] = find_personal_data(texts("badge Q9876 opens it"), tagger).collect()
    assert row.spans == [("badge", 6, 11)]
