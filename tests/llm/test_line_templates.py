"""Test recurring template detection against a brute-force, token-by-token comparison."""

from collections import defaultdict
from itertools import combinations
from random import Random

import pytest

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.made_up import generate_edge_case_documents, generate_text, split_words
from tripyard.llm import line_matching
from tripyard.llm.line_templates import drop_recurring_lines, list_templates


def templates(line: str) -> set[tuple]:
    """Return all templates that match a short line."""
    tokens = split_words(line)
    if any(token.isalpha() for token in tokens):
        tokens = ["<*>" if any(map(str.isdigit, token)) else token for token in tokens]
    wildcard_counts = range(3 * len(tokens) // 10 + 1)
    masks = (
        mask
        for count in wildcard_counts
        for mask in combinations(range(2, len(tokens)), count)
    )
    return {
        tuple("<*>" if i in mask else t for i, t in enumerate(tokens)) for mask in masks
    }


def test_random_short_lines_match_brute_force(texts, as_if_large):
    rng = Random(1)
    lines = [
        [" ".join(rng.choices("aabbc17", k=rng.randint(1, 10))) for _ in range(8)]
        for _ in range(60)
    ]
    doc_ids_by_template = defaultdict(set)
    for doc_id, doc_lines in enumerate(lines):
        for template in set().union(*map(templates, doc_lines)):
            doc_ids_by_template[template].add(doc_id)
    first_doc_ids = {
        template: min(ids)
        for template, ids in doc_ids_by_template.items()
        if len(ids) >= 3
    }
    expected = []
    for doc_id, doc_lines in enumerate(lines):
        drop_mask = [
            any(first_doc_ids.get(t, doc_id) != doc_id for t in templates(line))
            for line in doc_lines
        ]
        text = "\n".join(
            line for line, is_dropped in zip(doc_lines, drop_mask) if not is_dropped
        )
        expected.append(
            (
                doc_id,
                text,
                [line_number for line_number in range(8) if drop_mask[line_number]],
            )
        )
    cleaned_df = drop_recurring_lines(texts(*map("\n".join, lines)).repartition(3))
    assert (
        collect_sorted_rows(cleaned_df, "doc_id", "text", "dropped_lines") == expected
    )
    assert 50 < sum(len(row[2]) for row in expected) < 400


def test_variable_fields_become_wildcards(texts):
    footer_words = split_words(generate_text(500, 60))

    def build_page(page_number: int, name: str, town: str) -> str:
        byline = f"Posted by {name} from {town} with love"
        lines = [f"Page {page_number} of 9", generate_text(page_number), "", byline]
        return "\n".join(
            [*lines, " ".join([*footer_words[:30], name, town, *footer_words[30:]])]
        )

    docs = texts(
        build_page(0, "ann", "Aster"),
        build_page(1, "bo", "Brill"),
        build_page(2, "cy", "Cove"),
        generate_text(3),
    )
    expected = [(n, f"{generate_text(n)}\n") for n in range(3)] + [
        (3, generate_text(3))
    ]
    assert (
        collect_sorted_rows(
            drop_recurring_lines(docs, keep_first=False), "doc_id", "text"
        )
        == expected
    )
    footer_words[30:30] = ["<*>", "<*>"]
    expected_templates = [
        "Page <*> of 9",
        "Posted by <*> from <*> with love",
        " ".join(footer_words),
    ]
    assert collect_sorted_rows(list_templates(docs)) == [
        (text, 3) for text in sorted(expected_templates)
    ]


def test_wildcard_count_is_limited_only_by_similarity_threshold(texts):
    def build_footer(seed: int, value: str, positions: range) -> str:
        words = split_words(generate_text(seed, 40))
        return " ".join(
            value if i in positions else word for i, word in enumerate(words)
        )

    at_limit = range(2, 38, 3)
    over_limit = range(2, 40, 3)
    names = "ann", "bo", "cy"
    docs = texts(
        *(
            f"{build_footer(1, name, at_limit)}\n{build_footer(2, name, over_limit)}"
            for name in names
        )
    )
    dropped = collect_sorted_rows(drop_recurring_lines(docs), "doc_id", "dropped_lines")
    assert dropped == [(0, []), (1, [0]), (2, [0])]
    assert collect_sorted_rows(list_templates(docs)) == [
        (build_footer(1, "<*>", at_limit), 3)
    ]


def share_a_template(lines: list[list[str]]) -> bool:
    variable_positions = [
        i for i, tokens in enumerate(zip(*lines)) if len(set(tokens)) > 1
    ]
    max_mismatches = max(
        sum(not line[i].isdigit() for i in variable_positions) for line in lines
    )
    return 10 * max_mismatches <= 3 * len(lines[0])


@pytest.mark.parametrize("tile_lines, needed", [(256, 3), (3, 3), (5, 4)])
def test_scattered_variable_words_match_brute_force(
    texts, monkeypatch, tile_lines, needed
):
    monkeypatch.setattr(line_matching, "_TILE_LINES", tile_lines)
    rng = Random(2)

    def perturb_words(words: list[str], rate: float) -> list[str]:
        values = ["ann", "bo", "cy", "7"]
        tail = [
            rng.choice(values) if rng.random() < rate else word for word in words[2:]
        ]
        return words[:2] + tail

    bases = [
        (split_words(generate_text(n, n)), rate)
        for n, rate in [(8, 0.3), (20, 0.25), (45, 0.2)]
    ]
    pages = [[perturb_words(*base) for base in bases * 2] for _ in range(14)]
    expected_dropped = defaultdict(set)
    for base in range(3):
        line_keys = [
            (doc_id, line_number)
            for doc_id in range(14)
            for line_number in (base, base + 3)
        ]
        for group in combinations(line_keys, needed):
            if len(dict(group)) == needed and share_a_template(
                [pages[d][n] for d, n in group]
            ):
                for doc_id, line_number in group[1:]:
                    expected_dropped[doc_id].add(line_number)
    docs = texts(*("\n".join(map(" ".join, page)) for page in pages)).repartition(3)
    dropped = collect_sorted_rows(
        drop_recurring_lines(docs, needed), "doc_id", "dropped_lines"
    )
    assert dropped == [
        (doc_id, sorted(expected_dropped[doc_id])) for doc_id in range(14)
    ]
    assert 15 < sum(map(len, expected_dropped.values())) < 70


def test_deduplicates_long_lines_shared_by_two_texts(texts):
    short_line, long_line, variable_line, duplicate_text = (
        " ".join(split_words(generate_text(n, n))) for n in (50, 51, 60, 70)
    )
    first, second = (
        f"{short_line}\n{long_line}\n{variable_line} {name}" for name in ("ann", "bo")
    )
    cleaned_df = drop_recurring_lines(
        texts(first, second, second, duplicate_text, duplicate_text)
    )
    expected = [[], [1, 2], [1, 2], [], []]
    assert collect_sorted_rows(cleaned_df, "doc_id", "dropped_lines") == list(
        enumerate(expected)
    )


def test_counts_exact_duplicates_once_and_drops_emptied_documents(texts):
    footer = "Sent from my toaster"
    pages = (
        [generate_text(0)] * 4
        + [f"{generate_text(n)}\n{footer}" for n in (1, 2)]
        + [f" \n{footer}", " "]
    )
    cleaned_df = drop_recurring_lines(texts(*pages), drop_emptied=True)
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        *enumerate(pages[:5]),
        (5, generate_text(2)),
        (7, " "),
    ]


def test_edge_case_documents_without_boilerplate_are_unchanged(odd_docs):
    cleaned_df = drop_recurring_lines(odd_docs, report_as=None)
    assert cleaned_df.schema.simpleString() == odd_docs.schema.simpleString()
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text", "lang", "source"
    ) == sort_rows(generate_edge_case_documents())


def test_drops_lines_per_row_with_null_and_duplicate_ids(frame):
    rows = [
        (5, "menu\nfirst"),
        (6, "menu\nsecond"),
        (6, "third\nmenu"),
        (None, "menu\nfourth"),
    ]
    cleaned_df = drop_recurring_lines(
        frame(rows + rows[1:2], "doc_id long, text string")
    )
    expected = [(None, "fourth"), rows[0], (6, "second"), (6, "second"), (6, "third")]
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == expected


def test_handles_empty_input_and_null_or_empty_text(no_docs, texts):
    assert drop_recurring_lines(no_docs).collect() == []
    assert collect_sorted_rows(drop_recurring_lines(texts(None, "")), "text") == [
        (None,),
        ("",),
    ]
