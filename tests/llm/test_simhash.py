"""Tests that SimHash near-duplicate groups match a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.made_up import (
    lower_ascii,
    generate_edge_case_documents,
    generate_text,
    split_words,
)
from tripyard.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    build_band_masks,
    link_fingerprints,
)
from tripyard.operators.components import connected_components
from tripyard.sources.scratch import materialize_with_metrics


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    majority_bits = (
        2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)
    )
    return signed(sum(is_set << bit for bit, is_set in enumerate(majority_bits)))


def find_fingerprint_components(fingerprints: list[int], radius: int) -> dict[int, int]:
    values = labels = np.array(fingerprints)
    adjacency = np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= radius
    while (
        (next_labels := np.where(adjacency, labels, values.max()).min(axis=1)) != labels
    ).any():
        labels = next_labels
    return dict(zip(fingerprints, labels.tolist()))


def test_edge_case_and_near_duplicate_groups_match_brute_force(odd_docs, frame):
    original = generate_text(7, 3000)
    duplicates = [
        (100, original),
        (101, original.upper()),
        (102, original + " one more"),
    ]
    duplicates.append((None, original))
    docs_df = odd_docs.unionByName(
        frame(duplicates, "doc_id long, text string"), allowMissingColumns=True
    )
    fingerprints = [
        (row[0], fingerprint(row[1]))
        for row in generate_edge_case_documents() + duplicates
    ]
    components = find_fingerprint_components([value for _, value in fingerprints], 3)

    def get_component_id(value: int) -> int | None:
        member_ids = (
            n
            for n, other in fingerprints
            if components[other] == components[value] and n is not None
        )
        return min(member_ids, default=None)

    actual = collect_sorted_rows(
        group_near_duplicates(docs_df), "doc_id", "fingerprint", "component_id", "kept"
    )
    assert [row[:3] for row in actual] == sort_rows(
        (n, v, get_component_id(v)) for n, v in fingerprints
    )
    assert get_component_id(fingerprint(duplicates[2][1])) == 100
    retained_rows = [row for row in actual if row[3]]
    assert Counter(components[row[1]] for row in retained_rows) == Counter(
        set(components.values())
    )
    assert all(row[0] == row[2] for row in retained_rows)


@pytest.mark.parametrize(
    "radius, tile_size, copies",
    [(3, 8, 900), (0, 64, 900), (9, 16384, 900), (9, 3, 60)],
)
def test_tiling_preserves_connected_components(
    frame, as_if_large, radius, tile_size, copies
):
    rng = Random(radius)
    values = [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(150))]
    for step in range(copies):
        base_value = values[2] if step % 3 == 0 else rng.choice(values)
        flipped_bits = rng.sample(range(64), rng.randint(1, radius + 2))
        values.append(base_value ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = sorted(set(map(signed, values)))
    materialized = materialize_with_metrics(
        frame(list(zip(fingerprints)), "fingerprint long")
    )
    labels = connected_components(link_fingerprints(materialized, radius, tile_size))
    expected = [
        pair
        for pair in find_fingerprint_components(fingerprints, radius).items()
        if pair[0] != pair[1]
    ]
    assert collect_sorted_rows(labels.rows) == expected


@pytest.mark.parametrize("bits, count", [(3, 4), (16, 4), (17, 10), (24, 10), (30, 20)])
def test_any_three_bit_flips_leave_at_least_one_band_unchanged(bits, count):
    masks = build_band_masks(3, bits)
    assert len(masks) == count
    assert all(mask.bit_count() >= bits and mask < 1 << 64 for mask in masks)
    for flip_mask in map(sum, combinations([1 << bit for bit in range(64)], 3)):
        assert not all(mask & flip_mask for mask in masks)


def test_deduplication_keeps_one_complete_row_per_group(odd_docs, as_if_large):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.schema.simpleString() == odd_docs.schema.simpleString()
    blank_rows = [
        row for row in generate_edge_case_documents() if not split_words(row[1])
    ]
    expected = set(generate_edge_case_documents()) - set(blank_rows[1:])
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "lang", "source"
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []
