"""Test highest-quotient quota allocation and that source mixing meets its targets."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    generate_edge_case_documents,
    generate_text,
    split_words,
)
from tripyard.llm.apportionment import allocate_capped_shares, sainte_lague
from tripyard.llm.mixing import plan_mix
from tripyard.llm.queries import plan_production_mix

WEIGHTS = {"a": 1, "b": 3, "c": 2}


@pytest.fixture
def corpus(frame):
    rows = [
        (n, generate_text(n, 20 + n % 37), "en", "aaabbcd"[n % 7]) for n in range(210)
    ]
    return frame(rows, DOCUMENTS_SCHEMA)


@pytest.mark.parametrize("seed", range(10))
def test_sainte_lague_matches_sequential_allocation(seed):
    rng = Random(seed)
    votes = np.array([1.0, *rng.choices([0, 1, 1, 3, 5, 40, 977], k=7)])
    allocation = np.zeros(len(votes), int)
    for seats in range(300):
        assert sainte_lague(votes, seats).tolist() == allocation.tolist()
        allocation[(votes / (2 * allocation + 1)).argmax()] += 1


def test_redistributes_excess_above_caps():
    weights = np.array([5.0, 2, 1, 0])
    caps = np.array([10, 55, 100, 100])
    assert allocate_capped_shares(100, weights, caps).tolist() == [10, 55, 35, 0]
    assert allocate_capped_shares(999, weights, caps).tolist() == [10, 55, 100, 0]


def test_every_shard_meets_its_quotas(corpus, as_if_large):
    mix = plan_mix(corpus, WEIGHTS, max_epochs=3, block_words=10, shard_blocks=60)
    quotas = {(row.shard, "abc"[row.rank]): row.blocks for row in mix.quotas.collect()}
    assert [quotas[2, source] for source in "abc"] == [10, 30, 20]
    word_counts, usage_counts = Counter(), Counter()
    for row in mix.slices.collect():
        word_counts[row.shard, row.source] += row.words
        usage_counts.update(
            (row.doc_id, row.epoch, row.first_word + n) for n in range(row.words)
        )
        assert 0 <= row.first_word < row.first_word + row.words <= row.size
    assert word_counts == {key: 10 * blocks for key, blocks in quotas.items()}
    assert max(usage_counts.values()) == 1
    epochs_df = mix.by_document().selectExpr("source", "floor(taken / size)").distinct()
    assert collect_sorted_rows(epochs_df) == [
        ("a", 0),
        ("a", 1),
        ("b", 1),
        ("b", 2),
        ("c", 2),
        ("c", 3),
        ("d", 0),
    ]


def test_sampling_depends_on_seed_not_partitioning(corpus):
    def collect_sample(docs, seed: int) -> list:
        return collect_sorted_rows(
            plan_mix(docs, WEIGHTS, 0.3, seed=seed).by_document(), "doc_id", "taken"
        )

    assert (
        collect_sample(corpus.repartition(5, "text"), 0)
        == collect_sample(corpus, 0)
        != collect_sample(corpus, 1)
    )


def test_mix_meets_targets_for_edge_case_documents(odd_docs):
    mix = plan_production_mix(odd_docs)
    plan = mix.by_document().collect()
    sizes = [
        (doc_id, source, len(split_words(text)))
        for doc_id, text, _, source in generate_edge_case_documents()
    ]
    assert sort_rows((row.doc_id, row.source, row.size) for row in plan) == sort_rows(
        sizes
    )
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(size for *_, size in sizes))
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert abs(sum(row.taken for row in source_rows) - target) <= 16
        assert all(row.taken <= 2 * row.size for row in source_rows)

    mixed_df = mix.whole_documents(odd_docs, shard_as=None)
    assert mixed_df.schema.simpleString() == odd_docs.schema.simpleString()
    sample_counts = Counter(
        collect_sorted_rows(mixed_df, "doc_id", "text", "lang", "source")
    )
    long_rows = [
        row for row in generate_edge_case_documents() if len(split_words(row[1])) > 40
    ]
    capped_rows = [row for row in long_rows if row[3] in ("s2", None)]
    assert {row: sample_counts[row] for row in capped_rows} == Counter(2 * capped_rows)


@pytest.mark.parametrize("twins", [0, 150])
def test_unsharded_output_matches_sharded_output(corpus, frame, twins):
    rows = [
        (900, None, "en", "b"),
        (901, " \n", "en", "b"),
        (None, generate_text(1), None, "b"),
    ]
    docs = corpus.unionByName(
        frame(rows + [(7, generate_text(7, 9), "en", None)] * twins, DOCUMENTS_SCHEMA)
    )
    mix = plan_mix(docs, WEIGHTS | {None: 0.5}, max_epochs=3, seed=5)
    unsharded_df = mix.whole_documents(docs, shard_as=None)
    physical_plan = unsharded_df._jdf.queryExecution().executedPlan().toString()
    assert ("hashpartitioning" in physical_plan) == bool(twins)
    assert collect_sorted_rows(unsharded_df) == collect_sorted_rows(
        mix.whole_documents(docs).drop("shard")
    )


def test_handles_empty_input_and_null_text(no_docs, texts):
    assert plan_production_mix(no_docs).whole_documents(no_docs).collect() == []
    assert collect_sorted_rows(
        plan_production_mix(texts(None)).by_document(), "target", "taken"
    ) == [(0.0, 0)]
