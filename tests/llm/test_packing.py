"""Tests that packing preserves the tokenizer's ids and their order at minimum cost."""

import zlib
from collections import Counter
from itertools import combinations, groupby, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import collect_sorted_rows
from tests.llm.made_up import generate_edge_case_documents, generate_text
from tripyard.llm.packing import (
    PackingCosts,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from tripyard.llm.queries import compute_piece_checksums
from tripyard.llm.vocabularies import (
    BytePairTokenizer,
    WordCache,
    encode_texts,
    read_vocabulary,
)

FRAGMENTS = [
    *" \n\r\t.,'sa1Aé\xa0\x85\u1680\u2003\u2028\u3000日😀\x1c",
    "<|endoftext|>",
    "the",
    "  ",
]


@pytest.fixture(scope="module")
def tokenize():
    tokenizer = Tokenizer.from_buffer(read_vocabulary("byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def memo() -> WordCache:
    return WordCache(BytePairTokenizer(read_vocabulary("byte_bpe_50k.json")).encode)


def collect_sorted_pieces(pieces_df) -> list:
    return pieces_df.orderBy("sequence_id", "offset").collect()


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(memo, tokenize, samples):
    ids, offsets = encode_texts([text.encode() for text in samples], memo)
    ids_per_text = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert ids_per_text == list(map(tokenize, samples))


def test_rejects_context_dependent_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer.check(read_vocabulary("word_bpe_49k.json"))


@pytest.mark.parametrize("seed", range(20))
def test_cut_cost_matches_brute_force_minimum(seed):
    rng = Random(seed)
    positions = np.cumsum([0, *rng.choices(range(1, 11), k=11)]).tolist()
    penalties = {position: rng.choice([0, 2, 7]) for position in positions}

    def compute_cost(cuts) -> float:
        lengths = [end - start for start, end in pairwise(cuts)]
        total = sum(10 - length for length in lengths) + sum(
            penalties[cut] for cut in cuts[1:]
        )
        return total if max(lengths) <= 10 else np.inf

    candidates = (
        inner_cuts
        for count in range(11)
        for inner_cuts in combinations(positions[1:-1], count)
    )
    min_cost = min(
        compute_cost([0, *inner_cuts, positions[-1]]) for inner_cuts in candidates
    )
    assert (
        compute_cost(find_optimal_cuts(positions, list(penalties.values()), 10))
        == min_cost
    )


def test_edge_case_documents_round_trip_in_order(odd_docs, tokenize, as_if_large):
    pieces = collect_sorted_pieces(
        compute_piece_checksums(pack_documents(odd_docs, run_bytes=8_000), "ids")
    )
    documents = []
    for piece in pieces:
        if not piece.start:
            documents.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (documents[-1][0], len(documents[-1][2]))
        assert (piece.length, piece.ids_crc32) == (
            len(piece.ids) // 4,
            zlib.crc32(piece.ids),
        )
        documents[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
    rows = sorted(
        generate_edge_case_documents(),
        key=lambda row: (row[0] is not None, row[0], row[1] or ""),
    )
    expected = [(doc_id, tokenize(text) + [1]) for doc_id, text, *_ in rows]
    assert documents == [(doc_id, len(ids), ids) for doc_id, ids in expected]

    for _, sequence_pieces in groupby(pieces, lambda piece: piece.sequence_id):
        token_count = 0
        for piece in sequence_pieces:
            assert piece.offset == token_count
            token_count += piece.length
        assert token_count <= 2048 and piece.padding == (
            0 if token_count.bit_count() == 1 else 2048 - token_count
        )


def test_cuts_at_sentence_boundaries_with_little_padding(texts, tokenize):
    pieces = collect_sorted_pieces(
        pack_documents(texts(*(generate_text(n, 50 + 37 * n) for n in range(60))))
    )
    last_ids = {np.frombuffer(piece.ids, "<u4")[-1] for piece in pieces}
    assert last_ids <= {1, *tokenize("."), *tokenize("\n")}
    sequence_count = len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) > 0.97 * 2048 * sequence_count


def test_output_is_independent_of_partitioning(texts):
    docs_df = texts(*(generate_text(n) for n in range(80)))
    partitioned_dfs = docs_df.coalesce(1), docs_df.repartition(5, "text")
    first, second = (
        collect_sorted_rows(pack_documents(df, run_bytes=9_000))
        for df in partitioned_dfs
    )
    assert first == second


def test_skewed_doc_id_is_distributed_across_shards(frame):
    docs_df = frame(
        [(7, generate_text(n, 30)) for n in range(300)], "doc_id long, text string"
    )
    pieces = pack_documents(docs_df, run_bytes=4_000).where("start = 0").collect()
    docs_per_shard = Counter(piece.sequence_id >> 32 for piece in pieces)
    assert docs_per_shard.total() == 300 and max(docs_per_shard.values()) < 50


def test_defer_repeats_puts_duplicates_in_separate_sequences(frame):
    docs_df = frame(
        [(n // 2, "Some words.") for n in range(6)], "doc_id long, text string"
    )
    pieces = collect_sorted_pieces(
        pack_documents(docs_df, costs=PackingCosts(max_tokens=12), defer_repeats=True)
    )
    assignments = [(piece.sequence_id, piece.doc_id) for piece in pieces]
    assert assignments == [divmod(n, 3) for n in range(6)]


def test_assembled_sequences_contain_all_ids_and_are_right_padded(frame, tokenize):
    rows = [(None, None), *((n, generate_text(n, 9 * n)) for n in range(8))]
    pieces_df = pack_documents(
        frame(rows, "doc_id long, text string"), costs=PackingCosts(max_tokens=100)
    )
    tokens, token_doc_ids = [], []
    for sequence in (
        assemble_sequences(pieces_df, pad_id=70_000).orderBy("sequence_id").collect()
    ):
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == (
            sequence.length if sequence.length.bit_count() == 1 else 100
        )
        assert set(ids[sequence.length :]) <= {70_000}
        tokens += ids[: sequence.length]
        for doc_id, length in zip(
            sequence.doc_ids, np.diff([*sequence.offsets, sequence.length])
        ):
            token_doc_ids += [doc_id] * length
    expected = [
        (doc_id, token) for doc_id, text in rows for token in tokenize(text) + [1]
    ]
    assert list(zip(token_doc_ids, tokens, strict=True)) == expected


def test_empty_input_returns_no_pieces(no_docs):
    pieces_df = pack_documents(no_docs)
    assert pieces_df.collect() == [] and assemble_sequences(pieces_df).collect() == []
