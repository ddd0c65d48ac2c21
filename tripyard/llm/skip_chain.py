"""A skip-chain conditional random field (Sutton and McCallum, 2004) for token labeling.

In addition to the links between adjacent tokens, each name-like or number-like token has a skip
link to the next similar token in its text, at any distance. All skip links share one table of
potentials. A mention with a clear cue, such as "Dr. Voss", can thus propagate its label to a bare
"VOSS" pages later. The links form cycles, so marginals are estimated by loopy belief propagation.
"""

import unicodedata
import warnings
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from tripyard.llm import arrays

Span = tuple[str, int, int]
Example = tuple[str, Sequence[Span]]

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_OTHER = 8
_SIGN = 16
# A token's shape encodes its character classes, its length class, whether it is capitalized and,
# if so, whether the same capitalized word occurs nearby.
_LENGTH_CLASS = np.searchsorted([1, 2, 3, 4, 6, 12, 19], np.arange(21))
_NUM_SHAPES = 2 * _SIGN * 3 * 8
# Context window: the relative positions whose word and shape are used as a token's features.
_WINDOW = range(-4, 3)
_STEP_SIZE = 0.6
_HINT_ODDS, _CLEAR_ODDS = 1 / 4, 3
_CERTAIN = np.float32(20)
_TOLERANCE = 0.02
_SWEEPS_PER_MENTION = 100


class Tokens(NamedTuple):
    """Tokens (words, single symbols and newlines) for a batch of texts, with per-text offsets."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    shapes: np.ndarray
    links: tuple[tuple[np.ndarray, np.ndarray], ...]


class Lexer:
    """Splits texts into ``Tokens``. Tokens are similar if they differ only in case and accents."""

    def __init__(self):
        self._kinds = arrays.build_character_table(
            {
                r"[\S\n]": _SIGN,
                r"\w": _OTHER,
                r"\p{Ll}": _LOWER,
                r"\p{Lu}": _UPPER,
                r"\d": _DIGIT,
            }
        )
        self._folded = np.arange(len(self._kinds), dtype=np.uint32)
        for code_point in np.flatnonzero(self._kinds & (_LOWER | _UPPER)):
            self._folded[code_point] = ord(
                unicodedata.normalize("NFD", chr(code_point).lower())[0]
            )

    def __call__(self, texts: Sequence[str]) -> Tokens:
        # Pad each text with enough newlines that context windows never cross into another text.
        padding = "\n" * -_WINDOW[0]
        code_points = arrays.to_code_points(padding.join([*texts, ""]))
        offsets = arrays.lengths_to_offsets(
            [len(text) + len(padding) for text in texts]
        )
        char_classes = self._kinds.take(code_points, mode="clip")
        in_word = (char_classes > 0) & (char_classes < _SIGN)
        continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1], [False]])
        starts = np.flatnonzero((char_classes > 0) & ~continues_word[:-1])
        ends = np.flatnonzero((char_classes > 0) & ~continues_word[1:]) + 1
        token_offsets = np.searchsorted(starts, offsets)
        text_ids = arrays.offsets_to_segment_ids(token_offsets)

        word_hashes = arrays.hash_spans(
            self._folded.take(code_points, mode="clip"), starts, ends
        )
        class_mask = np.bitwise_or.reduceat(char_classes, starts)
        lengths = ends - starts
        is_capitalized = char_classes[starts] == _UPPER
        repeats_nearby = np.zeros_like(is_capitalized)
        for distance in range(1, len(padding) + 1):
            is_repeat = word_hashes[distance:] == word_hashes[:-distance]
            is_repeat &= is_capitalized[distance:] & is_capitalized[:-distance]
            repeats_nearby[distance:] |= is_repeat
            repeats_nearby[:-distance] |= is_repeat
        base_shapes = (
            3 * _LENGTH_CLASS.take(lengths, mode="clip")
            + is_capitalized
            + repeats_nearby
        )
        shapes = base_shapes * 2 * _SIGN + class_mask

        candidates = np.flatnonzero(
            is_capitalized & (lengths > 2) | (class_mask & _DIGIT > 0) & (lengths > 3)
        )
        keys = text_ids[candidates] << 32 | word_hashes[candidates]
        order = np.argsort(keys, kind="stable")
        repeat_indices = np.flatnonzero(np.diff(keys[order]) == 0)
        earlier = candidates[order[repeat_indices]]
        later = candidates[order[repeat_indices + 1]]
        is_distant = later - earlier > 2
        adjacent = np.flatnonzero(text_ids[:-1] == text_ids[1:])
        links = (adjacent, adjacent + 1), (earlier[is_distant], later[is_distant])
        return Tokens(
            text_ids,
            starts - offsets[text_ids],
            ends - offsets[text_ids],
            word_hashes,
            shapes,
            links,
        )


class SkipChainTagger:
    """CRF tagger with word and shape context features, plus chain and skip-link potentials.

    Label 0 is the non-entity label. Score arrays have the label as their first axis.
    """

    def __init__(
        self, examples: Sequence[Example], epochs: int = 4, min_doc_freq: int = 6
    ):
        """Fit by maximum likelihood. Words in under ``min_doc_freq`` texts rely on shape only."""
        self._lexer = Lexer()
        self._kinds = [
            None,
            *sorted({kind for _, spans in examples for kind, _, _ in spans}),
        ]
        batches = [
            examples[start : start + 25] for start in range(0, len(examples), 25)
        ]
        token_batches = [self._lexer([text for text, _ in batch]) for batch in batches]
        label_batches = [
            self._labels_of(tokens, batch)
            for tokens, batch in zip(token_batches, batches)
        ]
        text_word_keys = [
            np.unique(tokens.text << 32 | tokens.words) for tokens in token_batches
        ]
        words, doc_freqs = np.unique(
            np.concatenate(text_word_keys).astype(np.uint32), return_counts=True
        )
        self._vocabulary = words[doc_freqs >= min_doc_freq]

        num_labels = len(self._kinds)
        self._by_word = np.zeros(
            (len(_WINDOW), num_labels, len(self._vocabulary) + 1), np.float32
        )
        self._by_shape = np.zeros((len(_WINDOW), num_labels, _NUM_SHAPES), np.float32)
        self._by_shape[_WINDOW.index(0), 0] = 4
        self._potentials = np.zeros((2, num_labels, num_labels), np.float32)
        self._climb(list(zip(token_batches, label_batches)) * epochs)

    def tag(self, texts: Sequence[str], skip_links: bool = True) -> list[list[Span]]:
        """Return each text's entity spans: runs of tokens with the same most likely entity label.

        The first pass uses only the linear chain. Texts with a candidate entity get another pass
        over all links, with confident labels clamped so that mentions without a cue cannot override
        them. Other texts skip that pass because their skip links would have nothing to propagate.
        """
        tokens = self._lexer(texts)
        beliefs, _ = propagate_beliefs(
            self._evidence(tokens), tokens.links[:1], self._potentials
        )
        is_candidate = (beliefs[1:] > beliefs[0] + np.log(_HINT_ODDS)).any(axis=0)
        candidate_ids = np.unique(tokens.text[is_candidate]).tolist()
        spans_by_text = dict(
            zip(
                candidate_ids,
                self._decode([texts[text_id] for text_id in candidate_ids], skip_links),
            )
        )
        return [spans_by_text.get(text_id, []) for text_id in range(len(texts))]

    def _decode(self, texts: Sequence[str], skip_links: bool) -> list[list[Span]]:
        if not texts:
            return []
        tokens = self._lexer(texts)
        evidence = self._evidence(tokens)
        beliefs, _ = propagate_beliefs(evidence, tokens.links[:1], self._potentials)
        if skip_links:
            evidence += _CERTAIN * (beliefs > beliefs[0] + np.log(_CLEAR_ODDS))
            beliefs, _ = propagate_beliefs(evidence, tokens.links, self._potentials)
        is_newline = tokens.words == tokens.words[-1]
        labels = np.where(is_newline, 0, beliefs.argmax(axis=0))
        boundaries = np.flatnonzero(np.diff(labels, prepend=0, append=0)).tolist()
        spans = [[] for _ in texts]
        for run_start, run_end in zip(boundaries, boundaries[1:]):
            if kind := self._kinds[labels[run_start]]:
                start = int(tokens.starts[run_start])
                end = int(tokens.ends[run_end - 1])
                spans[tokens.text[run_start]].append((kind, start, end))
        return spans

    def _labels_of(self, tokens: Tokens, examples: Sequence[Example]) -> np.ndarray:
        labels = np.zeros(len(tokens.text), np.int64)
        for text_id, (_, spans) in enumerate(examples):
            for kind, start, end in spans:
                overlaps_span = (
                    (tokens.text == text_id)
                    & (tokens.starts < end)
                    & (tokens.ends > start)
                )
                labels[overlaps_span] = self._kinds.index(kind)
        return labels

    def _known_words(self, tokens: Tokens) -> np.ndarray:
        """Return each token's 1-based vocabulary index, or 0 if it is out of vocabulary."""
        return pd.Index(self._vocabulary).get_indexer(tokens.words) + 1

    def _evidence(self, tokens: Tokens) -> np.ndarray:
        """Score each token per label, summing word and shape weights once per distinct pair."""
        pair_ids, pairs = pd.factorize(
            self._known_words(tokens) * _NUM_SHAPES + tokens.shapes
        )
        tables = (
            self._by_word[..., pairs // _NUM_SHAPES]
            + self._by_shape[..., pairs % _NUM_SHAPES]
        )
        evidence = np.zeros((len(pair_ids), len(self._kinds)), np.float32)
        for table, offset in zip(tables, _WINDOW):
            evidence += table.T.take(np.roll(pair_ids, -offset), axis=0)
        return np.ascontiguousarray(evidence.T)

    def _climb(self, batches: Sequence[tuple[Tokens, np.ndarray]]) -> None:
        """Train with AdaGrad. The gradient is the observed minus the expected feature counts.

        Parameters are averaged over the second half of the steps to reduce noise.
        """
        params = [self._by_word, self._by_shape, self._potentials]
        squared_grad_sums = [np.ones_like(param) for param in params]
        means = [np.zeros_like(param) for param in params]
        for averaging_step, (tokens, labels) in enumerate(
            batches, 1 - len(batches) // 2
        ):
            for param, squared_grad_sum, grad in zip(
                params, squared_grad_sums, self._gradients(tokens, labels)
            ):
                squared_grad_sum += grad**2
                param += _STEP_SIZE * grad / np.sqrt(squared_grad_sum)
            for param, mean in zip(params, means):
                mean += (param - mean) / max(averaging_step, 1)
        self._by_word, self._by_shape, self._potentials = means

    def _gradients(self, tokens: Tokens, labels: np.ndarray) -> Iterator[np.ndarray]:
        beliefs, messages = propagate_beliefs(
            self._evidence(tokens), tokens.links, self._potentials
        )
        one_hot = np.eye(len(self._kinds), dtype=np.float32)[:, labels]
        errors = one_hot - _softmax(beliefs)
        features = (self._by_word, self._known_words(tokens)), (
            self._by_shape,
            tokens.shapes,
        )
        for weights, feature_ids in features:
            shifted_ids = [np.roll(feature_ids, -offset) for offset in _WINDOW]
            num_features = weights.shape[-1]
            yield np.array(
                [
                    [np.bincount(ids, error, num_features) for error in errors]
                    for ids in shifted_ids
                ]
            )
        potential_grads = []
        for (left, right), (forward, backward), table in zip(
            tokens.links, messages, self._potentials
        ):
            left_probs = _softmax(beliefs[:, left] - backward)
            right_probs = _softmax(beliefs[:, right] - forward)
            left_probs /= (np.exp(table).T @ left_probs * right_probs).sum(axis=0)
            potential_grads.append(
                one_hot[:, left] @ one_hot[:, right].T
                - np.exp(table) * (left_probs @ right_probs.T)
            )
        yield np.array(potential_grads)


def propagate_beliefs(
    evidence: np.ndarray,
    links: Sequence[tuple[np.ndarray, np.ndarray]],
    potentials: np.ndarray,
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Run log-space sum-product message passing and return beliefs and both messages per link.

    For each link type, a token appears at most once on each side. Messages are initialized as if
    every sender were a non-entity, which holds for nearly all tokens. A token resends only if that
    may be wrong or its belief has changed, so sweeps are cheap for texts without entities.

    Sweeps continue until no token is active. Messages can oscillate around cycles, so a
    ``RuntimeWarning`` is issued if they do not converge within a sweep limit that scales with the
    longest chains.
    """
    beliefs = evidence.copy()
    messages = []
    channels = []
    # The largest effect of an entity label on a token's messages, which bounds the initial error.
    coupling = np.zeros(beliefs.shape[1], beliefs.dtype)
    for (left, right), table in zip(links, potentials):
        forward, backward = (
            np.repeat(row[:, None], len(left), 1) for row in (table[0], table[:, 0])
        )
        messages.append((forward, backward))
        directions = (left, right, table, forward, backward), (
            right,
            left,
            table.T,
            backward,
            forward,
        )
        for source, target, log_factors, sent, received in directions:
            link_by_source = np.full(len(coupling), -1)
            is_target = np.zeros_like(coupling)
            link_by_source[source], is_target[target] = np.arange(len(source)), 1
            beliefs += log_factors[0][:, None] * is_target
            coupling = np.maximum(
                coupling, (link_by_source >= 0) * _max_coupling(log_factors)
            )
            channels.append(
                (link_by_source, target, np.exp(log_factors.T), sent, received)
            )

    is_active = beliefs[1:].max(axis=0, initial=-np.inf) - beliefs[
        0
    ] + coupling > np.log(_TOLERANCE)
    for _ in _iter_sweeps(links, len(is_active)):
        senders = np.flatnonzero(is_active)
        if not len(senders):
            break
        is_active[senders] = False
        for link_by_source, target, factors, sent, received in channels:
            linked_senders = senders[link_by_source[senders] >= 0]
            active_links = link_by_source[linked_senders]
            cavity_probs = _softmax(
                beliefs.take(linked_senders, 1) - received.take(active_links, 1)
            )
            delta = np.log(factors @ cavity_probs) - sent.take(active_links, 1)
            delta = delta - delta[0]
            above_tolerance = np.flatnonzero(np.abs(delta).max(axis=0) > _TOLERANCE)
            active_links = active_links[above_tolerance]
            delta = delta.take(above_tolerance, 1)
            sent[:, active_links] += delta
            beliefs[:, target[active_links]] += delta
            updated_beliefs = beliefs.take(target[active_links], 1)
            log_odds = (
                updated_beliefs[1:].max(axis=0, initial=-np.inf)
                - updated_beliefs[0]
                - delta.min(axis=0)
            )
            is_active[target[active_links]] |= log_odds + coupling[
                target[active_links]
            ] > np.log(_TOLERANCE)
    if is_active.any():
        warnings.warn(
            f"the labels of {is_active.sum()} tokens did not settle", RuntimeWarning, 2
        )
    return beliefs, messages


def _iter_sweeps(
    links: Sequence[tuple[np.ndarray, np.ndarray]], num_tokens: int
) -> Iterator[int]:
    """Yield enough sweeps to traverse the longest text and reconverge at each mention of a word.

    Nearly all texts converge within ``_SWEEPS_PER_MENTION``, so chain lengths are computed lazily.
    """
    yield from range(_SWEEPS_PER_MENTION)
    chain_length, *skip_lengths = (
        _longest_chain_length(left, right, num_tokens) for left, right in links
    )
    yield from range(chain_length + _SWEEPS_PER_MENTION * sum(skip_lengths))


def _longest_chain_length(left: np.ndarray, right: np.ndarray, num_tokens: int) -> int:
    """Return the number of links in the longest chain, using pointer jumping."""
    successor = np.arange(num_tokens)
    length = np.zeros(num_tokens, np.int64)
    successor[left], length[left] = right, 1
    for _ in range(num_tokens.bit_length()):
        successor, length = successor[successor], length + length[successor]
    return int(length.max(initial=0))


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(np.maximum(logits - logits.max(axis=0), -40))
    return weights / weights.sum(axis=0)


def _max_coupling(table: np.ndarray) -> float:
    return (table - table[0] - table[:, :1] + table[0, 0]).max()
