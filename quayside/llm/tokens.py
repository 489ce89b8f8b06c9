"""Token counting with a unigram model, sharing Viterbi state between pre-tokens with a common prefix.

Text is split into pre-tokens before each space, and at boundaries that no piece can span, which does not affect counts.
Each pre-token is segmented to maximise total log probability (Kudo, "Subword Regularization", 2018). The best
segmentation of a prefix does not depend on what follows it, so each task caches the distinct pre-tokens it has seen in
a trie: a node's forward score is computed once, on insertion, and a pre-token's terminal node stores its token count.
No shuffle is required.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from quayside.llm.batches import with_kernel_columns
from quayside.llm.words import TokenizedTexts, string_bytes

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
MAX_TRIE_NODES = 600_000
MAX_TRIE_DEPTH = 4096

# SentencePiece's whitespace marker.
WORD_START = "▁"

# SentencePiece scores an out-of-vocabulary character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
_CODE_POINT_BITS = 21


def read_piece_scores(model_file: str | None = None) -> dict[str, float]:
    """Load piece log probabilities from a SentencePiece model, by default `DEFAULT_MODEL_FILE` in TOKENIZER_DIR.

    Unigram models store them directly. BPE models only rank their pieces, so the values are estimated with Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_file=model_file
        or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = [model.get_score(piece_id) for piece_id in normal_ids]
    if all(score.is_integer() for score in scores):
        frequencies = 1 / np.arange(1, len(normal_ids) + 1)
        scores = np.log(frequencies / frequencies.sum()).tolist()
    return dict(zip(map(model.id_to_piece, normal_ids), scores, strict=True))


def with_token_counts(
    docs: DataFrame, scores: Mapping[str, float], max_nodes: int = MAX_TRIE_NODES
) -> DataFrame:
    """Add an ``n_tokens`` column, given the log probability of each vocabulary piece.

    A space is prepended to each text. Out-of-vocabulary characters fall back to one token per byte. Ties between
    segmentations go to the one with the longer last piece. Null or empty text has zero tokens. Each task resets its
    trie on reaching ``max_nodes`` nodes, which costs time but does not affect the counts.
    """
    piece_scores = {
        piece.replace(WORD_START, " "): score for piece, score in scores.items()
    }
    scores_bc, mergeable = docs.sparkSession.sparkContext.broadcast(
        piece_scores
    ), _build_mergeable_byte_table(piece_scores)
    trie = None

    def count_batch_tokens(texts: pa.Array) -> tuple:
        nonlocal trie
        trie = trie or PrefixTrie(scores_bc.value, max_nodes)
        pretokens = _pretokenize(texts, mergeable)
        distinct, pretoken_ids = pretokens.encoded()
        counts = np.array(
            [
                trie.count_tokens(pretoken)
                for pretoken in distinct.to_numpy(zero_copy_only=False)
            ]
        )
        return (
            pretokens.totals(counts[pretoken_ids])
            * (pc.binary_length(texts).to_numpy() > 0),
        )

    return with_kernel_columns(docs, count_batch_tokens, "n_tokens bigint")


class PrefixTrie:
    """A trie of pre-tokens in which each node caches the score and token count of its prefix's best segmentation.

    Prefixes longer than ``max_depth`` characters are scored but not cached, so pre-tokens can be of any length.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        max_nodes: int = MAX_TRIE_NODES,
        max_depth: int = MAX_TRIE_DEPTH,
    ) -> None:
        # Include piece suffixes with a score of -inf, so that the backward search can stop at the first lookup miss.
        self._endings = {
            piece[i:]: -math.inf for piece in scores for i in range(1, len(piece))
        } | dict(scores)
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._longest_piece = max(map(len, scores), default=1)
        self._max_nodes = max_nodes
        self._max_depth = max_depth
        self._clear()

    @property
    def nodes(self) -> int:
        """The number of nodes in the trie, including the root."""
        return len(self._scores)

    def count_tokens(self, pretoken: str) -> int:
        """Insert a pre-token, scoring only uncached prefixes, and return its token count."""
        if len(self._scores) >= self._max_nodes:
            self._clear()
        children, node, path = self._children, 0, [0]
        for char in pretoken[: self._max_depth]:
            edge = node << _CODE_POINT_BITS | ord(char)
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._add_node(pretoken, path)
            path.append(node)
        return (
            self._counts[node]
            if len(pretoken) < len(path)
            else self._count_below_trie(pretoken, path)
        )

    def _count_below_trie(self, pretoken: str, path: list[int]) -> int:
        """Score a pre-token beyond ``max_depth`` in chunks, retaining only enough nodes to span the longest piece."""
        num_cached_nodes = len(self._scores)
        for start in range(self._max_depth, len(pretoken), self._max_depth):
            lookback_nodes = path[-self._longest_piece :]
            for values in (self._scores, self._counts):
                values[num_cached_nodes:] = [values[node] for node in lookback_nodes]
            path = list(range(num_cached_nodes, len(self._scores)))
            chunk = pretoken[start + 1 - len(lookback_nodes) : start + self._max_depth]
            while len(path) <= len(chunk):
                path.append(self._add_node(chunk, path))
        count = self._counts[-1]
        del self._scores[num_cached_nodes:], self._counts[num_cached_nodes:]
        return count

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._scores, self._counts = [0.0], [0]

    def _add_node(self, pretoken: str, path: list[int]) -> int:
        """Add a node for the next prefix after ``path``, scoring each candidate last piece, and return its index."""
        scores, end = self._scores, len(path)
        last_char = pretoken[end - 1]
        score = self._endings.get(last_char, -math.inf)
        num_tokens = 1
        if score == -math.inf:
            score = self._unknown_score
            num_tokens = len(last_char.encode())
        best_score = scores[path[-1]] + score
        prev_node = path[-1]
        for start in range(end - 2, -1, -1):
            score = self._endings.get(pretoken[start:end])
            if score is None:
                break
            score += scores[path[start]]
            if score >= best_score:
                best_score = score
                prev_node = path[start]
                num_tokens = 1
        scores.append(best_score)
        self._counts.append(self._counts[prev_node] + num_tokens)
        return len(scores) - 1


def _build_mergeable_byte_table(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the ordered byte pairs that can be adjacent within a character or a piece."""
    mergeable = np.zeros((256, 256), dtype=bool)
    mergeable[:, 0x80:0xC0] = True
    data = np.frombuffer(b"\xff".join(piece.encode() for piece in pieces), np.uint8)
    mergeable[data[:-1], data[1:]] = True
    mergeable[:, ord(" ")] = False
    return mergeable


def _pretokenize(texts: pa.Array, mergeable: np.ndarray) -> TokenizedTexts:
    offsets, data = string_bytes(
        pc.binary_replace_slice(pc.replace_substring(texts, WORD_START, " "), 0, 0, " ")
    )
    boundaries = np.flatnonzero(
        np.concatenate([[True], ~mergeable[data[:-1], data[1:]], [True]])
    )
    pretokens = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return TokenizedTexts(pretokens, np.searchsorted(boundaries, offsets))
