"""Unigram token counting using the Viterbi algorithm over a trie of pre-tokens.

A unigram tokenizer segments each pre-token into the pieces with the highest total score. The
forward score of a prefix depends only on that prefix, so each task inserts its distinct pre-tokens
into a trie and scores each node once, however many pre-tokens share it. A pre-token's final node
stores its token count. No shuffle is required.
"""

import math
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from kerbstone.llm.pretokens import as_strings, pretokenize, map_texts

# The trie is reset once it exceeds this many nodes, which keeps it under about 150 MB.
MAX_TRIE_NODES = 1_200_000

_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0
_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class UnigramModel:
    """A unigram vocabulary with a log-probability per piece. Word-initial pieces start with a space.

    An out-of-vocabulary character scores lower than any piece. It counts as one token, or as one
    token per UTF-8 byte if `byte_fallback` is set.
    """

    scores: dict[str, float]
    byte_fallback: bool = True

    @classmethod
    def from_sentencepiece(
        cls, path: str, scores_are_ranks: bool = False
    ) -> "UnigramModel":
        """Load the normal pieces from a SentencePiece model file, which only the driver needs.

        BPE model files have no probabilities but list their pieces by frequency. Set
        `scores_are_ranks` to derive probabilities from that order using Zipf's law.
        """
        sp = SentencePieceProcessor(model_file=path)
        reserved_checks = sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused
        ids = [
            i for i in range(len(sp)) if not any(check(i) for check in reserved_checks)
        ]
        if scores_are_ranks:
            frequencies = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(frequencies / frequencies.sum()).tolist()
        else:
            scores = [sp.get_score(i) for i in ids]
        pieces = (sp.id_to_piece(i).replace(_SPACE_MARK, " ") for i in ids)
        return cls(dict(zip(pieces, scores)), any(map(sp.is_byte, range(len(sp)))))


def count_tokens(
    docs: DataFrame, model: UnigramModel, max_trie_nodes: int = MAX_TRIE_NODES
) -> DataFrame:
    """Return `doc_id`, `n_pre_tokens` and `n_tokens` for each document.

    As in SentencePiece, a space is prepended to the text and every space starts a pre-token. Line
    feeds also start one. Ties between segmentations go to the one with the longer final piece.
    Null and empty texts have zero counts, and run time is linear in pre-token length. Duplicate rows
    and null ids pass through, other columns are ignored, and empty input gives an empty result.
    """
    return map_texts(
        docs,
        lambda: ScoredTrie(model, max_trie_nodes).count_texts,
        "n_pre_tokens bigint, n_tokens bigint",
    )


class ScoredTrie:
    """A trie of pre-tokens that caches the best segmentation's score and token count per node."""

    def __init__(self, model: UnigramModel, max_nodes: int = MAX_TRIE_NODES):
        # Index every suffix of every piece so the backward search can stop at the first miss.
        suffixes = (
            piece[start:] for piece in model.scores for start in range(1, len(piece))
        )
        self._endings = dict.fromkeys(suffixes, -math.inf) | model.scores
        self._unknown_score = min(model.scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._byte_fallback = model.byte_fallback
        self._max_nodes = max_nodes
        self._clear()

    def __len__(self) -> int:
        return len(self._scores)

    def count_texts(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Count the pre-tokens and tokens in each text."""
        prefixed = pa.array(
            [text and " " + text for text in as_strings(texts)], pa.large_string()
        )
        pre_tokens = pretokenize(
            prefixed,
            lambda prev_byte, byte, next_byte: (byte == ord(" ")) | (byte == ord("\n")),
        )
        counts = np.fromiter(map(self.count, as_strings(pre_tokens.distinct)), np.int64)
        cumulative = np.append(0, np.cumsum(counts[pre_tokens.codes]))
        return {
            "n_pre_tokens": np.diff(pre_tokens.bounds),
            "n_tokens": np.diff(cumulative[pre_tokens.bounds]),
        }

    def count(self, pre_token: str) -> int:
        """Insert a pre-token, scoring only new nodes, and return its token count."""
        if len(self) > self._max_nodes:
            self._clear()
        children, node, path = self._children, 0, [0]
        for character in pre_token:
            edge = node << _CODE_POINT_BITS | ord(character)
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._add_node(pre_token, path)
            path.append(node)
        return self._tokens[node]

    def _add_node(self, pre_token: str, ancestors: list[int]) -> int:
        """Add a node using one Viterbi forward step and return its index.

        Selects the piece ending here that maximizes its own score plus its start node's score.
        """
        scores, end = self._scores, len(ancestors)
        predecessor = ancestors[-1]
        best_score = scores[predecessor] + self._unknown_score
        in_vocab = False
        for start in range(end - 1, -1, -1):
            piece_score = self._endings.get(pre_token[start:end])
            if piece_score is None:
                break
            score = scores[ancestors[start]] + piece_score
            if score >= best_score:
                best_score = score
                predecessor = ancestors[start]
                in_vocab = True
        use_fallback = self._byte_fallback and not in_vocab
        scores.append(best_score)
        self._tokens.append(
            self._tokens[predecessor]
            + (len(pre_token[end - 1].encode()) if use_fallback else 1)
        )
        return len(scores) - 1

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._scores, self._tokens = array("d", [0.0]), array("q", [0])
