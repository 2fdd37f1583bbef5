"""Viterbi segmentation of words into unigram pieces, reusing work across shared prefixes."""

from array import array
from collections.abc import Mapping
from dataclasses import dataclass
from math import inf, log
from pathlib import Path

from sentencepiece import SentencePieceProcessor

# The word-start marker used by SentencePiece vocabularies.
WORD_START = "▁"
# How far an unknown character scores below the rarest piece, as is usual for unigram models.
UNKNOWN_PENALTY = 10.0
_CODE_POINT_BITS = 21

# A piece that ends at a given character: (length, score, token count).
PieceMatch = tuple[int, float, int]


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their log probabilities.

    An out-of-vocabulary character produces one token, or one per UTF-8 byte with `byte_fallback`.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    word_start: str = WORD_START


def read_vocabulary(path: str | Path) -> UnigramVocabulary:
    """Load the vocabulary from a SentencePiece model file.

    A unigram model's scores are used unchanged. A BPE model stores only integer merge ranks,
    which track frequency, so they are converted to probabilities using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=str(path))
    piece_ids = range(model.get_piece_size())
    special_checks = (
        model.is_unknown,
        model.is_control,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in piece_ids
        if not any(check(piece_id) for check in special_checks)
    }
    if all(score.is_integer() for score in scores.values()):
        harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
        scores = {
            piece: -log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)
        }
    return UnigramVocabulary(scores, byte_fallback=any(map(model.is_byte, piece_ids)))


class PieceMatcher:
    """An automaton that finds the vocabulary pieces ending at each character.

    Its state is the longest suffix of the input so far that is a proper prefix of some piece.
    Transitions are computed lazily and cached.
    """

    def __init__(self, vocabulary: UnigramVocabulary):
        self._vocabulary = vocabulary
        self._beginnings = {
            piece[:n] for piece in vocabulary.scores for n in range(len(piece))
        }
        self._unknown_score = (
            min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY
        )
        self.steps: dict[str, tuple[str, tuple[PieceMatch, ...]]] = {}

    def step(self, context: str) -> tuple[str, tuple[PieceMatch, ...]]:
        """Return the next state and the matches, longest first, for a state plus one character."""
        scores = self._vocabulary.scores
        suffixes = [context[start:] for start in range(len(context))]
        matches = [
            (len(suffix), scores[suffix], 1) for suffix in suffixes if suffix in scores
        ]
        if context[-1] not in scores:
            n_tokens = (
                len(context[-1].encode()) if self._vocabulary.byte_fallback else 1
            )
            matches.append((1, self._unknown_score, n_tokens))
        state = next((suffix for suffix in suffixes if suffix in self._beginnings), "")
        self.steps[context] = state, tuple(matches)
        return self.steps[context]


class ViterbiTrie:
    """A trie of pre-tokens in which each node scores the best segmentation of its prefix.

    A node's Viterbi score is the maximum, over the pieces that end there, of the piece's score
    plus the score of the ancestor where it starts. It is computed once, when the node is created,
    and reused by every pre-token with that prefix. A pre-token's token count is read from its
    terminal node.
    """

    def __init__(self, vocabulary: UnigramVocabulary, max_nodes: int):
        self._matcher = PieceMatcher(vocabulary)
        self._max_nodes = max_nodes
        self._clear()

    def __len__(self) -> int:
        return len(self._states)

    def insert(self, pre_token: str) -> tuple[int, float]:
        """Insert a pre-token and return its best segmentation's token count and log probability.

        The trie is cleared first if it exceeds its node limit.
        """
        if len(self._states) > self._max_nodes:
            self._clear()
        children = self._children
        states = self._states
        scores = self._scores
        counts = self._counts
        transitions = self._matcher.steps
        node, path = 0, [0]
        for char in pre_token:
            edge = node << _CODE_POINT_BITS | ord(char)
            child = children.get(edge)
            if child is None:
                context = states[node] + char
                state, matches = transitions.get(context) or self._matcher.step(context)
                best_score, best_count = -inf, 0
                for length, score, n_tokens in matches:
                    ancestor = path[-length]
                    if scores[ancestor] + score > best_score:
                        best_score = scores[ancestor] + score
                        best_count = counts[ancestor] + n_tokens
                child = children[edge] = len(states)
                states.append(state)
                scores.append(best_score)
                counts.append(best_count)
            path.append(node := child)
        return counts[node], scores[node]

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._states = [""]
        self._scores = array("d", [0.0])
        self._counts = array("q", [0])
        if len(self._matcher.steps) > self._max_nodes // 4:
            self._matcher.steps.clear()
