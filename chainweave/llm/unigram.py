"""Unigram vocabularies: pieces with scores, and the best way to cut a text into them.

A text's pieces are those with the highest sum of scores. Scores are kept as
integers, so sums are exact and don't depend on the order of adding. Among equal
sums, the last piece that starts earliest wins at every position, as in the
SentencePiece library.

Texts are cut as the library does: spaces become U+2581, with one more in front.
No piece holds that mark behind another character, so the pieces of a text are
those of its words, each with its leading marks; a word is cut only once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from math import log

import ahocorasick
from sentencepiece import sentencepiece_model_pb2

MARK = "▁"
# Scores are whole multiples of this share of a unit of log probability.
UNIT = 1 / 1024
UNKNOWN_PENALTY = 10
WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")

NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6


@dataclass
class Vocabulary:
    """Pieces with their ids and scores; characters outside them become bytes or the unknown piece."""

    ids: dict[str, int]
    scores: dict[str, int]
    unknown: int
    bytes: list[int] = field(default_factory=list)
    dummy_prefix: bool = True

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.ids), default=1)
        self.unknown_score = min(self.scores.values(), default=0) - round(UNKNOWN_PENALTY / UNIT)
        self.texts = {i: p for p, i in self.ids.items()}

    def __hash__(self) -> int:
        return hash((len(self.ids), self.unknown_score))

    def marked(self, text: str) -> str:
        """The text as it is cut into pieces."""
        return (MARK if self.dummy_prefix and text else "") + text.replace(" ", MARK)

    def outside(self, char: str) -> list[int]:
        """Ids for a character that is no piece."""
        return [self.bytes[b] for b in char.encode("utf-8", "surrogatepass")] if self.bytes else [self.unknown]


class PieceFinder:
    """Lists the pieces in a string with an Aho-Corasick automaton."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def endings(self, text: str) -> list[list[tuple[int, int]]]:
        """For each position, length and score of the pieces that end there, longest first."""
        found: list[list[tuple[int, int]]] = [[] for _ in range(len(text) + 1)]
        for last, piece in self.automaton.iter(text):
            found[last + 1].append(piece)
        return found


def read_vocabulary(file: str) -> Vocabulary:
    """Vocabulary of a SentencePiece model file.

    A unigram model gives its own scores. A BPE model has none, only the order of
    its merges, which follows frequency: its pieces get the log probability of
    their rank by Zipf's law. Only models without text normalisation are read.
    """
    model = sentencepiece_model_pb2.ModelProto()
    with open(file, "rb") as f:
        model.ParseFromString(f.read())
    rules = model.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces:
        raise ValueError(f"{file} normalises texts, which isn't supported")
    ids = {p.piece: k for k, p in enumerate(model.pieces) if p.type in (NORMAL, USER_DEFINED)}
    if model.trainer_spec.model_type == 1:
        scores = {p: round(model.pieces[k].score / UNIT) for p, k in ids.items()}
    else:
        scores = {p: round(-log(rank + 2) / UNIT) for rank, p in enumerate(ids)}
    return Vocabulary(
        ids, scores, next((k for k, p in enumerate(model.pieces) if p.type == UNKNOWN), 0),
        [k for k, p in enumerate(model.pieces) if p.type == BYTE], rules.add_dummy_prefix)


def unigram_model(file: str) -> bytes:
    """The same vocabulary as a unigram model that the SentencePiece library can load."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(file, "rb") as f:
        model.ParseFromString(f.read())
    vocabulary = read_vocabulary(file)
    model.trainer_spec.model_type = 1
    for p in model.pieces:
        if p.piece in vocabulary.scores:
            p.score = vocabulary.scores[p.piece] * UNIT
    return model.SerializeToString()
