"""Token ids of whole texts, for tokenizers that never join words.

The tokenizer's library encodes each different word once for a worker process;
texts are then put together from their words' ids. The ids are those that the
library gives for the whole text, at several times its speed.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

SPACE = re.compile(r"[\x20\x09-\x0D]+")
ASCII_SPACE = " \t\n\v\f\r"
SEPARATORS = re.compile(r"[\x1C-\x1F]")  # white space to str.split, but not to tokenizers
MARKS = ".,;:!?"  # a run of these after a letter is a word of its own
STRETCH = 1 << 20  # characters that are split into words at a time
REMEMBERED = 1 << 19  # words whose ids a process keeps; it starts anew beyond them
ID = np.dtype("<u4")


def stretches(text: str, size: int = STRETCH) -> Iterator[str]:
    """Cut a text at white space into stretches of about ``size`` characters."""
    start = 0
    while start < len(text):
        space = SPACE.search(text, start + size)
        end = space.start() if space else len(text)
        yield text[start:end]
        start = end


class WordTokenizer:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library that marks the ends of words."""

    def __init__(self, file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        self.tokenizer = Tokenizer.from_file(file)
        self.tokenizer.encode_special_tokens = True
        suffix = self.tokenizer.model.end_of_word_suffix
        if not suffix:
            raise ValueError(f"{file} doesn't mark the ends of words, so words can't be encoded apart")
        pieces = self.tokenizer.get_vocab()
        self.last = np.zeros(max(pieces.values()) + 1, bool)
        self.last[[i for piece, i in pieces.items() if piece.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        return (np.array(e.ids, ID) for e in self.tokenizer.encode_batch_fast(list(texts), add_special_tokens=False))

    def _learn_apart(self, words: Iterable[str]) -> None:
        self.known.update(zip(words, (ids.tobytes() for ids in self._encode(words))))

    def _learn_plain(self, words: list[str]) -> None:
        """Encode words of letters in one go, telling them apart by the pieces that end them."""
        (ids,) = self._encode([" ".join(words)])
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) == len(words):
            data, places = ids.tobytes(), (ends * ID.itemsize).tolist()
            self.known.update(zip(words, map(data.__getitem__, map(slice, [0, *places], places))))
        else:  # the library's idea of a letter differs from Python's
            self._learn_apart(words)

    def _learn(self, words: set[str]) -> None:
        parts, others = {}, set()
        for word in words:
            stem = word.rstrip(MARKS)
            if stem.isalpha():
                parts[word] = stem.lower() if stem.isascii() else stem, word[len(stem):]
                others.add(word[len(stem):])
            else:
                others.add(word)
        self._learn_apart(others.difference(self.known))
        stems = {stem for stem, _ in parts.values()}.difference(self.known)
        if stems:
            self._learn_plain(list(stems))
        self.known.update((word, self.known[stem] + self.known[marks]) for word, (stem, marks) in parts.items())

    def _group_ids(self, texts: list[str]) -> list[bytes]:
        split = [SPACE.split(t.strip(ASCII_SPACE)) if SEPARATORS.search(t) else t.split() for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = set().union(*split).difference(self.known)
        if new:
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def ids(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit numbers."""
        group, size = [], 0
        for text in texts:
            if len(text) > STRETCH:
                yield from self._group_ids(group)
                group, size = [], 0
                yield b"".join(self._group_ids([part])[0] for part in stretches(text))
                continue
            group.append(text)
            size += len(text)
            if size > STRETCH:
                yield from self._group_ids(group)
                group, size = [], 0
        yield from self._group_ids(group)


@lru_cache(1)
def worker_tokenizer(file: str) -> WordTokenizer:
    """One tokenizer for all tasks that a worker process runs."""
    return WordTokenizer(file)
