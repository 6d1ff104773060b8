"""Numbers of tokens without making the tokens.

An Aho-Corasick automaton lists all vocabulary pieces in a text. A dynamic
program over them carries, for each position, the best score and the number of
pieces on that way, so nothing has to be traced back. Words that repeat within a
worker process are counted once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainweave.llm.unigram import WORDS, PieceFinder, Vocabulary

# Words whose counts a worker process remembers; it starts anew beyond them.
REMEMBERED = 1 << 20


class PieceCounter:
    """Counts the pieces of texts for a vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.finder, self.known = vocabulary, PieceFinder(vocabulary), {}

    def word(self, word: str) -> int:
        """Number of pieces on the best way through a word."""
        best, count = [0], [0]
        endings = self.finder.endings(word)
        for end, char in enumerate(word, 1):
            top = pieces = None
            for size, score in endings[end]:
                score += best[end - size]
                if top is None or score > top:
                    top, pieces = score, count[end - size] + 1
            if char not in self.vocabulary.scores:
                score = best[-1] + self.vocabulary.unknown_score
                if top is None or score > top:
                    top, pieces = score, count[-1] + len(self.vocabulary.outside(char))
            best.append(top)
            count.append(pieces)
        return count[-1]

    def text(self, text: str | None) -> int:
        """Number of pieces of a whole text."""
        total, known = 0, self.known
        for word in WORDS.findall(self.vocabulary.marked(text or "")):
            n = known.get(word)
            if n is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                n = known[word] = self.word(word)
            total += n
        return total


@lru_cache(1)
def _counter(vocabulary: Vocabulary) -> PieceCounter:
    """One counter for all tasks that a worker process runs."""
    return PieceCounter(vocabulary)


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Number of tokens of each document.

    Reads only ``doc_id`` and ``text``. Returns a row for each input row:
    ``doc_id``, ``n_tokens`` and ``n_chars``. Null and empty texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            counts = np.fromiter((counter.text(x.as_py()) for x in batch.column("text")), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts), batch.column("n_chars")], ["doc_id", "n_tokens", "n_chars"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", "text", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"))
    return rows.mapInArrow(run, f"doc_id {kind}, n_tokens long, n_chars long")
