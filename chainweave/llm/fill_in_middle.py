"""Documents rearranged so that a model learns to fill in their middle, and back.

A document is a piece table: a list of descriptors (buffer, start, end) over
immutable buffers, its text and the sentinels. Two cuts split its one descriptor
into prefix, middle and suffix; a form puts sentinels before them and permutes
them; the inverse permutation restores the text. Hashes and texts are streamed
from the descriptors, so no step copies a text before the last.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

Piece = tuple[str, int, int]  # buffer, start, end

# The parts in the order of each form, a sentinel before each.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
SENTINELS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
STRETCH = 1 << 20  # characters encoded at a time
TEXT = StructType([StructField("text", StringType()), StructField("sha256", StringType())])


def cut(piece: Piece, *places: int) -> list[Piece]:
    """Split a descriptor at increasing places of its buffer."""
    buffer, start, end = piece
    edges = [start, *places, end]
    return [(buffer, a, b) for a, b in zip(edges, edges[1:])]


def arranged(text: str, form: str, first: int, second: int) -> list[Piece]:
    """The text's descriptors in the order of ``form``, cut after ``first`` and ``second`` characters."""
    whole = (text, 0, len(text))
    if form not in FORMS:
        return [whole]
    parts = dict(zip(("prefix", "middle", "suffix"), cut(whole, first, second)))
    return [piece for name in FORMS[form] for piece in ((SENTINELS[name], 0, len(SENTINELS[name])), parts[name])]


def restored(output: str, form: str) -> list[Piece]:
    """Descriptors over an arranged text that give the original; the first of each sentinel marks its part."""
    if form not in FORMS:
        return [(output, 0, len(output))]
    places = []
    for name in FORMS[form]:
        at = output.index(SENTINELS[name], places[-1] if places else 0)
        places += [at, at + len(SENTINELS[name])]
    parts = dict(zip(FORMS[form], cut((output, 0, len(output)), *places)[2::2]))
    return [parts[name] for name in ("prefix", "middle", "suffix")]


def _stream(pieces: list[Piece]) -> Iterator[bytes]:
    for buffer, start, end in pieces:
        for at in range(start, end, STRETCH):
            yield buffer[at : min(at + STRETCH, end)].encode()


def _written(tables: Iterator[list[Piece]]) -> pa.Array:
    texts, hashes = [], []
    for pieces in tables:
        digest = sha256()
        for data in _stream(pieces):
            digest.update(data)
        hashes.append(digest.hexdigest())
        texts.append("".join(buffer[start:end] for buffer, start, end in pieces))
    return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(hashes, pa.string())], ["text", "sha256"])


@F.arrow_udf(TEXT)
def _arrange(text: pa.Array, form: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    return _written(arranged(t.as_py(), f.as_py(), a.as_py(), b.as_py()) for t, f, a, b in zip(text, form, first, second))


@F.arrow_udf(TEXT)
def _restore(output: pa.Array, form: pa.Array) -> pa.Array:
    return _written(restored(t.as_py(), f.as_py()) for t, f in zip(output, form))


def restored_column(output: str = "output", form: str = "form") -> Column:
    """The original ``text`` and its ``sha256``, from an arranged text and its form alone."""
    return _restore(F.col(output), F.col(form))


def fill_in_middle(documents: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """Every document, ``percent`` of them rearranged and ``suffix_first`` percent of those with the suffix first.

    Reads only ``doc_id`` and ``text``. Both cuts and the form follow from a hash
    of ``seed`` and ``doc_id``. Returns a row for each input row: ``doc_id``,
    ``n`` (characters), ``form`` (``psm``, ``spm`` or ``plain``), ``prefix_chars``
    and ``middle_chars`` (null if plain), ``output`` and ``output_sha256``. An
    empty text, or one that holds a sentinel, stays plain; a null text counts as
    empty, a null id as an empty one. Repeated rows come out alike.
    """
    number = "cast(conv(substr(hash, {}, 8), 16, 10) as long)"
    held = " or ".join(f"contains(text, '{s}')" for s in SENTINELS.values())
    drawn = documents.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"),
        F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256).alias("hash"),
    ).withColumn("n", F.length("text").cast("long")).select(
        "doc_id", "text", "n",
        *(F.expr(f"{number.format(at)} % (n + 1)").alias(name) for at, name in ((1, "a"), (9, "b"))),
        F.expr(f"""case when n = 0 or {held} or {number.format(17)} % 100 >= {percent} then 'plain'
                        when {number.format(25)} % 100 < {suffix_first} then 'spm' else 'psm' end""").alias("form"))
    first, second, moved = F.least("a", "b"), F.greatest("a", "b"), F.col("form") != "plain"
    return drawn.select(
        "doc_id", "n", "form", F.when(moved, first).alias("prefix_chars"), F.when(moved, second - first).alias("middle_chars"),
        _arrange("text", "form", first, second).alias("arranged"),
    ).select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.col("arranged.text").alias("output"), F.col("arranged.sha256").alias("output_sha256"))
