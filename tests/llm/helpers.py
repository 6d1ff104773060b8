"""Plain versions that the operators are compared with, and odd rows for all of them."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Made up for the tests: null and empty texts, white space only, one word, no letters, a long text, a repeated row.
ODD_TEXTS = [None, "", " \n\t", "word", "12 34 !?", "over and over " * 5000, "The same text twice, word for word.", "The same text twice, word for word."]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(str.maketrans(UPPER, LOWER)))


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    w = words(text)
    return {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()


def smallest_reachable(ids: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def documents(spark: SparkSession, texts: list[str | None], **columns: list) -> DataFrame:
    """A table of documents, with columns named like results of the operators."""
    rows = [(k, t, *(c[k] for c in columns.values()), "extra") for k, t in enumerate(texts)]
    kinds = {"lang": "string", "source": "string"}
    names = ", ".join(f"{c} {kinds[c]}" for c in columns)
    return spark.createDataFrame(rows, f"doc_id long, text string, {names + ', ' if names else ''}score string")
