from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from chainweave.llm.piece_codec import PieceEncoder, cuts, decode_pieces, encode_texts
from chainweave.llm.token_counts import count_tokens
from chainweave.llm.unigram import read_vocabulary, unigram_model
from tests.llm.helpers import ODD_TEXTS, documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(1)
    parts = ["ab", "the", "in", " ", "é", "日本", "🙂", "on", "er", "tion", "     ", "x\n", "1"]
    return ODD_TEXTS[:5] + ["".join(draw.choice(parts) for _ in range(draw.randrange(60))) for _ in range(60)] + ["therein" * 100, "🙂" * 40, " " * 70]


@pytest.mark.parametrize("chunk", [16, 50, 1 << 15])
def test_pieces_are_those_of_the_library_for_any_chunk_size(spark, texts, chunk):
    library = sentencepiece.SentencePieceProcessor(model_proto=unigram_model(MODEL))
    vocabulary = read_vocabulary(MODEL)
    encoded = encode_texts(documents(spark, texts), vocabulary, chunk)
    assert {r.doc_id: r.piece_ids for r in encoded.collect()} == {k: library.encode(t or "") for k, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in decode_pieces(encoded, vocabulary).collect()} == {k: t or "" for k, t in enumerate(texts)}


def test_counts_are_numbers_of_pieces(spark, texts):
    vocabulary = read_vocabulary(MODEL)
    encoder = PieceEncoder(vocabulary)
    got = {r.doc_id: (r.n_tokens, r.n_chars) for r in count_tokens(documents(spark, texts + ODD_TEXTS), vocabulary).collect()}
    assert got == {k: (len(encoder.encode(vocabulary.marked(t or ""))), len(t or "")) for k, t in enumerate(texts + ODD_TEXTS)}


def test_cuts_fall_between_words_where_they_can():
    text = "▁ab▁▁cd" + "x" * 12 + "▁e"
    found = list(cuts(text, 8))
    assert "".join(text[a:b] for a, b, _ in found) == text
    assert [across for _, _, across in found] == [False, True, False, False]


def test_empty_tables(spark):
    vocabulary = read_vocabulary(MODEL)
    assert encode_texts(documents(spark, []), vocabulary).count() == 0
    assert count_tokens(documents(spark, []), vocabulary).count() == 0
