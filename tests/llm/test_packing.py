from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chainweave.llm.packing import pack_documents, packed_sequences, placements
from chainweave.llm.word_tokens import WordTokenizer
from tests.llm.helpers import ODD_TEXTS, documents

# Made up for the tests: apostrophes, odd white space, marks before and after quotes, letters that change in lower case, special tokens.
ODD_WORDS = ["it's he'll.' \"x\".", "a\x1cb \x85c d　e", "İΣΑΣ ΣΑΣ. é. ́x", "<|endoftext|>. a<|startoftext|>b", "12.5, x1!? ªº ① ǅ", "日本語、テスト。 हिन्दी।"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _encoder(file):
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 16), st.integers(0, 40)))
def test_every_token_is_placed_once_and_padding_is_less_than_a_sequence(histogram):
    plan, filled, tokens = placements(histogram, 16), defaultdict(set), defaultdict(set)
    for length, rank, count, start, size, sequence, offset in plan.tolist():
        for k in range(count):
            for j in range(size):
                assert offset + j not in filled[sequence + k] and start + j not in tokens[length, rank + k]
                filled[sequence + k].add(offset + j)
                tokens[length, rank + k].add(start + j)
    assert {key: len(x) for key, x in tokens.items()} == {(length, k): length for length, n in histogram.items() for k in range(n)}
    assert all(x == set(range(len(x))) for x in filled.values())
    assert sorted(filled) == list(range(len(filled))) and sum(16 - len(x) for x in filled.values()) < 16


def test_lengths_are_placed_longest_first_into_the_shortest_sequences():
    plan = placements({10: 1, 7: 1, 6: 1, 5: 2, 4: 1, 3: 1}, 20)
    assert [tuple(p)[0::5] for p in np.sort(plan, order=["sequence", "offset"])] == [(10, 0), (5, 0), (4, 0), (3, 0), (7, 1), (6, 1), (5, 1), (3, 1)]


def test_the_plan_does_not_grow_with_the_documents():
    sizes = [len(placements({k: n * (1 + k % 13) for k in range(1, 2048)}, 2048)) for n in (10**4, 10**10)]
    assert max(sizes) < 30_000 and abs(sizes[0] - sizes[1]) < 3_000


def test_words_encoded_apart_give_the_ids_of_the_whole_text(tokenizer_file):
    texts = [*ODD_WORDS, *(t or "" for t in ODD_TEXTS), "Word after word, (all) of them. " * 50_000]
    encode = _encoder(tokenizer_file)
    assert list(WordTokenizer(tokenizer_file).ids(texts)) == [np.array(encode(t), "<u4").tobytes() for t in texts]


def test_sequences_hold_every_document(spark, tokenizer_file):
    texts = [*ODD_TEXTS, *ODD_WORDS, *(f"copy {k % 3} " * (k % 90) for k in range(300))]
    rows = documents(spark, texts).repartition(5)
    pieces = pack_documents(rows.union(rows.where("doc_id = 5")), tokenizer_file, 1, 64)
    got, encode = pieces.collect(), _encoder(tokenizer_file)
    back = defaultdict(list)
    for r in got:
        assert len(r.ids) == 4 * r.length > 0
        back[r.doc_id].append((r.start, r.ids, r.doc_tokens))
    for k, text in enumerate(texts):
        want, times = encode(text) + [1], 2 if k == 5 else 1
        assert {n for _, _, n in back[k]} == {len(want)}
        assert sum(len(ids) for _, ids, _ in back[k]) == 4 * len(want) * times
        for start, ids, _ in back[k]:
            assert ids == np.array(want, "<u4")[start : start + len(ids) // 4].tobytes()

    sequences = {r.sequence_id: r for r in packed_sequences(pieces).collect()}
    assert sorted(sequences) == list(range(len(sequences))) and sum(64 - len(r.ids) // 4 for r in sequences.values()) < 64
    assert all(sum(r.lengths) * 4 == len(r.ids) for r in sequences.values())
    assert all(sequences[r.sequence_id].ids[4 * r.offset : 4 * (r.offset + r.length)] == r.ids for r in got)


def test_no_documents(spark, tokenizer_file):
    assert pack_documents(documents(spark, ["a"]).where("false"), tokenizer_file, 1).count() == 0
