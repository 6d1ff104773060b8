from __future__ import annotations

from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from chainweave.llm.fill_in_middle import arranged, fill_in_middle, restored, restored_column
from tests.llm.helpers import ODD_TEXTS, documents

# Made up for the tests: texts that hold a sentinel or parts of one, and characters of one to four bytes.
SENTINEL_TEXTS = ["a<P>b", "<S>", "the <M> end", "<P", "<", "S>", "<<P", "aé日😀" * 40_000]


def _joined(pieces):
    return "".join(buffer[start:end] for buffer, start, end in pieces)


@given(st.text("<PSM>é", max_size=12), st.sampled_from(["psm", "spm", "plain"]), st.integers(0, 12), st.integers(0, 12))
def test_any_cut_can_be_undone(text, form, a, b):
    if form != "plain" and any(s in text for s in ("<P>", "<S>", "<M>")):
        return
    first, second = sorted((min(a, len(text)), min(b, len(text))))
    output = _joined(arranged(text, form, first, second))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    assert output == {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
    assert _joined(restored(output, form)) == text


def _plainly(doc_id, text):
    """The same rule, written out for one document."""
    digest, n = sha256(f"1:{doc_id}".encode()).hexdigest(), len(text)
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    first, second = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if h[3] % 100 < 20:
        return n, "spm", first, second - first, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", first, second - first, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_document_is_arranged_by_its_hash_and_restored(spark):
    texts = [*ODD_TEXTS, *SENTINEL_TEXTS, *(f"Text {k}, größer als nichts." for k in range(150))]
    rows = documents(spark, texts)
    got = fill_in_middle(rows.union(rows.limit(3))).withColumn("back", restored_column()).collect()
    assert len(got) == len(texts) + 3 and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        text = texts[r.doc_id] or ""
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _plainly(r.doc_id, text)
        assert r.output_sha256 == sha256(r.output.encode()).hexdigest()
        assert (r.back.text, r.back.sha256) == (text, sha256(text.encode()).hexdigest())


def test_no_id_and_no_rows(spark):
    rows = spark.createDataFrame([(None, "a text without an id")], "doc_id long, text string")
    assert [r.n for r in fill_in_middle(rows).collect()] == [20]
    assert fill_in_middle(rows.where("false")).count() == 0
