"""Training texts with the middle at the end, against slicing of Python strings."""

import hashlib
import random

import numpy as np
import pytest

from cellscope.llm import fill_middle as fim
from cellscope.llm.queries import middle_last
from cellscope.llm.words import text_bytes

ODD = [None, "", "a", "é", "日本語 テキスト", "a<S>b", "x" * 5000, " \n\t ", "🙂" * 9, "<", "P>", "same", "same",
       " no break　wide", "a\x00b\x1cc"]


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    p, m, s = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{s}<P>{p}<M>{m}"
    return len(text), "psm", a, b - a, f"<P>{p}<S>{s}<M>{m}"


def test_outputs_and_exact_round_trip(spark):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("aé語🙂 \n<>PSM") for _ in range(rng.randint(0, 40))) for _ in range(300)]
    rows = [(i if i % 50 else None, text, 7) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, output int")
    made = fim.fill_in_middle(documents).withColumn("restored", fim.original_text()).collect()
    want = sorted(map(repr, [(i, *expected(i, text), text or "") for i, text, _ in rows]))
    assert sorted(repr(tuple(r)) for r in made) == want
    assert {r.form for r in made} == {"plain", "psm", "spm"}


def test_cuts_between_words():
    import pyarrow as pa
    texts = ["one two  three", "", " ünë\ntwo", "x"]
    data, offsets = text_bytes(pa.array(texts))
    matrix = fim.WaveletMatrix(fim.byte_classes(data, offsets[:-1]))
    n = matrix.count(fim.WORDS, offsets[1:]) - matrix.count(fim.WORDS, offsets[:-1])
    assert n.tolist() == [3, 0, 2, 1]
    cuts = matrix.cut(fim.WORDS, offsets[:-1], offsets[1:], np.minimum(n, 1))
    prefixes = [data[a:b].tobytes().decode() for a, b in zip(offsets[:-1], cuts)]
    assert prefixes == ["one ", "", " ünë\n", "x"]


@pytest.mark.parametrize("rows", [[], [(5, "short text here")]])
def test_query_columns(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    made = middle_last(spark, str(tmp_path))
    assert made.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    got = [tuple(r) for r in made.collect()]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == [(i, *expected(i, t)[:4], digest(expected(i, t)[4]), digest(t)) for i, t in rows]
