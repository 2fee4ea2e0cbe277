"""Alignment of two tokenizers against one that encodes every text whole and compares all byte ranges."""

import hashlib
import os
import re
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cellscope.llm import token_alignment as ta

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

TEXTS = [None, "", " ", "a", "The tokenizer's alignment, misaligned.", "The tokenizer's alignment, misaligned.", "  two  spaces   three ",
         "line\n\n next\tTab \r\n end ", "日本語のテキスト と 한국어", "ünïcödé 🙂🙃 zero​width", "<|endoftext|> <s> </s>", "\x00\x1c \x1f",
         " no  break 　wide", "don't 's 1234567890 ''' 'll", "é ﬁ ▁piece", "x" * 300, "Σ İ, ß"]


def whole_text(a, b, text):
    """Tokens as ``id, start, end`` on the bytes of the text with a space before it."""
    spans = []
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    symbols = ta._byte_symbols()
    for ids, spelt in ((a.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(symbols[c] for c in a.id_to_token(i))),
                       (b.encode(text), piece)):
        if b"".join(map(spelt, ids)) != (" " + text).encode():
            return [], []
        at, placed = 0, []
        for i in ids:
            placed.append((i, at, at + len(spelt(i))))
            at = placed[-1][2]
        spans.append(placed)
    return spans


def expected(rows):
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    placed = [(doc_id, *(whole_text(a, b, text) if text else ([], []))) for doc_id, text in rows]
    links = [[(i, j) for i, s, e in x for j, t, f in y if s < f and t < e] for _, x, y in placed]
    counts = Counter(pair for pairs in links for pair in pairs)
    highest = {}
    for (_, j), n in counts.items():
        highest[j] = max(n, highest.get(j, 0))
    for (doc_id, x, y), pairs in zip(placed, links):
        ends = sorted({e for *_, e in x} & {e for *_, e in y})
        groups = [tuple(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (x, y))
                  for start, end in zip([0] + ends, ends)]
        digest = hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest() if groups else ""
        yield (doc_id, len(x), len(y), len(ends), len(pairs), sum(counts[p] == highest[p[1]] for p in pairs), sum(counts[p] for p in pairs), digest)


@pytest.mark.parametrize("frequent", [ta.FREQUENT_PAIRS, 20])
def test_equals_a_comparison_of_all_ranges(spark, data_dir, monkeypatch, frequent):
    monkeypatch.setattr(ta, "FREQUENT_PAIRS", frequent)
    given = [r.text[:2000] for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(20).collect()]
    rows = list(enumerate(TEXTS + given + given[:5]))
    documents = spark.createDataFrame([(i, text, 1) for i, text in rows], "doc_id bigint, text string, copies int")
    got = sorted(tuple(r) for r in ta.align_tokenizers(documents, *FILES).collect())
    assert got == list(expected(rows))


def test_no_documents(spark):
    assert ta.align_tokenizers(spark.createDataFrame([], "doc_id bigint, text string"), *FILES).count() == 0


def test_no_token_holds_a_space_after_another_character():
    aligner = ta.Aligner(*FILES)
    texts = [token.decode("utf-8", "replace") for token in aligner.bytes_a + aligner.bytes_b]
    assert not [text for text in texts if re.search(r"\S ", text)]


def test_words_have_the_tokens_of_the_whole_text(monkeypatch):
    aligner = ta.Aligner(*FILES)
    text = " ".join(t for t in TEXTS if t)
    in_words = aligner.encode([text])
    aligner._forget()
    monkeypatch.setattr(ta, "split_at_spaces", lambda text: [text])
    assert aligner.encode([text]) == in_words
