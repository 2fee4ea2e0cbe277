import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from cellscope.llm.packing import balanced_windows, pack, pack_block

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_differencing_gives_nearly_equal_windows():
    assert sorted(map(sorted, balanced_windows([8, 7, 6, 5, 4], 2))) in ([[0, 3], [1, 2, 4]], [[0, 2], [1, 3, 4]], [[0, 1], [2, 3, 4]], [[0, 4], [1, 2, 3]], [[0, 3, 4], [1, 2]])
    sizes = [random.Random(7).randint(1, 500) for _ in range(400)]
    sums = [sum(sizes[i] for i in w) for w in balanced_windows(sizes, 20)]
    assert sum(sums) == sum(sizes) and max(sums) - min(sums) < 20


def test_blocks_have_no_padding():
    pieces = [(i, 0, random.Random(i).randint(1, 99)) for i in range(300)]
    windows = pack_block(pieces, 100)
    sizes = [sum(p[2] for p in w) for w in windows]
    assert sum(sizes) == sum(p[2] for p in pieces)
    assert all(s == 100 or s & (s - 1) == 0 for s in sizes)
    assert pack_block([], 100) == []


def test_pieces_rebuild_every_document(spark):
    texts = [None, "", "Hello, World! it's 2024", "tab\tand\x0bmore spaces İstanbul é", "word " * 9000, "x" * 3000,
             "\n\n a\r\nb  c", "J\u030c \u03a3\u0391\u03a3. don't, DON'T!! end). #tag *** 5, 5!! x'", "e\u0301, E\u0301! \u01c4 \x1c\x85\u2003z ...a.b,,",
             "word " * 10, "\u03a3 \u0130, \u0130. x"]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(2, texts[2], "again"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").coalesce(1)
    got = pack(docs, FILE).collect()
    tokenizer = Tokenizer.from_file(FILE)
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, ids in want.items():
        own = sorted(pieces[i], key=lambda r: r.start)
        assert sum(r.length for r in own) == len(ids) * (2 if i == 2 else 1)
        for r in own:
            assert r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at == 4096 or at & (at - 1) == 0
    assert pack(docs.limit(0), FILE).count() == 0
