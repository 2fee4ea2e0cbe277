import random

import numpy as np
import pyarrow as pa

import corpus_pipeline
from cellscope.llm.near_duplicates import keep_one_of_each, near_duplicates
from cellscope.llm.words import CHUNK_BYTES, shingle_sets, split_words


def shingles(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def components(rows):
    """Smallest linked id of each row, by comparing all pairs."""
    sets = [shingles(t) for _, t in rows]
    label = {d: d for d, _ in rows}
    changed = True
    while changed:
        changed = False
        for (a, _), x in zip(rows, sets):
            for (b, _), y in zip(rows, sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y) and label[a] < label[b]:
                    label[b], changed = label[a], True
    return label


def test_groups_equal_an_all_pairs_comparison(spark):
    draw = random.Random(5)
    vocabulary = [f"word{i}" for i in range(400)]
    rows = [(3, None), (4, ""), (5, " \n\t"), (6, "one two"), (7, "One TWO"), (8, "two one")]
    for g in range(25):
        base = [draw.choice(vocabulary) for _ in range(draw.choice([6, 8, 60, 150, 400]))]
        for _ in range(draw.choice([1, 2, 3, 12])):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 1, 2, 3])):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            rows.append((10 + len(rows), " ".join(copy) + draw.choice(["", " tail", "\n"])))
    draw.shuffle(rows)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, node int, label string")
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    want = components(rows)
    assert {d: r.component_id for d, r in got.items()} == want
    assert all(r.kept == (r.component_id == d) and r.n_shingles == len(shingles(dict(rows)[d])) for d, r in got.items())
    left = keep_one_of_each(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(want.values()))


def numbered(name, n):
    return [f"{name}{i}" for i in range(n)]


def test_closer_pairs_among_pages_of_one_template_are_found(spark):
    template, rows = numbered("t", 272), []
    for i in range(200):  # pages share 0.82 of their shingles, and the pairs 0.86
        rows.append((i, " ".join(template + numbered(f"own{i}x", 30))))
    for i in range(0, 200, 8):
        rows.append((1000 + i, " ".join(template + numbered(f"own{i}x", 7) + numbered(f"new{i}x", 23))))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {d: d % 1000 for d, _ in rows}


def test_the_pipeline_drops_documents_at_a_similarity_of_0_82(spark):
    texts = [" ".join(numbered("t", 272) + numbered(name, 30)) for name in "ab"]
    a, b = map(shingles, texts)
    assert 0.81 < len(a & b) / len(a | b) < 0.83
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.different_documents(spark, docs, "").collect()] == [0]


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "only here"), (2, "a b c"), (2, "a b c"), (9, None)], "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(docs).collect()))
    assert got == [(0, 0, True), (0, 2, False), (2, 2, True), (2, 2, True), (9, 9, True)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_word_hashes_do_not_depend_on_where_a_text_is_cut():
    long = "some words " * (CHUNK_BYTES // 5)
    words = split_words(pa.array(["b some", long, None, "WORDS", "x" * (CHUNK_BYTES + 9), "é words"]))
    assert np.diff(words.first).tolist() == [2, 2 * (CHUNK_BYTES // 5), 0, 1, 1, 2]
    h = words.hashes
    assert len(set(h[2:-4].tolist())) == 2 and h[1] == h[2] and h[3] == h[-4] == h[-1]
    assert words.text(len(h) - 2, len(h)) == "é words"
    assert len(shingle_sets(words, 5)[1]) == 2
