"""SimHash groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from cellscope.llm import simhash


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes):
    """The smallest id reachable over fingerprints at four or fewer different bits."""
    groups = {i: i for i, _ in nodes}

    def root(i):
        while groups[i] != i:
            i = groups[i]
        return i

    for i, a in nodes:
        for j, b in nodes:
            if (a ^ b).bit_count() <= 4:
                x, y = sorted((root(i), root(j)))
                groups[y] = x
    return {i: root(i) for i, _ in nodes}


def test_documents(spark):
    rng = random.Random(2)
    base = [rng.choice("alpha beta gamma delta epsilon zeta eta".split()) for _ in range(400)]
    texts = [None, "", " \n", "One", "one\x0b", "a b c d", "a b c d e É", "A B C D", "a  b\tc d "]
    for _ in range(40):
        words = list(base)
        words[rng.randrange(400)] = "changed"
        texts.append(" ".join(words))
    rows = list(enumerate(texts, 10))
    documents = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, fingerprint int")
    marks = [(i, plain_fingerprint(t)) for i, t in rows]
    groups = components(marks)
    got = sorted(tuple(r) for r in simhash.similar_documents(documents).collect())
    assert got == [(i, f"{mark:016x}", groups[i]) for i, mark in marks]
    assert simhash.similar_documents(documents.limit(0)).count() == 0


@pytest.mark.parametrize("limit", [simhash.CELL_VARIANTS, 3000])
def test_all_fingerprints_within_four_bits_are_connected(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "CELL_VARIANTS", limit)
    rng = random.Random(3)
    found = {rng.getrandbits(64) for _ in range(60)}
    for center in list(found)[:20]:
        for _ in range(6):
            near = center
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                near ^= 1 << bit
            found.add(near)
    numbers = sorted(int(np.uint64(f).astype(np.int64)) for f in found)
    links = simhash.close_fingerprints(spark.createDataFrame([(n,) for n in numbers], "fingerprint bigint")).collect()
    assert all(((r.u ^ r.v) & (1 << 64) - 1).bit_count() > 0 for r in links)
    want = components([(n, n & (1 << 64) - 1) for n in numbers])
    groups = {n: n for n in numbers}

    def root(n):
        while groups[n] != n:
            n = groups[n]
        return n

    for r in links:
        x, y = sorted((root(r.u), root(r.v)))
        groups[y] = x
    assert {n: root(n) for n in numbers} == want
