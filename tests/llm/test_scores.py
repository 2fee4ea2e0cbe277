import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cellscope.llm.quality import fit_ordinal, fit_quality, score_quality
from cellscope.llm.quality_rules import COUNTS, apply_rules, fit_rules, rule_counts
from cellscope.llm.toxicity import Lexicon, NearMisses, fit_toxicity, score_toxicity

VOCABULARY = ["".join(p) for p in product("bdlmnr", "aeiou", "bdlmnr", "aeiou")]


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents: clean ones, ones with insults, and symbol junk."""
    draw = random.Random(9)
    documents, labels = [(9001, None), (9002, ""), (None, "bada lomi")], [(9001, 0, 0), (None, 1, 1), (5000, None, None)]
    for i in range(900):
        words = draw.choices(VOCABULARY, k=draw.randint(60, 150))
        kind = i % 10
        if kind == 1:
            for word in ("wretched", "imbecile"):
                words[draw.randrange(len(words))] = word
        if kind == 2:
            words = [w + draw.choice(["###", "$$$"]) for w in words]
        documents.append((i, " ".join(words)))
        labels.append((i, int(kind != 2), int(kind == 1)))
    return spark.createDataFrame([(*d, "x") for d in documents], "doc_id long, text string, label string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_near_misses_are_the_words_within_one_edit():
    words = ["idiot", "moron"]

    def near(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1] <= 1

    automaton, draw = NearMisses(words), random.Random(1)
    for _ in range(3000):
        word = list(draw.choice(words))
        for _ in range(draw.randint(0, 3)):
            at = draw.randrange(len(word) + 1)
            word[at:at + draw.randint(0, 1)] = draw.choice(["", "x", "o", "i"])
        word = "".join(word)
        assert automaton.accepts(word) == any(near(word, w) for w in words), word


def test_quoted_and_misspelt_hits_count_apart():
    lexicon = Lexicon(["idiot$", "vequ"])
    assert lexicon.counts("You idiot! An idoit, an id1ot, vequmo.") == (2, 1, 0)
    assert lexicon.counts('He was called "an idiot" by them') == (0, 0, 1)
    assert lexicon.counts(None) == (0, 0, 0)


def test_toxic_documents_are_found(spark, corpus):
    documents, labels = corpus
    model = fit_toxicity(documents, labels.filter("doc_id % 3 > 0"))
    got = {r.doc_id: r.score for r in score_toxicity(documents, model).collect()}
    assert len(got) == 903 and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= 0.5) == (i % 10 == 1) for i in range(900)) and got[9001] < 0.5 and got[9002] < 0.5
    assert [r.score for r in score_toxicity(documents.limit(1), fit_toxicity(documents, labels.limit(0))).collect()] == [0.5]


def test_quality_grades_and_rules(spark, corpus):
    documents, labels = corpus
    train = labels.filter("doc_id % 3 > 0")
    got = {r.doc_id: r for r in score_quality(documents, fit_quality(documents, train, "quality + int(quality = 1 AND toxic = 0)")).collect()}
    assert all(got[i].kept == (i % 10 != 2) for i in range(900)) and not got[9001].kept and not got[9002].kept
    rules = {r.doc_id: r for r in apply_rules(documents, fit_rules(documents, train)).collect()}
    kept = [rules[i].kept for i in range(900) if i % 10 != 2]
    assert np.mean(kept) > 0.97 and not any(rules[i].kept for i in range(2, 900, 10)) and rules[9001].base_failed


def test_ordinal_thresholds_are_ordered():
    draw = np.random.default_rng(0)
    x = draw.normal(size=(2000, 3))
    grades = np.digitize(x[:, 0] + draw.logistic(size=2000) * 0.3, [-1, 0.5])
    model = fit_ordinal(x, grades)
    tails = model.tails(x)
    assert model.thresholds[0] < model.thresholds[1] and (tails[:, 0] >= tails[:, 1]).all()
    assert abs(model.weights[0]) > 5 * abs(model.weights[1:]).max()
    assert abs(tails.sum(axis=1).mean() - grades.mean()) < 0.05


def test_rule_counts_equal_a_plain_count():
    draw = random.Random(3)
    texts = [None, "", " \n\t\n", "a a a a", "é b \x1cc\x0bd"] + ["".join(draw.choices(["a", "b ", " ", "\n", "é#", "a b a b\n", "<|>", "\r"], k=40)) for _ in range(300)]
    counts, _ = rule_counts(pa.array(texts))
    for text, row in zip(texts, counts.tolist()):
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        seen = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", line)]
        want = [len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)]
        assert row == want, (text, COUNTS)


def test_rules_are_fitted_when_a_whole_batch_fails_them(spark):
    good = [(i, " ".join(f"word{i * j}" for j in range(80)), 1) for i in range(1, 30)]
    # The first text is long enough to fill a batch of its own.
    rows = spark.createDataFrame([(0, "again " * 250_000, 0), *good], "doc_id long, text string, quality int").coalesce(1)
    model = fit_rules(rows.select("doc_id", "text"), rows.select("doc_id", "quality"))
    assert model.shortest > 0


def test_rules_take_all_labelled_documents_into_account(spark):
    ids = spark.range(11_000).select(F.col("id").alias("doc_id"), F.row_number().over(Window.orderBy(F.xxhash64("id"))).alias("place"))
    # The last thousand are good documents in another style.
    text = """array_join(transform(sequence(1, 60), k -> IF(place > 10000, concat('EXTRAORDINARILY', doc_id * k), concat('word', doc_id * k))), ' ')"""
    rows = ids.select("doc_id", F.expr(text).alias("text"), F.lit(1).alias("quality"), "place").localCheckpoint()
    got = apply_rules(rows, fit_rules(rows, rows)).join(rows, "doc_id").filter("place > 10000").agg(F.avg(F.col("kept").cast("int"))).first()[0]
    assert got > 0.9
