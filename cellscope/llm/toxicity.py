"""Toxicity scores from a learned lexicon, misspellings included.

1. Labelled documents give the lexicon: words and word beginnings that are far
   more frequent in toxic documents than in clean ones.
2. A Levenshtein automaton intersected with the trie of the lexicon's words
   accepts every word within one edit of them.  It is built state by state as
   texts need it, so a word costs one table look-up for each character.
3. The window around each hit tells quotation from abuse: hits between
   quotation marks count apart from the ones addressed to the reader.
4. A logistic regression over the three counts gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.labelled import labelled_sample
from cellscope.llm.words import small_batches

#: Labelled documents that the lexicon and the weights are learned from.
SAMPLE_ROWS = 20_000
#: Most entries of a lexicon, by how many toxic documents have them.
LEXICON_TERMS = 5_000
#: Words before and after a hit that are searched for quotation marks.
WINDOW = 12

_EDGE = "!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~«»“”„‘’…¡¿"
_QUOTES = "\"«»“”„"
_CLEAN, _EXACT, _MISSPELT = 0, 1, 2
_SHORTEST, _LONGEST = 4, 12
_END = "$"


class NearMisses:
    """Accepts words within one edit of a lexicon's words.

    The states of the trie-automaton intersection are sets of (trie node,
    edits so far); each set and each step from it is worked out once.
    """

    def __init__(self, words: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.final: set[int] = set()
        for word in words:
            node = 0
            for char in word:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                node = self.children[node][char]
            self.final.add(node)
        self.alphabet = {char for edges in self.children for char in edges}
        self.steps: dict[frozenset, dict[str, frozenset]] = {}
        self.start = self._close({(0, 0)})

    def _close(self, state: set[tuple[int, int]]) -> frozenset:
        missing = {(child, 1) for node, edits in state if not edits for child in self.children[node].values()}
        return frozenset(state | missing)

    def _step(self, state: frozenset, char: str) -> frozenset:
        after = set()
        for node, edits in state:
            if char in self.children[node]:
                after.add((self.children[node][char], edits))
            if not edits:
                after.add((node, 1))
                after.update((child, 1) for child in self.children[node].values())
        return self._close(after)

    def accepts(self, word: str) -> bool:
        state = self.start
        for char in word:
            char = char if char in self.alphabet else ""
            steps = self.steps.setdefault(state, {})
            if char not in steps:
                steps[char] = self._step(state, char)
            state = steps[char]
            if not state:
                return False
        return any(node in self.final for node, _ in state)


class Lexicon:
    """Classifies words as clean, in the lexicon, or a misspelling of an entry.

    An entry that ends with ``$`` is a whole word; other entries are word
    beginnings.  Only whole words of five letters or more may be misspelt.
    """

    def __init__(self, entries: list[str]):
        self.whole = {e[:-1] for e in entries if e.endswith(_END)}
        self.stems = {e for e in entries if not e.endswith(_END)}
        self.lengths = sorted({len(s) for s in self.stems})
        self.near = NearMisses(sorted(w for w in self.whole if len(w) >= 5))
        self.seen: dict[str, int] = {}

    def kind(self, token: str) -> int:
        word = token.strip(_EDGE)
        if word in self.whole or any(word[:n] in self.stems for n in self.lengths):
            return _EXACT
        return _MISSPELT if self.near.accepts(word) else _CLEAN

    def counts(self, text: str | None) -> tuple[int, int, int]:
        """Hits outside quotation marks, misspelt ones among those apart, and hits inside them."""
        tokens = (text or "").lower().split()
        if len(self.seen) > 1_000_000:
            self.seen = {}
        different = set(tokens)
        for token in different:
            if token not in self.seen:
                self.seen[token] = self.kind(token)
        hits = {token for token in different if self.seen[token]}
        out = [0, 0, 0]
        for i, token in enumerate(tokens if hits else ()):
            if token in hits:
                before = " ".join(tokens[max(0, i - WINDOW):i]) + " " + token[:len(token) - len(token.lstrip(_EDGE))]
                after = token[len(token.rstrip(_EDGE)):] + " " + " ".join(tokens[i + 1:i + 1 + WINDOW])
                quoted = sum(map(before.count, _QUOTES)) % 2 and any(q in after for q in _QUOTES)
                out[2 if quoted else self.seen[token] - 1] += 1
        return tuple(out)


class ToxicityModel(NamedTuple):
    entries: list[str]
    weights: list[float]


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        entries, labels = [], []
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            words = {token.strip(_EDGE) for token in (text or "").lower().split()}
            own = {(word + _END)[:n] for word in words if _SHORTEST <= len(word) <= 40 for n in range(_SHORTEST, min(_LONGEST, len(word) + 1) + 1)}
            own |= {word + _END for word in words if _LONGEST <= len(word) <= 40}
            entries += own
            labels += [label] * len(own)
        yield pa.RecordBatch.from_arrays([pa.array(entries, pa.string()), pa.array(labels, pa.int32())], names=["entry", "label"])


def learn_lexicon(sample: DataFrame, terms: int = LEXICON_TERMS) -> list[str]:
    """Words and beginnings that mark toxic documents, the longest of those found in the same documents."""
    totals = sample.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    toxic, clean = totals[0] or 0, totals[1] or 0
    odds = ((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1))
    found = (sample.mapInArrow(_beginnings, "entry string, label int").groupBy("entry")
             .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
             .filter((F.col("toxic") >= max(3, toxic // 200)) & (odds >= 30))
             .orderBy(F.desc("toxic"), "entry").limit(20 * terms).collect())
    count = {r.entry: r.toxic for r in found}
    # "idio" gives way to "idiot" where that has nearly all its documents; "idiotic" then adds nothing to it.
    longer = {e[:n] for e, c in count.items() for n in range(_SHORTEST, len(e)) if c >= 0.9 * count.get(e[:n], 1e9)}
    kept = {e for e in count if e not in longer}
    return [e for e in count if e in kept and not any(e[:n] in kept for n in range(_SHORTEST, len(e)))][:terms]


def _features(counts: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(counts)), np.log1p(counts)])


def fit_weights(counts: np.ndarray, labels: np.ndarray, penalty: float = 1e-1) -> np.ndarray:
    """Logistic regression by Newton steps.

    The penalty keeps at 0 the weight of a count that no labelled document has.
    """
    x, w = _features(counts), np.zeros(counts.shape[1] + 1)
    ridge = penalty * np.eye(len(w))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ w)
    return w


def fit_toxicity(documents: DataFrame, labels: DataFrame, toxic: str = "toxic", rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from at most ``rows`` labelled documents.  Without any, every score is one half."""
    sample = labelled_sample(documents, labels, toxic, rows)
    entries = learn_lexicon(sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(entries)
        for batch in small_batches(batches, "text"):
            columns = zip(*map(lexicon.counts, batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), batch.column("label")], names=["a", "b", "c", "label"])

    seen = sample.mapInArrow(count, "a bigint, b bigint, c bigint, label int").toPandas()
    weights = fit_weights(seen[["a", "b", "c"]].to_numpy(float), seen["label"].to_numpy(float))
    return ToxicityModel(entries, weights.tolist())


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, n_abuse, n_misspelt, n_quoted`` for every row of ``documents``.

    ``score`` is the probability of the toxic label.  Null and empty texts
    have no hits and get the lowest score.  Only ``doc_id`` and ``text`` are read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(model.entries)
        for batch in small_batches(batches, "text"):
            counts = np.array([lexicon.counts(t) for t in batch.column("text").to_pylist()], dtype=np.int64)
            score = 1 / (1 + np.exp(-np.clip(_features(counts) @ np.array(model.weights), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), *(pa.array(c) for c in counts.T)],
                                             names=["doc_id", "score", "n_abuse", "n_misspelt", "n_quoted"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, score double, n_abuse bigint, n_misspelt bigint, n_quoted bigint")
