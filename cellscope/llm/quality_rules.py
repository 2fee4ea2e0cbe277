"""Rule statistics of documents, judged by an isolation forest.

Each document gets the plain counts that quality rules are made of.  Documents
that fail the base rules are dropped.  Of the others, an isolation forest finds
the ones whose statistics are unlike those of good documents: random splits
isolate an odd document after few steps.  Labelled documents set the path length below
which a document is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.labelled import labelled_ids
from cellscope.llm.words import small_batches, split_words
from cellscope.session import stored

#: An isolation forest draws a few rows for each tree.
TREES, TREE_ROWS = 200, 256
#: Bad documents for each good one among the rows that grow trees: isolation needs odd rows to be few.
ODD_SHARE = 0.01
#: Share of the good labelled documents that the threshold must keep.
KEEP_GOOD = 0.995

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Characters in a word, and the shares of symbols and of capital letters.
RATIOS = 3

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True


def repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a three-word window which the text has twice or more."""
    if len(hashes) < 4:
        return 0
    windows = hashes[:-2] * np.uint64(0x9E3779B97F4A7C15) + (hashes[1:-1] ^ (hashes[1:-1] >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[2:] * np.uint64(0x165667B19E3779F9)
    order = np.argsort(windows, kind="stable")
    ordered = windows[order]
    same = ordered[1:] == ordered[:-1]
    if not same.any():
        return 0
    twice = np.zeros(len(windows) + 2, dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return int((twice | np.roll(twice, 1) | np.roll(twice, 2)).sum())


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def rule_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The counts of ``COUNTS`` for each text, and the ratios that the forest looks at."""
    words = split_words(column, fold_case=False)
    starts_char = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
    symbols, upper = (np.concatenate(([0], np.cumsum(table[words.data]))) for table in (_SYMBOLS, _UPPER))
    chars = np.concatenate(([0], np.cumsum(starts_char[words.ends] - starts_char[words.starts])))
    rows, ratios = [], []
    at = words.offsets
    for i, (a, b) in enumerate(zip(words.first.tolist(), words.first[1:].tolist())):
        n = b - a
        row = [n, chars[b] - chars[a], symbols[at[i + 1]] - symbols[at[i]], repeated_lines(column[i].as_py()), repeated_words(words.hashes[a:b])]
        size = max(1, row[1])
        rows.append(row)
        ratios.append([size / max(1, n), row[2] / size, (upper[at[i + 1]] - upper[at[i]]) / size])
    return np.array(rows, dtype=np.int64).reshape(-1, len(COUNTS)), np.array(ratios, dtype=float).reshape(-1, RATIOS)


class IsolationForest(NamedTuple):
    """Trees as arrays: split column and value, the two children, and the path length of a leaf."""

    column: np.ndarray
    value: np.ndarray
    child: np.ndarray
    length: np.ndarray

    def path_lengths(self, x: np.ndarray) -> np.ndarray:
        """Mean steps until each row is isolated."""
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for column, value, child, length in zip(*self):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(int(np.log2(TREE_ROWS))):
                node = child[node, (x[rows, column[node]] >= value[node]).astype(int)]
            total += length[node]
        return total / len(self.column)


def _mean_path(n: int) -> float:
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def grow_forest(x: np.ndarray, seed: int = 0) -> IsolationForest:
    """Grow ``TREES`` trees, each on ``TREE_ROWS`` rows drawn from ``x``."""
    draw = np.random.default_rng(seed)
    size = 2 * TREE_ROWS
    column, value = np.zeros((TREES, size), dtype=np.int64), np.zeros((TREES, size))
    child, length = np.zeros((TREES, size, 2), dtype=np.int64), np.zeros((TREES, size))
    for t in range(TREES):
        rows = x[draw.permutation(len(x))[:TREE_ROWS]]
        open_, free = [(0, rows, 0)], 1
        while open_:
            node, own, depth = open_.pop()
            low, high = (own.min(axis=0), own.max(axis=0)) if len(own) else (np.zeros(x.shape[1]),) * 2
            wide = np.flatnonzero(high > low)
            if not len(wide) or depth == int(np.log2(TREE_ROWS)):
                child[t, node], length[t, node] = node, depth + _mean_path(len(own))
                continue
            c = draw.choice(wide)
            cut = draw.uniform(low[c], high[c])
            column[t, node], value[t, node], child[t, node] = c, cut, (free, free + 1)
            right = own[:, c] >= cut
            open_ += [(free, own[~right], depth + 1), (free + 1, own[right], depth + 1)]
            free += 2
    return IsolationForest(column, value, child, length)


class RuleModel(NamedTuple):
    forest: IsolationForest
    shortest: float


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    return (counts[:, 0] < 50) | (100 * counts[:, 4] > 50 * counts[:, 0])


def threshold(good: DataFrame, forest: IsolationForest, keep: float = KEEP_GOOD) -> float:
    """The path length that drops most bad documents while ``keep`` of all ``good`` ones stay."""
    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(forest.path_lengths(_matrix(batch.column("x"))))], names=["length"])

    return good.select("x").mapInArrow(lengths, "length double").agg(F.percentile_approx("length", 1 - keep, 100_000)).first()[0] or 0.0


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=float).reshape(-1, RATIOS)


def fit_rules(documents: DataFrame, labels: DataFrame, good: str = "quality") -> RuleModel:
    """Grow the forest on labelled documents and calibrate it with the labels of all of them.

    Only documents that pass the base rules take part.  Each tree draws its
    rows from as many documents as all trees together can hold, spread over
    the whole table; the threshold counts every good document.  Without a good
    one, the forest drops nothing.
    """
    def ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            counts, x = rule_counts(batch.column("text"))
            passed = ~base_failed(counts)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").filter(pa.array(passed)), pa.array(list(x[passed]), pa.list_(pa.float64()))], names=["doc_id", "x"])

    # Texts are reduced to their ratios before the join, which so moves a few numbers for each.
    found = documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(ratios, "doc_id bigint, x array<double>")
    rows = stored(found.join(labelled_ids(labels, good), F.col("doc_id") == F.col("_id")).select("doc_id", "x", "label"), "rule-ratios")
    good_rows, bad_rows = rows.filter("label > 0"), rows.filter("label <= 0")
    n = good_rows.count()
    drawn = _matrix(good_rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, n))) < TREES * TREE_ROWS).select("x").toArrow()["x"])
    few = max(1, int(ODD_SHARE * len(drawn))) if n else TREE_ROWS
    odd = _matrix(bad_rows.orderBy(F.xxhash64("doc_id"), "doc_id", "x").limit(few).select("x").toArrow()["x"])
    # Sorted, so that the trees do not depend on how the rows were dealt out.
    forest = grow_forest(np.concatenate((drawn[np.lexsort(drawn.T)], odd)))
    return RuleModel(forest, threshold(good_rows, forest))


def apply_rules(documents: DataFrame, model: RuleModel) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``kept`` and ``path_length`` for every row of ``documents``.

    Words are runs of characters other than ASCII white space; null texts have
    none and fail the base rules.  Only ``doc_id`` and ``text`` are read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            counts, x = rule_counts(batch.column("text"))
            failed, lengths = base_failed(counts), model.forest.path_lengths(x)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c) for c in counts.T), pa.array(failed), pa.array(~failed & (lengths >= model.shortest)), pa.array(lengths)],
                names=["doc_id", *COUNTS, "base_failed", "kept", "path_length"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, f"doc_id bigint, {', '.join(f'{c} bigint' for c in COUNTS)}, base_failed boolean, kept boolean, path_length double")
