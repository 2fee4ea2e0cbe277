"""Packing of tokenized documents into training sequences of one length.

A document longer than a sequence first fills whole sequences of its own.  What
remains of it, and every shorter document, is dealt to windows by multiway
Karmarkar-Karp differencing: partial partitions are merged widest imbalance
first, the fullest windows of one with the emptiest of the other, which leaves
all windows nearly equal.  A window that still exceeds the capacity gives its
excess to windows with room.  Tokens beyond the capacity of all windows raise
their number: the added windows have powers of two as lengths, which need no
padding either.

Every task packs its own documents block by block, without a shuffle.
"""

from __future__ import annotations

import heapq
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.words import small_batches

#: Tokens that a task collects before it packs them.
BLOCK_TOKENS = 1 << 19
#: Bytes of words and ids that a Python worker remembers, to tokenize a repeated word once.
CACHE_BYTES = 3 << 26

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")

Piece = tuple[int, int, int]  # document number in its block, first token, tokens


_PUNCTUATION = "!#$%&*,.:;?|"


def _lower(text: str) -> str:
    """Lower case where that can't change how the text is normalized later, else the text itself."""
    low = text.lower()
    same = text.isascii() or "\u03a3" not in text and is_normalized("NFC", text) and is_normalized("NFC", low)
    return low if same else text


class WordTokenizer:
    """Token ids of texts, for tokenizers that ignore case and split at white space and punctuation."""

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.end = np.array([end_id], "<u4").tobytes()
        self.known: dict[str, bytes] = {}
        self.size = 0

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text, then the end id."""
        if self.size > CACHE_BYTES:
            self.known, self.size = {}, 0
        split = [_lower(text or "").replace("\n", " ").split(" ") for text in texts]
        new = {word for words in split for word in words if word not in self.known}
        # A word and the punctuation after it are tokenized apart, so "end" also serves "end," and "end.".
        parts = {word: (core, word[len(core):]) for word in new if (core := word.rstrip(_PUNCTUATION)) != word and core.lower()[-1:].isalpha()}
        unseen = list({part for word in new for part in parts.get(word, (word,)) if part not in self.known})
        for at in range(0, len(unseen), 4096):
            self._learn(unseen[at:at + 4096])
        for word, (core, rest) in parts.items():
            self._keep(word, self.known[core] + self.known[rest])
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)) + self.end, "<u4") for words in split]

    def _learn(self, words: list[str]) -> None:
        plain = [word for word in words if word.isascii() and word.isalpha() and word.islower()]
        # Nothing is left to normalize or split in these: the model takes them as they are.
        for word in plain:
            self._keep(word, array("I", [token.id for token in self.model.tokenize(word)]).tobytes())
        others = [word for word in words if word not in self.known]
        # One call for many words costs less than one for each; offsets tell the words apart.
        encoded = self.tokenizer.encode(" ".join(others), add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4")
        starts = np.cumsum([0] + [len(word) + 1 for word in others])
        cuts = np.searchsorted(np.array([a for a, _ in encoded.offsets]), starts).tolist()
        for word, a, b in zip(others, cuts, cuts[1:]):
            self._keep(word, ids[a:b].tobytes())

    def _keep(self, word: str, ids: bytes) -> None:
        self.known[word] = ids
        self.size += 150 + len(word) + len(ids)


@lru_cache(maxsize=1)
def _tokenizer(path: str, end_id: int) -> WordTokenizer:
    """The tokenizer of a Python worker, which later tasks find with the words that it knows."""
    return WordTokenizer(path, end_id)


def balanced_windows(sizes: list[int], count: int) -> list[list[int]]:
    """Deal items to at most ``count`` windows of nearly equal sums; returns each one's item numbers."""
    # A partial partition lists its windows by falling sum, without the empty ones.
    heap = [(-size, i, [(size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, i, a), (_, _, b) = heapq.heappop(heap), heapq.heappop(heap)
        meet = max(0, len(a) + len(b) - count)
        x, y = len(a) - meet, len(b) - meet
        merged = [(p[0] + q[0], (p[1], q[1])) for p, q in zip(a[x:], reversed(b[y:]))]
        windows = sorted([*a[:x], *b[:y], *merged], key=lambda w: -w[0])
        least = windows[-1][0] if len(windows) == count else 0
        heapq.heappush(heap, (least - windows[0][0], i, windows))
    return [_items(tree) for _, tree in heap[0][2]] if heap else []


def _items(tree) -> list[int]:
    out, left = [], [tree]
    while left:
        node = left.pop()
        if isinstance(node, int):
            out.append(node)
        else:
            left.extend(node)
    return out


def _take(pieces: list[Piece], tokens: int) -> list[Piece]:
    """Remove ``tokens`` tokens from the end of ``pieces``, cutting one piece if needed."""
    out = []
    while tokens:
        doc, start, length = pieces.pop()
        used = min(length, tokens)
        if used < length:
            pieces.append((doc, start, length - used))
        out.append((doc, start + length - used, used))
        tokens -= used
    return out


def pack_block(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Windows over ``pieces``: full ones, and for the rest one for each power of two that sums to it."""
    pieces = sorted(pieces, key=lambda p: -p[2])
    count, rest = divmod(sum(p[2] for p in pieces), capacity)
    rest_pieces = _take(pieces, rest)
    windows = [[pieces[i] for i in items] for items in balanced_windows([p[2] for p in pieces], count)]
    windows += [[] for _ in range(count - len(windows))]
    excess: list[Piece] = []
    for window in windows:
        excess += _take(window, max(0, sum(p[2] for p in window) - capacity))
    for window in windows:
        window += _take(excess, capacity - sum(p[2] for p in window))
    return windows + [_take(rest_pieces, 1 << bit) for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack(documents: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 4096) -> DataFrame:
    """One row for each piece of a document: where it lies in the document and in its sequence.

    Each document is its token ids followed by ``end_id``; null and empty texts
    are that id alone.  Every id lies in exactly one piece, and the pieces of a
    sequence follow each other without a gap.  Rows that repeat an id, or have
    none, are packed like any other.  Only ``doc_id`` and ``text`` are read.
    ``tokenizer_file`` must be readable on every executor; its tokenizer must
    ignore case and split texts at white space and punctuation.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file, end_id)
        sequence = TaskContext.get().partitionId() << 36
        block: list[tuple[int | None, np.ndarray]] = []
        tokens = 0

        def flush() -> pa.RecordBatch:
            nonlocal sequence
            whole = [[(i, at, capacity)] for i, (_, ids) in enumerate(block) for at in range(0, len(ids) - capacity + 1, capacity)]
            left = [(i, len(ids) // capacity * capacity, len(ids) % capacity) for i, (_, ids) in enumerate(block) if len(ids) % capacity]
            rows = []
            for window in whole + pack_block(left, capacity):
                offset = 0
                for i, start, length in window:
                    doc_id, ids = block[i]
                    rows.append((doc_id, start, length, zlib.crc32(ids[start:start + length]), len(ids), sequence, offset))
                    offset += length
                sequence += 1
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=[c.split()[0] for c in PIECES.split(", ")])

        for batch in small_batches(batches, "text"):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(batch.column("text").to_pylist())):
                block.append((doc_id, ids))
                tokens += len(ids)
                if tokens >= BLOCK_TOKENS:
                    yield flush()
                    block, tokens = [], 0
        if block:
            yield flush()

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, PIECES)
