"""Fill-in-the-middle training texts.

A text is cut into prefix, middle and suffix, and the middle moves to the end,
where a model learns to write it from what lies around it.  Cuts are placed by
counting units, either characters or words, in the UTF-8 bytes of many texts
at once: a wavelet matrix over the classes of the bytes tells how many of each
class lie before a position.  The counts of the classes that start a unit add
up to the number of units, and bisection on that sum finds the byte to cut at.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.words import small_batches, text_bytes

#: Classes of bytes: inside a character; first of a word; a later character of a word; white space.
CONTINUATION, WORD_START, WORD_REST, SPACE = range(4)
#: Classes whose bytes start a unit.
CHARACTERS = (WORD_START, WORD_REST, SPACE)
WORDS = (WORD_START,)

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

ROWS = "doc_id bigint, n bigint, form string, prefix_units bigint, middle_units bigint, output string"


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of every byte of UTF-8 texts that begin at ``starts``."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    after_space = np.concatenate(([True], space[:-1]))[:len(data)]
    after_space[starts[starts < len(data)]] = True
    classes = np.where(after_space, WORD_START, WORD_REST).astype(np.uint8)
    classes[space] = SPACE
    classes[(data & 0xC0) == 0x80] = CONTINUATION
    return classes


class Bits:
    """Bits with the number of ones before every 64th, so that any prefix is counted in one step."""

    def __init__(self, bits: np.ndarray):
        self.words = np.packbits(np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little").view("<u8")
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def ones(self, end: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[end >> 6] + np.bitwise_count(self.words[end >> 6] & below)


class WaveletMatrix:
    """How many bytes of a class lie before a position, for many positions at once."""

    def __init__(self, classes: np.ndarray, levels: int = 2):
        self.levels = []
        for level in reversed(range(levels)):
            bit = (classes >> level & 1).astype(bool)
            self.levels.append((level, Bits(bit), len(bit) - int(bit.sum())))
            classes = np.concatenate((classes[~bit], classes[bit]))

    def rank(self, of: int, end: np.ndarray) -> np.ndarray:
        start = np.zeros(1, dtype=np.int64)
        for level, bits, zeros in self.levels:
            if of >> level & 1:
                start, end = zeros + bits.ones(start), zeros + bits.ones(end)
            else:
                start, end = start - bits.ones(start), end - bits.ones(end)
        return end - start

    def count(self, classes: Sequence[int], end: np.ndarray) -> np.ndarray:
        return sum(self.rank(of, end) for of in classes)

    def cut(self, classes: Sequence[int], first: np.ndarray, last: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Where the text from byte ``first`` to ``last`` has had so many whole units."""
        low, high = first, last
        target = self.count(classes, first) + units
        while (low < high).any():
            middle = (low + high) >> 1
            # The unit after the last wanted one starts at or before the middle.
            passed = self.count(classes, np.minimum(middle + 1, last)) > target
            low, high = np.where(passed | (low >= high), low, middle + 1), np.where(passed, middle, high)
        return low


def draws(doc_id: str, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the id and the seed only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint").alias(f"draw{i + 1}") for i in range(4)]


def fill_in_middle(documents: DataFrame, seed: int = 1, units: Sequence[int] = CHARACTERS, plain_percent: int = 10,
                   suffix_first_percent: int = 20) -> DataFrame:
    """Every document as a training text, with the ``form`` it has and the units of its parts.

    ``psm`` has the order prefix, suffix, middle and ``spm`` suffix, prefix,
    middle, each part behind its marker.  ``plain`` is the text as it is: a
    share of all texts, empty and null ones, and those that contain a marker,
    which could not be told from the real one.  ``n`` counts the text's units.
    Parts may be empty.  Only ``doc_id`` and ``text`` are read; rows that share
    an id are cut by the same draws, and rows without one by those of an empty id.
    """
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            draw = [batch.column(f"draw{i}").to_numpy() for i in range(1, 5)]
            first, last = offsets[:-1], offsets[1:]
            matrix = WaveletMatrix(byte_classes(data, first))
            n = matrix.count(units, last) - matrix.count(units, first)
            places = np.sort([draw[0] % (n + 1), draw[1] % (n + 1)], axis=0)
            cuts = [matrix.cut(units, first, last, place) for place in places]
            raw, forms, texts = data.tobytes(), [], []
            for i, (a, b, c, d) in enumerate(zip(first.tolist(), *(cut.tolist() for cut in cuts), last.tolist())):
                text = raw[a:d]
                if not text or draw[2][i] % 100 >= 100 - plain_percent or any(m in text for m in markers):
                    forms.append("plain")
                    texts.append(text)
                    continue
                prefix, suffix, middle = (m + part for m, part in zip(markers, (raw[a:b], raw[c:d], raw[b:c])))
                forms.append("spm" if draw[3][i] % 100 < suffix_first_percent else "psm")
                texts.append((suffix + prefix if forms[-1] == "spm" else prefix + suffix) + middle)
            plain = np.array(forms) == "plain"
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(forms), pa.array(places[0], pa.int64(), mask=plain),
                 pa.array(places[1] - places[0], pa.int64(), mask=plain), pa.array(texts, pa.binary()).cast(pa.string())],
                names=[column.split()[0] for column in ROWS.split(", ")])

    return documents.select(F.col("doc_id").cast("bigint"), "text", *draws("doc_id", seed)).mapInArrow(run, ROWS)


def original_text(output: str = "output", form: str = "form") -> Column:
    """The text that a training text was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    return (F.when(F.col(form) == "psm", F.concat(*[parts[i] for i in order["psm"]]))
            .when(F.col(form) == "spm", F.concat(*[parts[i] for i in order["spm"]])).otherwise(F.col(output)))
