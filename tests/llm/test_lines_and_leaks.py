import random

import numpy as np
import pyarrow as pa
import pytest

from cellscope.llm import cells, line_dedup
from cellscope.llm.decontamination import find_items, without_items
from cellscope.llm.line_dedup import line_places, without_repeated_lines, word_counts, word_edits


def sentence(draw, words):
    return " ".join(draw.choice("abcdefghijklmnop") + str(draw.randrange(300)) for _ in range(words))


def edits(a, b):
    """Word edits by a full table of all prefixes."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_word_edits():
    draw = random.Random(1)
    for _ in range(200):
        a, b = ([draw.randrange(4) for _ in range(draw.randrange(9))] for _ in "ab")
        assert word_edits(a, b) == edits(a, b)
        assert (word_edits(a, b, 2) <= 2) == (edits(a, b) <= 2)


def test_first_occurrence_of_each_line_stays(spark):
    draw = random.Random(2)
    long, other = sentence(draw, 120), sentence(draw, 30)
    changed = long.replace(long.split()[60], "changed", 1)
    rows = [(1, f"Title\n{long}\n{other}", "x"), (2, f"{changed}\nTitle\nown words of the second document", "x"),
            (3, other.upper() + "!", "x"), (4, None, "x"), (5, "", "x"), (6, f"{other}\n{other}", None), (9, sentence(draw, 40), "x"), (None, sentence(draw, 40), "x"),
            (7, f"{sentence(draw, 300)}", "x"), (8, "a b c d\n--\nA b, c d\na b c\n--", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    got = {r.doc_id: r for r in without_repeated_lines(docs).collect()}
    assert {d: r.removed_lines for d, r in got.items()} == {1: 0, 2: 2, 3: 1, 4: 0, 5: 0, 6: 2, None: 0, 7: 0, 8: 1, 9: 0}
    assert got[2].text == "own words of the second document" and got[8].text == "a b c d\n--\na b c\n--" and got[3].text == "" and got[4].text is None
    assert without_repeated_lines(docs).columns == [*docs.columns, "removed_lines"]
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_words_of_all_documents_are_counted(spark):
    documents = spark.range(60_000).selectExpr("id AS doc_id", "concat('some words\nof ', id) AS text")
    counts = word_counts(line_places(documents))
    assert counts.sum() == 4 * 60_000 and (counts >= 60_000).sum() == 3


def edited(draw, line, times, name):
    """``line`` after so many words were replaced, taken out or put in."""
    words = line.split()
    for k, at in enumerate(draw.sample(range(len(words)), times)):
        words[at] = draw.choice([f"{name}x{k}", "", f"{words[at]} {name}x{k}"]) if len(words) > 10 else f"{name}x{k}"
    return " ".join(words)


def test_edits_up_to_the_limit_are_found_in_lines_of_every_length(spark):
    draw = random.Random(3)
    rows, want = [], set()
    for size in (9, 10, 20, 50, 80):
        for times in {1, size // 10}:
            for _ in range(40):
                line = sentence(draw, size)
                copy = edited(draw, line, times, f"e{len(rows)}") if size > 9 else f"{line} more"
                a, b = line.split(), copy.split()
                if edits(a, b) <= 0.1 * max(len(a), len(b)) + 1e-9:
                    want.add(len(rows) + 1)
                rows += [(len(rows), line), (len(rows) + 1, copy)]
    got = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).filter("removed_lines > 0").collect()
    assert len(want) > 300 and {r.doc_id for r in got} == want


def test_a_hot_bucket_of_edited_copies_becomes_one_group(spark):
    draw = random.Random(6)
    line = sentence(draw, 60).split()
    rows = []
    for i in range(1200):
        words = list(line)
        words[10 + i % 50] = f"edit{i}"
        rows.append((i, " ".join(words)))
    got = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).filter("removed_lines = 0").collect()
    assert [r.doc_id for r in got] == [0]


def test_single_pairs_in_buckets_of_several_cells_are_found(spark, monkeypatch):
    monkeypatch.setattr(cells, "CELL_WORDS", 16 * cells.LEAST_WEIGHT)
    # Any two of these lines differ in two of their three values, which is one too many.
    rows = [(40 * i + j, f"posted by a{i} in b{j} on c{(i + j) % 40} with no comments yet") for i in range(40) for j in range(40)]
    pairs = [(2000 + i, f"posted by a{i} in b{i} on d{i} with no comments yet") for i in range(40)]
    got = without_repeated_lines(spark.createDataFrame(rows + pairs, "doc_id long, text string")).filter("removed_lines > 0").collect()
    assert {r.doc_id for r in got} == {d for d, _ in pairs}


def test_lines_of_frequent_words_are_compared_in_cells(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "FREQUENT", 1)
    monkeypatch.setattr(cells, "CELL_WORDS", 16 * cells.LEAST_WEIGHT)
    draw = random.Random(8)
    lines = [sentence(draw, 20) for _ in range(60)]
    rows = [(i, f"{line} and so on") for i, line in enumerate(lines)] + [(100 + i, edited(draw, line, 1, f"e{i}") + " and so on") for i, line in enumerate(lines)]
    got = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).filter("removed_lines > 0").collect()
    assert {r.doc_id for r in got} == set(range(100, 160))


def test_lines_that_share_many_words_are_compared_once():
    text = " ".join(f"w{i}" for i in range(60))
    lines = line_dedup.Lines(pa.array([text, f"{text} more"]))
    line, words = lines.buckets(np.full(line_dedup.SLOTS, 2))
    rows = np.zeros(len(line), cells.MEMBER)
    rows["bucket"], rows["node"], rows["size"] = words.view(np.int64), lines.node[line], lines.size[line]
    rows["odd"], rows["odd2"] = (bits.view(np.int64)[line] for bits in lines.parities())
    sent = cells.packed(rows, np.zeros(len(rows), dtype=bool))
    met = [cells._unpack(line_dedup.most_edits)(pa.Table.from_batches([sent.slice(i, 1)])) for i in range(sent.num_rows)]
    assert len(rows) == 14 and sum(table.num_rows for table in met) >= 12
    assert len({(r["bucket"], r["node"]) for table in met for r in table.to_pylist()}) == 2


@pytest.fixture(scope="module")
def benchmark(spark):
    draw = random.Random(4)
    rows = [(i, sentence(draw, draw.randint(8, 70)) + ".") for i in range(40)] + [(90, "too short"), (91, None), (None, sentence(draw, 20))]
    return spark.createDataFrame(rows, "item_id long, text string")


def test_edited_items_are_found_and_clean_documents_left(spark, benchmark):
    draw = random.Random(5)
    rows, want = [(1000, None), (1001, ""), (1002, "too short")], {}
    for r in benchmark.filter("item_id < 40").collect():
        words = r.text.split()
        for _ in range(len(words) // 12):
            words[draw.randrange(len(words))] = "edited"
        rows.append((r.item_id, sentence(draw, 200) + "\n" + " ".join(words).upper() + ", " + sentence(draw, 50)))
        rows.append((500 + r.item_id, sentence(draw, 300)))
        want[r.item_id] = len(words)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_items(docs, benchmark).collect()
    assert all(r.doc_id == r.item_id and r.similarity >= 0.8 and 195 <= r.start <= 205 for r in found)
    assert len(found) >= 39
    assert {r.doc_id for r in without_items(docs, benchmark).collect()} == {d for d, _ in rows} - {r.doc_id for r in found}
    assert find_items(docs.limit(0), benchmark).count() == 0
    assert find_items(docs, benchmark.limit(0)).count() == 0
