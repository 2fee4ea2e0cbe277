"""Secrets in documents, found through a trigram index.

Every rule is a regular expression.  Its mandatory literals give a Boolean
query over trigrams: a match needs all trigrams of at least one alternative.
Postings of the queried trigrams are intersected for each document, and only
the candidates are searched with the expression itself.  A rule without
mandatory trigrams searches every text.  All work is Spark SQL expressions.
"""

from __future__ import annotations

from re import _constants as op
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A kind of secret.  ``group`` must have at least ``least`` characters for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    any_case: bool = False


BASE_RULES = [
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, True),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
]
MORE_RULES = [
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
]

#: Matches that are put in place together.
SLICE = 256


def _literals(parsed) -> list[list[str]]:
    """The alternatives of an expression, each the literal pieces that a match must contain.

    The last piece of an alternative is still open: what follows continues it.
    """
    out = [[""]]
    for code, value in parsed:
        if code is op.LITERAL:
            more = [[chr(value)]]
        elif code is op.SUBPATTERN:
            more = _literals(value[3])
        elif code is op.BRANCH:
            more = [pieces for part in value[1] for pieces in _literals(part)]
        elif code is op.MAX_REPEAT and value[:2] == (0, 1):
            more = [[""], *_literals(value[2])]
        elif code is op.MAX_REPEAT and value[0] > 0:
            more = [[*pieces, ""] for pieces in _literals(value[2])]
        else:
            more = [["", ""]]
        out = [[*a[:-1], a[-1] + b[0], *b[1:]] for a in out for b in more]
    return out


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which every match has in full; empty if there is no such query."""
    sets = {frozenset(piece[i:i + 3].lower() for piece in pieces for i in range(len(piece) - 2)) for pieces in _literals(_parser.parse(pattern))}
    return [] if frozenset() in sets else sorted(sets, key=sorted)


def postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """``doc_id, trigram`` for each of the trigrams that a text has, in either case."""
    low = documents.select("doc_id", F.lower("text").alias("low"))
    return low.select("doc_id", F.explode(F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))).alias("trigram"))


def candidates(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """``doc_id, kinds``: the rules whose trigram query a document fulfils."""
    terms = [(rule.kind, branch, len(grams), gram) for rule in rules for branch, grams in enumerate(trigram_query(rule.pattern)) for gram in sorted(grams)]
    names = ("kind", "branch", "needed", "trigram")
    rows = F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in zip(names, term)]) for term in terms])
    queries = documents.sparkSession.range(1).select(F.inline(rows))  # as long as the rules, whatever the documents
    return (postings(documents, sorted({t[3] for t in terms})).join(F.broadcast(queries), "trigram")
            .groupBy("doc_id", "kind", "branch", "needed").agg(F.size(F.collect_set("trigram")).alias("found"))
            .filter("found = needed").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def _matches(rule: Rule, order: int) -> Column:
    """Array of ``start, order, kind, end`` for the matches of a rule in ``text``, in code points."""
    text = ("(?i)" if rule.any_case else "") + rule.pattern
    pattern = F.lit(text)
    # Texts between matches and the matches themselves alternate; their lengths add up to the positions.
    steps = F.arrays_zip(F.split("text", pattern, -1).alias("gap"), F.regexp_extract_all("text", pattern, F.lit(0)).alias("hit"),
                         F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("part"))
    none = F.expr("CAST(array() AS array<struct<start:int, order:int, kind:string, end:int>>)")

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        counts = F.coalesce(F.length(x["part"]) >= rule.least, F.lit(False)) & (end > start)
        return F.struct(end.alias("at"), F.when(counts, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    def part(steps: Column, i: Column) -> Column:
        return F.aggregate(F.slice(steps, i * SLICE + 1, F.lit(SLICE)), F.struct(F.lit(0).alias("at"), none.alias("spans")), add)

    def join(done: Column, x: Column) -> Column:
        moved = F.transform(x["spans"], lambda s: F.struct((s["start"] + done["at"]).alias("start"), s["order"].alias("order"), s["kind"].alias("kind"), (s["end"] + done["at"]).alias("end")))
        return F.struct((done["at"] + x["at"]).alias("at"), F.array_append(done["spans"], moved).alias("spans"))

    # Appending copies the array, so spans are gathered in slices, each from its own start, and the slices then moved into place.
    # The array of one holds the matches, which a lambda would otherwise search for again at every slice.
    slices = F.transform(F.array(steps), lambda s: F.transform(F.sequence(F.lit(0), F.floor((F.size(s) - 1) / SLICE).cast("int")), lambda i: part(s, i)))[0]
    empty = F.expr("CAST(array() AS array<array<struct<start:int, order:int, kind:string, end:int>>>)")
    found = F.aggregate(slices, F.struct(F.lit(0).alias("at"), empty.alias("spans")), join, lambda done: F.flatten(done["spans"]))
    return F.when(F.col("text").rlike(text), found).otherwise(none)


def find_secrets(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """``doc_id, spans`` for every row of ``documents``.

    ``spans`` holds ``start, order, kind, end`` of each match, by start and
    then in the order of ``rules``; ``end`` is exclusive.  Matches of one rule
    don't overlap.  Null texts count as empty and have none.  Rows that repeat
    an id are searched each by its own text.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    if indexed:
        found = candidates(documents, indexed).withColumnRenamed("doc_id", "_id")
        documents = documents.join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    spans = [F.when(F.array_contains("kinds", rule.kind), _matches(rule, i)) if rule in indexed else _matches(rule, i) for i, rule in enumerate(rules)]
    return documents.select("doc_id", F.array_sort(F.flatten(F.array_compact(F.array(*spans)))).alias("spans"))


def span_text(spans: Column | str) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
