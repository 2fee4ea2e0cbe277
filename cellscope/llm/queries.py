"""Corpus queries: each applies one operator to the tables of a folder.

``root`` holds ``documents``, ``pages``, ``labels`` and ``benchmark`` as
``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm.decontamination import find_items
from cellscope.llm.fill_middle import fill_in_middle, original_text
from cellscope.llm.html_text import extract_text
from cellscope.llm.line_dedup import without_repeated_lines
from cellscope.llm.near_duplicates import near_duplicates
from cellscope.llm.packing import pack
from cellscope.llm.quality import fit_quality, score_quality
from cellscope.llm.quality_rules import COUNTS, apply_rules, fit_rules
from cellscope.llm.secret_scan import BASE_RULES, MORE_RULES, find_secrets, span_text
from cellscope.llm.simhash import similar_documents
from cellscope.llm.token_alignment import align_tokenizers
from cellscope.llm.toxicity import fit_toxicity, score_toxicity
from cellscope.llm.warc import read_records, write_archives
from cellscope.session import scratch_path

#: 0: poor; 1: good but toxic; 2: good.
GRADE = "quality + int(quality = 1 AND toxic = 0)"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def held_out(doc_id: str = "doc_id"):
    """A fifth of the ids, kept from models so that their scores can be tested."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def tokenizer_file() -> str:
    """The vocabulary for training sequences, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and positions by kind, and a digest of the base kinds."""
    found = find_secrets(_table(spark, root, "documents"), BASE_RULES + MORE_RULES)
    counts = [F.expr(f"CAST(size(filter(spans, s -> s.kind = '{rule.kind}')) AS bigint)").alias(f"n_{rule.kind}") for rule in BASE_RULES]
    base = F.filter("spans", lambda s: s["order"] < len(BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(span_text(base), 256).alias("base_sha256"), span_text("spans").alias("spans"))


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token ids, packed into sequences of at most 4,096."""
    return pack(_table(spark, root, "documents"), tokenizer_file())


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes every page to WARC archives, reads them back, and tells what each record holds."""
    folder = scratch_path(spark, "archives")
    folder = folder if "://" in folder else "file://" + folder.removeprefix("file:")
    index = write_archives(_table(spark, root, "pages"), folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ids."""
    documents = _table(spark, root, "documents")
    model = fit_toxicity(documents, _table(spark, root, "labels").filter(~held_out()))
    return score_toxicity(documents, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "n_abuse", "n_misspelt", "n_quoted")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document, and whether it is good enough to keep."""
    documents = _table(spark, root, "documents")
    return score_quality(documents, fit_quality(documents, _table(spark, root, "labels").filter(~held_out()), GRADE))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, word for word or lightly edited."""
    return find_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics of every document, and whether it passes them."""
    documents = _table(spark, root, "documents")
    model = fit_rules(documents, _table(spark, root, "labels").filter(~held_out()))
    return apply_rules(documents, model).select("doc_id", *COUNTS, "base_failed", "kept", "path_length")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, and the one that stays."""
    return near_duplicates(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def unrepeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier one has already."""
    return without_repeated_lines(_table(spark, root, "documents")).select("doc_id", "text", "removed_lines")


def similar_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of every document, and its group of close fingerprints."""
    return similar_documents(_table(spark, root, "documents"))


def middle_last(spark: SparkSession, root: str) -> DataFrame:
    """Every document as a fill-in-the-middle training text: its form, its parts and digests of it and of the text rebuilt from it."""
    return fill_in_middle(_table(spark, root, "documents")).select(
        "doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"), F.sha2(original_text(), 256).alias("restored_sha256"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, and how well their tokens correspond."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
