"""Jobs that apply the corpus operators to landed tables.

Every job takes a session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``labels.parquet``, and returns
one DataFrame over all their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathweave.llm import decontamination, language_model, licenses, line_chunks, mixing, near_duplicates, quality_rules, quality_votes, secrets, site_style
from pathweave.llm.columns import count_words
from pathweave.session import cut_lineage


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def adaptive_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether the adaptive quality rules keep it."""
    docs = _read(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    measured = cut_lineage(quality_rules.measure_texts(docs).drop("text"))
    judged = quality_rules.judge_quality(measured)
    counts = [F.col("measures")[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, "base_failed", "kept")


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the line runs that an earlier document already holds."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    cleaned = line_chunks.remove_repeated_chunks(docs)
    return cleaned.select("document.doc_id", "text", "n_lines", "n_removed")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    docs = _read(spark, folder, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    return mixing.mix_sources(cut_lineage(docs)).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of four words."""
    return near_duplicates.near_duplicates(_read(spark, folder, "documents"), width=4)


def scan_license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The license statements of every document."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    scan = licenses.scan_licenses(docs)
    return docs.select("doc_id", scan(F.col("text")).alias("found")).select("doc_id", "found.*")


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, also an edited one, with the item and its score."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    items = decontamination.benchmark_items(docs, _read(spark, folder, "benchmark"))
    return docs.select("doc_id", F.explode(items).alias("found")).select("doc_id", "found.*")


def scan_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and places of the secrets in every document."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    scan = secrets.scan_secrets(docs)
    found = docs.select("doc_id", scan(F.col("text")).alias("found"))
    return found.select("doc_id", "found.n_assign", "found.n_access", "found.n_hex", F.sha2("found.base", 256).alias("base_sha256"), "found.spans")


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    extracted = site_style.extract_pages(_read(spark, folder, "pages").select("page_id", "url", "html"))
    return extracted.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document from its labelled neighbors; a fifth of the ids never teaches."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _read(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    score = quality_votes.vote_on_quality(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document; a tenth of the ids is held out from training."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    teaches = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    scored = language_model.score_texts(docs.withColumn("teaches", teaches))
    return scored.select("document.doc_id", (~F.col("document.teaches")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
