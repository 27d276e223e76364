"""Prepares a document corpus for training, stage by stage.

Each stage takes the documents that the one before it kept, as a stored table,
and returns those that it keeps.  Run it with ``run(spark, folder)``, where
the folder holds ``documents.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathweave.llm import decontamination, line_chunks, mixing, near_duplicates, quality_rules
from pathweave.llm.columns import count_words, whole_row
from pathweave.session import cut_lineage


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the adaptive quality rules reject."""
    return quality_rules.keep_quality(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts line runs that an earlier document holds.

    A document that keeps less than a fifth of its words goes whole: it is a
    copy of others, and what is left of it are scraps.
    """
    cleaned = line_chunks.remove_repeated_chunks(docs)
    left, before = count_words(F.col("text")), count_words(F.col("document.text"))
    cleaned = cleaned.where((F.col("n_removed") == 0) | (5 * left >= before) & (left > 0))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*[new[c].alias(c) if c in new else F.col(f"document.`{c}`") for c in docs.columns])


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each near-duplicate group, the one with the smallest id.

    Documents without an id stay, and so do repeated rows of the one kept.
    """
    gone = near_duplicates.near_duplicates(docs).where("NOT kept").select(F.col("doc_id").alias("gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")


def remove_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item, also an edited one."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return docs.where(F.size(decontamination.benchmark_items(docs, benchmark)) == 0)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents that the source mix takes; ``taken`` is how many of their words, repeats counted."""
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), whole_row(docs).alias("document"))
    mixed = mixing.mix_sources(sized).where("taken > 0")
    return mixed.select(*[F.col(f"document.`{c}`") for c in docs.columns if c.lower() != "taken"], "taken")


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_copies),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the documents of ``folder``, each stored as Parquet for the next."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
