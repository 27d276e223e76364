"""Removes runs of lines that repeat across documents.

Every two neighboring lines with words are a passage, so a repeated run of
lines is found whole, however short it is and whatever stands beside it.  A
long line, and the only line of a text, are passages of their own.  Passages
are known by a cryptographic digest; all but the first occurrence of each are
removed, unless the run of lines they make has only a few words: closing
brackets, refrains and short answers belong to the text they stand in.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathweave.llm.columns import WORD, let, whole_row
from pathweave.session import cut_lineage


def line_chunks(text: Column, long_line: int = 50) -> Column:
    """The removable passages of a text: ``array<struct<start, length, hash, words, after, total>>`` in lines from 1.

    ``words`` and ``after`` are the words of its first and its second line,
    ``total`` those of the text.

    Each line with words makes one with the next such line; blank lines
    between them belong to it.  A line of ``long_line`` words or more is also
    one by itself, and so is the only line with words of a text, which equals
    only other such texts.
    """

    def digest(*parts: Column) -> Column:
        return F.substring(F.unhex(F.sha2(F.concat_ws("\n", *parts), 256)), 1, 16)

    def chunk(line: Column, length: Column, digested: Column, after: Column, total: Column) -> Column:
        fields = {"start": line["at"], "length": length, "hash": digested, "words": line["words"], "after": after, "total": total}
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    def passages(text: Column) -> Column:
        lines, total, one, none = text["lines"], text["total"], F.lit(1), F.lit(0)

        def pair(line: Column, i: Column) -> Column:
            after = F.get(lines, i + 1)
            alone = F.when(F.size(lines) == 1, chunk(line, one, digest(F.lit(""), line["line"], F.lit("")), none, total))
            return F.when(after.isNotNull(), chunk(line, after["at"] - line["at"] + 1, digest(line["line"], after["line"]), after["words"], total)).otherwise(alone)

        long_ones = F.filter(lines, lambda x: x["words"] >= long_line)
        return F.concat(F.array_compact(F.transform(lines, pair)), F.transform(long_ones, lambda x: chunk(x, one, digest(x["line"]), none, total)))

    counted = F.transform(F.split(text, "\n", -1), lambda x, i: F.struct(x.alias("line"), (i + 1).alias("at"), F.regexp_count(x, F.lit(WORD)).alias("words")))

    def summed(lines: Column) -> Column:
        return F.struct(lines.alias("lines"), F.aggregate(lines, F.lit(0), lambda n, x: n + x["words"]).alias("total"))

    return let(let(F.filter(counted, lambda x: x["words"] > 0), summed), passages)


def repeated_chunks(docs: DataFrame, key: str = "key", text: str = "text", least_words: int = 20, **sizes: int) -> DataFrame:
    """Passages that repeat an earlier one: ``key``, ``start`` and ``length``.

    ``key`` orders the documents; the first occurrence of a passage stays.
    So do runs of repeated lines with fewer than ``least_words`` words in all,
    unless they are the whole text.
    """
    places = cut_lineage(docs.select(F.col(key).alias("key"), F.explode(line_chunks(F.col(text), **sizes)).alias("chunk")).select("key", "chunk.*"))
    place = F.struct("key", "start")
    first = places.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeated = places.join(first, "hash").where(place != F.col("first")).withColumn("end", F.col("start") + F.col("length") - 1)
    in_text = Window.partitionBy("key").orderBy("start", "length")
    before = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    repeated = repeated.withColumn("opens", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
    # The second line counts where no further passage starts with it.
    last = F.coalesce(F.lead("start").over(in_text) != F.col("end"), F.lit(True))
    repeated = repeated.select("*", F.sum("opens").over(in_text).alias("run"), (F.col("words") + F.when(last, F.col("after")).otherwise(0)).alias("own"))
    in_run = F.sum("own").over(Window.partitionBy("key", "run"))
    return repeated.withColumn("in_run", in_run).where(F.col("in_run") >= F.least(F.lit(least_words), "total")).select("key", "start", "length")


def remove_repeated_chunks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **sizes: int) -> DataFrame:
    """One row per document: ``document`` (all its columns), ``text`` without repeated chunks, ``n_lines`` and ``n_removed``.

    The first occurrence is the one in the document with the smallest id
    (null ids come first), then the one that stands first.  Rows equal in id
    and text count as one document and get the same result.  A null text
    stays null; an empty text has one empty line.  A text that only repeats
    others ends up empty.
    """
    keyed = docs.select(whole_row(docs).alias("document"), F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash")).alias("key"), F.col(text).alias("text"))
    gone = repeated_chunks(keyed.select("key", "text"), **sizes).groupBy("key").agg(F.collect_set(F.struct("start", "length")).alias("gone"))

    def rest(lines: Column) -> Column:
        ranges = F.coalesce(F.col("gone"), F.array().cast("array<struct<start:int,length:int>>"))
        numbers = F.flatten(F.transform(ranges, lambda g: F.sequence(g["start"], g["start"] + g["length"] - 1)))
        left = F.array_except(F.sequence(F.lit(1), F.size(lines)), numbers)
        kept = F.transform(left, lambda i: F.get(lines, i - 1))
        return F.struct(F.array_join(kept, "\n").alias("text"), F.size(lines).cast("long").alias("n_lines"), (F.size(lines) - F.size(left)).cast("long").alias("n_removed"))

    rebuilt = F.when(F.col("gone").isNull(), F.struct(F.col("text"), F.size(F.split("text", "\n", -1)).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_removed")))
    rebuilt = rebuilt.otherwise(let(F.split("text", "\n", -1), rest))
    return keyed.join(gone, "key", "left").select("document", rebuilt.alias("result")).select("document", "result.*")
