"""Mixes sources to target weights.

Each source gets a target number of words from its weight.  Blocks of equally
many words are apportioned to the sources by highest quotients (Sainte-Laguë),
and each source's blocks to its shards.  Within a shard the documents lie end
to end in a seeded order, and the quota is a run of blocks from a seeded
start, so whole documents are taken wherever possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathweave.session import cut_lineage


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """Adds ``target`` to a table of one row per ``source`` with its ``source_size``.

    Sources in code point order, null last, take the weights in turn and
    share ``share`` times all words.  No target exceeds ``most`` times the
    size of its source; what is cut off is shared again by weight.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn("cap", most * F.col("source_size"))
    # Sources reach their caps in the order of cap over weight as the level (words per weight) rises.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    levels = weighed.withColumn("level", (share * total - before) / open_weight)
    reached = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    level = F.first(reached, ignorenulls=True).over(filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least(F.col("cap").cast("double"), F.coalesce(level * F.col("weight"), F.col("cap").cast("double")))
    return levels.select("source", "source_size", target.alias("target"))


def apportion(claims: DataFrame, seats: Column, claim: str = "target") -> DataFrame:
    """Adds ``seats``: the whole-number share of each claim by the Sainte-Laguë method.

    ``seats`` in all go, one by one, to the highest quotient of a claim and
    1, 3, 5, ...; ties go to the first source.  Only quotients that can lie
    near the last seat are ranked: the rest follow from rounding.
    """
    everything = Window.partitionBy()
    start = claims.withColumn("all_seats", seats).withColumn("rounded", F.floor(F.coalesce(F.col(claim) * F.col("all_seats") / F.sum(claim).over(everything), F.lit(0)) + 0.5))
    start = start.withColumn("off", F.abs(F.col("all_seats") - F.sum("rounded").over(everything)))
    start = start.withColumn("sure", F.greatest(F.lit(0), F.col("rounded") - F.col("off"))).withColumn("left", F.col("all_seats") - F.sum("sure").over(everything))
    ranked = start.select("source", "left", F.explode(F.sequence(F.col("sure"), F.col("rounded") + F.col("off"))).alias("seat"), F.col(claim).alias("claim"))
    quotient = F.col("claim") / (2 * F.col("seat") + 1)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.orderBy(quotient.desc(), F.asc_nulls_last("source"), "seat")))
    won = ranked.where("rank <= left").groupBy(F.col("source").alias("winner")).agg(F.count("*").alias("won"))
    joined = start.join(won, start["source"].eqNullSafe(won["winner"]), "left")
    return joined.select(*claims.columns, (F.col("sure") + F.coalesce("won", F.lit(0))).alias("seats"))


def _overlap(start: Column, end: Column, other_start: Column, other_end: Column) -> Column:
    return F.greatest(F.lit(0), F.least(end, other_end) - F.greatest(start, other_start))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    most: int = 2,
    block_words: int = 32,
    shard_words: int = 100_000,
    seed: int = 17,
) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``taken`` to documents with ``doc_id``, ``source`` and ``size``.

    ``taken`` is how many of its words the mix takes, repeats counted: at
    most ``most`` times its size.  Null sources are one source.  Texts
    without words take part with nothing.  The same documents and seed give
    the same mix.  ``docs`` is read twice.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(cut_lineage(sizes), weights, share, most)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    quotas = cut_lineage(apportion(targets, blocks))
    quotas = quotas.select(F.col("source").alias("of"), "source_size", "target", "seats")

    placed = docs.join(quotas, docs["source"].eqNullSafe(quotas["of"])).drop("of")
    draw = F.xxhash64(F.lit(seed), "doc_id", "size")
    shards = F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words))
    placed = placed.withColumn("_draw", draw).withColumn("_shard", F.pmod(F.xxhash64("_draw"), shards))
    shard = Window.partitionBy("source", "_shard")
    placed = placed.withColumn("_end", F.sum("size").over(shard.orderBy("_draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.withColumn("_all", F.sum("size").over(shard))

    # A shard's quota is its rounded share of the source's blocks, the same rule as above for a given divisor.
    quota = F.floor(F.col("seats") * F.col("_all") / F.greatest(F.col("source_size"), F.lit(1)) + 0.5) * block_words
    quota = F.least(quota, most * F.col("_all"))
    length = F.greatest(F.col("_all"), F.lit(1))
    placed = placed.withColumn("_passes", F.floor(quota / length)).withColumn("_run", F.pmod(quota, length))
    placed = placed.withColumn("_from", F.pmod(F.xxhash64(F.lit(seed), "source", "_shard"), F.ceil(length / block_words)) * block_words)
    start, end, stop = F.col("_end") - F.col("size"), F.col("_end"), F.col("_from") + F.col("_run")
    run = _overlap(start, end, F.col("_from"), F.least(stop, length)) + _overlap(start, end, F.lit(0), stop - length)
    taken = (F.col("_passes") * F.col("size") + run).cast("long")
    return placed.select(*docs.columns, "source_size", "target", taken.alias("taken"))
