"""The routing graph of path edges: directed edges and the islands they form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathweave.functions import geometry as G
from pathweave.operators.components import connected_components
from pathweave.session import cut_lineage


def _node(p: Column, digits: int) -> Column:
    # Adding zero makes -0.0 and 0.0 one node.
    return G.point(G.rnd(p["x"], digits) + F.lit(0.0), G.rnd(p["y"], digits) + F.lit(0.0))


def joined_groups(pieces: DataFrame, group: str) -> DataFrame:
    """``member`` and ``component``: the smallest group connected to each group of pieces.

    Groups are numbers.  They are connected where their pieces (``u``, ``v``)
    share a node.  Groups without another one next to them are left out.
    """
    ends = pieces.select(F.col(group).alias("a"), F.explode(F.array("u", "v")).alias("node"))
    links = ends.select("a", F.min("a").over(Window.partitionBy("node")).alias("b")).where("a <> b").distinct()
    return connected_components(cut_lineage(links)).withColumnRenamed("node", "member")


def with_islands(pieces: DataFrame) -> DataFrame:
    """Adds to each piece its island and the lengths that can be reached from it, with and without barriers.

    ``pieces`` is a stored table with a distinct ``number`` per row.  Pieces
    free of steps are connected first; only their groups, few against the
    pieces, are then connected across barriers.  An island is named by its
    smallest ``way_id``.  Lengths have one decimal and are added exactly.
    """
    free = joined_groups(pieces.where("step_free"), "number")
    grouped = cut_lineage(
        pieces.join(free, pieces["number"] == free["member"], "left")
        .withColumn("group", F.coalesce("component", "number")).drop("number", "member", "component")
    )
    length = F.col("length").cast("decimal(18,1)")
    groups = grouped.groupBy("group").agg(
        F.min("way_id").alias("island"), F.sum(length).alias("total"), F.sum(F.when(F.col("step_free"), length)).cast("double").alias("step_free_length")
    )
    across = joined_groups(grouped, "group")
    groups = cut_lineage(groups.join(across, groups["group"] == across["member"], "left").withColumn("component", F.coalesce("component", "group")))
    islands = groups.groupBy("component").agg(F.min("island").alias("island"), F.sum("total").cast("double").alias("island_length"))
    reach = groups.select("group", "component", "step_free_length").join(islands, "component").drop("component")
    return grouped.join(reach, "group").drop("group")


def routing_graph(edges: DataFrame, digits: int = 9) -> DataFrame:
    """Two directed edges per path edge, with the islands that it belongs to.

    ``edges`` has way_id, piece, geometry, length, subclass and curbramps.
    Edges meet where their rounded end vertices are equal.  ``island_length``
    is what can be reached from an edge at all, ``step_free_length`` what can
    be reached without steps or raised kerbs (null on such an edge).
    """
    g = F.col("geometry")
    barrier = F.coalesce(F.col("subclass") == "steps", F.lit(False)) | F.coalesce(F.col("curbramps") == 0, F.lit(False))
    usable = edges.where((F.size(g) >= 2) & F.forall(g, lambda p: p["x"].isNotNull() & p["y"].isNotNull()))
    pieces = cut_lineage(
        usable.select(
            "way_id", "piece", "length", _node(G.first_point(g), digits).alias("u"), _node(G.last_point(g), digits).alias("v"),
            (~barrier).alias("step_free"), F.monotonically_increasing_id().alias("number"),
        )
    )
    directions = F.array(
        F.struct(F.lit(True).alias("forward"), F.col("u").alias("a"), F.col("v").alias("b")),
        F.struct(F.lit(False).alias("forward"), F.col("v").alias("a"), F.col("u").alias("b")),
    )
    return with_islands(pieces).select("*", F.inline(directions)).select(
        "way_id", "piece", "forward", F.col("a.x").alias("u_x"), F.col("a.y").alias("u_y"),
        F.col("b.x").alias("v_x"), F.col("b.y").alias("v_y"), "length",
        "island", "island_length", "step_free", "step_free_length",
    )
