"""End clustering and line meetings on built rows."""

from pyspark.sql import functions as F
from tests.conftest import line

LINES = "survey_id long, part int, geometry array<struct<x:double,y:double>>, region string"


def test_ends_within_the_snap_box_coincide_after_snapping(spark, small):
    from pyspark.sql import functions as F

    from pathweave.functions import geometry as G
    from pathweave.plans import survey

    pieces = survey.noded_pieces(spark, small).select("survey_id", "part", "piece", "geometry", "region")
    _, ends = survey._ends_of(pieces, survey.crossings_m(spark, small))
    snapped = survey.snap_line_ends(spark, small)
    key = ["kind", "survey_id", "part", "piece"]
    g = F.col("geometry")
    after = snapped.select(
        *key,
        F.inline(F.array(
            F.struct(F.lit(True).alias("is_start"), G.first_point(g).alias("q")),
            F.struct(F.lit(False).alias("is_start"), G.last_point(g).alias("q")),
        )),
    )
    a = ends.join(after, key + ["is_start"]).select(*[F.col(k).alias(f"a_{k}") for k in key + ["is_start"]], "region", F.col("point").alias("ap"), F.col("q").alias("aq"))
    b = a.select(*[F.col(c).alias("b" + c[1:]) for c in a.columns if c != "region"], "region")
    # a coarse cell join finds the candidate pairs; the test is exact
    a = a.withColumn("cx", F.floor(F.col("ap.x") / 10)).withColumn("cy", F.floor(F.col("ap.y") / 10))
    b = b.select("*", F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])).alias("o"))
    b = b.withColumn("cx", F.floor(F.col("bp.x") / 10) + F.col("o.i")).withColumn("cy", F.floor(F.col("bp.y") / 10) + F.col("o.j"))
    pairs = a.join(b, ["region", "cx", "cy"]).filter(
        (F.abs(F.col("ap.x") - F.col("bp.x")) <= 0.1) & (F.abs(F.col("ap.y") - F.col("bp.y")) <= 0.1)
    )
    assert pairs.count() > 0
    apart = pairs.filter((F.col("aq.x") != F.col("bq.x")) | (F.col("aq.y") != F.col("bq.y")))
    assert apart.count() == 0


def test_crossing_end_gaps_account_for_every_crossing_end(spark, small):
    from pathweave.plans import survey

    rows = survey.crossing_end_gaps(spark, small).collect()
    assert rows
    for r in rows:
        assert r["n_joined"] + r["n_apart"] == r["n_crossing_ends"]
    assert sum(r["n_joined"] for r in rows) > 0
