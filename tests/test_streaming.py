import os
import tempfile

from pyspark.sql import functions as F

from pathweave.operators import osm as O
from pathweave.plans import osm as PO
from pathweave.sources.tables import SCHEMAS, load
from pathweave.streaming import current_state as CS


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_node_upserts_match_the_batch_result_across_batches_and_restarts(spark, small):
    nodes = load(spark, small, "osm_nodes").withColumn("_b", F.pmod(F.xxhash64("id", "version", "changeset"), F.lit(3)))
    run = tempfile.mkdtemp(prefix="upserts-")
    landing, table, ckpt = (os.path.join(run, p) for p in ("landing", "state", "ckpt"))
    cols = ["id", "version", "lon", "lat", "region"]
    # Batches are cut across versions, so later batches carry older versions too.
    for b in range(3):
        nodes.filter(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(landing)
        current = PO.update_current_nodes(spark, landing, table, ckpt)
    expected = O.current_nodes(nodes.drop("_b"))
    assert _rows(current, cols) == _rows(expected, cols)
    # A restart with nothing new changes nothing.
    again = PO.update_current_nodes(spark, landing, table, ckpt)
    assert _rows(again, cols) == _rows(expected, cols)


def test_way_upserts_keep_the_greatest_version(spark, small):
    ways = load(spark, small, "osm_ways")
    run = tempfile.mkdtemp(prefix="upserts-")
    landing, table, ckpt = (os.path.join(run, p) for p in ("landing", "state", "ckpt"))
    ways.filter(F.col("version") > 1).write.mode("append").parquet(landing)
    PO.update_current_ways(spark, landing, table, ckpt)
    ways.filter(F.col("version") <= 1).write.mode("append").parquet(landing)
    current = PO.update_current_ways(spark, landing, table, ckpt)
    cols = ["id", "version", "node_ids"]
    assert _rows(current, cols) == _rows(O.current_ways(ways), cols)


def _versions(spark, path, *rows):
    """Lands made-up node versions given as (id, version, visible)."""
    nodes = [dict.fromkeys(SCHEMAS["osm_nodes"].names) | {"id": i, "version": v, "visible": shown} for i, v, shown in rows]
    spark.createDataFrame(nodes, SCHEMAS["osm_nodes"]).coalesce(1).write.mode("append").parquet(path)


def test_deleted_nodes_come_back_only_with_a_newer_version(spark):
    run = tempfile.mkdtemp(prefix="upserts-")
    landing, table, ckpt = (os.path.join(run, p) for p in ("landing", "state", "ckpt"))
    for batch in ([(1, 3, False), (2, 1, True)], [(1, 2, True)], [(1, 2, True), (1, 1, True)]):
        _versions(spark, landing, *batch)
        assert _rows(PO.update_current_nodes(spark, landing, table, ckpt), ["id", "version"]) == [(2, 1)]
    _versions(spark, landing, (1, 4, True))
    assert _rows(PO.update_current_nodes(spark, landing, table, ckpt), ["id", "version"]) == [(1, 4), (2, 1)]


def test_a_stop_while_the_state_is_written_loses_nothing(spark, monkeypatch):
    run = tempfile.mkdtemp(prefix="upserts-")
    landing, table, ckpt = (os.path.join(run, p) for p in ("landing", "state", "ckpt"))
    _versions(spark, landing, (1, 1, True), (2, 1, True))
    PO.update_current_nodes(spark, landing, table, ckpt)
    _versions(spark, landing, (2, 2, True), (3, 1, True))

    def stop_half_way(state, batch, path):
        half = state.limit(1).withColumn(CS.WRITTEN, F.current_timestamp())
        half.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(CS._folders(path)[batch % 2])
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(CS, "write_state", stop_half_way)
        try:
            PO.update_current_nodes(spark, landing, table, ckpt)
        except Exception as error:
            assert "stopped" in str(error)
    view = CS.current_view(spark, table, SCHEMAS["osm_nodes"], ["id", "version"])
    assert _rows(view, ["id", "version"]) == [(1, 1), (2, 1)]
    resumed = PO.update_current_nodes(spark, landing, table, ckpt)
    assert _rows(resumed, ["id", "version"]) == [(1, 1), (2, 2), (3, 1)]
