"""OpenStreetMap jobs over the landed ``osm_nodes`` and ``osm_ways`` tables.

Every job takes ``(spark, folder)`` where ``folder`` holds the landed tables,
and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathweave.functions import geometry as G
from pathweave.operators import osm as O
from pathweave.session import cut_lineage, shared_folder
from pathweave.sources.tables import SCHEMAS, load
from pathweave.streaming.current_state import current_view, run_upserts


def current_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return O.current_nodes(load(spark, folder, "osm_nodes"))


def current_ways(spark: SparkSession, folder: str) -> DataFrame:
    return O.current_ways(load(spark, folder, "osm_ways"))


def stored_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Current nodes and ways, worked out once for jobs that read them several times."""
    nodes = current_nodes(spark, folder).select("id", "lon", "lat", "tags", "region")
    ways = current_ways(spark, folder).select("id", "node_ids", "tags", "region")
    return cut_lineage(nodes), cut_lineage(ways)


def osm_current_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of every node; deleted nodes give no row."""
    return current_nodes(spark, folder)


def osm_current_ways(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of every way, node order kept."""
    return current_ways(spark, folder)


def filter_osm_tags(spark: SparkSession, folder: str) -> DataFrame:
    """(kind, id) of path ways, street ways and kerb nodes."""
    return O.filter_osm_tags(current_nodes(spark, folder), current_ways(spark, folder))


def route_osm_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Current nodes and ways routed into the nine named layers."""
    return O.route_osm_layers(current_nodes(spark, folder), current_ways(spark, folder))


def assemble_way_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every current way as a lon/lat line, with a count of missing nodes."""
    return O.assemble_way_lines(current_nodes(spark, folder), current_ways(spark, folder))


def osm_used_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Current nodes referenced by some path or street way."""
    ways = current_ways(spark, folder)
    selected = ways.filter(
        F.try_element_at(F.col("tags"), F.lit("highway")).isin(
            sorted(set(O.PATH_HIGHWAYS) | set(O.STREET_HIGHWAYS))
        )
    )
    return O.used_nodes(current_nodes(spark, folder), selected)


def clip_osm_to_box(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes in each region's south-west quarter and the ways touching them."""
    return O.clip_to_box(current_nodes(spark, folder), current_ways(spark, folder))


def keep_osm_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Way tags restricted to the keys the path layer uses."""
    return O.keep_path_tags(current_ways(spark, folder))


def normalize_path_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, whitelisted path attributes of every path way."""
    return O.normalize_path_tags(current_ways(spark, folder))


def normalize_barrier_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Whitelisted kerb type and tactile paving flag of every kerb node."""
    return O.normalize_barrier_tags(current_nodes(spark, folder))


def path_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Assembled lines of the path ways that resolved completely."""
    nodes = current_nodes(spark, folder)
    ways = O.path_ways(current_ways(spark, folder))
    return O.assemble_way_lines(nodes, ways).filter(F.col("geometry").isNotNull())


def vertex_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each vertex (rounded to 9 decimals) across the path lines."""
    return O.vertex_degree(path_lines(spark, folder))


def split_at_shared_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Path lines cut at interior vertices they share."""
    return O.split_at_shared_vertices(path_lines(spark, folder).select("id", "geometry", "tags"))


def _kerb_flags(spark: SparkSession, folder: str, pieces: DataFrame) -> DataFrame:
    ways = current_ways(spark, folder)
    footway = O.normalize_path_tags(ways).select("id", "footway")
    barriers = O.normalize_barrier_tags(current_nodes(spark, folder))
    return O.flag_ramps_by_kerb(pieces, footway, barriers)


def flag_crossing_ramps_by_kerb(spark: SparkSession, folder: str) -> DataFrame:
    """curbramps of crossing pieces from raised kerbs at their ends."""
    pieces = split_at_shared_vertices(spark, folder)
    return _kerb_flags(spark, folder, pieces)


def haversine_length(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle length of every assembled way, meters to 1 decimal."""
    lines = assemble_way_lines(spark, folder).filter(F.col("geometry").isNotNull())
    return lines.select("id", G.rnd(G.haversine_length(F.col("geometry")), 1).alias("length"))


def osm_junctions(spark: SparkSession, folder: str) -> DataFrame:
    """Street junctions and dead ends by segment degree."""
    return O.osm_junctions(current_nodes(spark, folder), O.street_ways(current_ways(spark, folder)))


def osm_path_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Routable path edges: split pieces with normalized tags, length and kerb flag."""
    nodes, ways = stored_tables(spark, folder)
    return path_edges(nodes, ways, stored_path_lines(nodes, ways))


def stored_path_lines(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """id, geometry, tags and region of the path ways that resolved completely, worked out once."""
    lines = O.assemble_way_lines(nodes, O.path_ways(ways)).filter(F.col("geometry").isNotNull())
    return cut_lineage(lines.select("id", "geometry", "tags", "region"))


def path_edges(nodes: DataFrame, ways: DataFrame, lines: DataFrame) -> DataFrame:
    """Split pieces of the assembled path lines with normalized tags, length and kerb flag."""
    pieces = cut_lineage(O.split_at_shared_vertices(lines.select("id", "geometry", "tags")).drop("tags"))
    tags = O.normalize_path_tags(ways)
    flags = O.flag_ramps_by_kerb(pieces, tags.select("id", "footway"), O.normalize_barrier_tags(nodes))
    return (
        pieces.join(tags.withColumnRenamed("id", "way_id"), "way_id", "left")
        .join(flags, ["way_id", "piece"], "left")
        .select(
            "way_id", "piece", "geometry", "subclass", "footway", "crossing", "foot", "indoor", "surface",
            "layer", "service", "brunnel",
            G.rnd(G.haversine_length(F.col("geometry")), 1).alias("length"),
            "curbramps",
        )
    )


# ---------------------------------------------------------------- incremental current state

NODE_COLUMNS = ["id", "version", "ts", "lon", "lat", "tags", "region"]
WAY_COLUMNS = ["id", "version", "ts", "node_ids", "tags", "region"]


def update_current_nodes(spark: SparkSession, landing: str, table: str, checkpoint: str) -> DataFrame:
    """Apply newly landed node versions to the node state table; return the current nodes."""
    run_upserts(spark, landing, SCHEMAS["osm_nodes"], table, checkpoint)
    return current_view(spark, table, SCHEMAS["osm_nodes"], NODE_COLUMNS)


def update_current_ways(spark: SparkSession, landing: str, table: str, checkpoint: str) -> DataFrame:
    """Apply newly landed way versions to the way state table; return the current ways."""
    run_upserts(spark, landing, SCHEMAS["osm_ways"], table, checkpoint)
    return current_view(spark, table, SCHEMAS["osm_ways"], WAY_COLUMNS, deleted=None)


def stream_current_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Current nodes from the landed node table read as a stream, with a new state table in the shared folder."""
    run = f"{shared_folder(spark)}/current-nodes/{uuid.uuid4().hex}"
    # As a pattern, the path may name one file or a folder of files.
    landed = f"{folder.rstrip('/')}/osm_nodes.parquet*"
    return update_current_nodes(spark, landed, f"{run}/state", f"{run}/progress")
