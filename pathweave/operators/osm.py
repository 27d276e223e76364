"""OpenStreetMap operators: current versions, tag selection, line assembly,
splitting at shared vertices and kerb-based curb ramp flags.

Nodes and ways arrive as version rows in any order.  Everything downstream
works on the *current* state (highest version per id), computed with a
partial + final ``max_by`` aggregation so that even an id repeated a great
many times is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathweave.functions import geometry as G
from pathweave.functions.tags import (
    BRUNNEL_KEYS,
    FOOTWAY_VALUES,
    KERB_VALUES,
    MARKED_CROSSINGS,
    PATH_HIGHWAYS,
    PATH_TAG_KEYS,
    SERVICE_VALUES,
    STREET_HIGHWAYS,
    SUBCLASS_VALUES,
    SURFACE_VALUES,
    keep_if,
    tag,
)

NODE_FIELDS = ["id", "version", "ts", "visible", "lon", "lat", "tags", "region"]
WAY_FIELDS = ["id", "version", "ts", "node_ids", "tags", "region"]


def latest_versions(rows: DataFrame, fields: list[str]) -> DataFrame:
    """Highest version per id; equal (id, version) rows are copies, so any wins."""
    payload = F.struct(*[F.col(c) for c in fields if c != "id"])
    return (
        rows.groupBy("id")
        .agg(F.max_by(payload, F.col("version")).alias("_r"))
        .select("id", *[F.col(f"_r.{c}").alias(c) for c in fields if c != "id"])
    )


def current_nodes(nodes: DataFrame) -> DataFrame:
    """Current node table: latest version per id, deleted nodes removed."""
    latest = latest_versions(nodes.select(*NODE_FIELDS), NODE_FIELDS)
    return latest.filter(F.col("visible")).select("id", "version", "ts", "lon", "lat", "tags", "region")


def current_ways(ways: DataFrame) -> DataFrame:
    latest = latest_versions(ways.select(*WAY_FIELDS), WAY_FIELDS)
    return latest.select("id", "version", "ts", "node_ids", "tags", "region")


def _highway(tags=None):
    return tag(F.col("tags") if tags is None else tags, "highway")


def path_ways(ways: DataFrame) -> DataFrame:
    return ways.filter(_highway().isin(PATH_HIGHWAYS))


def street_ways(ways: DataFrame) -> DataFrame:
    return ways.filter(_highway().isin(STREET_HIGHWAYS))


def barrier_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.filter(F.coalesce(F.map_contains_key(F.col("tags"), F.lit("kerb")), F.lit(False)))


def filter_osm_tags(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """(kind, id) of path ways, street ways and kerb nodes; service ways are both."""
    paths = path_ways(ways).select(F.lit("path").alias("kind"), "id")
    streets = street_ways(ways).select(F.lit("street").alias("kind"), "id")
    barriers = barrier_nodes(nodes).select(F.lit("barrier").alias("kind"), "id")
    return paths.unionByName(streets).unionByName(barriers)


def route_osm_layers(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Route entities into named layers in one scan per table.

    Each entity gets the array of layers whose rule it meets, exploded into
    one row per layer, with the raw tag values that layer keeps.
    """
    t = F.col("tags")
    hw = tag(t, "highway")
    fw = tag(t, "footway")
    foot = tag(t, "foot")
    way_rules = [
        ("sidewalks", (hw == "footway") & (fw == "sidewalk")),
        ("crossings", (hw == "footway") & (fw == "crossing")),
        ("footways", (hw == "footway") & ~F.coalesce(fw.isin("sidewalk", "crossing"), F.lit(False))),
        ("pedestrian_roads", hw == "pedestrian"),
        ("stairs", hw == "steps"),
        ("footyes", (foot == "yes") & hw.isNotNull() & ~hw.isin("footway", "steps", "pedestrian")),
        ("streets", hw.isin(STREET_HIGHWAYS) & ~F.coalesce(foot == "yes", F.lit(False))),
    ]
    node_rules = [
        ("kerbs", F.coalesce(F.map_contains_key(t, F.lit("kerb")), F.lit(False))),
        ("elevators", hw == "elevator"),
    ]

    def routed(df: DataFrame, rules, kind: str) -> DataFrame:
        names = F.array_compact(F.array(*[F.when(F.coalesce(r, F.lit(False)), F.lit(n)) for n, r in rules]))
        return df.select("id", "tags", F.explode(names).alias("layer_name")).withColumn("kind", F.lit(kind))

    rows = routed(ways, way_rules, "way").unionByName(routed(nodes, node_rules, "node"))
    ln = F.col("layer_name")
    tt = F.col("tags")
    return rows.select(
        "layer_name",
        "kind",
        "id",
        F.when(ln.isin("sidewalks", "footways", "pedestrian_roads", "footyes"), tag(tt, "surface")).alias("surface"),
        F.when(ln == "crossings", tag(tt, "crossing")).alias("crossing"),
        F.when(ln == "kerbs", tag(tt, "kerb")).alias("kerb"),
        F.when(ln == "kerbs", tag(tt, "tactile_paving")).alias("tactile_paving"),
        F.when(ln == "elevators", tag(tt, "opening_hours")).alias("opening_hours"),
    )


def assemble_way_lines(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Resolve node references, in order, into lon/lat lines.

    ``missing_nodes`` counts references with no current node; such ways keep
    a row with null geometry so callers can count or reject them.
    """
    refs = ways.select("id", F.posexplode("node_ids").alias("pos", "node_id"))
    pts = nodes.select(F.col("id").alias("node_id"), G.point(F.col("lon"), F.col("lat")).alias("pt"))
    resolved = refs.join(pts, "node_id", "left")
    lines = resolved.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "pt"))).alias("_v"),
        F.sum(F.col("pt").isNull().cast("int")).alias("missing_nodes"),
    )
    out = ways.select("id", "tags", "region").join(lines, "id", "left")
    geometry = F.when(F.col("missing_nodes") == 0, F.transform(F.col("_v"), lambda v: v["pt"]))
    return out.select(
        "id",
        geometry.alias("geometry"),
        "tags",
        F.coalesce(F.col("missing_nodes"), F.lit(0)).cast("int").alias("missing_nodes"),
        "region",
    )


def used_nodes(nodes: DataFrame, selected_ways: DataFrame) -> DataFrame:
    """Current nodes referenced by at least one selected way."""
    refs = selected_ways.select(F.explode("node_ids").alias("id")).distinct()
    return nodes.join(refs, "id", "left_semi").select("id", "lon", "lat", "tags", "region")


def clip_to_box(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Nodes in their region's south-west quarter box, and the ways touching them.

    Ways keep only their inside node ids, in order with repeats.
    """
    boxes = nodes.groupBy("region").agg(
        F.min("lon").alias("x0"), F.min("lat").alias("y0"), F.max("lon").alias("x1"), F.max("lat").alias("y1")
    )
    inside = (
        nodes.join(boxes, "region")
        .filter(
            (F.col("lon") >= F.col("x0"))
            & (F.col("lon") <= (F.col("x0") + F.col("x1")) / 2)
            & (F.col("lat") >= F.col("y0"))
            & (F.col("lat") <= (F.col("y0") + F.col("y1")) / 2)
        )
        .select("id")
    )
    refs = ways.select(F.col("id").alias("way_id"), F.posexplode("node_ids").alias("pos", "id"))
    kept_refs = refs.join(inside, "id", "left_semi")
    clipped = kept_refs.groupBy("way_id").agg(F.array_sort(F.collect_list(F.struct("pos", "id"))).alias("_v"))
    way_rows = clipped.select(
        F.lit("way").alias("kind"),
        F.col("way_id").alias("id"),
        F.transform(F.col("_v"), lambda v: v["id"]).alias("node_ids"),
    )
    node_rows = inside.select(F.lit("node").alias("kind"), "id", F.lit(None).cast("array<bigint>").alias("node_ids"))
    return node_rows.unionByName(way_rows)


def keep_path_tags(ways: DataFrame) -> DataFrame:
    keys = F.array(*[F.lit(k) for k in PATH_TAG_KEYS])
    return ways.select("id", F.map_filter("tags", lambda k, v: F.array_contains(keys, k)).alias("tags"))


def normalized_path_columns(tags):
    """Typed, whitelisted path attributes from a tag map."""
    hw = tag(tags, "highway")
    crossing = tag(tags, "crossing")
    layer = tag(tags, "layer")
    # Whole numbers from -5 to 5, with any number of leading zeros.
    layer_int = F.when(layer.rlike(r"^-?0*[0-5]$"), F.regexp_replace(layer, "^(-?)0*([0-5])$", "$1$2").cast("int"))
    brunnel = F.coalesce(
        *[F.when(tag(tags, k).isNotNull() & (tag(tags, k) != "no"), F.lit(k)) for k in BRUNNEL_KEYS]
    )
    return [
        keep_if(hw, SUBCLASS_VALUES).alias("subclass"),
        keep_if(tag(tags, "footway"), FOOTWAY_VALUES).alias("footway"),
        F.when(crossing.isin(MARKED_CROSSINGS), F.lit("marked"))
        .when(crossing == "unmarked", F.lit("unmarked"))
        .alias("crossing"),
        F.when(tag(tags, "foot") == "yes", F.lit(1)).when(tag(tags, "foot") == "no", F.lit(0)).cast("int").alias("foot"),
        F.when(tag(tags, "indoor") == "yes", F.lit(1)).cast("int").alias("indoor"),
        keep_if(tag(tags, "surface"), SURFACE_VALUES).alias("surface"),
        layer_int.alias("layer"),
        keep_if(tag(tags, "service"), SERVICE_VALUES).alias("service"),
        brunnel.alias("brunnel"),
    ]


def normalize_path_tags(ways: DataFrame) -> DataFrame:
    return keep_path_tags(path_ways(ways)).select("id", *normalized_path_columns(F.col("tags")))


def normalize_barrier_tags(nodes: DataFrame) -> DataFrame:
    t = F.col("tags")
    paving = tag(t, "tactile_paving")
    return barrier_nodes(nodes).select(
        "id",
        "lon",
        "lat",
        keep_if(tag(t, "kerb"), KERB_VALUES).alias("kerb"),
        F.when(paving == "yes", F.lit(1)).when(paving == "no", F.lit(0)).cast("int").alias("tactile_paving"),
    )


def vertex_key(p, digits: int):
    return F.struct(G.rnd(p["x"], digits).alias("x"), G.rnd(p["y"], digits).alias("y"))


def vertex_degree(lines: DataFrame, digits: int = 9) -> DataFrame:
    """Occurrences of each rounded vertex over all lines, repeats counted."""
    keys = lines.select(F.explode(F.transform("geometry", lambda p: vertex_key(p, digits))).alias("k"))
    return keys.groupBy("k").agg(F.count(F.lit(1)).alias("degree")).select(
        F.col("k.x").alias("x"), F.col("k.y").alias("y"), "degree"
    )


def split_at_shared_vertices(lines: DataFrame, digits: int = 9) -> DataFrame:
    """Cut lines at every interior vertex whose rounded key occurs more than once.

    ``lines`` has ``id``, ``geometry`` and ``tags``.  Pieces share their cut
    vertices and keep the tags; lines without cuts stay whole as piece 0.
    """
    degree = vertex_degree(lines, digits).filter(F.col("degree") > 1).select(
        F.struct("x", "y").alias("k")
    )
    interior = lines.select(
        "id", F.posexplode(F.transform("geometry", lambda p: vertex_key(p, digits))).alias("pos", "k"), F.size("geometry").alias("n")
    ).filter((F.col("pos") > 0) & (F.col("pos") < F.col("n") - 1))
    cuts = (
        interior.join(degree, "k", "left_semi")
        .groupBy("id")
        .agg(F.array_sort(F.collect_set("pos")).alias("cuts"))
    )
    with_cuts = lines.join(cuts, "id", "left")
    n = F.size("geometry")
    bounds = F.concat(F.array(F.lit(0)), F.coalesce(F.col("cuts"), F.array().cast("array<int>")), F.array(n - 1))
    pieces = F.transform(
        F.sequence(F.lit(0), F.size(bounds) - 2),
        lambda i: F.slice("geometry", F.get(bounds, i) + 1, F.get(bounds, i + 1) - F.get(bounds, i) + 1),
    )
    return with_cuts.select(
        F.col("id").alias("way_id"), F.posexplode(pieces).alias("piece", "geometry"), "tags"
    ).withColumn("piece", F.col("piece").cast("int"))


def flag_ramps_by_kerb(pieces: DataFrame, footway: DataFrame, barriers: DataFrame, digits: int = 7) -> DataFrame:
    """curbramps for crossing pieces: 0 when an end sits on a raised kerb, else 1.

    ``pieces``: way_id, piece, geometry; ``footway``: id, footway;
    ``barriers``: lon, lat, kerb.  Non-crossing pieces get null.
    """
    raised = (
        barriers.filter(F.col("kerb") == "raised")
        .select(vertex_key(G.point(F.col("lon"), F.col("lat")), digits).alias("k"))
        .distinct()
    )
    crossing = pieces.join(
        footway.filter(F.col("footway") == "crossing").select(F.col("id").alias("way_id")), "way_id", "left_semi"
    )
    ends = crossing.select(
        "way_id",
        "piece",
        F.explode(F.array(vertex_key(G.first_point(F.col("geometry")), digits), vertex_key(G.last_point(F.col("geometry")), digits))).alias("k"),
    )
    blocked = ends.join(raised, "k", "left_semi").select("way_id", "piece").distinct().withColumn("_blocked", F.lit(True))
    crossing_ids = crossing.select("way_id", "piece").withColumn("_crossing", F.lit(True))
    return (
        pieces.select("way_id", "piece")
        .join(crossing_ids, ["way_id", "piece"], "left")
        .join(blocked, ["way_id", "piece"], "left")
        .select(
            "way_id",
            "piece",
            F.when(F.col("_crossing"), F.when(F.col("_blocked"), F.lit(0)).otherwise(F.lit(1))).cast("int").alias("curbramps"),
        )
    )


def osm_junctions(nodes: DataFrame, streets: DataFrame) -> DataFrame:
    """Nodes with segment degree 1 or above 2 in the street ways."""
    k = F.size("node_ids") - 1
    segs = streets.select(
        F.explode(
            F.zip_with(
                F.slice("node_ids", 1, F.greatest(k, F.lit(0))),
                F.slice("node_ids", 2, F.greatest(k, F.lit(0))),
                lambda a, b: F.struct(a.alias("a"), b.alias("b")),
            )
        ).alias("s")
    ).filter(F.col("s.a") != F.col("s.b"))
    ends = segs.select(F.explode(F.array(F.col("s.a"), F.col("s.b"))).alias("id"))
    degree = ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree")).filter(
        (F.col("degree") == 1) | (F.col("degree") > 2)
    )
    return degree.join(nodes.select("id", "lon", "lat"), "id").select("id", "lon", "lat", "degree")
