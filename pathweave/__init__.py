"""pathweave: build routable pedestrian networks with Spark.

The package turns street centerline inventories, sidewalk and curb-ramp
inventories, surveyed sidewalk lines, OpenStreetMap nodes and ways and an
elevation raster into sidewalk, crossing and elevator-path tables.  Every
operator is a DataFrame -> DataFrame function built from Spark SQL
expressions, joins, aggregates and windows, so the work is partitioned by
Spark and scales with the cluster.

Layout:

* ``sources``   - declared table schemas, loading and GeoJSON / Parquet sinks
* ``functions`` - column expressions: geometry, projection, tag rules
* ``operators`` - table operators grouped by topic
* ``plans``     - named jobs that read the landed tables from a folder
* ``streaming`` - incremental upserts of OSM versions
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
