"""cellcast: spatial and temporal analysis of geocoded incident records on Spark.

The library loads incident cards, coordinates and boundary layers, types and
validates them, lays grids over them, joins points to grid cells and to
arbitrary polygons, counts incidents per period and forecasts many count
series at once.  Every operator takes and returns DataFrames, so one Catalyst
plan runs from scan to sink.

Subpackages:

* ``sources``   - readers and writers: parquet tables, CSV, JDBC, shapefiles,
                  WKT and GeoJSON text.
* ``functions`` - column expressions: text typing, time buckets, geometry.
* ``operators`` - table operators: card versions, grids, spatial joins,
                  counts, series, ARIMA, a versioned state table.
* ``streaming`` - Structured Streaming jobs over the card change log.
* ``plans``     - end-to-end jobs, each a function of ``(spark, folder)``.
"""

__version__ = "0.1.0"
