"""Readers and writers: parquet tables, CSV, JDBC, shapefiles, WKT and GeoJSON."""
