"""Geometry text exports: one WKT geometry or GeoJSON Feature per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.functions.geometry import geojson_feature, parts_wkt


def write_lines(df: DataFrame, line: Column, path: str, mode: str = "errorifexists") -> str:
    df.select(line.alias("value")).write.mode(mode).text(path)
    return path


def write_wkt(df: DataFrame, path: str, parts: str = "parts", attrs: tuple[str, ...] = (),
              mode: str = "errorifexists") -> str:
    """One line per geometry: its WKT, then any attributes, tab-separated."""
    line = parts_wkt(parts)
    if attrs:
        line = F.concat_ws("\t", line, *[F.col(a).cast("string") for a in attrs])
    return write_lines(df, line, path, mode)


def write_geojson(df: DataFrame, path: str, parts: str = "parts", properties: tuple[str, ...] = (),
                  mode: str = "errorifexists") -> str:
    """One GeoJSON Feature per line, geometry from ``parts`` (x = lon, y = lat)."""
    props = F.struct(*[F.col(p) for p in properties]) if properties else F.struct()
    return write_lines(df, geojson_feature(parts, props), path, mode)
