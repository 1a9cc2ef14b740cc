"""The tables the jobs read, and the layers derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.geometry import is_finite
from cellcast.operators.cards import current_cards
from cellcast.operators.grid import stored_cells
from cellcast.operators.shapes import parse_shapes, to_degrees
from cellcast.sources.tables import read_table

CARDS = "call_cards"
COORDINATES = "card_coordinates"
VICTIMS = "card_victims"
OFFENDERS = "card_offenders"
INCIDENT_EXPORT = "incident_export"
RAW_POSITIONS = "raw_positions"
CITY_POINTS = "city_points"
PLANNING_GRID = "planning_grid"
DISTRICT_SHAPES = "district_shapes"
BOUNDARY_FILES = "boundary_files"


def cards(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CARDS)


def current(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every card."""
    return current_cards(cards(spark, folder))


def coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, COORDINATES)


def victims(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, VICTIMS)


def cells(spark: SparkSession, folder: str) -> DataFrame:
    """The stored planning grid, numbered by ``minx`` then ``miny``."""
    return stored_cells(read_table(spark, folder, PLANNING_GRID))


def located_points(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct coordinate rows with finite coordinates (one per id)."""
    c = coordinates(spark, folder)
    return c.where(is_finite("latitude") & is_finite("longitude")).dropDuplicates(["id"])


def carded_points(spark: SparkSession, folder: str) -> DataFrame:
    """Located points whose id has a card."""
    ids = cards(spark, folder).select(F.col("id").alias("_cid")).distinct()
    p = located_points(spark, folder)
    return p.join(ids, p["id"] == ids["_cid"], "left_semi")


def shapes(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Valid boundary records (``parts`` in metres) and the quarantine."""
    return parse_shapes(read_table(spark, folder, DISTRICT_SHAPES))


def shapes_in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    valid, _ = shapes(spark, folder)
    return to_degrees(valid)
