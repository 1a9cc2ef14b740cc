"""The card change log as a table to merge and as streams to follow."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.timecols import MICROS_PER_HOUR
from cellcast.operators.spatial_join import rect_join
from cellcast.operators.state_table import StateTable
from cellcast.plans import inputs
from cellcast.plans import reference_sql as R
from cellcast.session import join_path, materialize, new_run_dir
from cellcast.sources.tables import stream_table, table_schema
from cellcast.streaming.cards import (count_stream, counts_from_moves, hour_number, local_day_number, tag_stream,
                                      upsert_stream)


def card_state_upsert(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Merge the card change log into a current-state table keyed by id.

    Re-running against the same ``table_path`` changes nothing: the merge
    keeps the newest version of each id, so applying rows again, or rows
    older than the stored version, has no effect.
    """
    path = table_path or join_path(new_run_dir(spark, "card_state_upsert"), "cards")
    cards = inputs.cards(spark, folder)
    table = StateTable(spark, path, schema=cards.schema, create=table_path is None)
    table.merge(cards)
    return table.current()


def streaming_card_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Follow the card log as a stream and keep the current-state table up to date."""
    fresh = root is None
    root = root or new_run_dir(spark, "streaming_card_upsert")
    schema = table_schema(spark, folder, inputs.CARDS)
    table = StateTable(spark, join_path(root, "state"), schema=schema, create=fresh)
    upsert_stream(stream_table(spark, folder, inputs.CARDS, schema), table, join_path(root, "checkpoint"))
    return table.current()


def streaming_daily_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Cards per local incident day from the card stream; late cards and new versions move counts."""
    fresh = root is None
    root = root or new_run_dir(spark, "streaming_daily_counts")
    changes = stream_table(spark, folder, inputs.CARDS)
    table = count_stream(changes, {"day": local_day_number("datetime")}, root, join_path(root, "checkpoint"),
                         create=fresh)
    return counts_from_moves(table).select(F.date_from_unix_date(F.col("b_day").cast("int")).alias("day"), "n_cards")


def streaming_hourly_cell_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Cards per stored cell and incident hour from the card stream."""
    fresh = root is None
    root = root or new_run_dir(spark, "streaming_hourly_cell_counts")
    # Every micro-batch joins these, so they are placed once.
    placed = materialize(rect_join(inputs.located_points(spark, folder), inputs.cells(spark, folder),
                                   "latitude", "longitude", boundary=False).select(
        "id", F.col("cell_id").cast("bigint").alias("cell")))
    changes = stream_table(spark, folder, inputs.CARDS)
    table = count_stream(changes, {"hour": hour_number("datetime")}, root, join_path(root, "checkpoint"),
                         create=fresh, places=placed)
    return counts_from_moves(table).select(F.col("b_cell").alias("cell_id"),
                         F.timestamp_micros(F.col("b_hour") * F.lit(MICROS_PER_HOUR)).alias("hour"), "n_cards")


def streaming_cell_tagging(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Tag each streamed coordinate row's id once with its stored cell; tags appended to a folder."""
    root = root or new_run_dir(spark, "streaming_cell_tagging")
    sink = join_path(root, "tags")
    tag_stream(stream_table(spark, folder, inputs.COORDINATES), inputs.cells(spark, folder), sink,
               join_path(root, "checkpoint"))
    try:
        return spark.read.schema("id bigint, cell_id bigint, latitude double, longitude double").parquet(sink)
    except AnalysisException:
        return spark.createDataFrame([], "id bigint, cell_id bigint, latitude double, longitude double")


# --- Reference SQL (DuckDB) stating each result; the tests compare the jobs with it.

CARD_STATE_UPSERT_SQL = f"WITH {R.CURRENT_CARDS} SELECT * FROM cur"

STREAMING_CARD_UPSERT_SQL = CARD_STATE_UPSERT_SQL

STREAMING_DAILY_COUNTS_SQL = f"""
WITH {R.CURRENT_CARDS}
SELECT {R.local_date('datetime')} AS day, count(*) AS n_cards FROM cur GROUP BY 1
"""

STREAMING_CELL_TAGGING_SQL = f"""
WITH {R.CELLS}, {R.POINTS}
SELECT p.id, c.cell_id, p.latitude, p.longitude FROM pts p JOIN cells c
  ON c.min_x < p.latitude AND p.latitude < c.max_x AND c.min_y < p.longitude AND p.longitude < c.max_y
"""

STREAMING_HOURLY_CELL_COUNTS_SQL = f"""
WITH {R.CURRENT_CARDS}, {R.CELLS}, {R.POINTS}
SELECT c.cell_id, {R.hour_floor('cu.datetime')} AS hour, count(*) AS n_cards
FROM cur cu JOIN pts p ON p.id = cu.id JOIN cells c
  ON c.min_x < p.latitude AND p.latitude < c.max_x AND c.min_y < p.longitude AND p.longitude < c.max_y
GROUP BY 1, 2
"""
