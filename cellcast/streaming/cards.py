"""Streaming jobs over the card change log.

* ``upsert_stream`` keeps a current-state card table: each micro-batch is
  merged into a ``StateTable`` by id (``foreachBatch``).  Merges are
  idempotent, so a batch replayed after a restart changes nothing.
* ``count_stream`` keeps counts of current cards per bucket (local day, or
  stored cell and hour).  Each micro-batch is merged into a state table of
  (id, version, buckets); a card whose newer version changes its bucket adds
  -1 to the old bucket and +1 to the new one, committed together with the
  rows.  The counts are the sums of the committed moves.  Late cards and
  versions are applied whenever they arrive; nothing is dropped, and a
  replayed batch finds nothing newer and moves nothing.
* ``tag_stream`` tags each arriving coordinate row with its stored cell once
  per id (streaming de-duplication) and appends the tags to a folder.

All three run until the available input is processed
(``trigger(availableNow=True)``) or, with ``once=False``, continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellcast.functions.geometry import is_finite
from cellcast.functions.timecols import MICROS_PER_DAY, MICROS_PER_HOUR, LOCAL_OFFSET_HOURS
from cellcast.operators.spatial_join import rect_join
from cellcast.operators.state_table import StateTable
from cellcast.session import join_path


# Version number of a card row: its modification time in microseconds; a
# missing time counts as earliest.
EARLIEST = -(2 ** 63)


def _run(writer, once: bool):
    q = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        q.awaitTermination()
    return q


def upsert_stream(changes: DataFrame, table: StateTable, checkpoint: str, once: bool = True):
    """Merge every micro-batch of ``changes`` into ``table`` by key."""
    if table.schema is None:
        table.schema = changes.schema

    def apply(batch: DataFrame, epoch_id: int) -> None:
        table.merge(batch)

    return _run(changes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint), once)


def count_stream(changes: DataFrame, buckets: dict[str, object], root: str, checkpoint: str, once: bool = True,
                 create: bool = False, places: DataFrame | None = None):
    """Keep counts of current cards per bucket as the change log streams in.

    ``buckets`` maps bucket names to bigint Column expressions over the change
    rows (for example the local day number); a null bucket is not counted.
    Each micro-batch is merged into a ``StateTable`` keyed by id whose rows
    hold the version and the buckets; the merge records the -1/+1 moves of
    the cards the batch changes, in the same commit.

    ``places`` has further bigint buckets for an ``id``; cards without a row
    there are skipped.  Every batch is joined to it just before the merge, as
    the join and the choice of the latest version then share one shuffle by id.
    """
    ver = F.coalesce(F.unix_micros("modifieddatetime"), F.lit(EARLIEST))
    prepared = changes.select("id", ver.alias("ver"), *[c.cast("bigint").alias(f"b_{n}") for n, c in buckets.items()])
    names, schema = [f"b_{n}" for n in buckets], prepared.schema
    if places is not None:
        further = [c for c in places.columns if c != "id"]
        places = places.select("id", *[F.col(c).alias(f"b_{c}") for c in further])
        names, schema = [f"b_{c}" for c in further] + names, StructType([*schema, *places.drop("id").schema])
    table = StateTable(changes.sparkSession, join_path(root, "state"), key="id", version="ver",
                       schema=schema, buckets=names, create=create)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        table.merge(batch if places is None else batch.join(places, "id"))

    _run(prepared.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint), once)
    return table


def counts_from_moves(table: StateTable) -> DataFrame:
    """Current counts per bucket: the sums of the committed moves, positive only."""
    return (table.moves().groupBy(*table.buckets).agg(F.sum("delta").cast("bigint").alias("n_cards"))
            .where(F.col("n_cards") > 0))


def local_day_number(ts: str) -> F.Column:
    """Days since 1970-01-01 of the local (UTC+03) calendar date of ``ts``."""
    return F.floor((F.unix_micros(ts) + F.lit(LOCAL_OFFSET_HOURS * MICROS_PER_HOUR)) / F.lit(MICROS_PER_DAY))


def hour_number(ts: str) -> F.Column:
    """Whole hours since the epoch of ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR))


def tag_stream(coords: DataFrame, cells: DataFrame, sink: str, checkpoint: str, once: bool = True):
    """Tag each arriving id once with the stored cell strictly holding it."""
    ok = coords.where(is_finite("latitude") & is_finite("longitude")).dropDuplicates(["id"])
    tagged = rect_join(ok, cells, "latitude", "longitude", boundary=False).select(
        "id", "cell_id", "latitude", "longitude")
    writer = tagged.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return _run(writer, once)
