"""A current-state table kept by merging a change log.

Files only ever get added.  A merge reduces its batch to the latest version
per key and writes it as a new delta folder; a small commit log records each
folder once it is complete.  ``current()`` reduces the latest snapshot and
the committed deltas after it to one row per key; ``compact()`` writes that
as a new snapshot.  Because the reduction keeps the newest version (ties are
copies), applying batches in any order, in any grouping, or twice gives the
same table, and a batch written by a run that stopped before committing is
simply ignored.

With ``buckets``, a merge also records how the batch moves keys between
buckets (for example a card's incident day): -1 for the bucket a key leaves
and +1 for the one it enters, summed per bucket.  The moves are written in
the same commit as the rows, so counts per bucket (the sums of all committed
moves) never miss or double a batch, even when a batch is replayed.

Every snapshot holds the sums of the moves before it and starts the log
afresh, so a batch opens no more files after a year than after a day.

Layout under ``path``: ``deltas/<id>/`` and ``snapshots/<id>/``, each with
``rows/`` and ``moves/``, and ``log/<number>/`` (parquet rows ``folder``),
one log for each snapshot.  Commits assume one writer at a time.
"""

from __future__ import annotations

from functools import reduce
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellcast.session import join_path, materialize

LOG_SCHEMA = "folder string"


def latest_per_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per key: the newest ``version`` (null counts as earliest)."""
    w = Window.partitionBy(key).orderBy(F.col(version).desc_nulls_last())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


class StateTable:
    def __init__(self, spark: SparkSession, path: str, key: str = "id", version: str = "modifieddatetime",
                 schema=None, buckets: list[str] | None = None, compact_every: int = 32, create: bool = False):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.version = version
        self.schema = schema
        self.buckets = list(buckets or [])
        self.compact_every = compact_every
        self._newest_log = 0
        if create:
            # A new table starts with an empty commit log.
            spark.createDataFrame([], LOG_SCHEMA).write.parquet(join_path(self.path, "log", "0"))

    def _read_log(self, number: int) -> list[str]:
        try:
            rows = self.spark.read.schema(LOG_SCHEMA).parquet(join_path(self.path, "log", str(number))).collect()
        except AnalysisException:
            return []
        return [r["folder"] for r in rows]

    def _committed(self) -> list[str]:
        """Folders that make up the table: the newest snapshot, if any, and the deltas after it."""
        folders = self._read_log(self._newest_log)
        while later := self._read_log(self._newest_log + 1):
            self._newest_log, folders = self._newest_log + 1, later
        return folders

    def _commit(self, folder: str, log: int) -> None:
        self.spark.createDataFrame([(folder,)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            join_path(self.path, "log", str(log)))

    def merge(self, changes: DataFrame) -> None:
        """Apply a batch of changes."""
        if self.schema is None:
            self.schema = changes.schema
        folder = join_path("deltas", uuid.uuid4().hex)
        latest = latest_per_key(changes, self.key, self.version)
        before = self._committed()
        if self.buckets:
            latest = materialize(latest)
            self._moves_of(latest, stored=bool(before)).write.parquet(join_path(self.path, folder, "moves"))
        latest.write.parquet(join_path(self.path, folder, "rows"))
        self._commit(folder, self._newest_log)
        if self.compact_every and sum(f.startswith("deltas") for f in before) + 1 >= self.compact_every:
            self.compact()

    def _moves_of(self, latest: DataFrame, stored: bool = True) -> DataFrame:
        """Signed bucket moves of a reduced batch against the committed table, which is empty unless ``stored``."""
        if not stored:
            return self._summed(latest.select(*self.buckets, F.lit(1).alias("delta")))
        k, v = self.key, self.version
        before = self.current(only=latest.select(k)).select(
            F.col(k).alias("_pk"), F.col(v).alias("_pv"), *[F.col(b).alias(f"_old_{b}") for b in self.buckets])
        j = latest.join(before, latest[k] == before["_pk"], "left")
        # Newer than the stored version, a missing version counting as earliest.
        newer = j.where(F.col("_pk").isNull()
                        | (F.col(v).isNotNull() & (F.col("_pv").isNull() | (F.col(v) > F.col("_pv")))))
        # Both moves of a key come from one row, so the join runs once.  A new key has no old buckets to leave.
        enter = F.struct(*self.buckets, F.lit(1).alias("delta"))
        leave = F.struct(*[F.col(f"_old_{b}").alias(b) for b in self.buckets], F.lit(-1).alias("delta"))
        return self._summed(newer.select(F.inline(F.array(enter, leave))))

    def _summed(self, moves: DataFrame) -> DataFrame:
        """Moves summed per bucket, without those that a null leaves without a bucket."""
        placed = reduce(lambda a, b: a & b, [F.col(b).isNotNull() for b in self.buckets])
        return moves.where(placed).groupBy(*self.buckets).agg(F.sum("delta").cast("bigint").alias("delta")).where(
            F.col("delta") != 0)

    def moves(self) -> DataFrame:
        """Bucket moves (bucket columns, delta) whose sums are the counts of all commits."""
        paths = [join_path(self.path, f, "moves") for f in self._committed()]
        types = dict((f.name, f.dataType.simpleString()) for f in self.schema.fields)
        schema = ", ".join([f"{b} {types[b]}" for b in self.buckets] + ["delta bigint"])
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def current(self, only: DataFrame | None = None) -> DataFrame:
        """The table now: one row per key, the newest version seen.

        ``only`` (a one-column frame of keys) restricts the result to those
        keys; the restriction is applied to the stored rows before the
        per-key reduction, so only matching rows are shuffled.
        """
        paths = [join_path(self.path, f, "rows") for f in self._committed()]
        if not paths:
            if self.schema is None:
                raise ValueError(f"state table at {self.path} is empty and has no schema")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema) if self.schema is not None else self.spark.read
        rows = reader.parquet(*paths)
        if only is not None:
            keys = only.select(F.col(only.columns[0]).alias("_only")).distinct()
            rows = rows.join(keys, rows[self.key] == keys["_only"], "left_semi")
        return latest_per_key(rows, self.key, self.version)

    def compact(self) -> None:
        """Write the current table as a snapshot that stands for every commit so far."""
        folder = join_path("snapshots", uuid.uuid4().hex)
        self.current().write.parquet(join_path(self.path, folder, "rows"))
        if self.buckets:
            sums = self.moves().groupBy(*self.buckets).agg(F.sum("delta").alias("delta")).where("delta != 0")
            sums.write.parquet(join_path(self.path, folder, "moves"))
        self._commit(folder, self._newest_log + 1)

    def snapshot_path(self) -> str | None:
        """Rows of the newest snapshot."""
        return next((join_path(self.path, f, "rows") for f in self._committed() if f.startswith("snapshots")), None)
