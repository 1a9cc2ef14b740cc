"""Where jobs keep their intermediate and output files.

Jobs write only into the shared folder the cluster names in
``spark.checkpoint.dir`` (or the checkpoint directory set on the context).
A machine-local temporary folder would vanish with the executor that wrote
it, so the library never invents one.  Each run writes into a fresh folder
of its own, so no run ever deletes or overwrites another run's files.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "cellcast.output.dir"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job files.

    ``cellcast.output.dir`` wins when set; otherwise ``spark.checkpoint.dir``
    or the context's checkpoint directory.  A local-mode session without any
    of them (one machine, so a local folder is shared by every task) gets a
    fresh temporary folder as its checkpoint directory; a cluster session
    without one is an error.
    """
    for key in (OUTPUT_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="cellcast-")
        spark.sparkContext.setCheckpointDir(path)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir (or cellcast.output.dir) "
        "to a folder every executor can reach"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and cut its lineage.

    Used where a job reads an intermediate result more than once; a lost
    executor then costs a re-read, not a recomputation from the sources.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(join_path(shared_dir(spark), "checkpoints"))
    # The copy's shuffle files are dropped as soon as its rows are written; nothing reads them again.
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint(eager=True)
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def new_run_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh, unique folder for one run of a job, under ``root`` or the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return join_path(root or f"{shared_dir(spark)}/cellcast-runs", name, f"{stamp}-{uuid.uuid4().hex[:12]}")


def join_path(*parts: str) -> str:
    """Join path segments with '/', keeping URI schemes intact."""
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])
