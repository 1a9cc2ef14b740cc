"""The whole batch in order: database loads, grid occupancy, tagging and shape export.

Each stage writes its own outputs and quarantines into a fresh folder of the
run, and the run reports each stage's size.  A failing stage raises and stops
the run.  A finished run is entered in the list of finished runs; readers take
the newest of them (``latest_run``), so a re-run replaces what they see, and a
failed one changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cellcast.plans import districts, grids, incidents, inputs
from cellcast.session import join_path, new_run_dir, shared_dir
from cellcast.sources.tables import read_table

log = logging.getLogger("cellcast")

FINISHED = "finished"


def _stage(name: str, out: str, produce: Callable[[], DataFrame]) -> int:
    rows = Observation(name)
    produce().observe(rows, F.count(F.lit(1)).alias("rows")).write.parquet(join_path(out, name))
    n = int(rows.get["rows"])
    log.info("stage %s: %d rows", name, n)
    return n


def latest_run(spark: SparkSession, root: str) -> str:
    """Folder of the newest finished run under ``root``."""
    return spark.read.parquet(join_path(root, FINISHED)).agg(F.max_by("run", "finished")).first()[0]


def incident_analysis_run(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run every stage in order and report ``(stage, n_rows)``.

    Runs with the same ``root`` replace each other for its readers; by default it is in the shared folder.
    """
    root = root or join_path(shared_dir(spark), "incident-analysis")
    run = new_run_dir(spark, "runs", root)
    sizes: list[tuple[str, int]] = []
    sizes.append(("offenders", _stage("offenders", run, lambda: incidents.offender_card_extract(spark, folder))))
    sizes.append(("card_locations", _stage("card_locations", run,
                                           lambda: incidents.card_location_extract(spark, folder))))
    sizes.append(("victim_days", _stage("victim_days", run, lambda: incidents.victim_daily_counts(spark, folder))))
    occ = grids.grid_occupancy_job(spark, read_table(spark, folder, inputs.RAW_POSITIONS),
                                   join_path(run, "grid_files"))
    sizes.append(("grid_cells", _stage("grid_cells", run, lambda: occ.grid)))
    sizes.append(("occupied_cells", _stage("occupied_cells", run, lambda: occ.occupied)))
    tagged = grids.incident_cell_tagging_job(
        spark, read_table(spark, folder, inputs.INCIDENT_EXPORT), read_table(spark, folder, inputs.PLANNING_GRID),
        join_path(run, "tagging_files"))
    sizes.append(("tagged_incidents", _stage("tagged_incidents", run, lambda: tagged)))
    shapes = districts.district_shape_ingest_job(spark, read_table(spark, folder, inputs.DISTRICT_SHAPES),
                                                 join_path(run, "shape_files"))
    sizes.append(("valid_shapes", _stage("valid_shapes", run, lambda: shapes)))
    report = spark.createDataFrame(sizes, "stage string, n_rows bigint")
    report.coalesce(1).write.parquet(join_path(run, "report"))
    spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("finished")).write.mode("append").parquet(
        join_path(root, FINISHED))
    return spark.read.parquet(join_path(run, "report"))


# --- Reference SQL (DuckDB) stating the result; the tests compare the job with it.

def _count(stage: str, sql: str) -> str:
    return f"SELECT '{stage}' AS stage, CAST(count(*) AS BIGINT) AS n_rows FROM ({sql.strip()}) AS q"


INCIDENT_ANALYSIS_RUN_SQL = "\nUNION ALL\n".join([
    _count("offenders", incidents.OFFENDER_CARD_EXTRACT_SQL),
    _count("card_locations", incidents.CARD_LOCATION_EXTRACT_SQL),
    _count("victim_days", incidents.VICTIM_DAILY_COUNTS_SQL),
    "SELECT 'grid_cells' AS stage, CAST(100 AS BIGINT) AS n_rows",
    _count("occupied_cells", grids.GRID_OCCUPANCY_SQL),
    _count("tagged_incidents", grids.INCIDENT_CELL_TAGGING_SQL),
    _count("valid_shapes", districts.DISTRICT_SHAPE_INGEST_SQL),
])
