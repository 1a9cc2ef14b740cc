"""Bounded samples of labelled texts, on which classifiers are fitted."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """At most ``per_class`` labelled texts of either class: ``text``, ``label`` and ``weight``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``label`` (0, 1 or null).  Ids are picked by hash, so reruns agree.  Each
    class weighs as much as it has labels in all.
    """
    known = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("int"))
    totals = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    picked = None
    for label, n in sorted(totals.items()):
        part = known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        part = part.withColumn("weight", F.lit(n / min(n, per_class)))
        picked = part if picked is None else picked.unionByName(part)
    if picked is None:
        picked = known.withColumn("weight", F.lit(1.0))
    # At most 2 * per_class rows of three numbers, whatever the tables hold.
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label", "weight")


def fit_on(sample: DataFrame, fit: Callable[[pa.Table], tuple]) -> tuple:
    """Run ``fit`` on a bounded sample in one task, so that the driver holds only the result's arrays."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if found := list(batches):
            model = pickle.dumps(tuple(fit(pa.Table.from_batches(found))))
            yield pa.RecordBatch.from_arrays([pa.array([model], type=pa.binary())], names=["model"])
    found = sample.repartition(1).mapInArrow(run, "model binary").first()
    if found is None:
        return fit(sample.limit(0).toArrow())
    return pickle.loads(found["model"])
