"""Corpus jobs run where executors have no copy of this library."""

import os
import subprocess
import sys

import pytest

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").getOrCreate())
spark.sparkContext.setLogLevel("ERROR")
from cellcast.llm import jobs


def missing(rows):
    try:
        import cellcast
    except ImportError:
        yield from rows


assert spark.range(3).mapInPandas(missing, "id long").count() == 3, "workers can import the library"
for job in sys.argv[1:]:
    getattr(jobs, job)(spark, {folder!r}).write.format("noop").mode("overwrite").save()
    print("done", job)
"""


def test_workers_need_no_copy_of_the_library(folders, scratch_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    repo = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    script = os.path.join(scratch_dir, "run.py")
    with open(script, "w", encoding="utf-8") as file:
        file.write(SCRIPT.format(repo=repo, folder=folders["sf0.001"]))
    names = ["balanced_shards", "toxic_documents", "host_quality", "near_copies", "url_verdicts", "source_mix",
             "token_counts", "document_quality", "repeated_passages", "near_vectors", "repeated_bytes"]
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, script, *names], cwd=scratch_dir, env=env, capture_output=True, text=True, timeout=600)
    assert done.stdout.count("done") == len(names), done.stderr[-3000:]
