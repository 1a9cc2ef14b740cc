"""How much the comparison of similar texts sends between tasks."""

import random

from pyspark.sql import functions as F

from cellcast.llm import set_join


def shuffled_bytes(spark) -> int:
    executors = spark.sparkContext._jsc.sc().statusStore().executorList(True)
    return sum(executors.apply(i).totalShuffleWrite() for i in range(executors.size()))


def test_comparing_groups_sends_less_than_twice_the_texts(spark):
    rng = random.Random(4)
    rows = []
    for i in range(0, 400, 2):
        words = [f"w{rng.randrange(5000)}" for _ in range(400)]  # made-up words
        rows += [(i, " ".join(words)), (i + 1, " ".join(words[:-1] + ["other"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sizes = docs.select("doc_id", F.lit(396).cast("long").alias("n"))
    pairs = docs.where("doc_id % 2 = 1").select((F.col("doc_id") - 1).alias("first"), "doc_id")
    before = shuffled_bytes(spark)
    links = set_join._settle(docs, sizes, pairs, width=5, percent=80).collect()
    assert sorted(tuple(sorted(link)) for link in links) == [(i, i + 1) for i in range(0, 400, 2)]
    sent = shuffled_bytes(spark) - before
    assert 0 < sent < 2 * sum(len(text) for _, text in rows), sent / sum(len(text) for _, text in rows)
