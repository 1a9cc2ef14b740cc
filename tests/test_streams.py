"""Merging and streaming the card log: order, batching, replays and restarts never change the result."""

import os

import pytest
from pyspark.sql import functions as F

from cellcast.functions.timecols import hour_floor, local_date
from cellcast.operators.cards import current_cards
from cellcast.operators.spatial_join import rect_join
from cellcast.operators.state_table import StateTable
from cellcast.plans import inputs, streams
from cellcast.sources.tables import read_table
from cellcast.sources.tables import stream_table
from cellcast.streaming.cards import count_stream, counts_from_moves, local_day_number, upsert_stream


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def land(df, folder, parts, seed):
    """Write ``df`` as ``parts`` shuffled part files into ``folder``."""
    df.repartition(parts, (F.rand(seed) * parts).cast("int")).write.parquet(folder)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_state_table_merge_any_order_and_twice(spark, folders, scratch_dir, tables):
    cards = inputs.cards(spark, folders[tables])
    expected = rows(current_cards(cards))
    table = StateTable(spark, os.path.join(scratch_dir, "state"), schema=cards.schema)
    pieces = cards.randomSplit([1.0, 1.0, 1.0], seed=3)
    for p in (pieces[2], pieces[0], pieces[1], pieces[0]):
        table.merge(p)
    assert rows(table.current()) == expected
    table.compact()
    table.merge(pieces[1])
    assert rows(table.current()) == expected


def test_card_state_upsert_rerun_changes_nothing(spark, folders, scratch_dir):
    path = os.path.join(scratch_dir, "cards")
    first = rows(streams.card_state_upsert(spark, folders["sf0.001"], path))
    again = rows(streams.card_state_upsert(spark, folders["sf0.001"], path))
    assert first == again == rows(current_cards(inputs.cards(spark, folders["sf0.001"])))


def _landing(spark, folder, scratch, table, parts=4):
    landing = os.path.join(scratch, "landing")
    land(read_table(spark, folder, table), landing, parts, seed=11)
    return landing


def _stream(spark, landing, table, max_files=1):
    schema = spark.read.parquet(landing).schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .option("pathGlobFilter", "part-*.parquet").parquet(landing))


def test_streaming_upsert_survives_restart(spark, folders, scratch_dir):
    folder = folders["odd"]
    landing = _landing(spark, folder, scratch_dir, "call_cards")
    cards = inputs.cards(spark, folder)
    table = StateTable(spark, os.path.join(scratch_dir, "state"), schema=cards.schema)
    ckpt = os.path.join(scratch_dir, "ckpt")
    upsert_stream(_stream(spark, landing, "call_cards"), table, ckpt)
    # A second run from the same checkpoint finds nothing new and changes nothing.
    upsert_stream(_stream(spark, landing, "call_cards"), table, ckpt)
    assert rows(table.current()) == rows(current_cards(cards))


def test_streaming_daily_counts_resume_with_late_files(spark, folders, scratch_dir):
    folder = folders["odd"]
    cards = inputs.cards(spark, folder)
    early, late = cards.randomSplit([1.0, 1.0], seed=5)
    landing = os.path.join(scratch_dir, "landing")
    land(early, landing, 3, seed=1)
    root, ckpt = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "ckpt")
    count_stream(_stream(spark, landing, "call_cards"), {"day": local_day_number("datetime")}, root, ckpt)
    # The job stops; later files (older versions and late cards among them) land; it resumes.
    late.repartition(2).write.mode("append").parquet(landing)
    table = count_stream(_stream(spark, landing, "call_cards"), {"day": local_day_number("datetime")}, root, ckpt)
    got = counts_from_moves(table).select(
        F.date_from_unix_date(F.col("b_day").cast("int")).alias("day"), "n_cards")
    cur = current_cards(inputs.cards(spark, folder))
    want = cur.groupBy(local_date("datetime").alias("day")).agg(F.count(F.lit(1)).alias("n_cards"))
    assert rows(got) == rows(want)


def test_counts_by_place_resume_with_late_files(spark, folders, scratch_dir):
    folder = folders["odd"]
    cards = inputs.cards(spark, folder)
    # Some cards have no place, some one without a bucket; a place without an id belongs to no card.
    places = cards.select("id").distinct().where("id % 5 != 0").select(
        "id", F.when(F.col("id") % 7 != 0, F.col("id") % 3).cast("bigint").alias("cell")).unionByName(
        spark.createDataFrame([(None, 1)], "id bigint, cell bigint"))
    landing = os.path.join(scratch_dir, "landing")
    root, ckpt = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "ckpt")
    for piece in cards.randomSplit([1.0] * 3, seed=6):
        piece.withColumn("id", F.when(F.col("id") % 11 != 0, F.col("id"))).repartition(2).write.mode("append").parquet(landing)
        table = count_stream(_stream(spark, landing, "call_cards"), {"day": local_day_number("datetime")}, root, ckpt,
                             places=places)
    wanted = current_cards(cards.where("id % 11 != 0")).join(places.where("cell is not null"), "id").groupBy(
        "cell", local_day_number("datetime").alias("day")).count()
    assert rows(counts_from_moves(table)) == rows(wanted)


def test_a_batch_joins_the_stored_rows_once(spark, folders, scratch_dir, capsys):
    cards = inputs.cards(spark, folders["odd"]).select(
        "id", F.unix_micros("modifieddatetime").alias("ver"), local_day_number("datetime").alias("day"))
    table = StateTable(spark, os.path.join(scratch_dir, "state"), version="ver", schema=cards.schema, buckets=["day"])
    table.merge(cards)
    capsys.readouterr()
    table._moves_of(cards.dropDuplicates(["id"])).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "LeftSemi" not in line]
    assert len(joins) == 1


def test_streaming_jobs_match_batch(spark, folders):
    folder = folders["sf0.001"]
    cur = current_cards(inputs.cards(spark, folder))
    want_days = cur.groupBy(local_date("datetime").alias("day")).agg(F.count(F.lit(1)).alias("n_cards"))
    assert rows(streams.streaming_daily_counts(spark, folder)) == rows(want_days)

    placed = rect_join(inputs.located_points(spark, folder), inputs.cells(spark, folder), "latitude", "longitude")
    j = placed.join(cur.select("id", "datetime"), "id")
    want_cells = j.groupBy("cell_id", hour_floor("datetime").alias("hour")).agg(F.count(F.lit(1)).alias("n_cards"))
    assert rows(streams.streaming_hourly_cell_counts(spark, folder)) == rows(want_cells)

    want_tags = placed.select("id", "cell_id", "latitude", "longitude")
    assert rows(streams.streaming_cell_tagging(spark, folder)) == rows(want_tags)
    assert rows(streams.streaming_card_upsert(spark, folder)) == rows(cur)


def test_state_table_compacts_itself(spark, folders, scratch_dir):
    cards = inputs.cards(spark, folders["odd"])
    table = StateTable(spark, os.path.join(scratch_dir, "state"), schema=cards.schema, compact_every=2)
    for piece in cards.randomSplit([1.0] * 5, seed=9):
        table.merge(piece)
    assert table.snapshot_path() is not None
    assert rows(table.current()) == rows(current_cards(cards))


def test_counts_open_no_more_files_with_every_batch(spark, folders, scratch_dir):
    cards = inputs.cards(spark, folders["odd"]).select(
        "id", F.coalesce(F.unix_micros("modifieddatetime"), F.lit(0)).alias("ver"), local_day_number("datetime").alias("day"))
    path = os.path.join(scratch_dir, "state")
    wanted = rows(current_cards(cards, version="ver").groupBy("day").count())
    most = 0
    for piece in cards.randomSplit([1.0] * 8, seed=4):
        # Each batch comes from a new run, which finds the newest log by itself.
        table = StateTable(spark, path, version="ver", schema=cards.schema, buckets=["day"], compact_every=3)
        table.merge(piece)
        most = max(most, len({os.path.dirname(f) for f in table.moves().inputFiles()}))
    assert most <= 3
    assert rows(counts_from_moves(table)) == wanted
    table.merge(cards)
    assert rows(counts_from_moves(table)) == wanted


def test_stream_reads_a_table_stored_as_a_folder(spark, folders, scratch_dir):
    batch = spark.read.parquet(os.path.join(folders["sf0.001"], "call_cards.parquet"))
    batch.repartition(5).write.parquet(os.path.join(scratch_dir, "call_cards.parquet"))
    for folder in (scratch_dir, folders["sf0.001"]):
        query = (stream_table(spark, folder, "call_cards").writeStream.format("memory").queryName("cards_read")
                 .option("checkpointLocation", os.path.join(scratch_dir, str(len(folder)))).trigger(availableNow=True).start())
        query.awaitTermination()
        assert spark.table("cards_read").count() == batch.count()
