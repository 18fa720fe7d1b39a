"""Streaming jobs on made-up arrivals: restarts, late manifests, duplicates, late rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from pricewise.sources.feed import load_feed
from pricewise.streaming import feed
from pricewise.streaming.feed import read_loaded, start_feed_stream
from pricewise.streaming.monthly_means import batch_monthly_means, current_means, start_monthly_means

LINE_SCHEMA = "file_name string, line_no int, line string, landed_at timestamp"
FILE_SCHEMA = "file_name string, landed_at timestamp, declared_lines int"


def _t(day: int) -> dt.datetime:
    return dt.datetime(2021, 1, 1) + dt.timedelta(days=day)


def test_feed_stream_equals_batch_load(spark):
    work = tempfile.mkdtemp(prefix="feed-stream-")
    # Made-up feed: file f2's manifest row arrives one round after its lines, a line of
    # f1 is delivered twice, and f3 is never listed.
    line_rounds = [
        [("f1", 1, "h", _t(0)), ("f1", 2, "01-01-2021,A,M,G,1.5", _t(0)), ("f1", 3, "01-01-2021,B,M,G,x", _t(0))],
        [("f1", 2, "01-01-2021,A,M,G,1.5", _t(0)), ("f2", 1, "h", _t(40)), ("f2", 2, "01-02-2021,C,M,G,2", _t(40)),
         ("f3", 2, "01-02-2021,D,M,G,3", _t(41))],
        [("f4", 2, '01-03-2021,"E, F",M,G,4', _t(80))],
    ]
    file_rounds = [[("f1", _t(0), 2)], [], [("f2", _t(40), 1), ("f4", _t(80), 1)]]
    lines_all, files_all = [], []
    lines_stream = spark.readStream.schema(LINE_SCHEMA).parquet(f"{work}/lines/*")
    files_stream = spark.readStream.schema(FILE_SCHEMA).parquet(f"{work}/files/*")
    for i, (lr, fr) in enumerate(zip(line_rounds, file_rounds)):
        spark.createDataFrame(lr, LINE_SCHEMA).write.parquet(f"{work}/lines/r{i}")
        spark.createDataFrame(fr, FILE_SCHEMA).write.parquet(f"{work}/files/r{i}")
        lines_all += lr
        files_all += fr
        start_feed_stream(lines_stream, files_stream, f"{work}/table", f"{work}/rejects",
                          f"{work}/ckpt").awaitTermination()
    got = sorted(tuple(r) for r in read_loaded(spark, f"{work}/table").collect())
    want = sorted(tuple(r) for r in load_feed(spark.createDataFrame(lines_all, LINE_SCHEMA),
                                              spark.createDataFrame(files_all, FILE_SCHEMA)).collect())
    assert got == want
    assert [r[:2] for r in got] == [("f1", 2), ("f2", 2), ("f4", 2)]
    rejected = [tuple(r)[:2] for r in spark.read.parquet(f"{work}/rejects").select("file_name", "line_no").collect()]
    assert rejected == [("f1", 3)]


@pytest.mark.parametrize("whole_index", [2, 50])
def test_first_file_listed_last(spark, monkeypatch, whole_index):
    """Made-up feed of four files. The first is listed last, each round is a restart, and a loaded line comes again."""
    monkeypatch.setattr(feed, "WHOLE_INDEX", whole_index)
    work = tempfile.mkdtemp(prefix="feed-late-")
    line = lambda f, n: (f"f{f}", n, f"01-0{f}-2021,A,M,G,{n}" if n != 3 else "broken", _t(f))
    lines = [[line(f, n) for n in (1, 2, 3, 4)] for f in (1, 2, 3, 4)]
    lines[2] += [line(2, 2), line(2, 3), line(1, 2)]
    lines += [[line(1, 4), line(4, 2)]]
    files = [[], [("f2", _t(2), 3)], [("f3", _t(3), 3), ("f2", _t(2), 3)], [("f4", _t(4), 3)], [("f1", _t(1), 3)]]
    streams = [spark.readStream.schema(s).parquet(f"{work}/{k}/*") for k, s in (("lines", LINE_SCHEMA), ("files", FILE_SCHEMA))]
    for i, (lr, fr) in enumerate(zip(lines, files)):
        spark.createDataFrame(lr, LINE_SCHEMA).write.parquet(f"{work}/lines/r{i}")
        spark.createDataFrame(fr, FILE_SCHEMA).write.parquet(f"{work}/files/r{i}")
        start_feed_stream(*streams, f"{work}/table", f"{work}/rejects", f"{work}/ckpt").awaitTermination()
    keys = lambda df: sorted((r.file_name, r.line_no) for r in df.collect())
    assert keys(read_loaded(spark, f"{work}/table")) == [(f"f{f}", n) for f in (1, 2, 3, 4) for n in (2, 4)]
    assert keys(spark.read.parquet(f"{work}/rejects")) == [(f"f{f}", 3) for f in (1, 2, 3, 4)]
    # Only lines that came before their manifest row were ever kept.
    assert {r.file_name for r in spark.read.parquet(f"{work}/ckpt/feed/waiting").collect()} == {"f1"}


def test_stop_before_the_index_is_written(spark):
    """Made-up lines; the same batch runs again after a stop between its tables and its index."""
    work = tempfile.mkdtemp(prefix="feed-stop-")
    rows = lambda lr, fr: feed.feed_events(spark.createDataFrame(lr, LINE_SCHEMA), spark.createDataFrame(fr, FILE_SCHEMA))
    write = feed._batch_writer(f"{work}/table", f"{work}/rejects", f"{work}/state")
    write(rows([("a", 2, "01-01-2021,A,M,G,1", _t(0))], []), 0)
    second = rows([("a", 3, "01-01-2021,A,M,G,2", _t(0))], [("a", _t(0), 2)])
    write(second, 1)
    os.remove(f"{work}/state/index/batch=1/_SUCCESS")
    write(second, 1)
    write(rows([("a", 2, "01-01-2021,A,M,G,1", _t(0))], []), 2)
    assert sorted(r.price for r in read_loaded(spark, f"{work}/table").collect()) == [1.0, 2.0]


def test_small_batches_write_few_files(spark):
    """Made-up feed of one file with 60 lines."""
    work = tempfile.mkdtemp(prefix="feed-files-")
    spark.createDataFrame([("f1", n, f"01-01-2021,A,M,G,{n}", _t(0)) for n in range(1, 62)], LINE_SCHEMA).write.parquet(f"{work}/lines")
    spark.createDataFrame([("f1", _t(0), 60)], FILE_SCHEMA).write.parquet(f"{work}/files")
    start_feed_stream(spark.readStream.schema(LINE_SCHEMA).parquet(f"{work}/lines"), spark.readStream.schema(FILE_SCHEMA).parquet(f"{work}/files"),
                      f"{work}/table", f"{work}/rejects", f"{work}/ckpt").awaitTermination()
    loaded = read_loaded(spark, f"{work}/table")
    assert loaded.count() == 60 and len(loaded.inputFiles()) == 1


def test_monthly_means_take_late_rows(spark):
    work = tempfile.mkdtemp(prefix="means-stream-")
    schema = "month_yr string, spices string, location string, grade string, price double, loaded_at timestamp"
    # Made-up loads: the second round brings a row for a period already reported.
    rounds = [
        [("01-01-2020", "A", "M", "G", 10.0, _t(0)), ("01-01-2020", "A", "M", "G", float("nan"), _t(1))],
        [("01-02-2020", "A", "M", "G", 30.0, _t(2)), ("1-1-2020", "A", "M", "G", 20.0, _t(900)),
         ("bad", "A", "M", "G", 5.0, _t(901))],
    ]
    stream = spark.readStream.schema(schema).parquet(f"{work}/prices/*")
    everything = []
    for i, rows in enumerate(rounds):
        spark.createDataFrame(rows, schema).write.parquet(f"{work}/prices/r{i}")
        everything += rows
        start_monthly_means(stream, f"{work}/means", f"{work}/ckpt").awaitTermination()
    got = {(r.spices, r.period): (r.n, r.mean_price) for r in current_means(spark, f"{work}/means").collect()}
    want = {(r.spices, r.period): (r.n, r.mean_price)
            for r in batch_monthly_means(spark.createDataFrame(everything, schema)).collect()}
    assert got == want
    assert got[("A", dt.date(2020, 1, 1))] == (2, pytest.approx(15.0))
