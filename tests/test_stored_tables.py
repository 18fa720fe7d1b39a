"""Jobs that stop between their writes, run again, and replace what earlier runs stored."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from pricewise.plans import feed_jobs, price_jobs
from pricewise.sources.stored_tables import read_stored, replace_stored

# Lines made up for the test.
LINES = [("a.csv", 1, "header"), ("a.csv", 2, "01-01-2020,CUMIN,Ombrin,Bold,10"), ("a.csv", 3, "01-01-2020,CUMIN,Ombrin,Bold,abc"), ("b.csv", 1, "header"), ("b.csv", 2, "01-02-2020,CLOVE,Ombrin,Bulk,20")]


def _land(spark, folder, lines, files):
    spark.createDataFrame(lines, "file_name string, line_no int, line string").write.mode("overwrite").parquet(f"{folder}/price_feed_lines.parquet")
    spark.createDataFrame([(f,) for f in files], "file_name string").write.mode("overwrite").parquet(f"{folder}/feed_files.parquet")


def _stop_at(monkeypatch, number):
    """Let the write of that number fail."""
    write, turn = DataFrameWriter.parquet, iter(range(1, 99))

    def stopped(self, path, *args, **options):
        if next(turn) == number:
            raise RuntimeError("stopped")
        return write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopped)


@pytest.mark.parametrize("write", [1, 2, 3])
def test_feed_load_after_a_stop(spark, tmp_path, monkeypatch, write):
    folder = str(tmp_path)
    _land(spark, folder, LINES[:3], ["a.csv", "b.csv"])
    with monkeypatch.context() as patch:
        _stop_at(patch, write)
        with pytest.raises(RuntimeError):
            feed_jobs.load_price_feed(spark, folder)
    keys = lambda df: sorted((r.file_name, r.line_no) for r in df.collect())
    assert keys(feed_jobs.load_price_feed(spark, folder)) == [("a.csv", 2)]
    _land(spark, folder, LINES, ["a.csv", "b.csv"])  # b.csv was listed before, and lands now
    for _ in range(2):
        assert keys(feed_jobs.load_price_feed(spark, folder)) == [("a.csv", 2), ("b.csv", 2)]
    assert keys(feed_jobs.loaded(spark, feed_jobs.table_home(spark, folder), feed_jobs.QUARANTINE)) == [("a.csv", 3)]


def test_replaced_table_stays_readable_until_the_new_one_is_complete(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    assert read_stored(spark, folder, "numbers") is None
    first = replace_stored(spark.range(3), folder, "numbers")
    broken = spark.range(5).selectExpr("if(id = 4, raise_error('stopped'), id) as id")
    with pytest.raises(Exception, match="stopped"):
        replace_stored(broken, folder, "numbers")
    assert read_stored(spark, folder, "numbers").count() == 3
    replace_stored(spark.range(7), folder, "numbers")
    assert read_stored(spark, folder, "numbers").count() == 7 and first.count() == 3


def test_price_table_refuses_long_text(spark, small):
    rows = price_jobs.create_price_table(spark, small)
    table = spark.table("price_table")
    assert table.count() == rows.where("size(broken) = 0").count()
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        spark.sql("INSERT INTO price_table VALUES ('01-01-2020', 'CUMIN', 'Ombrin', 'a grade of many words', 1.0)")
