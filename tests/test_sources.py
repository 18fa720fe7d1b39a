"""Readers and writers: CSV with quoted fields, Parquet and catalog tables."""

from __future__ import annotations

import tempfile

from pricewise.sources.tables import PRICE_SCHEMA, create_table, read_csv, save_table


def test_read_csv_quoted_fields(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up CSV for the test, with a quoted comma, doubled quotes and an empty price.
    with open(f"{folder}/prices.csv", "w") as fh:
        fh.write('Mon_Year,Spices,Location,Grade,Price\n'
                 '01-01-2020,"PEPPER(BLACK), Bold",Pellmoor,"Bold ""A""",12.5\n'
                 '01-02-2020,CUMIN,Ombrin,,\n')
    rows = read_csv(spark, folder).collect()
    assert rows[0].spices == "PEPPER(BLACK), Bold" and rows[0].grade == 'Bold "A"' and rows[0].price == 12.5
    assert rows[1].grade is None and rows[1].price is None
    inferred = read_csv(spark, folder, schema=None)
    assert dict(inferred.dtypes)["Price"] == "double"


def test_save_table_round_trip(spark):
    df = spark.createDataFrame([("01-01-2020", "A", "M", "G", 1.0)], PRICE_SCHEMA)
    back = save_table(df, f"{tempfile.mkdtemp(prefix='tbl-')}/t")
    assert back.collect() == df.collect()


def test_create_table(spark):
    t = create_table(spark, "prices_probe", PRICE_SCHEMA, replace=True)
    assert t.columns == ["month_yr", "spices", "location", "grade", "price"] and t.count() == 0
    spark.sql("DROP TABLE IF EXISTS prices_probe")

