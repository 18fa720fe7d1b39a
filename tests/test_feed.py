"""CSV feed parsing on hand-built lines covering every acceptance rule."""

from __future__ import annotations

import datetime as dt

from pricewise.sources.feed import parse_lines
from pricewise.sources.feed import feed_rejects, file_check, load_feed

T = dt.datetime(2020, 2, 3, 4, 5, 6)

# Made-up landed files for the test: one listed clean file, one listed dirty file and
# one file missing from the manifest.
LINES = [
    ("a.csv", 1, "﻿Mon_Year,Spices,Location,Grade,Price\r"),
    ("a.csv", 2, "01-01-2020,CUMIN,Pellmoor,Bold,123.45\r"),
    ("a.csv", 2, "01-01-2020,CUMIN,Pellmoor,Bold,123.45\r"),
    ("a.csv", 3, '01-01-2020,"PEPPER(BLACK), Bold",Pellmoor,"Bold ""A""",-7\r'),
    ("a.csv", 4, "01-01-2020,CLOVE,,, 88 \r"),
    ("b.csv", 1, "mon_year,spices,location,grade,price"),
    ("b.csv", 2, '01-02-2020,CLOVE,Ombrin,Bulk,"1,234.50"'),
    ("b.csv", 3, "01-02-2020,CLOVE,Ombrin,Bulk,abc"),
    ("b.csv", 4, "01-02-2020,CLOVE,Ombrin,Bulk"),
    ("b.csv", 5, "01-02-2020,CLOVE,Ombrin,Bulk,1.0,extra"),
    ("b.csv", 6, ""),
    ("b.csv", 7, '01-02-2020,"CLOVE,Ombrin,Bulk,1.0'),
    ("b.csv", 8, "01-02-2020,CLOVE,Ombrin,Bulk,NA"),
    ("b.csv", 9, "01-02-2020,CLOVE,Ombrin,Bulk,"),
    ("b.csv", 10, "01-02-2020,CLOVE,Ombrin,Bulk,N/A"),
    ("b.csv", 11, "01-02-2020,CLOVE,Ombrin,Bulk,12."),
    ("c.csv", 2, "01-03-2020,MACE,Corvel,Bold,5.5"),
]
FILES = [("a.csv", T, 3), ("b.csv", T, 12), ("d.csv", T, None)]


def _frames(spark):
    lines = spark.createDataFrame([(f, n, l, T) for f, n, l in LINES],
                                  "file_name string, line_no int, line string, landed_at timestamp")
    files = spark.createDataFrame(FILES, "file_name string, landed_at timestamp, declared_lines int")
    return lines, files


def test_accepted_lines(spark):
    lines, files = _frames(spark)
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in load_feed(lines, files).collect()}
    assert got == {
        ("a.csv", 2): ("01-01-2020", "CUMIN", "Pellmoor", "Bold", 123.45),
        ("a.csv", 3): ("01-01-2020", "PEPPER(BLACK), Bold", "Pellmoor", 'Bold "A"', -7.0),
        ("a.csv", 4): ("01-01-2020", "CLOVE", None, None, 88.0),
        ("b.csv", 8): ("01-02-2020", "CLOVE", "Ombrin", "Bulk", None),
        ("b.csv", 9): ("01-02-2020", "CLOVE", "Ombrin", "Bulk", None),
        ("b.csv", 10): ("01-02-2020", "CLOVE", "Ombrin", "Bulk", None),
    }


def test_rejected_lines_and_cover_law(spark):
    lines, files = _frames(spark)
    rejected = {(r.file_name, r.line_no): r.reason for r in feed_rejects(lines, files).collect()}
    assert set(rejected) == {("b.csv", n) for n in (2, 3, 4, 5, 7, 11)}
    assert rejected[("b.csv", 7)] == "unbalanced quote"
    assert rejected[("b.csv", 4)] == "field count"
    assert rejected[("b.csv", 2)] == "bad price"
    loaded = {(r.file_name, r.line_no) for r in load_feed(lines, files).collect()}
    assert not loaded & set(rejected)
    listed_data = {(f, n) for f, n, l in LINES if f in ("a.csv", "b.csv") and n > 1 and l.rstrip("\r")}
    assert loaded | set(rejected) == listed_data


def test_file_check(spark):
    lines, files = _frames(spark)
    got = {r.file_name: (r.declared_lines, r.found_lines, r.complete) for r in file_check(files, lines).collect()}
    assert got == {"a.csv": (3, 3, True), "b.csv": (12, 10, False), "d.csv": (None, 0, None)}


def test_fields_of_ugly_lines(spark):
    """Lines made up for the test: many doubled quotes, a very long field, stand-in characters, two carriage returns."""
    many, long = '"' + '""' * 6000 + '"', '"' + "a," * 500_000 + '"'
    lines = [f"1-1-2019,{many},L,G,1", f"1-1-2019,{long},L,G,2", "1-1-2019,\x01b,\x01a,G,3", "1-1-2019,A,L,G,12.5\r\r"]
    rows = spark.createDataFrame([("f", i + 2, line) for i, line in enumerate(lines)], "file_name string, line_no int, line string")
    found = {r.line_no: r for r in parse_lines(rows).collect()}
    assert [found[i].price for i in (2, 3, 4)] == [1.0, 2.0, 3.0]
    assert (len(found[2].spices), len(found[3].spices), found[4].spices, found[4].location) == (6000, 1_000_000, "\x01b", "\x01a")
    assert found[5].reason == "bad price"
