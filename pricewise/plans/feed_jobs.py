"""Jobs over the landed CSV feed: load, quarantine, manifest check, and the end-to-end
preparation from the feed.

Loading writes two outputs from one parse: accepted rows to the typed price table and
rejected lines, with a reason, to a quarantine table. A ledger of loaded files is written
last, so a rerun after a stop loads no file twice and skips none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.plans.prepare import PREPARED_COLUMNS, prepare
from pricewise.session import materialize
from pricewise.sources.feed import PARSED_COLUMNS, feed_rejects, file_check, split_feed
from pricewise.sources.stored_tables import complete_parts, replace_stored, table_home
from pricewise.sources.tables import read_table

TYPED, QUARANTINE, LEDGER = "feed_prices", "feed_rejects", "feed_loaded"


def feed_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The feed lines and the manifest."""
    return read_table(spark, folder, "price_feed_lines"), read_table(spark, folder, "feed_files")


def load_new_files(spark: SparkSession, lines: DataFrame, files: DataFrame, home: str) -> None:
    """Load the listed files whose lines have landed and that the ledger doesn't hold yet.

    One batch goes to the typed table, to the quarantine table and last to the ledger. Readers take only the batches that the
    ledger holds, so a batch that was stopped before its end is as if it had never been, and its files load next time.
    """
    done = complete_parts(spark, f"{home}/{LEDGER}")
    todo = files.join(spark.read.parquet(*done), "file_name", "left_anti") if done else files
    # Fixed first, so that a file that lands meanwhile isn't taken for loaded.
    present = materialize(lines.join(todo, "file_name", "left_semi").select("file_name").distinct())
    if done and present.isEmpty():
        return
    parsed, batch = materialize(split_feed(lines, present)), uuid.uuid4().hex
    parsed.where(F.col("reason").isNull()).select(*PARSED_COLUMNS).write.parquet(f"{home}/{TYPED}/{batch}")
    parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason").write.parquet(f"{home}/{QUARANTINE}/{batch}")
    present.write.parquet(f"{home}/{LEDGER}/{batch}")


def loaded(spark: SparkSession, home: str, table: str) -> DataFrame:
    """All rows of the typed or the quarantine table that belong to finished batches."""
    return spark.read.parquet(*(f"{home}/{table}/{part.rsplit('/', 1)[1]}" for part in complete_parts(spark, f"{home}/{LEDGER}")))


def load_price_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load what has landed since the last run and return the whole typed table.

    Rejected lines go to a quarantine table beside it.
    """
    lines, files = feed_tables(spark, folder)
    home = table_home(spark, folder)
    load_new_files(spark, lines, files, home)
    return loaded(spark, home, TYPED)


def price_feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines of listed files that fail the CSV rules, with a reason."""
    lines, files = feed_tables(spark, folder)
    return feed_rejects(lines, files)


def feed_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every manifest file with the number of lines found and whether it is complete."""
    lines, files = feed_tables(spark, folder)
    return file_check(files, lines)


def prepare_prices_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed, then prepare and store the cleaned price table from its rows."""
    prepared, _ = prepare(load_price_feed(spark, folder).drop("file_name", "line_no"))
    return replace_stored(prepared.select(*PREPARED_COLUMNS), folder, "prepared_feed_prices")


# Reference SQL (DuckDB) for the feed parse: lines of listed files, one per key, split on
# commas outside quotes, unquoted, and checked by the CSV rules.
FEED_PARSE_SQL = r"""
WITH listed AS (
  SELECT DISTINCT l.file_name, l.line_no, l.line
  FROM price_feed_lines l SEMI JOIN feed_files f ON l.file_name = f.file_name
), body AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS text FROM listed
  WHERE line_no <> 1
), split AS (
  SELECT *, regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS f,
         (length(text) - length(replace(text, '"', ''))) % 2 = 1 AS odd
  FROM body WHERE text <> ''
), fields AS (
  SELECT *, list_transform(f, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
             THEN replace(x[2:length(x)-1], '""', '"') ELSE x END) AS v
  FROM split
), checked AS (
  SELECT *, trim(v[5], ' ') AS p,
    CASE WHEN odd THEN 'unbalanced quote' WHEN len(f) <> 5 THEN 'field count'
         WHEN NOT (trim(v[5], ' ') IN ('', 'NA', 'N/A', 'NaN', 'null')
                   OR regexp_full_match(trim(v[5], ' '), '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'bad price'
    END AS reason
  FROM fields
)
"""

LOAD_PRICE_FEED_SQL = FEED_PARSE_SQL + r"""
SELECT file_name, line_no, nullif(v[1], '') AS month_yr, nullif(v[2], '') AS spices,
       nullif(v[3], '') AS location, nullif(v[4], '') AS grade,
       CASE WHEN regexp_full_match(p, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(p AS DOUBLE) END AS price
FROM checked WHERE reason IS NULL
"""

PRICE_FEED_REJECTS_SQL = FEED_PARSE_SQL + r"""
SELECT file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL
"""

FEED_FILE_CHECK_SQL = r"""
SELECT f.file_name, f.declared_lines,
       CAST(coalesce(c.found, 0) AS BIGINT) AS found_lines,
       CASE WHEN f.declared_lines IS NULL THEN NULL ELSE coalesce(c.found, 0) = f.declared_lines END AS complete
FROM feed_files f LEFT JOIN (
  SELECT file_name, count(DISTINCT line_no) AS found FROM price_feed_lines WHERE line_no > 1 GROUP BY file_name
) c ON f.file_name = c.file_name
"""
