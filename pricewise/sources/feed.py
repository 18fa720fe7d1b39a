"""The landed CSV price feed: text lines plus a manifest of files.

Each landed file arrives as rows of ``(file_name, line_no, line, landed_at)``; the manifest
lists ``(file_name, landed_at, declared_lines)``. Parsing is done entirely with Spark SQL
string functions, so it runs inside whole-stage code generation on the executors:

- one trailing carriage return is removed, line 1 (the header) and empty lines are skipped;
- fields are split on commas outside double quotes, a quoted field loses its enclosing
  quotes and doubled quotes become one;
- a line loads when it has exactly five fields and its price is missing (empty, ``NA``,
  ``N/A``, ``NaN``, ``null``) or a plain decimal; everything else is rejected with a reason.

Only lines of files listed in the manifest are considered, and a line delivered several
times counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stand-ins while a line is split: for a comma outside quotes, and for the first character of that mark itself.
FIELD_MARK, PLAIN_MARK = "\x01b", "\x01a"
# Price text that means "no price" once surrounding spaces are trimmed.
MISSING_PRICE_TOKENS = ("", "NA", "N/A", "NaN", "null")
# Optional sign, digits, and an optional decimal point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
FIELD_NAMES = ("month_yr", "spices", "location", "grade", "price")

REASON_QUOTE = "unbalanced quote"
REASON_FIELDS = "field count"
REASON_PRICE = "bad price"

PARSED_COLUMNS = ("file_name", "line_no", "month_yr", "spices", "location", "grade", "price")


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes and turn doubled quotes into one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    body = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(body, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """The fields of a line, split at commas outside double quotes, in time linear in its length."""
    pieces = F.split(F.replace(line, F.lit(FIELD_MARK[0]), F.lit(PLAIN_MARK)), '"', -1)
    marked = F.transform(pieces, lambda x, i: F.when(i % 2 == 0, F.replace(x, F.lit(","), F.lit(FIELD_MARK))).otherwise(x))
    fields = F.split(F.array_join(marked, '"'), FIELD_MARK, -1)
    return F.transform(fields, lambda x: F.replace(x, F.lit(PLAIN_MARK), F.lit(FIELD_MARK[0])))


def _quote_count(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse feed lines into typed fields and an outcome.

    Input: rows with ``file_name``, ``line_no`` and ``line``. Output: the same rows minus
    headers and empty lines, with ``text`` (the line without its carriage return), the five
    parsed fields, and ``reason`` (NULL for a line that loads).
    """
    text = strip_carriage_return(F.col("line"))
    body = lines.select("file_name", "line_no", "line", text.alias("text")).where(
        (F.col("line_no") != 1) & (F.col("text") != "")
    )
    fields = split_fields(F.col("text"))
    staged = body.select(
        "file_name", "line_no", "line", "text",
        fields.alias("_fields"),
        (_quote_count(F.col("text")) % 2 == 1).alias("_odd_quotes"),
    )
    values = [unquote(F.get(F.col("_fields"), i)) for i in range(len(FIELD_NAMES))]
    price_text = F.trim(values[4])
    price_missing = price_text.isin(*MISSING_PRICE_TOKENS)
    price_plain = price_text.rlike(PLAIN_DECIMAL)
    reason = (
        F.when(F.col("_odd_quotes"), F.lit(REASON_QUOTE))
        .when(F.size("_fields") != len(FIELD_NAMES), F.lit(REASON_FIELDS))
        .when(~(price_missing | price_plain), F.lit(REASON_PRICE))
    )
    text_cols = [F.nullif(v, F.lit("")).alias(name) for v, name in zip(values[:4], FIELD_NAMES[:4])]
    price = F.when(price_plain, price_text.try_cast("double")).alias("price")
    return staged.select(
        "file_name", "line_no", "line", *text_cols, price, reason.alias("reason")
    )


def listed_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct ``(file_name, line_no)`` lines of files the manifest lists.

    Repeated deliveries are equal in every column, so one copy of each key is kept. The
    manifest side is one row per file; the semi join lets adaptive execution broadcast it
    while it is small and fall back to a sort-merge join when it is not.
    """
    listed = lines.join(files.select("file_name"), "file_name", "left_semi")
    return listed.dropDuplicates(["file_name", "line_no"])


def load_feed(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Typed price rows of every accepted line of a listed file, keyed by file and line."""
    parsed = parse_lines(listed_lines(lines, files))
    return parsed.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def feed_rejects(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Rejected data lines of listed files, with the stored line text and a reason."""
    parsed = parse_lines(listed_lines(lines, files))
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def split_feed(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parsed lines of listed files with their outcome, for writing both outputs in one pass."""
    return parse_lines(listed_lines(lines, files))


def file_check(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare every manifest file with the lines that landed for it.

    ``found_lines`` counts distinct line numbers after the header; ``complete`` is NULL
    when no count was declared. The line side is reduced to one row per file before the
    join, so the join moves one row per file whatever the file sizes.
    """
    found = (
        lines.where(F.col("line_no") > 1)
        .groupBy("file_name")
        .agg(F.count_distinct("line_no").alias("found_lines"))
    )
    joined = files.join(found, "file_name", "left")
    found_lines = F.coalesce(F.col("found_lines"), F.lit(0)).cast("bigint")
    return joined.select(
        "file_name",
        F.col("declared_lines").cast("int").alias("declared_lines"),
        found_lines.alias("found_lines"),
        F.when(F.col("declared_lines").isNotNull(), found_lines == F.col("declared_lines"))
        .alias("complete"),
    )
