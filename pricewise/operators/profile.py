"""Data-quality profiling: column profiles, variance screens, duplicates and rare groups.

Each profile is a single aggregate over the table (one scan, one partial/final
aggregate), turned into one row per column with ``unpivot``. Exact distinct counts use
``count_distinct``, which Spark plans as an expand-and-aggregate across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from pricewise.functions.columns import clean_number

# Rows of a large table that one task counts at once.
ROWS_PER_TASK = 1 << 19


def _missing(df: DataFrame, name: str):
    c = F.col(name)
    if isinstance(df.schema[name].dataType, NumericType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _present(df: DataFrame, name: str):
    c = F.col(name)
    if isinstance(df.schema[name].dataType, NumericType):
        return F.when(~F.isnan(c), c)
    return c


def _type_name(t) -> str:
    """Simple type name; timestamps with or without a time zone are both ``timestamp``."""
    name = t.simpleString()
    return "timestamp" if name == "timestamp_ntz" else name


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, type, non-NULL, NULL (and NaN) and blank counts, the
    share missing, and the exact number of distinct present values.

    Blanks are ``''`` for text and ``0`` for numbers (what comparing a number with ``''``
    does in a loosely typed database); other types have no blank count.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(_missing(df, f.name)).alias(f"_nulls_{i}"))
        if isinstance(f.dataType, StringType):
            blank = F.count_if(F.col(f.name) == "")
        elif isinstance(f.dataType, NumericType):
            blank = F.count_if(F.col(f.name) == 0)
        else:
            blank = F.lit(None).cast("bigint")
        aggs.append(blank.alias(f"_blanks_{i}"))
        aggs.append(F.count_distinct(_present(df, f.name)).alias(f"_distinct_{i}"))
    wide = df.agg(*aggs)
    rows = F.col("_rows")
    entries = []
    for i, f in enumerate(fields):
        nulls = F.col(f"_nulls_{i}").cast("bigint")
        entries.append(F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(_type_name(f.dataType)).alias("data_type"),
            (rows - nulls).cast("bigint").alias("non_null"),
            nulls.alias("nulls"),
            F.when(rows > 0, F.lit(100.0) * nulls / rows).alias("null_pct"),
            F.col(f"_blanks_{i}").cast("bigint").alias("blanks"),
            F.col(f"_distinct_{i}").cast("bigint").alias("distinct_values"),
        ))
    return wide.select(F.inline(F.array(*entries)))


def missing_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Missing (NULL or NaN) count per column and its percentage of all rows."""
    cols = list(cols or df.columns)
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)])
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").cast("bigint").alias("missing"),
                 F.when(F.col("_rows") > 0, 100.0 * F.col(f"_m{i}") / F.col("_rows"))
                 .alias("missing_pct"))
        for i, c in enumerate(cols)
    ]
    return wide.select(F.inline(F.array(*entries)))


def blank_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column, values equal to ``''`` (text) or ``0`` (numbers)."""
    cols = list(cols or df.columns)
    exprs = []
    for i, c in enumerate(cols):
        is_text = isinstance(df.schema[c].dataType, StringType)
        exprs.append(F.count_if(F.col(c) == ("" if is_text else 0)).alias(f"_b{i}"))
    wide = df.agg(*exprs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_b{i}").cast("bigint").alias("blanks"))
               for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*entries)))


# Leading number of a text value, as a loosely typed database reads text in arithmetic.
LEADING_NUMBER = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?"


def variance_screen(df: DataFrame, cols: Sequence[str] | None = None, threshold: float = 0.0,
                    as_written: bool = False) -> DataFrame:
    """Flag columns with zero or near-zero variance.

    Numbers get their population variance over present values; text gets a NULL variance
    and is screened on its number of distinct values alone. ``as_written=True`` gives text
    the variance of its leading numbers instead, a value without one counting as 0.
    """
    cols = list(cols or df.columns)
    exprs = []
    for i, c in enumerate(cols):
        numeric = isinstance(df.schema[c].dataType, NumericType)
        present = clean_number(c) if numeric else F.col(c)
        if numeric:
            var = F.var_pop(present)
        elif as_written:
            lead = F.regexp_extract(F.col(c), LEADING_NUMBER, 0).try_cast("double")
            var = F.var_pop(F.when(F.col(c).isNotNull(), F.coalesce(lead, F.lit(0.0))))
        else:
            var = F.lit(None).cast("double")
        exprs += [var.alias(f"_v{i}"), F.count_distinct(present).alias(f"_d{i}")]
    wide = df.agg(*exprs)
    entries = []
    for i, c in enumerate(cols):
        v, d = F.col(f"_v{i}"), F.col(f"_d{i}").cast("bigint")
        constant = (d <= 1) | (v.isNotNull() & (v <= F.lit(threshold)))
        entries.append(F.struct(F.lit(c).alias("column_name"), v.alias("variance"),
                                d.alias("distinct_values"), constant.alias("constant")))
    return wide.select(F.inline(F.array(*entries)))


def distinct_count(df: DataFrame, cols: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """One row: the exact number of distinct non-NULL values of each column."""
    names = list(names or cols)
    return df.agg(*[F.count_distinct(c).cast("bigint").alias(n) for c, n in zip(cols, names)])


def distinct_values(df: DataFrame, col: str, where=None) -> DataFrame:
    """The distinct non-NULL values of ``col`` (optionally among rows matching ``where``)."""
    rows = df if where is None else df.where(where)
    return rows.select(col).where(F.col(col).isNotNull()).distinct()


def row_count(df: DataFrame, where=None, name: str = "rows") -> DataFrame:
    """One row: the number of rows, or of rows matching ``where``."""
    if where is None:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))
    return df.agg(F.count_if(where).cast("bigint").alias(name))


def deal_rows(df: DataFrame, cols: Sequence[str], rows: int = ROWS_PER_TASK) -> DataFrame:
    """Bring rows that are equal in ``cols`` together, in parts of about ``rows`` rows.

    Rows of a large table are mostly different, so counting them before a shuffle only fills memory. Dealt first, by their
    text and time columns, they take the same memory in a task however large the table is, and a ``groupBy`` on ``cols`` needs
    no further shuffle. Small tables stay as they are.
    """
    plain = [c for c in cols if df.schema[c].dataType.typeName() not in ("double", "float")]
    parts = -(-df.count() // rows) if len(plain) > 1 else 1
    return df.repartition(parts, *plain) if parts > 1 else df


def count_copies(df: DataFrame, cols: Sequence[str], rows: int = ROWS_PER_TASK) -> DataFrame:
    """The distinct combinations of ``cols`` with their number of ``_copies`` (NULL equals NULL)."""
    return deal_rows(df, cols, rows).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_counts(df: DataFrame, cols: Sequence[str], min_copies: int = 2,
                     name: str = "copies") -> DataFrame:
    """Value combinations occurring at least ``min_copies`` times (NULL is a value)."""
    copies = count_copies(df, cols).where(F.col("_copies") >= min_copies)
    return copies.select(*cols, F.col("_copies").cast("bigint").alias(name))


def rare_groups(df: DataFrame, cols: Sequence[str], min_count: int = 30, name: str = "rows") -> DataFrame:
    """Groups (NULL a group of its own) with fewer than ``min_count`` rows."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).cast("bigint").alias(name)).where(
        F.col(name) < min_count
    )


def drop_rare_groups(df: DataFrame, cols: Sequence[str], min_count: int = 30) -> DataFrame:
    """Delete every row of a group with fewer than ``min_count`` rows.

    Rows whose key has a NULL never match an equality, so they stay. The anti join side
    is one row per rare group; adaptive execution broadcasts it when it is small.
    """
    rare = rare_groups(df, cols, min_count).select(*cols)
    return df.join(rare, list(cols), "left_anti")


def drop_all_duplicates(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Keep only rows whose ``cols`` combination occurs exactly once (NULL equals NULL).

    When ``cols`` covers every column, the result is the rows with one copy; otherwise a count per key is joined back.
    """
    cols = list(cols or df.columns)
    if set(cols) == set(df.columns):
        counted = count_copies(df, cols)
        return counted.where(F.col("_copies") == 1).select(*df.columns)
    keys = count_copies(df, cols).where(F.col("_copies") == 1)
    return df.join(keys.drop("_copies"), [df[c].eqNullSafe(keys[c]) for c in cols], "left_semi")


def flag_duplicates(df: DataFrame, cols: Sequence[str], order_by: Sequence[str], out: str = "is_duplicate") -> DataFrame:
    """Mark each row after the first of its ``cols`` combination (NULL equals NULL), the
    first being the smallest in ``order_by`` order (ascending, NULL first).

    A window partitioned by ``cols`` would sort a combination holding a third of all rows
    in one task. Instead, each combination's first row is a ``min`` over the ordering columns and
    then the remaining columns. Equal rows are counted together, less one for each first row, and what is left is
    expanded into copies in bounded chunks. Copies of a row are identical, so which copy stays
    unmarked is immaterial.
    """
    from pricewise.operators.ranking import expand_runs

    cols, order_by = list(cols), list(order_by)
    names = df.columns
    rest = [c for c in names if c not in cols and c not in order_by]
    rows = deal_rows(df, cols)
    firsts = rows.groupBy(*cols).agg(F.min(F.struct(*order_by, *rest)).alias("_first")).select(
        *[F.col(c) if c in cols else F.col(f"_first.{c}").alias(c) for c in names])
    signed = rows.withColumn("_copies", F.lit(1)).unionByName(firsts.withColumn("_copies", F.lit(-1)))
    extra = signed.groupBy(*names).agg(F.sum("_copies").alias("_extra")).where(F.col("_extra") > 0)
    copies = expand_runs(extra.withColumn("_from", F.lit(0).cast("bigint")), "_from", "_extra", "_copy")
    return firsts.withColumn(out, F.lit(False)).unionByName(copies.select(*names, F.lit(True).alias(out)))
