"""Imputation, binning, scaling, log and categorical encodings.

Fitted values (fill values, band edges, scaling bounds, category levels) are computed
as small aggregates; the row work is plain Column expressions over them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.functions.columns import clean_number
from pricewise.operators.ranking import exact_quantiles, number_rows
from pricewise.operators.stats import attach, mode_value

# Fixed price bands: left-closed edges and their labels, plus the label for a missing price.
FIXED_EDGES = (100.0, 150.0)
FIXED_LABELS = ("Low", "Medium", "High")
FIXED_MISSING = "Unknown"

# Data-driven bands: labels for (min, q1], (q1, mean] and (mean, max].
STAT_LABELS = ("low", "medium", "high")


def bin_fixed(x: Column, edges: Sequence[float] = FIXED_EDGES, labels: Sequence[str] = FIXED_LABELS,
              default: str = FIXED_MISSING) -> Column:
    """Left-closed bands: ``labels[i]`` for ``edges[i-1] <= x < edges[i]``; missing gives ``default``."""
    expr = F.when(x.isNull(), F.lit(default))
    for edge, label in zip(edges, labels):
        expr = expr.when(x < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[len(edges)]))


def bin_by_edges(x: Column, q1: Column, mean: Column, labels: Sequence[str] = STAT_LABELS,
                 minimum: Column | None = None) -> Column:
    """Right-closed bands at ``q1`` and ``mean``: low up to q1, medium up to the mean, else high.

    With ``minimum`` given, the minimum itself is left unbanded (NULL), as an open
    left edge at the minimum would leave it.
    """
    expr = F.when(x.isNull(), F.lit(None).cast("string"))
    if minimum is not None:
        expr = expr.when(x <= minimum, F.lit(None).cast("string"))
    return expr.when(x <= q1, F.lit(labels[0])).when(x <= mean, F.lit(labels[1])).otherwise(
        F.lit(labels[2])
    )


def minmax_scale(df: DataFrame, value: str, out: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``(x - min) / (max - min)`` per group; NULL for missing x or a constant group."""
    x = clean_number(value)
    bounds = df.groupBy(*by).agg(F.min(x).alias("_min"), F.max(x).alias("_max"))
    rows = attach(df, bounds, by)
    scaled = F.when(F.col("_max") > F.col("_min"),
                    (x - F.col("_min")) / (F.col("_max") - F.col("_min")))
    return rows.withColumn(out, scaled).drop("_min", "_max")


def log_transform(x: Column) -> Column:
    """Natural log; NULL for values that are not positive."""
    return F.when(x > 0, F.log(x))


def impute_median(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Fill missing values with the exact median of the present ones."""
    med = exact_quantiles(df, value, {"_median": 0.5}, by).drop("n")
    rows = attach(df, med, by)
    return rows.withColumn(value, F.coalesce(clean_number(value), F.col("_median"))).drop("_median")


def impute_mean(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Fill missing values with the mean of the present ones."""
    x = clean_number(value)
    mean = df.groupBy(*by).agg(F.avg(x).alias("_mean"))
    return attach(df, mean, by).withColumn(value, F.coalesce(x, F.col("_mean"))).drop("_mean")


def impute_mode(df: DataFrame, column: str) -> DataFrame:
    """Fill NULL with the most frequent present value (ties to the smallest)."""
    m = mode_value(df, column).select(F.col("mode").alias("_mode"))
    return attach(df, m).withColumn(column, F.coalesce(F.col(column), F.col("_mode"))).drop("_mode")


def impute_blanks(df: DataFrame, column: str, as_written: bool = False) -> DataFrame:
    """Replace ``''`` with the most frequent value; NULL stays NULL.

    The mode ignores blanks, so a column whose commonest value is blank still gets a real
    value. ``as_written=True`` lets blanks compete for the mode.
    """
    pool = df if as_written else df.where(F.col(column) != "")
    m = mode_value(pool, column).select(F.col("mode").alias("_mode"))
    filled = F.when(F.col(column) == "", F.col("_mode")).otherwise(F.col(column))
    return attach(df, m).withColumn(column, filled).drop("_mode")


def category_levels(df: DataFrame, cols: Sequence[str]) -> dict[str, list]:
    """Distinct non-NULL values of each column in ascending code-point order, plus whether
    the column holds NULL.

    Levels name the output columns, so they come to the driver.
    """
    counts = df.agg(*[F.max(F.col(c).isNull().cast("int")).alias(f"_n{i}") for i, c in enumerate(cols)]).first()
    levels: dict[str, list] = {}
    exploded = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("_i"), F.col(c).cast("string").alias("_v")) for i, c in enumerate(cols)
    ])).alias("_e")).select("_e._i", "_e._v").where(F.col("_v").isNotNull()).distinct()
    found: dict[int, list[str]] = {i: [] for i in range(len(cols))}
    for row in exploded.collect():
        found[row["_i"]].append(row["_v"])
    for i, c in enumerate(cols):
        values = sorted(found[i], key=lambda s: [ord(ch) for ch in s])
        levels[c] = values + ([None] if counts[f"_n{i}"] else [])
    return levels


def _unique_names(names: Sequence[str]) -> list[str]:
    """Make names unique case-insensitively (Spark resolves column names that way)."""
    seen: dict[str, int] = {}
    out = []
    for n in names:
        key = n.lower()
        if key in seen:
            seen[key] += 1
            n = f"{n}_{seen[key]}"
            key = n.lower()
        seen.setdefault(key, 0)
        out.append(n)
    return out


def level_places(df: DataFrame, levels: dict[str, list]) -> DataFrame:
    """Add ``_level_{n}`` for the n-th column of ``levels``: the place of the row's value among the levels, NULL if absent."""
    for n, (column, values) in enumerate(levels.items()):
        table = df.sparkSession.createDataFrame(list(enumerate(values)), f"_level_{n} int, _value string")
        df = df.join(table, F.col(column).cast("string").eqNullSafe(F.col("_value")), "left").drop("_value")
    return df


def dummies(df: DataFrame, cols: Sequence[str] | None = None, drop_first: bool = False,
            levels: dict[str, list] | None = None) -> DataFrame:
    """Replace each text column by ``{col}_{level}`` 0/1 columns, one per level.

    Levels are sorted; a missing value is all zeros. ``drop_first`` omits the first level.
    """
    if cols is None:
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    cols = list(cols)
    levels = levels or category_levels(df, cols)
    keep = [F.col(c) for c in df.columns if c not in cols]
    names, exprs = [], []
    levels = {c: [v for v in levels[c] if v is not None] for c in cols}
    for n, c in enumerate(cols):
        for place, v in enumerate(levels[c]):
            if place or not drop_first:
                names.append(f"{c}_{v}")
                exprs.append(F.coalesce((F.col(f"_level_{n}") == place).cast("int"), F.lit(0)))
    names = _unique_names([c for c in df.columns if c not in cols] + names)[len(keep):]
    return level_places(df, levels).select(*keep, *[e.alias(n) for e, n in zip(exprs, names)])


def one_hot(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Add one dense 0/1 vector concatenating an indicator block per column.

    Each block has the column's sorted levels, plus a last level for NULL when the column
    holds NULL; every row has exactly one 1.0 per block. Levels are numbered in Spark and joined as a table; only their
    number comes to the driver.
    """
    pairs = F.array(*[F.struct(F.lit(n).alias("_column"), F.col(c).cast("string").alias("_value")) for n, c in enumerate(cols)])
    levels = df.select(F.inline(pairs)).distinct().withColumn("_absent", F.col("_value").isNull())
    places = number_rows(levels, ["_column", "_absent", "_value"], "_place")
    size = places.count()
    rows, parts, after = df, [], F.lit(0)
    zeros = lambda n: F.array_repeat(F.lit(0.0), n.cast("int"))
    for n, c in enumerate(cols):
        own = places.where(F.col("_column") == n).select(F.col("_value").alias("_level"), F.col("_place").alias(f"_place_{n}"))
        rows = rows.join(own, F.col(c).cast("string").eqNullSafe(F.col("_level"))).drop("_level")
        parts += [zeros(F.col(f"_place_{n}") - after), F.array(F.lit(1.0))]
        after = F.col(f"_place_{n}") + 1
    return rows.select(*df.columns, F.concat(*parts, zeros(F.lit(size) - after)).alias(out))
