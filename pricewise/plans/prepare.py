"""The price preparation job: from raw price rows to a cleaned, banded, normalised table.

Steps, in order:

1. drop every row whose five values occur more than once (NULL equals NULL);
2. fit Tukey fences on the price (exact quartiles) and cap prices to them;
3. band the capped price: low up to its first quartile, medium up to its mean, else high;
4. fill gaps: price with its median, capped price with its mean, location and band with
   their most frequent value (ties to the smallest);
5. min-max normalise the filled capped price;
6. parse the period text into a date.

Fences and band edges are fitted after removing repeats and before filling. The kept
rows are checkpointed once (the shared ``spark.checkpoint.dir``), so the three small
fitting rounds re-read that copy instead of repeating the deduplication shuffle, and a
lost executor recovers from the checkpoint. Fitted values return to the driver as one
row per round and are applied as literals, so the final projection is a single
whole-stage-codegen pass with no join.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.functions.columns import parse_period
from pricewise.operators.features import STAT_LABELS
from pricewise.operators.profile import drop_all_duplicates
from pricewise.operators.ranking import order_statistics
from pricewise.session import materialize, output_path
from pricewise.sources.stored_tables import read_stored, replace_stored
from pricewise.sources.tables import price_rows

PREPARED_COLUMNS = ("month_yr", "spices", "location", "grade", "price", "price_capped",
                    "price_band", "price_norm", "price_date")
FENCE_K = 1.5
# Name of the stored record of fitted values.
FIT = "preparation_fit"


@dataclass
class PreparationParameters:
    """Values fitted by a preparation run; enough to audit it or apply it again."""

    rows_kept: int
    q1: float | None
    q3: float | None
    lo: float | None
    hi: float | None
    capped_min: float | None
    capped_q1: float | None
    capped_mean: float | None
    capped_max: float | None
    price_median: float | None
    location_mode: str | None
    band_mode: str | None
    norm_min: float | None
    norm_max: float | None

    SCHEMA = ("rows_kept bigint, q1 double, q3 double, lo double, hi double, capped_min double, "
              "capped_q1 double, capped_mean double, capped_max double, price_median double, "
              "location_mode string, band_mode string, norm_min double, norm_max double")

    def as_columns(self) -> list[Column]:
        types = dict(item.split() for item in self.SCHEMA.split(", "))
        return [F.lit(getattr(self, f.name)).cast(types[f.name]).alias(f.name) for f in fields(self)]


def _lit(v) -> Column:
    return F.lit(v).cast("double") if v is None or isinstance(v, float) else F.lit(v)


def _clip(v: float | None, lo: float | None, hi: float | None) -> float | None:
    if v is None or lo is None or hi is None:
        return v
    return min(max(v, lo), hi)


def _interpolate(a: float | None, b: float | None, n: int, p: float) -> float | None:
    if a is None or b is None:
        return None
    pos = (n - 1) * p
    frac = pos - int(pos)
    return a if frac == 0 else a + (b - a) * frac


def unique_rows(df: DataFrame) -> DataFrame:
    """The five price columns of rows that occur exactly once (NaN price counted as NULL)."""
    return drop_all_duplicates(price_rows(df))


def _mode_of(df: DataFrame, column: str) -> Column:
    """Aggregate: most frequent non-NULL value of a pre-counted table, ties to the smallest."""
    return F.min_by(F.col(column), F.struct(-F.col("_freq"), F.col(column)))


def fit_parameters(kept: DataFrame, as_written: bool = False) -> PreparationParameters:
    """Fit every preparation value on the kept (deduplicated, unfilled) rows."""
    # Pass 1: row count, price extremes and the location mode in one aggregate over a
    # per-location count; exact price order statistics from distributed offsets.
    per_location = kept.groupBy("location").agg(
        F.count(F.lit(1)).alias("_freq"), F.min("price").alias("_min"), F.max("price").alias("_max"))
    r1 = per_location.agg(
        F.sum("_freq").alias("rows"), F.min("_min").alias("min"), F.max("_max").alias("max"),
        F.min_by(F.col("location"), F.when(F.col("location").isNotNull(),
                 F.struct(-F.col("_freq"), F.col("location")))).alias("location_mode"),
    ).first()
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    ranks = {}
    for name, p in probs.items():
        ranks[f"{name}_a"] = lambda n, p=p: F.floor((n - 1).cast("double") * F.lit(p))
        ranks[f"{name}_b"] = lambda n, p=p: F.ceil((n - 1).cast("double") * F.lit(p))
    os = order_statistics(kept, "price", ranks).first()
    n = os["n"] or 0
    q = {name: _interpolate(os[f"{name}_a"], os[f"{name}_b"], n, p) for name, p in probs.items()}
    q1, q3 = q["q1"], q["q3"]
    lo = hi = None
    if q1 is not None and q3 is not None:
        lo, hi = q1 - FENCE_K * (q3 - q1), q3 + FENCE_K * (q3 - q1)
    capped_min, capped_max = _clip(r1["min"], lo, hi), _clip(r1["max"], lo, hi)
    capped_q1 = _interpolate(_clip(os["q1_a"], lo, hi), _clip(os["q1_b"], lo, hi), n, 0.25)

    # Pass 2: the mean of the capped price.
    capped = cap_column(F.col("price"), lo, hi)
    capped_mean = kept.agg(F.avg(capped).alias("m")).first()["m"]

    # Pass 3: the most frequent band.
    band = band_column(capped, capped_q1, capped_mean, capped_min if as_written else None)
    band_counts = kept.select(band.alias("_band")).where(F.col("_band").isNotNull()).groupBy("_band").agg(
        F.count(F.lit(1)).alias("_freq"))
    band_mode = band_counts.agg(_mode_of(band_counts, "_band").alias("m")).first()["m"]
    return PreparationParameters(
        rows_kept=int(r1["rows"] or 0), q1=q1, q3=q3, lo=lo, hi=hi,
        capped_min=capped_min, capped_q1=capped_q1, capped_mean=capped_mean, capped_max=capped_max,
        price_median=q["median"], location_mode=r1["location_mode"], band_mode=band_mode,
        norm_min=capped_min if capped_mean is not None else None,
        norm_max=capped_max if capped_mean is not None else None,
    )


def cap_column(x: Column, lo: float | None, hi: float | None) -> Column:
    """Clip to the fitted fences; NULL stays NULL."""
    return F.when(x > _lit(hi), _lit(hi)).when(x < _lit(lo), _lit(lo)).otherwise(x)


def band_column(capped: Column, q1: float | None, mean: float | None,
                unbanded_min: float | None = None) -> Column:
    """low up to ``q1``, medium up to ``mean``, high above; NULL stays NULL.

    With ``unbanded_min`` set, values at or below it get no band, as a bin that is open
    at the minimum leaves them.
    """
    low, medium, high = STAT_LABELS
    expr = F.when(capped.isNull(), F.lit(None).cast("string"))
    if unbanded_min is not None:
        expr = expr.when(capped <= _lit(unbanded_min), F.lit(None).cast("string"))
    return expr.when(capped <= _lit(q1), F.lit(low)).when(capped <= _lit(mean), F.lit(medium)).otherwise(F.lit(high))


def apply_parameters(kept: DataFrame, p: PreparationParameters, as_written: bool = False) -> DataFrame:
    """The prepared rows: one projection over the kept rows with the fitted literals."""
    capped = cap_column(F.col("price"), p.lo, p.hi)
    band = band_column(capped, p.capped_q1, p.capped_mean, p.capped_min if as_written else None)
    filled_capped = F.coalesce(capped, _lit(p.capped_mean))
    if p.norm_min is not None and p.norm_max is not None and p.norm_max > p.norm_min:
        norm = (filled_capped - _lit(p.norm_min)) / _lit(p.norm_max - p.norm_min)
    else:
        norm = F.lit(None).cast("double")
    return kept.select(
        "month_yr", "spices",
        F.coalesce(F.col("location"), F.lit(p.location_mode).cast("string")).alias("location"),
        "grade",
        F.coalesce(F.col("price"), _lit(p.price_median)).alias("price"),
        filled_capped.alias("price_capped"),
        F.coalesce(band, F.lit(p.band_mode).cast("string")).alias("price_band"),
        norm.alias("price_norm"),
        parse_period("month_yr").alias("price_date"),
    )


def prepare(df: DataFrame, as_written: bool = False) -> tuple[DataFrame, PreparationParameters]:
    """Prepared rows and the fitted parameters for a table with the five price columns."""
    prepared, params, _ = _prepare_with_kept(df, as_written)
    return prepared, params


def _prepare_with_kept(df: DataFrame, as_written: bool = False):
    kept = materialize(unique_rows(df))
    params = fit_parameters(kept, as_written)
    return apply_parameters(kept, params, as_written), params, kept


def stored_fit(history: DataFrame, source: str) -> PreparationParameters:
    """The values fitted on ``history``, from the table ``preparation_fit`` of ``source`` if it was made from the same rows, else fitted and stored."""
    spark = history.sparkSession
    rows, content = history.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*history.columns).cast("decimal(38,0)")).cast("string")).first()
    known = read_stored(spark, source, FIT)
    found = known.where((F.col("rows") == rows) & F.col("content").eqNullSafe(F.lit(content))).first() if known is not None else None
    if found is None:
        params = fit_parameters(materialize(unique_rows(history)))
        record = spark.createDataFrame([(*astuple(params), rows, content)], f"{PreparationParameters.SCHEMA}, rows bigint, content string")
        found = replace_stored(record.coalesce(1), source, FIT).first()
    return PreparationParameters(**{f.name: found[f.name] for f in fields(PreparationParameters)})


def parameters_frame(kept: DataFrame, params: PreparationParameters) -> DataFrame:
    """The parameters as a one-row DataFrame (built on the kept rows' plan)."""
    return kept.limit(1).groupBy().agg(F.count(F.lit(1)).alias("_one")).select(*params.as_columns())


def write_prepared(prepared: DataFrame, path: str) -> DataFrame:
    """Replace the prepared table at ``path`` (Parquet, no index column) and read it back."""
    prepared.select(*PREPARED_COLUMNS).write.mode("overwrite").parquet(path)
    return prepared.sparkSession.read.parquet(path)


__all__ = [
    "PREPARED_COLUMNS",
    "PreparationParameters",
    "apply_parameters",
    "fit_parameters",
    "parameters_frame",
    "prepare",
    "unique_rows",
    "write_prepared",
]


# Prepared tables stored in this process, by input snapshot: the table's path, its
# parameters and the checkpointed deduplicated rows it was built from.
_STORED: dict[tuple, tuple[str, PreparationParameters, DataFrame]] = {}


def input_snapshot(df: DataFrame) -> tuple:
    """Identity of the files behind ``df``: path, size and modification time of each."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for f in sorted(df.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(f)
        status = path.getFileSystem(conf).getFileStatus(path)
        entries.append((f, status.getLen(), status.getModificationTime()))
    return tuple(entries)


def stored_prepared(df: DataFrame) -> tuple[DataFrame, PreparationParameters]:
    """The prepared table for the rows of ``df``, stored once per input snapshot.

    Reports built on the prepared rows read the stored table instead of repeating the
    deduplication and the fits; a change to any input file (size or modification time)
    makes a new snapshot and a new preparation.
    """
    spark = df.sparkSession
    key = (spark.sparkContext.applicationId, input_snapshot(df))
    if key not in _STORED:
        prepared, params, kept = _prepare_with_kept(df)
        path = output_path(spark, "prepared_prices")
        write_prepared(prepared, path)
        _STORED[key] = (path, params, kept)
    path, params, _ = _STORED[key]
    return spark.read.parquet(path), params


def stored_unique_rows(df: DataFrame) -> DataFrame:
    """The checkpointed deduplicated rows behind the stored prepared table of ``df``."""
    stored_prepared(df)
    key = (df.sparkSession.sparkContext.applicationId, input_snapshot(df))
    return _STORED[key][2]
