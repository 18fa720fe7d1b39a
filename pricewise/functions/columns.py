"""Column-level building blocks: missing numbers, period parsing, labels, normal quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Day-month-year period text: one or two digit day and month, a four digit year, nothing else.
PERIOD_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_number(c: str | Column) -> Column:
    """The value with NaN turned into NULL, so aggregates and orderings ignore it."""
    x = _col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x.cast("double"))


def is_present(c: str | Column) -> Column:
    """True when a number is neither NULL nor NaN."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)


def parse_period(c: str | Column) -> Column:
    """Parse ``d-M-yyyy`` period text into a date; other layouts and impossible dates give NULL."""
    x = _col(c)
    return F.when(x.rlike(PERIOD_PATTERN), F.try_to_date(x, "d-M-yyyy"))


def broken_columns(required: Sequence[str], lengths: dict[str, int]) -> Column:
    """The names of the ``required`` columns that are NULL or hold more characters than ``lengths`` allows."""
    too_long = {c: F.length(c) > n for c, n in lengths.items()}
    return F.array_compact(F.array(*[F.when(F.col(c).isNull() | too_long.get(c, F.lit(False)), F.lit(c)) for c in required]))


def month_label(date_col: str | Column) -> Column:
    """Three-letter English month name (``Jan`` .. ``Dec``) of a date."""
    return F.date_format(_col(date_col), "MMM")


def null_safe_join_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column | None:
    """Equality on every key where NULL matches NULL, as GROUP BY treats it."""
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond


def _poly(coeffs: Sequence[float], r: Column) -> Column:
    """Horner evaluation of ``coeffs[0] + coeffs[1] r + ...``."""
    acc = F.lit(coeffs[-1])
    for a in reversed(coeffs[:-1]):
        acc = acc * r + F.lit(a)
    return acc


# Coefficients of Wichura's algorithm AS 241 (PPND16, Applied Statistics 37, 1988) for the
# standard normal quantile, in ascending powers: central region (a / b), intermediate tail
# (c / d) and far tail (e / f).
AS241_A = (3.387132872796366608, 133.14166789178437745, 1971.5909503065514427,
           13731.693765509461125, 45921.953931549871457, 67265.770927008700853,
           33430.575583588128105, 2509.0809287301226727)
AS241_B = (1.0, 42.313330701600911252, 687.1870074920579083, 5394.1960214247511077,
           21213.794301586595867, 39307.89580009271061, 28729.085735721942674,
           5226.495278852545925)
AS241_C = (1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055,
           3.64784832476320460504, 1.27045825245236838258, 0.24178072517745061177,
           0.0227238449892691845833, 7.7454501427834140764e-4)
AS241_D = (1.0, 2.05319162663775882187, 1.6763848301838038494, 0.68976733498510000455,
           0.14810397642748007459, 0.0151986665636164571966, 5.475938084995344946e-4,
           1.05075007164441684324e-9)
AS241_E = (6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358,
           0.29656057182850489123, 0.026532189526576123093, 0.0012426609473880784386,
           2.71155556874348757815e-5, 2.01033439929228813265e-7)
AS241_F = (1.0, 0.59983220655588793769, 0.13692988092273580531, 0.0148753612908506148525,
           7.868691311456132591e-4, 1.8463183175100546818e-5, 1.4215117583164458887e-7,
           2.04426310338993978564e-15)


def inv_norm_cdf(p: str | Column) -> Column:
    """Standard normal quantile of ``p`` in (0, 1), as a JVM-side expression (AS 241)."""
    p = _col(p)
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _poly(AS241_A, r_central) / _poly(AS241_B, r_central)
    r_tail = F.sqrt(-F.log(F.least(p, F.lit(1.0) - p)))
    near = _poly(AS241_C, r_tail - F.lit(1.6)) / _poly(AS241_D, r_tail - F.lit(1.6))
    far = _poly(AS241_E, r_tail - F.lit(5.0)) / _poly(AS241_F, r_tail - F.lit(5.0))
    tail = F.when(r_tail <= F.lit(5.0), near).otherwise(far)
    signed_tail = F.when(q < 0, -tail).otherwise(tail)
    return (
        F.when((p <= 0) | (p >= 1) | p.isNull(), F.lit(None).cast("double"))
        .when(F.abs(q) <= F.lit(0.425), central)
        .otherwise(signed_tail)
    )
