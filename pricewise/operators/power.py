"""Box-Cox and Yeo-Johnson power transforms with maximum-likelihood fits.

The profile log-likelihood of a power ``l`` is

    L(l) = (l - 1) * J - (n / 2) * ln var_pop(y(l))

with ``J = sum(ln x)`` for Box-Cox (Box and Cox, 1964) and
``J = sum(sign(x) * ln(1 + |x|))`` for Yeo-Johnson (Yeo and Johnson, 2000). A fit
evaluates a grid of candidate powers in one Spark aggregate (one ``var_pop`` per
candidate, computed with Spark's numerically stable moment merge), then narrows the
grid around the best candidate and repeats. Only the few candidate scores reach the
driver.

Box-Cox is evaluated on centred logs: with ``u = ln x - c``,
``var(y(l)) = exp(2 l c) * var(expm1(l u) / l)``, which never overflows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Search: a coarse grid over the start interval, moved and widened until it encloses the best
# point, narrower grids around that down to steps of FINEST, then one parabolic step.
START_INTERVAL = (-5.0, 5.0)
COARSE = 21
FINE = 9
FINEST = 0.01


def boxcox_column(x: Column, lmbda: Column | float) -> Column:
    """``(x^l - 1) / l`` (``ln x`` at ``l = 0``) for positive ``x``; NULL otherwise."""
    lm = F.lit(lmbda) if isinstance(lmbda, (int, float)) else lmbda
    body = F.when(lm == 0, F.log(x)).otherwise(F.expm1(lm * F.log(x)) / lm)
    return F.when((x > 0) & lm.isNotNull(), body)


def yeojohnson_column(x: Column, lmbda: Column | float) -> Column:
    """The Yeo-Johnson transform of ``x`` at power ``l``; NULL when ``l`` is NULL."""
    lm = F.lit(lmbda) if isinstance(lmbda, (int, float)) else lmbda
    pos = F.when(lm == 0, F.log1p(x)).otherwise(F.expm1(lm * F.log1p(x)) / lm)
    two = F.lit(2.0) - lm
    neg = F.when(two == 0, -F.log1p(-x)).otherwise(-F.expm1(two * F.log1p(-x)) / two)
    return F.when(lm.isNull() | x.isNull(), F.lit(None).cast("double")).when(x >= 0, pos).otherwise(neg)


def _boxcox_logvar(u: Column, lm: float) -> Column:
    """``var_pop`` of the centred Box-Cox values at power ``lm`` (aggregate)."""
    if lm == 0.0:
        return F.var_pop(u)
    return F.var_pop(F.expm1(F.lit(lm) * u) / F.lit(lm))


class _Fit:
    """Shared grid search; subclasses define the per-candidate variance aggregate."""

    def __init__(self, values: DataFrame, x: str):
        self.values = values
        self.x = x

    def summary(self) -> dict:
        raise NotImplementedError

    def variance_exprs(self, lambdas: list[float]) -> list[Column]:
        raise NotImplementedError

    def log_variance(self, lm: float, var: float | None) -> float | None:
        raise NotImplementedError

    def score(self, lm: float, logvar: float | None) -> float | None:
        if logvar is None:
            return None
        return (lm - 1.0) * self.j - 0.5 * self.n * logvar

    def evaluate(self, lambdas: list[float]) -> list[tuple[float, float | None]]:
        row = self.values.agg(*self.variance_exprs(lambdas)).first()
        out = []
        for i, lm in enumerate(lambdas):
            out.append((lm, self.score(lm, self.log_variance(lm, row[i]))))
        return out

    def _best(self, grid: list[float]) -> tuple[float, float] | None:
        scored = [s for s in self.evaluate(grid) if s[1] is not None and math.isfinite(s[1])]
        self.last = dict(scored)
        return max(scored, key=lambda s: s[1]) if scored else None

    def fit(self) -> tuple[int, float | None, float | None]:
        """Coarse grid, widened while the best power sits on an end, then narrower grids
        around the best, then the vertex of the parabola through the last best three."""
        info = self.summary()
        self.n, self.j = info["n"], info["j"]
        if self.n is None or self.n < 2 or info["distinct"] is None or info["distinct"] < 2:
            return (self.n or 0, None, None)
        lo, hi = START_INTERVAL
        step = (hi - lo) / (COARSE - 1)
        best, direction = None, 0
        while True:
            grid = [lo + i * step for i in range(COARSE)]
            found = self._best(grid)
            if found is None:
                break
            best = found
            side = (best[0] == grid[-1]) - (best[0] == grid[0])
            if side == 0 or side == -direction:  # turning back, the best point lies within a step of this end
                break
            direction, width = side, 2 * (hi - lo)
            lo, hi = (hi, hi + width) if side > 0 else (lo - width, lo)
            step = (hi - lo) / (COARSE - 1)
        if best is None:
            return (self.n, None, None)
        while step > FINEST:
            fine = step / (FINE // 2)
            grid = [best[0] + (i - FINE // 2) * fine for i in range(FINE)]
            cand = self._best(grid)
            if cand is not None and cand[1] >= best[1]:
                best = cand
            step = fine
        # Parabolic step through the best point and its two neighbours on the last grid.
        near = sorted(self.last)
        f0 = f2 = None
        if best[0] in self.last:
            i = near.index(best[0])
            if 0 < i < len(near) - 1:
                f0, f2 = self.last[near[i - 1]], self.last[near[i + 1]]
        f1 = best[1]
        if f0 is not None and f2 is not None:
            denom = f0 - 2.0 * f1 + f2
            if denom < 0:
                vertex = best[0] + 0.5 * step * (f0 - f2) / denom
                cand = self.evaluate([vertex])[0]
                if cand[1] is not None and cand[1] >= best[1]:
                    best = cand
        return (self.n, best[0], best[1])


class BoxCoxFit(_Fit):
    def summary(self) -> dict:
        x = F.col(self.x)
        row = self.values.agg(
            F.count(x).alias("n"), F.sum(F.log(x)).alias("j"), F.avg(F.log(x)).alias("c"),
            F.min(x).alias("lo"), F.max(x).alias("hi"),
        ).first()
        self.c = row["c"]
        distinct = None if row["n"] == 0 else (1 if row["lo"] == row["hi"] else 2)
        self.u = F.log(x) - F.lit(self.c if self.c is not None else 0.0)
        return {"n": row["n"], "j": row["j"], "distinct": distinct}

    def variance_exprs(self, lambdas):
        return [_boxcox_logvar(self.u, lm).alias(f"_v{i}") for i, lm in enumerate(lambdas)]

    def log_variance(self, lm, var):
        if var is None or var <= 0:
            return None
        return 2.0 * lm * self.c + math.log(var)


class YeoJohnsonFit(_Fit):
    def summary(self) -> dict:
        x = F.col(self.x)
        row = self.values.agg(
            F.count(x).alias("n"),
            F.sum(F.signum(x) * F.log1p(F.abs(x))).alias("j"),
            F.min(x).alias("lo"), F.max(x).alias("hi"),
        ).first()
        distinct = None if row["n"] == 0 else (1 if row["lo"] == row["hi"] else 2)
        return {"n": row["n"], "j": row["j"], "distinct": distinct}

    def variance_exprs(self, lambdas):
        x = F.col(self.x)
        return [F.var_pop(yeojohnson_column(x, float(lm))).alias(f"_v{i}") for i, lm in enumerate(lambdas)]

    def log_variance(self, lm, var):
        if var is None or var <= 0 or not math.isfinite(var):
            return None
        return math.log(var)


def fit_boxcox(df: DataFrame, value: str) -> tuple[int, float | None, float | None]:
    """``(n, lambda, loglik)`` over the positive values of ``value``."""
    x = F.col(value)
    values = df.select(x.cast("double").alias(value)).where(x > 0)
    return BoxCoxFit(values, value).fit()


def fit_yeojohnson(df: DataFrame, value: str) -> tuple[int, float | None, float | None]:
    """``(n, lambda, loglik)`` over the present values of ``value``."""
    x = F.col(value)
    values = df.select(x.cast("double").alias(value)).where(x.isNotNull() & ~F.isnan(x))
    return YeoJohnsonFit(values, value).fit()


def fit_frame(df: DataFrame, fit: tuple[int, float | None, float | None]) -> DataFrame:
    """A one-row DataFrame ``(n, lambda, loglik)`` for a fit result."""
    spark = df.sparkSession
    return spark.createDataFrame([fit], "n bigint, lambda double, loglik double")
