"""The stored additive model as column expressions.

A model row carries ``first_ds, last_ds, y_scale, k, m, sigma,
interval_width, changepoints, deltas, seasonalities``. For a date ``ds``
with ``t = (ds - first_ds) / (last_ds - first_ds)`` and ``d`` the epoch day:

    trend    = m + k*t + sum_j deltas[j] * max(t - changepoints[j], 0)
    season_s = sum_n beta[2n-2]*sin(2*pi*n*d/period) + beta[2n-1]*cos(2*pi*n*d/period)
    yhat     = y_scale * (trend + sum_s season_s)

The uncertainty band adds to the residual variance the variance of future
slope changes, drawn at the historical rate (one per ``1/S`` of the
training span) with Laplace sizes of scale ``mean(|deltas|)``: a compound
Poisson sum whose variance after ``t > 1`` is ``(2/3) * S * lam^2 * (t-1)^3``.
The slope itself was fitted to ``N`` days with an error variance of
``12 * sigma^2 / N``, which counts with the squared distance from the middle
of the training span. The band is ``yhat +/- z * y_scale * sqrt(sigma^2 +
those)``, ``z`` the two-sided normal quantile of ``interval_width``.

Everything is evaluated in the JVM: the array sums use higher-order
functions over short coefficient arrays, so scoring never leaves Spark.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriescast.functions.dates import epoch_day

TWO_PI = 2.0 * math.pi

# Rational approximation of the standard normal quantile (P. J. Acklam),
# relative error below 1.2e-9. Coefficients of the central region (a, b)
# and of the tails (c, d), highest power first; P_LOW splits the regions.
ACKLAM_A = (-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02, 1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00)
ACKLAM_B = (-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02, 6.680131188771972e01, -1.328068155288572e01)
ACKLAM_C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00, -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00)
ACKLAM_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00)
ACKLAM_P_LOW = 0.02425


def _horner(coeffs: tuple[float, ...], x: Column) -> Column:
    acc = F.lit(coeffs[0])
    for c in coeffs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile(p: Column) -> Column:
    """Inverse standard normal CDF of a probability column (0 < p < 1)."""
    q = p - F.lit(0.5)
    r = q * q
    central = _horner(ACKLAM_A, r) * q / (_horner(ACKLAM_B, r) * r + F.lit(1.0))
    ql = F.sqrt(F.lit(-2.0) * F.log(p))
    low = _horner(ACKLAM_C, ql) / (_horner(ACKLAM_D, ql) * ql + F.lit(1.0))
    qh = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    high = -_horner(ACKLAM_C, qh) / (_horner(ACKLAM_D, qh) * qh + F.lit(1.0))
    return F.when(p < F.lit(ACKLAM_P_LOW), low).when(p > F.lit(1.0 - ACKLAM_P_LOW), high).otherwise(central)


def interval_z(width: Column) -> Column:
    """Two-sided normal quantile for a coverage in (0, 1): 1.959964 for 0.95."""
    return normal_quantile((F.lit(1.0) + width) / F.lit(2.0))


def scaled_time(ds: Column, first_ds: Column, last_ds: Column) -> Column:
    """``t``: 0 at the first training day, 1 at the last."""
    return F.datediff(ds, first_ds).cast("double") / F.datediff(last_ds, first_ds).cast("double")


def trend_scaled(t: Column, k: Column, m: Column, changepoints: Column, deltas: Column) -> Column:
    """Piecewise-linear trend on the scaled axis (before multiplying by ``y_scale``)."""
    hinge = F.aggregate(
        F.zip_with(changepoints, deltas, lambda c, dl: F.coalesce(dl * F.greatest(t - c, F.lit(0.0)), F.lit(0.0))),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )
    return m + k * t + F.coalesce(hinge, F.lit(0.0))


def _one_seasonality(season: Column, d: Column) -> Column:
    beta = season.getField("beta")
    period = season.getField("period")
    orders = F.sequence(F.lit(1), F.greatest(F.floor(F.size(beta) / 2).cast("int"), F.lit(0)))
    orders = F.when(F.size(beta) >= 2, orders).otherwise(F.array().cast("array<int>"))

    def term(acc: Column, n: Column) -> Column:
        angle = F.lit(TWO_PI) * n.cast("double") * d / period
        sin_b = F.coalesce(F.try_element_at(beta, n * 2 - 1), F.lit(0.0))
        cos_b = F.coalesce(F.try_element_at(beta, n * 2), F.lit(0.0))
        return acc + sin_b * F.sin(angle) + cos_b * F.cos(angle)

    return F.aggregate(orders, F.lit(0.0), term)


def seasonal_scaled(seasonalities: Column, d: Column, name: str | None = None) -> Column:
    """Sum of the Fourier terms of all seasonalities (or the one called ``name``), scaled axis."""
    seasons = seasonalities
    if name is not None:
        seasons = F.filter(seasonalities, lambda s: s.getField("name") == F.lit(name))
    total = F.aggregate(seasons, F.lit(0.0), lambda acc, s: acc + _one_seasonality(s, d))
    return F.coalesce(total, F.lit(0.0))


def model_yhat(ds: Column) -> Column:
    """Point forecast of the model row in scope at date ``ds``."""
    t = scaled_time(ds, F.col("first_ds"), F.col("last_ds"))
    d = epoch_day(ds).cast("double")
    trend = trend_scaled(t, F.col("k"), F.col("m"), F.col("changepoints"), F.col("deltas"))
    return F.col("y_scale") * (trend + seasonal_scaled(F.col("seasonalities"), d))


def model_components(ds: Column) -> dict[str, Column]:
    """Trend, weekly, yearly, daily and additive terms, each in the units of ``y``."""
    t = scaled_time(ds, F.col("first_ds"), F.col("last_ds"))
    d = epoch_day(ds).cast("double")
    scale = F.col("y_scale")
    trend = scale * trend_scaled(t, F.col("k"), F.col("m"), F.col("changepoints"), F.col("deltas"))
    weekly = scale * seasonal_scaled(F.col("seasonalities"), d, "weekly")
    yearly = scale * seasonal_scaled(F.col("seasonalities"), d, "yearly")
    daily = F.lit(0.0)
    return {"trend": trend, "weekly": weekly, "yearly": yearly, "daily": daily, "additive_terms": weekly + yearly + daily}


def band_half_width(ds: Column) -> Column:
    """Half-width of the model row's uncertainty band at ``ds`` (units of ``y``).

    The first day ahead has the residual deviation alone; from the second on
    slope changes since then add to it, and the error of the fitted slope, so
    that the band also widens where no change of slope was found.
    """
    t = scaled_time(ds, F.col("first_ds"), F.col("last_ds"))
    n_cp = F.coalesce(F.size(F.col("changepoints")), F.lit(0)).cast("double")
    abs_sum = F.aggregate(F.col("deltas"), F.lit(0.0), lambda acc, v: acc + F.abs(v))
    lam = F.when(F.size(F.col("deltas")) > 0, abs_sum / F.size(F.col("deltas"))).otherwise(F.lit(0.0))
    span = F.datediff("last_ds", "first_ds") + F.lit(1.0)
    first_day = scaled_time(F.date_add(F.col("last_ds"), 1), F.col("first_ds"), F.col("last_ds"))
    ahead = F.greatest(t - first_day, F.lit(0.0))
    slope = F.lit(12.0) / span * ahead * (t + first_day - F.lit(1.0))
    var = F.col("sigma") * F.col("sigma") * (F.lit(1.0) + slope) + F.lit(2.0 / 3.0) * n_cp * lam * lam * ahead * ahead * ahead
    return interval_z(F.col("interval_width")) * F.abs(F.col("y_scale")) * F.sqrt(var)


def has_coefficients() -> Column:
    """A stored model row that can predict: every coefficient present."""
    return (
        F.col("y_scale").isNotNull()
        & F.col("k").isNotNull()
        & F.col("m").isNotNull()
        & F.col("sigma").isNotNull()
        & F.col("changepoints").isNotNull()
        & F.col("deltas").isNotNull()
        & F.col("seasonalities").isNotNull()
        & F.col("status").isin("ok", "not_converged")
    )
