"""Jobs that forecast beyond a store's own history: planned events, all stores together, and hindsight left out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriescast.functions.dates import iso_weekday, offsets
from seriescast.functions.metrics import error_aggregates
from seriescast.operators import as_of, events, linear, pooled, prepare
from seriescast.operators.keys import join_null_safe
from seriescast.plans.series import HORIZON, KEYS, _facts, clean_frame
from seriescast.plans.training import new_run_id, run_store
from seriescast.session import new_work_dir
from seriescast.sources import model_store, tables

POOLED_MODEL = tables.qualified_name("retail", "forecasting", "all_stores")


def forecast_with_promotions(spark: SparkSession, data_dir: str, unfitted_path: str | None = None) -> DataFrame:
    """Each store's next 10 days by weekday levels, a trend and the effects of its planned promotions and holidays.

    Days on weekdays that the store never sold on are left out. Stores without
    a unique fit have no rows; they are written to ``unfitted_path``, by default
    a new folder of the shared work folder, with the reason.
    """
    calendar = tables.sales_calendar(spark, data_dir)
    frame = events.add_event_flags(clean_frame(spark, data_dir), calendar)
    fits = events.fit_with_events(frame, KEYS).checkpoint()
    stores = tables.sales_facts(spark, data_dir).where("date IS NOT NULL").select("store").distinct()
    status = join_null_safe(stores, fits.select("store", "status"), KEYS, "left").select("store", F.coalesce("status", F.lit("no_clean_days")).alias("reason"))
    status.where("reason <> 'ok'").write.parquet(unfitted_path or new_work_dir(spark, "unfitted-stores"))
    ahead = fits.where("status = 'ok'").withColumn("_h", F.explode(offsets(1, HORIZON)))
    ahead = ahead.withColumn("ds", F.date_from_unix_date(F.col("last_day") + F.col("_h")))
    found = events.predict_with_events(events.add_event_flags(ahead, calendar)).where("yhat IS NOT NULL")
    return found.select("store", "ds", "promotion", "holiday", "event_effect", "yhat")


def forecast_global_model(spark: SparkSession, data_dir: str, registry_folder: str | None = None, run_id: str | None = None) -> DataFrame:
    """Every store's newest 10 days by one model that learned from all stores' earlier days: store, ds, y, yhat.

    The model is registered, and the forecasts are made from what the registry
    holds. Stores with no earlier days get one too.
    """
    run_id = run_id or new_run_id()
    root = registry_folder or run_store(spark, run_id)
    daily = prepare.label_holdout(prepare.daily_totals(_facts(spark, data_dir), KEYS), KEYS, HORIZON)
    rows = pooled.add_past(daily, HORIZON, KEYS).checkpoint()
    version = model_store.register(spark, root, pooled.fit_pooled(prepare.train_split(rows)), POOLED_MODEL, run_id)
    stored = model_store.read_version(spark, root, POOLED_MODEL, version)
    found = pooled.predict_pooled(prepare.holdout_split(rows), stored)
    return found.select("store", F.col("date").alias("ds"), F.col("sales").alias("y"), "yhat")


AS_OF_BACKTEST_SQL = f"""
WITH cutoffs AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', (SELECT MAX(date) FROM sales_facts), INTERVAL 1 MONTH)) AS DATE) AS cutoff),
known AS (
  SELECT cutoff, store, CAST(date AS DATE) AS ds, SUM(sales) AS total FROM (
    SELECT c.cutoff, f.*, row_number() OVER (PARTITION BY c.cutoff, fact_id ORDER BY ingested_at DESC, sales DESC NULLS LAST) AS rn
    FROM cutoffs c JOIN sales_facts f ON f.ingested_at < c.cutoff)
  WHERE rn = 1 AND date IS NOT NULL AND CAST(date AS DATE) < cutoff GROUP BY ALL),
truth AS (
  SELECT store, CAST(date AS DATE) AS ds, SUM(sales) AS y FROM (
    SELECT *, row_number() OVER (PARTITION BY fact_id ORDER BY ingested_at DESC, sales DESC NULLS LAST) AS rn FROM sales_facts)
  WHERE rn = 1 AND date IS NOT NULL GROUP BY ALL),
q AS (SELECT cutoff, store, quantile_disc(total, 0.25) AS q1, quantile_disc(total, 0.75) AS q3 FROM known WHERE total IS NOT NULL GROUP BY ALL),
cx AS (SELECT k.cutoff, k.store, isodow(ds) AS weekday, CAST(total AS DOUBLE) AS y, CAST(ds - k.cutoff AS DOUBLE) AS x
       FROM known k JOIN q ON k.cutoff = q.cutoff AND k.store IS NOT DISTINCT FROM q.store
       WHERE total > 0 AND total <= q3 + 1.5 * (q3 - q1)),
wd AS (SELECT cutoff, store, weekday, AVG(x) AS mx, AVG(y) AS my, COALESCE(regr_sxx(y, x), 0) AS sxx, COALESCE(regr_sxy(y, x), 0) AS sxy
       FROM cx GROUP BY ALL),
st AS (SELECT cutoff, store, SUM(sxy) / SUM(sxx) AS slope FROM wd GROUP BY ALL HAVING SUM(sxx) > 0),
e AS (SELECT st.store, st.cutoff, t.y - (w.my + st.slope * (CAST(t.ds - st.cutoff AS DOUBLE) - w.mx)) AS err
      FROM st JOIN truth t ON st.store IS NOT DISTINCT FROM t.store AND t.ds BETWEEN st.cutoff AND st.cutoff + {HORIZON - 1} AND t.y IS NOT NULL
      JOIN wd w ON w.cutoff = st.cutoff AND w.store IS NOT DISTINCT FROM st.store AND w.weekday = isodow(t.ds))
SELECT CAST(store AS INTEGER) AS store, cutoff, CAST(COUNT(*) AS BIGINT) AS n_eval, AVG(ABS(err)) AS mae, sqrt(AVG(err * err)) AS rmse
FROM e GROUP BY store, cutoff
"""


def as_of_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """At each month start a weekday-and-trend fit on what had arrived by then, against the finally corrected sales.

    Per store and cutoff: scored days of the month's first 10, MAE and RMSE.
    """
    known = as_of.known_totals(_facts(spark, data_dir), KEYS).checkpoint()
    month = F.trunc("date", "MM")
    truth = known.where("known_until IS NULL AND sales IS NOT NULL").where(F.dayofmonth("date") <= HORIZON)
    truth = truth.select("store", month.alias("cutoff"), F.col("date").alias("ds"), F.col("sales").cast("double").alias("y"))
    last = truth.groupBy("store").agg(F.max("cutoff").alias("last_cutoff"))
    keys = [*KEYS, "cutoff"]
    totals = as_of.totals_at_month_starts(known, last, KEYS).withColumn("is_holdout", F.lit(False))
    cleaned = prepare.add_cleaning(prepare.add_outlier_bounds(totals, keys))
    fits = linear.fit_weekday_line(prepare.to_model_frame(cleaned, keys), keys).select(*keys, "weekday", "level", "slope")
    scored = join_null_safe(truth.withColumn("weekday", iso_weekday("ds")), fits, [*keys, "weekday"])
    return (
        scored.withColumn("yhat", linear.weekday_line_at())
        .groupBy(*keys)
        .agg(*error_aggregates(which=("n_eval", "mae", "rmse")))
    )


CALIBRATED_FORECAST_BANDS_SQL = f"""
WITH daily AS (SELECT store, CAST(date AS DATE) AS ds, SUM(sales) AS total FROM sales_facts WHERE date IS NOT NULL GROUP BY ALL),
last AS (SELECT store, CAST(date_trunc('month', MAX(ds)) + INTERVAL 1 MONTH AS DATE) AS last_cutoff FROM daily GROUP BY store),
cutoffs AS (SELECT store, CAST(unnest(generate_series(DATE '2020-01-01', last_cutoff, INTERVAL 1 MONTH)) AS DATE) AS cutoff FROM last),
known AS (SELECT c.cutoff, d.* FROM cutoffs c JOIN daily d ON c.store IS NOT DISTINCT FROM d.store AND d.ds < c.cutoff WHERE total IS NOT NULL),
q AS (SELECT cutoff, store, quantile_disc(total, 0.25) AS q1, quantile_disc(total, 0.75) AS q3 FROM known GROUP BY ALL),
cx AS (SELECT k.cutoff, k.store, isodow(ds) AS weekday, CAST(total AS DOUBLE) AS y, CAST(ds - k.cutoff AS DOUBLE) AS x
       FROM known k JOIN q ON k.cutoff = q.cutoff AND k.store IS NOT DISTINCT FROM q.store
       WHERE total > 0 AND total <= q3 + 1.5 * (q3 - q1)),
wd AS (SELECT cutoff, store, weekday, AVG(x) AS mx, AVG(y) AS my, COALESCE(regr_sxx(y, x), 0) AS sxx, COALESCE(regr_sxy(y, x), 0) AS sxy
       FROM cx GROUP BY ALL),
st AS (SELECT cutoff, store, SUM(sxy) / SUM(sxx) AS slope FROM wd GROUP BY ALL HAVING SUM(sxx) > 0),
ahead AS (SELECT st.store, st.cutoff, h, w.my + st.slope * (h - 1 - w.mx) AS yhat
  FROM st JOIN (SELECT CAST(unnest(range(1, {HORIZON + 1})) AS INTEGER) AS h) ON TRUE
  JOIN wd w ON w.cutoff = st.cutoff AND w.store IS NOT DISTINCT FROM st.store AND w.weekday = isodow(st.cutoff + h - 1)),
scored AS (SELECT a.*, a.cutoff + h - 1 AS ds, d.total AS y FROM ahead a
  LEFT JOIN daily d ON d.store IS NOT DISTINCT FROM a.store AND d.ds = a.cutoff + h - 1),
past AS (SELECT *, list_sort(COALESCE(list(abs(y - yhat)) FILTER (y IS NOT NULL)
    OVER (PARTITION BY store, h ORDER BY cutoff ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), [])) AS errors FROM scored),
wide AS (SELECT *, len(errors) AS n_errors, errors[(19 * (len(errors) + 1) + 19) // 20] AS width FROM past)
SELECT CAST(store AS INTEGER) AS store, cutoff, h, CAST(ds AS DATE) AS ds, CAST(y AS BIGINT) AS y, yhat, CAST(n_errors AS BIGINT) AS n_errors,
  yhat - width AS yhat_lower, yhat + width AS yhat_upper FROM wide
"""


def calibrated_forecast_bands(spark: SparkSession, data_dir: str, coverage_path: str | None = None) -> DataFrame:
    """At each month start the next 10 days with a band as wide as 95% of past errors the same number of days ahead.

    Too few past errors give no band. The share of totals inside the band, by
    days ahead, is written to ``coverage_path``, by default a new folder of the
    shared work folder: h, n, coverage.
    """
    keys = [*KEYS, "cutoff"]
    daily = prepare.daily_totals(_facts(spark, data_dir), KEYS).checkpoint()
    always = F.lit(None).cast("date")
    last = daily.groupBy("store").agg(as_of.next_month(F.max("date")).alias("last_cutoff"))
    totals = as_of.totals_at_month_starts(daily.withColumns({"known_from": always, "known_until": always}), last, KEYS)
    cleaned = prepare.add_cleaning(prepare.add_outlier_bounds(totals.withColumn("is_holdout", F.lit(False)), keys))
    fits = linear.fit_weekday_line(prepare.to_model_frame(cleaned, keys), keys)
    ahead = fits.withColumn("h", F.explode(offsets(1, HORIZON))).withColumn("ds", F.date_add("cutoff", F.col("h") - 1))
    ahead = ahead.where(iso_weekday("ds") == F.col("weekday")).withColumn("yhat", linear.weekday_line_at())
    actual = daily.select("store", F.col("date").alias("ds"), F.col("sales").alias("y"))
    scored = join_null_safe(ahead, actual, [*KEYS, "ds"], "left")
    earlier = Window.partitionBy(*KEYS, "h").orderBy("cutoff").rowsBetween(Window.unboundedPreceding, -1)
    errors = F.sort_array(F.collect_list(F.abs(F.col("y") - F.col("yhat"))).over(earlier))  # one a month at most
    n_errors = F.size("errors")
    width = F.try_element_at("errors", F.floor((19 * (n_errors + 1) + 19) / 20).cast("int"))
    bands = scored.withColumn("errors", errors).withColumn("width", width).select(
        "store", "cutoff", "h", "ds", "y", "yhat", n_errors.cast("bigint").alias("n_errors"),
        (F.col("yhat") - F.col("width")).alias("yhat_lower"), (F.col("yhat") + F.col("width")).alias("yhat_upper"),
    ).checkpoint()
    judged = bands.where("y IS NOT NULL AND yhat_lower IS NOT NULL")
    inside = F.avg(F.col("y").between(F.col("yhat_lower"), F.col("yhat_upper")).cast("double"))
    coverage = judged.groupBy("h").agg(F.count(F.lit(1)).alias("n"), inside.alias("coverage"))
    coverage.write.parquet(coverage_path or new_work_dir(spark, "band-coverage"))
    return bands
