"""Named jobs over the sales fact log: roll-ups, audits, splits, cleaning and gap filling.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame. The SQL
constants beside them state the same results in portable SQL over tables
named like the inputs; the test suite runs them in DuckDB as an independent
check of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriescast.operators import audit, calendar, prepare
from seriescast.sources import tables

HORIZON = prepare.DEFAULT_HORIZON
KEYS = ["store"]


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.sales_facts(spark, data_dir).select("fact_id", "date", "store", "sales", "ingested_at")


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.daily_totals(_facts(spark, data_dir), KEYS)


def prepared_series(spark: SparkSession, data_dir: str, relative_error: float = 0.0) -> DataFrame:
    """Daily totals with rank, holdout flag, outlier bounds and cleaning outcome per store."""
    return prepare.prepare_series(_facts(spark, data_dir), KEYS, HORIZON, relative_error=relative_error)


def clean_frame(spark: SparkSession, data_dir: str, relative_error: float = 0.0) -> DataFrame:
    """Cleaned training rows as ``store, ds, y``."""
    return prepare.to_model_frame(prepared_series(spark, data_dir, relative_error), KEYS)


# --- roll-ups and audits ---------------------------------------------------

DAILY_SQL = """
SELECT CAST(store AS INTEGER) AS store, CAST(date AS DATE) AS date, CAST(SUM(sales) AS BIGINT) AS sales
FROM sales_facts WHERE date IS NOT NULL GROUP BY store, CAST(date AS DATE)
"""

DAILY_TOTALS_SQL = DAILY_SQL


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One total per store and calendar day, every fact row counted as delivered."""
    return _daily(spark, data_dir).select("store", "date", "sales")


CORRECTED_DAILY_TOTALS_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY fact_id ORDER BY ingested_at DESC, sales DESC NULLS LAST) AS rn
    FROM sales_facts) WHERE rn = 1)
SELECT CAST(store AS INTEGER) AS store, CAST(date AS DATE) AS date, CAST(SUM(sales) AS BIGINT) AS sales
FROM cur WHERE date IS NOT NULL GROUP BY store, CAST(date AS DATE)
"""


def corrected_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals over the current version of each fact: corrections applied, re-deliveries counted once."""
    current = prepare.current_facts(_facts(spark, data_dir))
    return prepare.daily_totals(current, KEYS).select("store", "date", "sales")


FACT_QUALITY_REPORT_SQL = """
WITH d AS (
  SELECT fact_id, date, store, sales, ingested_at, COUNT(*) AS copies
  FROM sales_facts GROUP BY ALL),
f AS (
  SELECT store, fact_id, COUNT(*) AS n_distinct FROM d GROUP BY store, fact_id),
r AS (
  SELECT store,
    SUM(copies) AS n_rows,
    SUM(CASE WHEN sales IS NULL THEN copies ELSE 0 END) AS null_sales,
    SUM(CASE WHEN sales = 0 THEN copies ELSE 0 END) AS zero_sales,
    SUM(CASE WHEN sales < 0 THEN copies ELSE 0 END) AS negative_sales,
    SUM(CASE WHEN date IS NULL THEN copies ELSE 0 END) AS null_date,
    SUM(CASE WHEN date IS NOT NULL AND CAST(CAST(date AS DATE) AS TIMESTAMP) <> date THEN copies ELSE 0 END) AS timed,
    SUM(copies) - COUNT(*) AS repeats
  FROM d GROUP BY store),
c AS (
  SELECT store, COUNT(*) AS n_facts, SUM(CASE WHEN n_distinct > 1 THEN 1 ELSE 0 END) AS corrected
  FROM f GROUP BY store)
SELECT CAST(r.store AS INTEGER) AS store, CAST(n_rows AS BIGINT) AS n_rows, CAST(null_sales AS BIGINT) AS null_sales,
  CAST(zero_sales AS BIGINT) AS zero_sales, CAST(negative_sales AS BIGINT) AS negative_sales,
  CAST(null_date AS BIGINT) AS null_date, CAST(timed AS BIGINT) AS timed, CAST(repeats AS BIGINT) AS repeats,
  CAST(n_facts AS BIGINT) AS n_facts, CAST(corrected AS BIGINT) AS corrected
FROM r JOIN c ON r.store IS NOT DISTINCT FROM c.store
"""


def fact_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store validation counts of the raw fact log."""
    return audit.fact_quality(_facts(spark, data_dir), KEYS).select(
        "store", "n_rows", "null_sales", "zero_sales", "negative_sales", "null_date", "timed", "repeats", "n_facts", "corrected"
    )


LATE_FACT_REPORT_SQL = """
SELECT CAST(store AS INTEGER) AS store, CAST(COUNT(*) AS BIGINT) AS n_rows,
  CAST(SUM(CASE WHEN CAST(ingested_at AS DATE) - CAST(date AS DATE) > 2 THEN 1 ELSE 0 END) AS BIGINT) AS n_late,
  CAST(MAX(CAST(ingested_at AS DATE) - CAST(date AS DATE)) AS INTEGER) AS max_delay,
  CAST(SUM(CASE WHEN CAST(ingested_at AS DATE) - CAST(date AS DATE) > 2 THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS p_late
FROM sales_facts WHERE date IS NOT NULL GROUP BY store
"""


def late_fact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after their business date facts arrive, per store, against a 2-day allowance."""
    return audit.late_facts(_facts(spark, data_dir), KEYS, allowed_delay_days=2).select(
        "store", "n_rows", "n_late", "max_delay", "p_late"
    )


SERIES_EXTENT_SQL = """
SELECT CAST(store AS INTEGER) AS store, CAST(COUNT(*) AS BIGINT) AS n_days,
  CAST(SUM(CASE WHEN sales IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_null_days,
  CAST(SUM(n_facts) AS BIGINT) AS n_facts, MIN(date) AS first_date, MAX(date) AS last_date
FROM (SELECT store, CAST(date AS DATE) AS date, SUM(sales) AS sales, COUNT(*) AS n_facts
      FROM sales_facts WHERE date IS NOT NULL GROUP BY store, CAST(date AS DATE))
GROUP BY store
"""


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: daily rows, days with a NULL total, dated facts, first and last day."""
    daily = prepare.daily_totals(_facts(spark, data_dir), KEYS, count_facts=True)
    return audit.series_extent(daily, KEYS).select("store", "n_days", "n_null_days", "n_facts", "first_date", "last_date")


# --- holdout split and cleaning ------------------------------------------

_LABELLED_CTE = f"""
WITH daily AS ({DAILY_SQL}),
labelled AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY store ORDER BY date DESC) AS INTEGER) AS rank FROM daily),
bounds AS (
  SELECT store, COUNT(*) AS n,
    CAST(quantile_disc(sales, 0.25) AS DOUBLE) AS q1, CAST(quantile_disc(sales, 0.75) AS DOUBLE) AS q3
  FROM labelled WHERE rank > {HORIZON} AND sales IS NOT NULL GROUP BY store),
train AS (
  SELECT l.store, l.date, l.sales, b.q1, b.q3, b.q3 + 1.5 * (b.q3 - b.q1) AS upper
  FROM labelled l LEFT JOIN bounds b ON l.store IS NOT DISTINCT FROM b.store
  WHERE l.rank > {HORIZON}),
clean AS (
  SELECT store, date, sales FROM train WHERE sales > 0 AND sales <= upper)
"""

TRAIN_SPLIT_SQL = _LABELLED_CTE + f"SELECT store, date, sales FROM labelled WHERE rank > {HORIZON}"
HOLDOUT_SPLIT_SQL = _LABELLED_CTE + f"SELECT store, date, sales, rank FROM labelled WHERE rank <= {HORIZON}"
DROP_MISSING_TOTALS_SQL = _LABELLED_CTE + f"SELECT store, date, sales FROM labelled WHERE rank > {HORIZON} AND sales IS NOT NULL"


def train_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's daily rows except its newest 10, before any cleaning."""
    labelled = prepare.label_holdout(_daily(spark, data_dir), KEYS, HORIZON)
    return prepare.train_split(labelled).select("store", "date", "sales")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's newest 10 daily rows with rank 1 = newest."""
    labelled = prepare.label_holdout(_daily(spark, data_dir), KEYS, HORIZON)
    return prepare.holdout_split(labelled).select("store", "date", "sales", "rank")


def drop_missing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training daily totals without NULL totals; zero and negative totals stay."""
    labelled = prepare.label_holdout(_daily(spark, data_dir), KEYS, HORIZON)
    return prepare.train_split(labelled).where(F.col("sales").isNotNull()).select("store", "date", "sales")


OUTLIER_QUARTILES_EXACT_SQL = _LABELLED_CTE + """
SELECT CAST(store AS INTEGER) AS store, CAST(n AS BIGINT) AS n, q1, q3, q3 - q1 AS iqr, CAST(0 AS DOUBLE) AS lower,
  q3 + 1.5 * (q3 - q1) AS upper FROM bounds
"""


def _bounds_per_store(prepared: DataFrame) -> DataFrame:
    """One row per store with training totals; the bound columns are constant within a store."""
    cols = ["n_valid", "q1", "q3", "iqr", "lower", "upper"]
    return (
        prepared.where(F.col("n_valid") > 0)
        .groupBy(*KEYS)
        .agg(*[F.max(c).alias(c) for c in cols])
    )


def outlier_quartiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store exact quartiles (rank ceil(p*n)) of non-NULL training totals and the outlier fences."""
    bounds = _bounds_per_store(prepared_series(spark, data_dir))
    return bounds.select(
        "store", F.col("n_valid").cast("bigint").alias("n"), "q1", "q3", "iqr", "lower", "upper"
    )


def outlier_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store quartiles from Spark's quantile sketch with 5% rank error, the cheap default."""
    bounds = _bounds_per_store(prepared_series(spark, data_dir, relative_error=prepare.DEFAULT_RELATIVE_ERROR))
    return bounds.select("store", F.col("n_valid").cast("bigint").alias("n"), "q1", "q3", "upper")


def approx_daily_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store median and 90th percentile of daily totals from a 1%-rank-error sketch."""
    daily = _daily(spark, data_dir)
    qs = F.percentile_approx(F.col("sales").cast("double"), F.array(F.lit(0.5), F.lit(0.9)), 100)
    return (
        daily.where(F.col("sales").isNotNull())
        .groupBy("store")
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
        .select("store", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


CLEANING_REJECTS_SQL = _LABELLED_CTE + """
SELECT CAST(store AS INTEGER) AS store, date, sales,
  CASE WHEN sales IS NULL THEN 'missing' WHEN sales <= 0 THEN 'not_positive' ELSE 'above_upper' END AS reason,
  upper
FROM train WHERE sales IS NULL OR sales <= 0 OR sales > upper
"""


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training days removed by cleaning with the reason: missing, not_positive or above_upper."""
    prepared = prepared_series(spark, data_dir)
    return prepared.where(F.col("reason").isNotNull()).select("store", "date", "sales", "reason", "upper")


CLEAN_MODEL_FRAME_SQL = _LABELLED_CTE + "SELECT CAST(store AS INTEGER) AS store, date AS ds, CAST(sales AS DOUBLE) AS y FROM clean"


def clean_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned training rows in model shape: store, ds, y."""
    return clean_frame(spark, data_dir).select("store", "ds", "y")


SERIES_FIT_STATUS_SQL = _LABELLED_CTE + f"""
, per AS (
  SELECT l.store, COUNT(*) AS n_rows, SUM(CASE WHEN l.rank > {HORIZON} THEN 1 ELSE 0 END) AS n_train
  FROM labelled l GROUP BY l.store),
c AS (SELECT store, COUNT(*) AS n_clean, MAX(date) AS last_clean_ds FROM clean GROUP BY store)
SELECT CAST(per.store AS INTEGER) AS store, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_train AS BIGINT) AS n_train,
  CAST(COALESCE(n_clean, 0) AS BIGINT) AS n_clean, last_clean_ds,
  CASE WHEN n_rows <= {HORIZON} THEN 'holdout_only' WHEN COALESCE(n_clean, 0) < 2 THEN 'too_short' ELSE 'ok' END AS status
FROM per LEFT JOIN c ON per.store IS NOT DISTINCT FROM c.store
"""


def fit_status(prepared: DataFrame) -> DataFrame:
    """Per store row counts at each preparation stage and a fit readiness status."""
    counts = prepared.groupBy("store").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(~F.col("is_holdout"), F.lit(1))).alias("n_train"),
        F.count(F.when(F.col("is_clean"), F.lit(1))).alias("n_clean"),
        F.max(F.when(F.col("is_clean"), F.col("date"))).alias("last_clean_ds"),
    )
    status = (
        F.when(F.col("n_rows") <= HORIZON, F.lit("holdout_only"))
        .when(F.col("n_clean") < 2, F.lit("too_short"))
        .otherwise(F.lit("ok"))
    )
    return counts.withColumn("status", status)


def series_fit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store readiness for fitting, so short series are reported instead of failing the job."""
    return fit_status(prepared_series(spark, data_dir)).select(
        "store", "n_rows", "n_train", "n_clean", "last_clean_ds", "status"
    )


SELECT_STORE_SERIES_SQL = f"""
SELECT date, sales, CAST(row_number() OVER (ORDER BY date DESC) AS INTEGER) AS rank
FROM ({DAILY_SQL}) WHERE store = 1
"""


def select_store_series(spark: SparkSession, data_dir: str, store: int = 1) -> DataFrame:
    """One store's daily series, newest first with its rank; the filter reaches the Parquet scan."""
    facts = _facts(spark, data_dir).where(F.col("store") == F.lit(store))
    daily = prepare.daily_totals(facts, KEYS)
    labelled = prepare.label_holdout(daily, KEYS, HORIZON)
    return labelled.select("date", "sales", "rank")


MODEL_INPUT_EXAMPLE_SQL = _LABELLED_CTE + """
SELECT CAST(store AS INTEGER) AS store, date AS ds, CAST(sales AS DOUBLE) AS y FROM (
  SELECT *, row_number() OVER (PARTITION BY store ORDER BY date DESC) AS rn FROM clean) WHERE rn <= 5
"""


def input_example(frame: DataFrame, rows: int = 5) -> DataFrame:
    """Per series the ``rows`` cleaned rows with the latest ``ds``."""
    w = Window.partitionBy(*KEYS).orderBy(F.col("ds").desc())
    return frame.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= rows).drop("_rn")


def model_input_example(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store the newest five cleaned training rows, stored with a model as its input example."""
    return input_example(clean_frame(spark, data_dir)).select("store", "ds", "y")


# --- evenly spaced series and features ----------------------------------

FILL_MISSING_DAYS_SQL = f"""
WITH daily AS ({DAILY_SQL}),
span AS (SELECT store, MIN(date) AS lo, MAX(date) AS hi FROM daily GROUP BY store),
cal AS (SELECT store, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span)
SELECT CAST(c.store AS INTEGER) AS store, c.date, d.sales, d.date IS NULL AS filled
FROM cal c LEFT JOIN daily d ON c.store IS NOT DISTINCT FROM d.store AND c.date = d.date
"""


def fill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's daily series with every missing calendar day added (filled = true)."""
    return calendar.fill_missing_days(_daily(spark, data_dir), KEYS).select("store", "date", "sales", "filled")


IMPUTE_PREVIOUS_VALUE_SQL = f"""
WITH daily AS ({DAILY_SQL}),
span AS (SELECT store, MIN(date) AS lo, MAX(date) AS hi FROM daily GROUP BY store),
cal AS (SELECT store, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
j AS (SELECT c.store, c.date, d.sales FROM cal c LEFT JOIN daily d ON c.store IS NOT DISTINCT FROM d.store AND c.date = d.date),
k AS (SELECT *, last_value(sales IGNORE NULLS) OVER (PARTITION BY store ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS known FROM j)
SELECT CAST(store AS INTEGER) AS store, date, CAST(COALESCE(sales, known) AS BIGINT) AS sales,
  (sales IS NULL AND known IS NOT NULL) AS imputed FROM k
"""


def impute_previous_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evenly spaced daily series where gaps and NULL totals carry the previous known total."""
    return calendar.impute_previous(_daily(spark, data_dir), KEYS).select("store", "date", "sales", "imputed")


INTERPOLATE_MISSING_DAYS_SQL = f"""
WITH daily AS ({DAILY_SQL}),
span AS (SELECT store, MIN(date) AS lo, MAX(date) AS hi FROM daily GROUP BY store),
cal AS (SELECT store, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
j AS (SELECT c.store, c.date, d.sales, CASE WHEN d.sales IS NOT NULL THEN c.date END AS kd
      FROM cal c LEFT JOIN daily d ON c.store IS NOT DISTINCT FROM d.store AND c.date = d.date),
k AS (SELECT *,
  last_value(kd IGNORE NULLS) OVER w1 AS pd, last_value(sales IGNORE NULLS) OVER w1 AS pv,
  first_value(kd IGNORE NULLS) OVER w2 AS nd, first_value(sales IGNORE NULLS) OVER w2 AS nv
  FROM j WINDOW w1 AS (PARTITION BY store ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                w2 AS (PARTITION BY store ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT CAST(store AS INTEGER) AS store, date,
  CASE WHEN sales IS NOT NULL THEN CAST(sales AS DOUBLE)
       ELSE CAST(pv AS DOUBLE) + (CAST(nv AS DOUBLE) - CAST(pv AS DOUBLE)) * CAST(date - pd AS DOUBLE) / CAST(nd - pd AS DOUBLE) END AS value
FROM k
"""


def interpolate_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evenly spaced daily series with gaps and NULL totals interpolated on a straight line."""
    return calendar.interpolate_linear(_daily(spark, data_dir), KEYS).select("store", "date", "value")


WINSORIZE_SERIES_SQL = _LABELLED_CTE + """
SELECT CAST(store AS INTEGER) AS store, date,
  LEAST(GREATEST(CAST(sales AS DOUBLE), 0.0), upper) AS value,
  LEAST(GREATEST(CAST(sales AS DOUBLE), 0.0), upper) <> CAST(sales AS DOUBLE) AS capped
FROM train WHERE sales IS NOT NULL
"""


def winsorize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training totals capped into [0, upper] instead of dropped, with a capped flag."""
    return prepare.winsorize(prepared_series(spark, data_dir)).select("store", "date", "value", "capped")


ROLLING_LAG_FEATURES_SQL = f"""
WITH daily AS ({DAILY_SQL})
SELECT CAST(d.store AS INTEGER) AS store, d.date, d.sales,
  (SELECT AVG(CAST(x.sales AS DOUBLE)) FROM daily x WHERE x.store IS NOT DISTINCT FROM d.store AND x.date BETWEEN d.date - 6 AND d.date) AS avg_7d,
  l1.sales AS lag_1, l7.sales AS lag_7,
  CAST(isodow(d.date) AS INTEGER) AS weekday, CAST(month(d.date) AS INTEGER) AS month
FROM daily d
LEFT JOIN daily l1 ON l1.store IS NOT DISTINCT FROM d.store AND l1.date = d.date - 1
LEFT JOIN daily l7 ON l7.store IS NOT DISTINCT FROM d.store AND l7.date = d.date - 7
"""


def rolling_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and day: 7-day rolling mean, 1- and 7-day lags, ISO weekday and month."""
    return calendar.lag_features(_daily(spark, data_dir), KEYS).select(
        "store", "date", "sales", "avg_7d", "lag_1", "lag_7", "weekday", "month"
    )


WEEKLY_TOTALS_SQL = f"""
WITH daily AS ({DAILY_SQL})
SELECT CAST(store AS INTEGER) AS store, CAST(date - CAST(isodow(date) - 1 AS INTEGER) AS DATE) AS week_start,
  CAST(SUM(sales) AS BIGINT) AS sales, CAST(COUNT(*) AS BIGINT) AS n_days
FROM daily GROUP BY store, CAST(date - CAST(isodow(date) - 1 AS INTEGER) AS DATE)
"""


def weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals rolled up to weeks starting Monday."""
    return calendar.weekly_totals(_daily(spark, data_dir), KEYS).select("store", "week_start", "sales", "n_days")
