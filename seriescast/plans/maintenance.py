"""Named jobs that maintain tables from the fact log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriescast.session import new_work_dir
from seriescast.sources import fact_tables, month_summaries, tables


def upsert_sales_facts(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the fact log into a table with one current row per fact; a given table resumes after its last arrival."""
    target = table_path or new_work_dir(spark, "current-facts")
    log = tables.sales_facts(spark, data_dir)
    return fact_tables.apply_fact_log(spark, target, log)


UPSERT_SALES_FACTS_SQL = """
SELECT fact_id, date, store, sales, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY fact_id ORDER BY ingested_at DESC, sales DESC NULLS LAST) AS rn FROM sales_facts)
WHERE rn = 1
"""


def outlier_bounds_by_month(spark: SparkSession, data_dir: str, summaries_path: str | None = None) -> DataFrame:
    """Per store and month the quartiles and outlier bound of the 12 months that end with it, and the month's outliers.

    They come from one stored summary per store and month. With a given
    ``summaries_path`` only the months that newly arrived facts touch are
    summed up again.
    """
    path = summaries_path or new_work_dir(spark, "month-summaries")
    month_summaries.refresh(spark, path, tables.sales_facts(spark, data_dir))
    return month_summaries.outlier_bounds(month_summaries.read(spark, path))
