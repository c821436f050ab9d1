"""seriescast: daily sales forecasting for many series at once on Spark.

The package rolls raw sales facts up to daily totals, splits off a holdout,
cleans missing values and outliers, fits an additive trend-and-seasonality
model to every series in parallel, and turns stored model parameters into
forecasts, uncertainty bands and accuracy reports. Models, versions and
metrics are ordinary tables, so every step is a DataFrame-in,
DataFrame-out transformation that Spark plans and distributes.

Layout:

* ``functions`` -- column expressions (calendar days, Fourier terms, the
  stored-model formula, error metrics, JSON checks).
* ``operators`` -- DataFrame transformations (preparation, fitting,
  forecasting, evaluation, registry lookups, scoring).
* ``sources`` -- reading the input tables and payloads, and writing model,
  metric and fact tables.
* ``streaming`` -- Structured Streaming jobs over arriving facts and requests.
* ``plans`` -- the named jobs, each taking ``(spark, data_dir)``.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
