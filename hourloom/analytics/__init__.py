"""Analytics queries over hourly station data and sensor readings.

Each query takes `(spark, data_dir)` and returns a DataFrame. The underlying transformations take
DataFrames, so they can also be applied to job output. Inputs must have NaN normalized to null,
which all readers in `hourloom.sources` already do.
"""
