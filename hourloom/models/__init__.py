"""Models fitted on hourly station data and sensor readings using Spark aggregations and MLlib."""
