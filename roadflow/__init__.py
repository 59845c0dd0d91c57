"""roadflow: hourly road-sensor analytics on Spark.

The package turns raw hourly sensor readings into curated tables, reports,
forecasting features, trained models and anomaly flags. Every operator is a
function from DataFrames to a DataFrame, so it composes with
``DataFrame.transform`` and runs unchanged from a laptop to a cluster.

Subpackages:

* ``sources``   - reading and writing tables, CSV feeds and saved reports
* ``functions`` - column expressions (calendar, rounding, labels)
* ``operators`` - enrichment joins, reports, data quality, time series
* ``models``    - feature preparation, forests, neural forecasters, metrics
* ``streaming`` - incremental jobs over an arriving readings feed
* ``plans``     - multi-step batch jobs built from the operators
"""

__version__ = "0.1.0"
