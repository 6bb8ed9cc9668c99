"""voltcast: hourly charging-demand forecasting on Apache Spark.

Sessions from a charging-station export are typed, repaired and bucketed into
hourly demand series; past-only features are built with window functions;
MLlib regressors are trained on chronological holdouts, compared, promoted,
and used to score tables, files and request streams.
"""

__version__ = "0.1.0"
