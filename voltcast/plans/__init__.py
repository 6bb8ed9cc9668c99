"""Jobs: each reads the tables of a data folder and returns a DataFrame.

A job takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet table per
input (``charge_sessions.parquet``, ``model_reports.parquet``, …). Jobs that
must leave files behind write them under :func:`voltcast.session.output_root`.
"""
