"""Jobs: the ten detectors and their combinations, notices, flow features,
the classifier and its evaluation, log loading and capture processing.

Each job has a DataFrame-level function (frames in, frame out) and a
``run_*`` function taking ``(spark, data_dir)`` that reads the tables
stored as ``<data_dir>/<table>.parquet``.
"""
