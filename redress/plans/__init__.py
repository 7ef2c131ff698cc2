"""Whole jobs over the landed tables.

Each public function takes ``(spark, data_dir)``, where ``data_dir`` holds the
landed Parquet tables (``complaint_rows``, ``complaint_updates``,
``extract_archives``), and returns a DataFrame. Jobs that persist data write
under a fresh folder below the session's ``spark.checkpoint.dir``.
"""
