"""Predefined jobs for the sales, web and plant feeds in ``feeds.toml``.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` holds an export of the
feeds: a line table ``raw_<table>.parquet`` for each, and a previous lake snapshot in
``lake_<table>.parquet``. Jobs write only to their own sandbox and never modify ``data_dir``.
"""
