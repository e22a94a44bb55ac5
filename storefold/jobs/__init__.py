"""Runnable jobs: each reads the raw tables of a landing folder and returns a model.

Every job takes ``(spark, source_dir)``, where ``source_dir`` holds one
``<table>.parquet`` per raw source. Jobs that build stored tables write them
under the session's shared workspace (``spark.checkpoint.dir``) and return
the table as read back.
"""
