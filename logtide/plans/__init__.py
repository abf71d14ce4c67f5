"""Batch plans: the jobs' transformations over bounded tables.

Each ``*_from_tables(spark, tables_dir)`` function reads the stored tables it
needs from ``tables_dir`` and returns the job's result as a lazy DataFrame.
The transformations they compose are plain ``DataFrame -> DataFrame``
functions that the streaming jobs reuse on each micro-batch.
"""
