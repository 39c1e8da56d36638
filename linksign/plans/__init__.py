"""Whole jobs over a folder of tables.

Every public function here takes ``(spark, tables_dir)``, reads the tables it
needs from ``tables_dir`` (a folder of ``<name>.parquet`` tables) and returns
a DataFrame.  Streaming jobs run their stream to completion first and return
the table they wrote.
"""
