"""Runnable jobs.  Each takes a SparkSession and the folder holding the source
tables (``<name>.parquet``) and returns a DataFrame; jobs that write do so
under a fresh folder inside ``spark.checkpoint.dir`` before returning."""
