"""Whole jobs over a folder of tables.

Every public job here is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` (one ``<name>.parquet`` per table).  Jobs that must
write tables put them under the shared folder named by ``spark.checkpoint.dir``.
"""
