"""CSV files as tables are delivered: a header line, doubled quotes, NULL apart from empty text.

NULL is an empty field and an empty text is a pair of quotes.  Quotes, commas, line breaks
and outer blanks inside a field survive writing and reading.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_EMPTY = "\x01empty\x01"  # stands for quoted empty fields while a file is read, since the reader takes them for NULL
_NAME = "_file"


def read_csv(spark: SparkSession, paths: str | Sequence[str], schema: StructType, **options: str) -> DataFrame:
    """Read CSV files or folders of them; columns go by position and a field that does not fit is NULL.

    A file is read by one task, since a line break may stand inside a field.  Deliver a large
    table as several files, or pass ``multiLine="false"`` if no field holds a line break.
    """
    opts = {"header": "true", "escape": '"', "multiLine": "true", "mode": "PERMISSIVE", "emptyValue": _EMPTY, **options}
    rows = spark.read.options(**opts).schema(schema).csv(paths if isinstance(paths, str) else list(paths))
    texts = {f.name: F.when(F.col(f"`{f.name}`") == _EMPTY, "").otherwise(F.col(f"`{f.name}`")) for f in schema if isinstance(f.dataType, StringType)}
    return rows.withColumns(texts) if texts else rows


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV files to the new folder ``path``, one for each task."""
    _writer(df).csv(path)


def write_named_csv(df: DataFrame, path: str, name_column: str) -> None:
    """Write one CSV file for each value of ``name_column``, named by it, to the new folder ``path``.

    Each file is written by one task and then renamed.  A name that no file can bear is an
    error, and nothing is written.
    """
    name = F.col(name_column)
    bad = df.where(name.isNull() | name.isin("", ".", "..") | name.rlike(r"[/:\x00]") | name.rlike(r"^[._]") | (F.octet_length(name) > 255)).select(name).first()
    if bad:
        raise ValueError(f"no file can be named {bad[0]!r}")
    columns = [c for c in df.columns if c != name_column]
    _writer(df.select(name.alias(_NAME), *columns).repartition(_NAME)).partitionBy(_NAME).csv(f"{path}/_parts")
    jvm = df.sparkSession._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(df.sparkSession._jsc.hadoopConfiguration())
    for part in files.globStatus(jvm.org.apache.hadoop.fs.Path(path, f"_parts/{_NAME}=*/*.csv")):
        source = part.getPath()
        target = unquote(source.getParent().getName().removeprefix(f"{_NAME}="))
        if not files.rename(source, jvm.org.apache.hadoop.fs.Path(folder, target)):
            raise OSError(f"could not name a file {target!r} in {path}")


def _writer(df: DataFrame):
    return df.write.options(header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
