"""CSV files that spreadsheets open and that lose nothing.

UTF-8 with commas and one header line per file. A value with a comma, a quote or
a line break stands in quotes, with inner quotes doubled; nothing else is
escaped. NULL is an empty field and an empty text a quoted one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_FORMAT = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Stands for an empty field while Spark reads. Spark takes every text equal to it as NULL, so it must be no value.
_EMPTY_FIELD = "\0empty field\0"
#: A file with line breaks inside values is read by one task, so files are kept small.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write all rows as CSV files into the folder ``path``, in place of an earlier export."""
    df.write.mode("overwrite").options(**_FORMAT, nullValue="", emptyValue='""', maxRecordsPerFile=rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the files of ``write_csv`` back with the given column types."""
    return spark.read.schema(schema).options(**_FORMAT, nullValue=_EMPTY_FIELD, emptyValue="", multiLine="true", mode="FAILFAST").csv(path)
