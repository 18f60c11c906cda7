"""CSV export with a header, RFC 4180 quoting and no index column.

Spark's CSV defaults trim values and escape quotes with a backslash; these
options give the common spreadsheet form instead: a field holding a comma,
double quote, CR or LF is quoted with inner quotes doubled, other fields are
bare, NULL and '' are both empty, surrounding spaces are kept.
"""

from __future__ import annotations

import posixpath

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry.sources.storage import filesystem

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV under ``path``, replacing an earlier export.

    Parts are written in parallel; with ``single_file`` the data is first
    coalesced to one part, which suits small tables such as a sample export.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def export_single_csv(df: DataFrame, folder: str, file_name: str) -> str:
    """Write a small table as exactly one CSV object ``folder/file_name``:
    the single part of a one-partition export is renamed into place."""
    parts = f"{folder.rstrip('/')}/.{file_name}.parts"
    export_csv(df, parts, single_file=True)
    fs, base = filesystem(parts)
    part = [
        i.path
        for i in fs.get_file_info(pafs.FileSelector(base))
        if i.type == pafs.FileType.File and posixpath.basename(i.path).startswith("part-")
    ]
    if len(part) != 1:
        raise RuntimeError(f"expected one CSV part, found {len(part)}")
    _, target = filesystem(f"{folder.rstrip('/')}/{file_name}")
    fs.move(part[0], target)
    fs.delete_dir(base)
    return target


def read_csv_strings(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back with every column a string and empty fields NULL."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
    return df.select(*[F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c)).alias(c) for c in columns])
