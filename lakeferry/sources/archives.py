"""Opening ZIP archives of records on the executors.

Every file in an archive is text with a header line and one record per line,
comma-separated.  Values stand in double quotes, doubled inside; nothing between
two commas is NULL, so NULL and empty text stay apart.  Files are decompressed
and parsed in blocks: an archive is never held whole.
"""

from __future__ import annotations

import hashlib
import io
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import csv as pacsv
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lakeferry.deploy import ship_package
from lakeferry.sources.arrow_types import arrow_type
from lakeferry.sources.storage import Connect, connector, spread_files

# Bytes of text parsed at once; one record must fit.
BLOCK_BYTES = 8 << 20


@contextmanager
def _opened(connect: Connect, path: str) -> Iterator[zipfile.ZipFile]:
    fs, p = connect(path)
    with fs.open_input_file(p) as f:
        # An archive without files is shorter than the steps in which its end is sought.
        with zipfile.ZipFile(io.BytesIO(f.read()) if f.size() < 100 else f) as z:
            yield z


def survey_archives(archives: DataFrame) -> DataFrame:
    """``archive, path, content, error`` of files (``archive, path``): ``content`` is
    a digest of the archive's directory, which lists size and checksum of every
    file, so it changes with the content and costs no unpacking."""
    ship_package(archives.sparkSession)
    connect = connector(archives.sparkSession)

    def look(path: str) -> tuple[str | None, str | None]:
        try:
            with _opened(connect, path) as z:
                listed = sorted((m.filename, m.file_size, m.CRC) for m in z.infolist())
            return hashlib.sha256(repr(listed).encode()).hexdigest(), None
        except Exception as exc:  # an unreadable archive concerns only itself
            return None, f"{type(exc).__name__}: {exc}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [look(p) for p in b.column("path").to_pylist()]
            extra = [pa.array([f[i] for f in found], pa.string()) for i in (0, 1)]
            yield pa.record_batch([*b.columns, *extra], names=["archive", "path", "content", "error"])

    files = archives.select("archive", "path")
    return spread_files(files).mapInArrow(run, "archive string, path string, content string, error string")


def _records(connect: Connect, path: str, columns: pa.Schema) -> Iterator[pa.RecordBatch]:
    convert = pacsv.ConvertOptions(
        column_types=columns, include_columns=columns.names, null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=False
    )
    parse = pacsv.ParseOptions(newlines_in_values=True, ignore_empty_lines=False)
    with _opened(connect, path) as z:
        for member in z.infolist():
            if member.file_size:
                with z.open(member) as text:
                    yield from pacsv.open_csv(text, pacsv.ReadOptions(block_size=BLOCK_BYTES), parse, convert)


def open_archives(archives: DataFrame, schema: T.StructType) -> DataFrame:
    """Every record of every file in the archives (``archive, path``): ``archive``,
    the columns of ``schema``, and ``error``, NULL for a record.  An archive that
    turns out to be damaged ends with a row that has only ``archive`` and
    ``error``; the records read before it are not to be trusted."""
    ship_package(archives.sparkSession)
    connect = connector(archives.sparkSession)
    columns = pa.schema([(f.name, arrow_type(f.dataType)) for f in schema])
    out = T.StructType([T.StructField("archive", T.StringType()), *schema.fields, T.StructField("error", T.StringType())])

    def row(archive: str, values: list[pa.Array], error: str | None, n: int) -> pa.RecordBatch:
        return pa.record_batch([pa.array([archive] * n, pa.string()), *values, pa.array([error] * n, pa.string())], names=out.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for archive, path in zip(b.column("archive").to_pylist(), b.column("path").to_pylist(), strict=True):
                try:
                    for found in _records(connect, path, columns):
                        yield row(archive, found.columns, None, found.num_rows)
                except Exception as exc:  # a damaged archive fails only itself
                    yield row(archive, [pa.nulls(1, t) for t in columns.types], f"{type(exc).__name__}: {exc}", 1)

    return spread_files(archives.select("archive", "path")).mapInArrow(run, out)


def split_damaged(opened: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(records, damaged)`` of a stored result of :func:`open_archives`.  No record of a damaged archive is kept."""
    damaged = opened.where("error is not null").select("archive", "error")
    return opened.where("error is null").drop("error").join(damaged.select("archive"), "archive", "left_anti"), damaged
