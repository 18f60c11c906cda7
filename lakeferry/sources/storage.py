"""File I/O on the executors: staging payloads, stats, reads and lake copies.

Paths recorded in tables are *logical*: the ledger stores
``<staging root>/<name>``.  An :class:`Area` maps a logical root onto the
storage URI where it lives (local, HDFS or S3 through ``pyarrow.fs``), so the
same ledger works wherever the staging area is mounted.

Every operation is a ``mapInArrow`` over a DataFrame of paths: the work is
spread over the cluster, payloads stream between files in chunks, and archives
never become column values except where the caller already holds them (an
archived response body).  Writes go to a hidden temporary name first and are
renamed into place, so no partial file is ever visible at a final path and a
retried task leaves the same files.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeferry.deploy import ship_package
from lakeferry.sources.arrow_types import arrow_schema

CHUNK_BYTES = 1 << 20


# Spark's settings for an S3-compatible store, and what the file clients call them.
STORE_SETTINGS = {
    "spark.hadoop.fs.s3a.endpoint": "endpoint_override",
    "spark.hadoop.fs.s3a.endpoint.region": "region",
    "spark.hadoop.fs.s3a.access.key": "access_key",
    "spark.hadoop.fs.s3a.secret.key": "secret_key",
    "spark.hadoop.fs.s3a.session.token": "session_token",
}

StoreOptions = tuple[tuple[str, str], ...]
Connect = Callable[[str], tuple[pafs.FileSystem, str]]


def store_options(spark: SparkSession | None) -> StoreOptions:
    """Endpoint and credentials of the object store, as the session has them for
    Spark's own reads and writes (``spark.hadoop.fs.s3a.*``)."""
    if spark is None:
        return ()
    found = {name: spark.conf.get(key, None) for key, name in STORE_SETTINGS.items()}
    options = {name: value for name, value in found.items() if value}
    if "endpoint_override" in options:
        secure = spark.conf.get("spark.hadoop.fs.s3a.connection.ssl.enabled", "true") == "true"
        scheme, _, host = options["endpoint_override"].rpartition("://")
        options |= {"endpoint_override": host, "scheme": scheme or ("https" if secure else "http")}
    return tuple(sorted(options.items()))


@lru_cache(maxsize=64)
def _client(scheme: str, authority: str, options: StoreOptions) -> tuple[pafs.FileSystem, str]:
    """One client per process and store, with the prefix of its paths."""
    if scheme == "s3" and options:
        settings = dict(options)
        if "endpoint_override" not in settings and "region" not in settings:
            settings["region"] = pafs.resolve_s3_region(authority)
        return pafs.S3FileSystem(**settings), authority
    fs, base = pafs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return fs, base.rstrip("/")


def filesystem(uri: str, options: StoreOptions | None = None) -> tuple[pafs.FileSystem, str]:
    """A pyarrow filesystem and the path within it for ``uri``.  Spark's
    ``s3a://`` and ``s3n://`` schemes name the same storage as ``s3://``.
    ``options`` default to those of the active session."""
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    scheme, separator, rest = uri.partition("://")
    if not separator or uri.startswith("/"):
        return pafs.LocalFileSystem(), uri
    authority, slash, path = rest.partition("/")
    if options is None:
        options = store_options(SparkSession.getActiveSession())
    fs, base = _client("s3" if scheme in ("s3a", "s3n") else scheme, authority, options)
    return fs, base + slash + path


def connector(spark: SparkSession) -> Connect:
    """:func:`filesystem` with the session's store options, for use in tasks."""
    return partial(filesystem, options=store_options(spark))


def spread_files(rows: DataFrame) -> DataFrame:
    """Spread rows that each stand for a file over ``spark.sql.shuffle.partitions``
    tasks.  Such rows are a few hundred bytes, so partitions sized by bytes would
    leave thousands of large files to one task."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


@dataclass(frozen=True)
class Area:
    """A storage area: ``root`` is the logical prefix used in tables and
    ``location`` the URI where it physically lives (``root`` itself when
    omitted)."""

    root: str
    location: str | None = None

    def physical(self, path: str) -> str | None:
        """Storage URI of a logical path; None when it is outside the area."""
        root = self.root.rstrip("/")
        if self.location is None:
            return path
        if path == root:
            return self.location
        if path.startswith(root + "/"):
            return self.location.rstrip("/") + path[len(root):]
        return None

    def ensure(self) -> None:
        """Create the area's root folder when absent."""
        fs, base = filesystem(self.location or self.root)
        fs.create_dir(base, recursive=True)


def atomic_write(fs: pafs.FileSystem, path: str, chunks) -> tuple[int, str]:
    """Write chunks to ``path`` through a temporary sibling; returns the byte
    count and SHA-256.  The temporary file is removed when the write fails."""
    folder, name = posixpath.split(path)
    fs.create_dir(folder, recursive=True)
    tmp = posixpath.join(folder, f".{name}.part-{uuid.uuid4().hex}")
    digest = hashlib.sha256()
    size = 0
    try:
        with fs.open_output_stream(tmp) as out:
            for chunk in chunks:
                if chunk:
                    out.write(chunk)
                    digest.update(chunk)
                    size += len(chunk)
        fs.move(tmp, path)
    except BaseException:
        try:
            fs.delete_file(tmp)
        except OSError:
            pass
        raise
    return size, digest.hexdigest()


def _read_chunks(fs: pafs.FileSystem, path: str):
    with fs.open_input_stream(path) as src:
        while True:
            chunk = src.read(CHUNK_BYTES)
            if not chunk:
                break
            yield chunk


def _stat(fs: pafs.FileSystem, path: str) -> int | None:
    info = fs.get_file_info(path)
    if info.type == pafs.FileType.File:
        return int(info.size)
    return None


# ---------------------------------------------------------------- writing

WRITE_RESULT_FIELDS = [
    T.StructField("written", T.BooleanType()),
    T.StructField("length", T.LongType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("write_error", T.StringType()),
]


def _write_batches(batches, connect: Connect, area: Area, keys: list[str], schema: pa.Schema):
    for batch in batches:
        paths = batch.column(batch.schema.get_field_index("staging_path")).to_pylist()
        bodies = batch.column(batch.schema.get_field_index("body"))
        written, lengths, digests, errors = [], [], [], []
        for path, body in zip(paths, bodies):
            target = area.physical(path) if path is not None else None
            if target is None:
                written.append(False)
                lengths.append(None)
                digests.append(None)
                errors.append("no staging path" if path is None else "outside staging area")
                continue
            try:
                fs, p = connect(target)
                size, digest = atomic_write(fs, p, [body.as_buffer() or b""])  # written from where it lies
                written.append(True)
                lengths.append(size)
                digests.append(digest)
                errors.append(None)
            except Exception as exc:  # a failed write fails only its own row
                written.append(False)
                lengths.append(None)
                digests.append(None)
                errors.append(f"{type(exc).__name__}: {exc}")
        cols = [batch.column(batch.schema.get_field_index(k)) for k in keys]
        cols += [
            pa.array(written, pa.bool_()),
            pa.array(lengths, pa.int64()),
            pa.array(digests, pa.string()),
            pa.array(errors, pa.string()),
        ]
        yield pa.RecordBatch.from_arrays(cols, schema=schema)


def write_payloads(rows: DataFrame, area: Area, keys: list[str]) -> DataFrame:
    """Write each row's ``body`` byte for byte to its ``staging_path``.

    Returns ``keys`` plus ``written, length, sha256, write_error``.  A NULL
    body gives an empty file; an existing file is replaced.
    """
    ship_package(rows.sparkSession)
    key_fields = [rows.schema[k] for k in keys]
    out = T.StructType(key_fields + WRITE_RESULT_FIELDS)
    arrow = arrow_schema(out)
    connect = connector(rows.sparkSession)

    def run(batches):
        return _write_batches(batches, connect, area, keys, arrow)

    return rows.select(*_columns(keys, "staging_path", "body")).mapInArrow(run, out)


# ---------------------------------------------------------------- reading

READ_RESULT_FIELDS = [
    T.StructField("present", T.BooleanType()),
    T.StructField("length", T.LongType()),
    T.StructField("sha256", T.StringType()),
]


def _read_batches(batches, connect: Connect, area: Area, keys: list[str], digest: bool, schema: pa.Schema):
    for batch in batches:
        paths = batch.column(batch.schema.get_field_index("staging_path")).to_pylist()
        present, lengths, digests = [], [], []
        for path in paths:
            target = area.physical(path) if path is not None else None
            size = None
            if target is not None:
                fs, p = connect(target)
                size = _stat(fs, p)
            if size is None:
                present.append(None if path is None else False)
                lengths.append(None)
                digests.append(None)
                continue
            present.append(True)
            if digest:
                h = hashlib.sha256()
                n = 0
                for chunk in _read_chunks(fs, p):
                    h.update(chunk)
                    n += len(chunk)
                lengths.append(n)
                digests.append(h.hexdigest())
            else:
                lengths.append(size)
                digests.append(None)
        cols = [batch.column(batch.schema.get_field_index(k)) for k in keys]
        cols += [pa.array(present, pa.bool_()), pa.array(lengths, pa.int64()), pa.array(digests, pa.string())]
        yield pa.RecordBatch.from_arrays(cols, schema=schema)


def read_staged(rows: DataFrame, area: Area, keys: list[str], digest: bool = True) -> DataFrame:
    """For each ``staging_path``: ``present`` (NULL for a NULL path), and when
    present the byte ``length`` and, with ``digest``, the SHA-256 of the bytes.
    Empty files and names starting with '_' or '.' are read like any other."""
    ship_package(rows.sparkSession)
    out = T.StructType([rows.schema[k] for k in keys] + READ_RESULT_FIELDS)
    arrow = arrow_schema(out)
    connect = connector(rows.sparkSession)

    def run(batches):
        return _read_batches(batches, connect, area, keys, digest, arrow)

    return spread_files(rows.select(*_columns(keys, "staging_path"))).mapInArrow(run, out)


def stat_staged(rows: DataFrame, area: Area, keys: list[str]) -> DataFrame:
    """Presence and size of each ``staging_path`` without reading the bytes."""
    return read_staged(rows, area, keys, digest=False).drop("sha256")


# ---------------------------------------------------------------- publishing

COPY_RESULT_FIELDS = [
    T.StructField("present", T.BooleanType()),
    T.StructField("size", T.LongType()),
    T.StructField("copy_error", T.StringType()),
]


def _safe_key(key: str) -> bool:
    parts = key.split("/")
    return bool(key) and not key.startswith("/") and all(p not in ("", ".", "..") for p in parts)


def _copy_batches(batches, connect: Connect, area: Area, lake_root: str, keys: list[str], schema: pa.Schema):
    for batch in batches:
        paths = batch.column(batch.schema.get_field_index("staging_path")).to_pylist()
        buckets = batch.column(batch.schema.get_field_index("bucket")).to_pylist()
        objects = batch.column(batch.schema.get_field_index("object_key")).to_pylist()
        present, sizes, errors = [], [], []
        for path, bucket, key in zip(paths, buckets, objects):
            if path is None:
                present.append(None)
                sizes.append(None)
                errors.append("no staging path")
                continue
            target = area.physical(path)
            size = None
            if target is not None:
                src_fs, src = connect(target)
                size = _stat(src_fs, src)
            if size is None:
                present.append(False)
                sizes.append(None)
                errors.append(None)
                continue
            present.append(True)
            try:
                if not _safe_key(key) or not bucket or "/" in bucket:
                    raise ValueError(f"unsafe lake key {key!r} in bucket {bucket!r}")
                dst_fs, dst_root = connect(lake_root)
                dst = posixpath.join(dst_root, bucket, key)
                atomic_write(dst_fs, dst, _read_chunks(src_fs, src))
                sizes.append(_stat(dst_fs, dst))
                errors.append(None)
            except Exception as exc:  # a failed copy fails only its own row
                sizes.append(None)
                errors.append(f"{type(exc).__name__}: {exc}")
        cols = [batch.column(batch.schema.get_field_index(k)) for k in keys]
        cols += [pa.array(present, pa.bool_()), pa.array(sizes, pa.int64()), pa.array(errors, pa.string())]
        yield pa.RecordBatch.from_arrays(cols, schema=schema)


def ensure_bucket(lake_root: str, bucket: str) -> None:
    """Create a bucket (a folder under the lake root) when absent; once, on the
    driver, before the copies start."""
    fs, root = filesystem(lake_root)
    fs.create_dir(posixpath.join(root, bucket), recursive=True)


def copy_to_lake(rows: DataFrame, area: Area, lake_root: str, keys: list[str]) -> DataFrame:
    """Copy each present ``staging_path`` unchanged to ``bucket/object_key``
    under ``lake_root``, replacing any object there.

    Returns ``keys`` plus ``present`` (NULL for a NULL path), ``size`` read
    back from the lake, and ``copy_error``.  A failed copy leaves no object.
    """
    ship_package(rows.sparkSession)
    out = T.StructType([rows.schema[k] for k in keys] + COPY_RESULT_FIELDS)
    arrow = arrow_schema(out)
    connect = connector(rows.sparkSession)

    def run(batches):
        return _copy_batches(batches, connect, area, lake_root, keys, arrow)

    return spread_files(rows.select(*_columns(keys, "staging_path", "bucket", "object_key"))).mapInArrow(run, out)


def _columns(keys: list[str], *needed: str) -> list[str]:
    return list(keys) + [c for c in needed if c not in keys]
