"""A table stored as snapshots and changes.

Parquet tables cannot be updated in place.  A small update of a large table is
therefore stored as a change: the new rows, and the keys whose earlier rows they
replace.  Readers merge the latest snapshot with the changes after it; the
snapshot's rows stay where they are unless a change names their key.  After
``COMPACT_AFTER`` changes a new snapshot is written, so that readers never merge
many.  Every past version stays readable.

Versions are numbered: ``<root>/v<number>`` is a snapshot, ``<root>/c<number>`` a
change.  Spark writes ``_SUCCESS`` when a write commits, and a change writes its
keys last, so what a stopped writer left incomplete is never read.  One writer
per table is assumed.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Sequence

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry.sources.storage import filesystem
from lakeferry.sources.stored import small_table

COMPACT_AFTER = 20

_VERSION = re.compile(r"^[vc](\d{8})$")


class ChangeStore:
    """Numbered versions of one table under ``root``, with fixed columns.

    ``key`` names columns without nulls.  A change replaces all earlier rows that
    share its keys.  ``notes`` are columns kept with each key, such as the state of
    the source that its rows were read from.
    """

    def __init__(self, root: str, schema: T.StructType, key: list[str], notes: Sequence[T.StructField] = ()):
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.key_schema = T.StructType([*(schema[k] for k in key), *notes])

    def _numbers(self) -> list[int]:
        """Version numbers present, complete or not (one folder listing)."""
        fs, base = filesystem(self.root)
        fs.create_dir(base, recursive=True)
        found = set()
        for info in fs.get_file_info(pafs.FileSelector(base, allow_not_found=True)):
            m = _VERSION.match(posixpath.basename(info.path))
            if info.type == pafs.FileType.Directory and m:
                found.add(int(m.group(1)))
        return sorted(found)

    def path(self, version: int) -> str:
        return f"{self.root}/v{version:08d}"

    def change_path(self, version: int) -> str:
        return f"{self.root}/c{version:08d}"

    @staticmethod
    def _written(path: str) -> bool:
        fs, base = filesystem(path)
        return fs.get_file_info(posixpath.join(base, "_SUCCESS")).type == pafs.FileType.File

    def is_complete(self, version: int) -> bool:
        return self._written(self.path(version)) or self._written(f"{self.change_path(version)}/keys")

    def latest_version(self) -> int | None:
        """Number of the latest complete version, or None.  Completeness is
        checked from the newest down, so the cost does not grow with the
        number of old versions."""
        return next((v for v in reversed(self._numbers()) if self.is_complete(v)), None)

    def _chain(self, version: int | None) -> tuple[int | None, list[int]]:
        """The snapshot that ``version`` (default: the latest) builds on, and the changes since."""
        changes = []
        for v in reversed(self._numbers()):
            if version is not None and v > version:
                continue
            if self._written(self.path(v)):
                return v, changes
            if self._written(f"{self.change_path(v)}/keys"):
                changes.append(v)
        return None, changes

    def _changed(self, spark: SparkSession, changes: list[int], part: str, schema: T.StructType) -> DataFrame:
        versioned = T.StructType(schema.fields + [T.StructField("_version", T.LongType())])
        return spark.read.schema(versioned).parquet(*[f"{self.change_path(v)}/{part}" for v in changes])

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """The table at ``version`` (default: latest complete); empty when there is none."""
        base, changes = self._chain(version)
        rows = small_table(spark, [], self.schema) if base is None else spark.read.schema(self.schema).parquet(self.path(base))
        if not changes:
            return rows
        last = self._changed(spark, changes, "keys", self.key_schema).groupBy(*self.key).agg(F.max("_version").alias("_version"))
        new = self._changed(spark, changes, "rows", self.schema).join(last, [*self.key, "_version"], "left_semi")
        return rows.join(last, self.key, "left_anti").select(rows.columns).unionByName(new.select(rows.columns))

    def keys(self, spark: SparkSession) -> DataFrame:
        """The keys of all changes with the notes of their last change."""
        changes = [v for v in self._numbers() if self._written(f"{self.change_path(v)}/keys")]
        if not changes:
            return small_table(spark, [], self.key_schema)
        notes = [f for f in self.key_schema.names if f not in self.key]
        every = self._changed(spark, changes, "keys", self.key_schema)
        return every.groupBy(*self.key).agg(F.max_by(F.struct(*notes), "_version").alias("_last")).select(*self.key, "_last.*")

    def history(self, spark: SparkSession, since: int) -> DataFrame:
        """Rows added or changed after version ``since``, as each later version left them:
        ``version``, ``change`` ('added' or 'changed') and the table's columns.  Rows written
        with the values they had are left out.  ``key`` must be unique in every version."""
        later = [v for v in self._numbers() if v > since and self.is_complete(v)]
        whole = [v for v in later if not self._written(f"{self.change_path(v)}/keys")]
        if whole:
            raise ValueError(f"version {whole[0]} was stored whole, not as a change")
        columns = self.schema.names
        if not later:
            return small_table(spark, [], T.StructType([T.StructField("version", T.LongType()), T.StructField("change", T.StringType()), *self.schema.fields]))
        new = self._changed(spark, later, "rows", self.schema)
        old = self.read(spark, since).join(new.select(*self.key).distinct(), self.key, "left_semi").withColumn("_version", F.lit(since).cast("long"))
        before = F.lag(F.struct(*columns)).over(Window.partitionBy(*self.key).orderBy("_version"))
        every = new.select("_version", *columns).unionByName(old.select("_version", *columns)).withColumn("_before", before)
        moved = every.where((F.col("_version") > since) & ~F.struct(*columns).eqNullSafe(F.col("_before")))
        change = F.when(F.col("_before").isNull(), F.lit("added")).otherwise(F.lit("changed"))
        return moved.select(F.col("_version").alias("version"), change.alias("change"), *columns)

    def _next(self, version: int | None) -> int:
        return version if version is not None else (self._numbers() or [0])[-1] + 1

    def write(self, table: DataFrame, version: int | None = None) -> tuple[int, DataFrame]:
        """Write ``table`` as a new snapshot and return ``(version, snapshot)``,
        the snapshot read back so that later steps do not recompute it.

        With an explicit ``version`` the write is idempotent: a complete version
        of that number is kept as it is, an incomplete one replaced.
        """
        version = self._next(version)
        if not self.is_complete(version):
            self._conform(table).write.mode("overwrite").parquet(self.path(version))
        return version, self.read(table.sparkSession, version)

    def write_changes(self, rows: DataFrame, keys: DataFrame | None = None, version: int | None = None) -> tuple[int, DataFrame]:
        """Replace the rows of ``keys`` (default: those of ``rows``) by ``rows`` in a
        new version, and return ``(version, table)``.  Idempotent as :meth:`write`."""
        version, spark = self._next(version), rows.sparkSession
        if not self.is_complete(version):
            path = self.change_path(version)
            self._conform(rows).withColumn("_version", F.lit(version).cast("long")).write.mode("overwrite").parquet(f"{path}/rows")
            own = spark.read.schema(self.schema).parquet(f"{path}/rows").select(*self.key).distinct() if keys is None else keys
            own.select(*self.key_schema.names).withColumn("_version", F.lit(version).cast("long")).write.mode("overwrite").parquet(f"{path}/keys")
        if len(self._chain(version)[1]) >= COMPACT_AFTER:
            self._conform(self.read(spark, version)).write.mode("overwrite").parquet(self.path(version))
        return version, self.read(spark, version)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
