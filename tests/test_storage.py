"""Staging writes, reads and lake copies on the executors."""

import hashlib
import os
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry.plans.ingest import RunCounts, materialize
from lakeferry.schemas import LEDGER_SCHEMA, RUN_COUNTS_SCHEMA
from lakeferry.sources.arrow_types import arrow_schema
from lakeferry.sources.ledger_store import LedgerStore
from lakeferry.sources.storage import (
    WRITE_RESULT_FIELDS,
    Area,
    _write_batches,
    copy_to_lake,
    ensure_bucket,
    filesystem,
    read_staged,
    spread_files,
    store_options,
    write_payloads,
)
from lakeferry.sources.stored import small_table


def test_round_trip_with_empty_and_hidden_names(spark, scratch):
    area = Area("/logical/stage", os.path.join(scratch, "stage"))
    area.ensure()
    payloads = [
        (1, "/logical/stage/a.zip", b"PK\x03\x04abc"),
        (2, "/logical/stage/_a.zip", b""),
        (3, "/logical/stage/.hidden.zip", None),
        (4, "/elsewhere/x.zip", b"x"),
        (5, None, b"y"),
    ]
    df = spark.createDataFrame(payloads, "id long, staging_path string, body binary")
    written = {r.id: r for r in write_payloads(df, area, ["id"]).collect()}
    assert [written[i].written for i in (1, 2, 3, 4, 5)] == [True, True, True, False, False]
    back = {r.id: r for r in read_staged(df.select("id", "staging_path"), area, ["id"]).collect()}
    assert back[1].present and back[1].length == 7 and back[1].sha256 == hashlib.sha256(b"PK\x03\x04abc").hexdigest()
    assert back[2].present and back[2].length == 0
    assert back[3].present and back[3].length == 0
    assert back[4].present is False
    assert back[5].present is None
    assert not [f for f in os.listdir(os.path.join(scratch, "stage")) if ".part-" in f]


def test_copy_to_lake_reports_each_row(spark, scratch):
    area = Area("/s", os.path.join(scratch, "stage"))
    area.ensure()
    src = spark.createDataFrame([(1, "/s/a.zip", b"abc")], "id long, staging_path string, body binary")
    write_payloads(src, area, ["id"]).collect()
    lake = os.path.join(scratch, "lake")
    ensure_bucket(lake, "bkt")
    jobs = spark.createDataFrame(
        [(1, "/s/a.zip", "raw/a.zip"), (2, "/s/gone.zip", "raw/gone.zip"), (3, None, "raw/n.zip"), (4, "/s/a.zip", "raw/../../x")],
        "id long, staging_path string, object_key string",
    ).withColumn("bucket", F.lit("bkt"))
    got = {r.id: r for r in copy_to_lake(jobs, area, lake, ["id"]).collect()}
    assert got[1].size == 3 and got[1].copy_error is None
    assert got[2].present is False and got[2].size is None
    assert got[3].present is None
    assert got[4].copy_error is not None and not os.path.exists(os.path.join(scratch, "x"))
    with open(os.path.join(lake, "bkt", "raw", "a.zip"), "rb") as f:
        assert f.read() == b"abc"


def test_rows_sharing_a_key_get_one_object(spark, scratch):
    from lakeferry.plans.ingest import copy_objects
    from lakeferry.settings import RunSettings, Workspace

    ws = Workspace.under(scratch, "/s")
    ws.staging.ensure()
    files = spark.createDataFrame(
        [(1, "/s/a.zip", b"first"), (2, "/s/b.zip", b"second!")], "id long, staging_path string, body binary"
    )
    write_payloads(files, ws.staging, ["id"]).collect()
    rows = spark.createDataFrame(
        [(1, "/s/a.zip", "raw/a.zip"), (2, "/s/b.zip", "raw/a.zip"), (3, "/s/b.zip", "raw/b.zip")],
        "id long, staging_path string, object_key string",
    )
    got = {r.id: (r.object_key, r.size) for r in copy_objects(rows, RunSettings(bucket="bkt"), ws, os.path.join(scratch, "copies")).collect()}
    assert got == {1: ("raw/a.zip", 5), 2: ("raw/a.zip", 5), 3: ("raw/b.zip", 7)}


def test_ledger_store_reads_latest_complete_snapshot(spark, scratch):
    from lakeferry.schemas import LEDGER_SCHEMA
    from lakeferry.sources.ledger_store import LedgerStore, open_ledger

    root = os.path.join(scratch, "ledger")
    assert open_ledger(spark, root).count() == 0 and os.path.isdir(root)
    store = LedgerStore(root)
    rows = [(1, "a", "u", None, "staged", None, None)]
    v1, _ = store.write(spark.createDataFrame(rows, LEDGER_SCHEMA))
    # A later snapshot that a stopped writer left without its commit marker.
    os.makedirs(os.path.join(root, "v00000002"))
    assert store.latest_version() == v1 == 1
    assert [r.id for r in open_ledger(spark, root).collect()] == [1]
    v3, _ = store.write(spark.createDataFrame(rows + [(2, "b", "u", None, "error", None, None)], LEDGER_SCHEMA))
    assert v3 == 3 and sorted(r.id for r in open_ledger(spark, root).collect()) == [1, 2]
    same, snap = store.write(spark.createDataFrame([], LEDGER_SCHEMA), version=3)
    assert same == 3 and snap.count() == 2


def test_rows_of_files_are_spread_over_all_cores(spark):
    rows = spark.range(0, 400, 1, 1).withColumn("part", F.lit(None))
    sizes = spread_files(rows).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(r["count"] for r in sizes) < 2 * 400 / len(sizes)


def test_object_store_clients_use_the_session_endpoint(spark):
    # Endpoint and credentials made up for the test; building a client opens no connection.
    settings = {"endpoint": "http://minio.example:9000", "access.key": "made-up", "secret.key": "made-up"}
    for name, value in settings.items():
        spark.conf.set(f"spark.hadoop.fs.s3a.{name}", value)
    try:
        options = store_options(spark)
    finally:
        for name in settings:
            spark.conf.unset(f"spark.hadoop.fs.s3a.{name}")
    assert dict(options)["endpoint_override"] == "minio.example:9000" and dict(options)["scheme"] == "http"
    client, path = filesystem("s3a://lake/raw/a file?.zip", options)
    assert client.type_name == "s3" and path == "lake/raw/a file?.zip"
    assert filesystem("s3://lake/raw/b.zip", options)[0] is client
    assert store_options(spark) == ()


def test_stage_tables_reach_python_in_small_batches(spark, scratch):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    pages = spark.range(40, numPartitions=1).select(F.repeat(F.lit("x"), 1 << 20).alias("html"))  # 40 MB in one task
    written, _ = materialize(pages.mapInArrow(sizes, "bytes long"), f"{scratch}/sizes")
    found = [r["bytes"] for r in written.collect()]
    assert sum(found) >= 40 << 20 and max(found) <= 6 << 20
    assert spark.conf.get(setting) == before


def test_small_tables_need_no_python_workers(spark, scratch):
    store = LedgerStore(f"{scratch}/ledger")
    counts = RunCounts(3, 2, 1).to_df(spark)
    assert [tuple(r) for r in counts.collect()] == [(3, 2, 1)] and counts.schema == RUN_COUNTS_SCHEMA
    none = store.read(spark)
    assert none.collect() == [] and none.schema == LEDGER_SCHEMA
    two = small_table(spark, [(1, "a"), (2, None)], "id long, name string")
    assert [tuple(r) for r in two.collect()] == [(1, "a"), (2, None)]
    for table in (counts, none, two, store.keys(spark), store.history(spark, 0)):
        # rows that come from Python show as an RDD in the plan
        assert "RDD" not in table._jdf.queryExecution().toString()


def test_payloads_are_written_without_copies(scratch):
    bodies = [bytes([i]) * (4 << 20) for i in range(8)] + [b"", None]
    paths = [f"{scratch}/{i}.zip" for i in range(len(bodies))]
    batch = pa.RecordBatch.from_pydict({"staging_path": paths, "body": pa.array(bodies, pa.binary())})
    tracemalloc.start()
    try:
        (out,) = _write_batches([batch], filesystem, Area(scratch), [], arrow_schema(T.StructType(WRITE_RESULT_FIELDS)))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 2 << 20
    assert out.column("length").to_pylist() == [len(b or b"") for b in bodies]
    assert out.column("sha256").to_pylist() == [hashlib.sha256(b or b"").hexdigest() for b in bodies]
    assert [open(p, "rb").read() for p in paths] == [b or b"" for b in bodies]
