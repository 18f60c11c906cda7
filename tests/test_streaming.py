"""Streaming jobs give the batch results, also across a restart."""

import os

from pyspark.sql import functions as F

from lakeferry.operators.ledger import update_status
from lakeferry.operators.links import first_per_name, valid_links
from lakeferry.plans import ingest
from lakeferry.settings import recorded_run
from lakeferry.sources import tables
from lakeferry.sources.transport import ArchiveTransport
from lakeferry.streaming import jobs as stream_jobs
from lakeferry.streaming.ingest_stream import StreamIngest, finish_ingest_stream, start_ingest_stream
from lakeferry.streaming.sources import parquet_stream
from lakeferry.operators.responses import outcome_class
from lakeferry.functions.time import utc_date

from tests.conftest import data_dir
from tests.helpers import fill_staging_from_listing, ledger_key, workspace


def split_pages(spark, root, folder, files=3):
    """Captures split into files by page_id range, oldest file first."""
    pages = tables.listing_pages(spark, root)
    pages.repartitionByRange(files, "page_id").sortWithinPartitions("page_id").write.parquet(folder)
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-") and f.endswith(".parquet"))
    for i, f in enumerate(parts):
        os.utime(os.path.join(folder, f), (1_600_000_000 + 10 * i,) * 2)
    return pages.schema


def _without_added_dates(records, old_ids):
    return [r[:3] + ((r[3] if r[0] in old_ids else None),) + r[4:] for r in ledger_key(records)]


class Stop(Exception):
    pass


def test_stream_equals_batch_and_survives_restart(spark, scratch):
    root = data_dir("sf0.001")
    settings = recorded_run(tables.ingest_runs(spark, root), 1)
    transport = ArchiveTransport(tables.http_responses(spark, root))
    old_ids = {r.id for r in tables.file_ledger(spark, root).select("id").collect()}

    batch_ws = workspace(os.path.join(scratch, "batch"))
    fill_staging_from_listing(spark, root, batch_ws)
    batch = ingest.ingest_run(tables.listing_pages(spark, root), tables.file_ledger(spark, root), settings, batch_ws, transport)
    expected = _without_added_dates(batch.ledger.collect(), old_ids)

    ws = workspace(os.path.join(scratch, "stream"))
    fill_staging_from_listing(spark, root, ws)
    schema = split_pages(spark, root, os.path.join(scratch, "pages"))

    def stop_in_batch_1(batch_id, stage):
        if batch_id == 1 and stage == "download":
            raise Stop()

    first = StreamIngest(ws, settings.with_run_ts(None), transport, on_stage=stop_in_batch_1)
    first.seed(tables.file_ledger(spark, root))
    checkpoint = os.path.join(scratch, "checkpoint")
    stream = parquet_stream(spark, os.path.join(scratch, "pages"), schema, files_per_trigger=1)
    query = start_ingest_stream(stream, first, checkpoint)
    try:
        query.awaitTermination()
    except Exception:
        pass
    second = StreamIngest(ws, settings.with_run_ts(None), transport)
    stream = parquet_stream(spark, os.path.join(scratch, "pages"), schema, files_per_trigger=1)
    start_ingest_stream(stream, second, checkpoint).awaitTermination()
    final = finish_ingest_stream(spark, second)
    got = _without_added_dates(final.collect(), old_ids)
    assert got == expected
    names = [r.name for r in final.collect()]
    assert len(names) - len(set(names)) == len([1 for r in tables.file_ledger(spark, root).collect()]) - len(
        {r.name for r in tables.file_ledger(spark, root).collect()}
    )


def test_status_stream_equals_batch_update(spark):
    root = data_dir("odd")
    expected = update_status(tables.file_ledger(spark, root), tables.status_updates(spark, root))
    got = stream_jobs.stream_status_updates(spark, root)
    assert ledger_key(got.collect()) == ledger_key(expected.collect())


def test_outcome_stream_equals_batch_counts(spark):
    root = data_dir("odd")
    r = tables.http_responses(spark, root)
    expected = r.groupBy(utc_date(F.col("requested_at")).alias("day"), outcome_class().alias("outcome")).count()
    got = stream_jobs.stream_fetch_outcomes_daily(spark, root)
    assert sorted(tuple(x) for x in got.collect()) == sorted(tuple(x) for x in expected.collect())


def test_link_discovery_stream_equals_first_sightings(spark):
    root = data_dir("odd")
    expected = first_per_name(valid_links(tables.listing_pages(spark, root))).select("name", "page_id", "id", "url")
    got = stream_jobs.stream_link_discovery(spark, root)
    assert sorted(tuple(x) for x in got.collect()) == sorted(tuple(x) for x in expected.collect())


def test_status_stream_in_several_batches_with_restart(spark, scratch):
    from lakeferry.streaming.status_stream import StatusStream, latest_ledger, start_status_stream

    root = data_dir("odd")
    events = tables.status_updates(spark, root)
    folder = os.path.join(scratch, "events")
    # Deliver the events newest first, so late (older) events arrive after newer ones.
    events.repartitionByRange(4, F.col("update_id").desc()).sortWithinPartitions(F.col("update_id").desc()).write.parquet(folder)
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-") and f.endswith(".parquet"))
    for i, f in enumerate(parts):
        os.utime(os.path.join(folder, f), (1_600_000_000 + 10 * i,) * 2)
    ledger_root = os.path.join(scratch, "ledger")
    checkpoint = os.path.join(scratch, "checkpoint")
    handler = StatusStream(ledger_root)
    handler.seed(tables.file_ledger(spark, root))
    stream = parquet_stream(spark, folder, events.schema, files_per_trigger=1)
    q = start_status_stream(stream, handler, checkpoint, available_now=False)
    q.processAllAvailable()
    q.stop()
    stream = parquet_stream(spark, folder, events.schema, files_per_trigger=1)
    start_status_stream(stream, handler, checkpoint).awaitTermination()
    expected = update_status(tables.file_ledger(spark, root), events)
    assert ledger_key(latest_ledger(spark, ledger_root).collect()) == ledger_key(expected.collect())


def _split_by(df, column, folder, files):
    df.repartitionByRange(files, column).sortWithinPartitions(column).write.parquet(folder)
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-") and f.endswith(".parquet"))
    for i, f in enumerate(parts):
        os.utime(os.path.join(folder, f), (1_600_000_000 + 10 * i,) * 2)


def test_outcome_counts_over_several_batches_with_restart(spark, scratch):
    from lakeferry.streaming.outcome_counts import start_outcome_counts

    root = data_dir("odd")
    r = tables.http_responses(spark, root)
    folder = os.path.join(scratch, "responses")
    _split_by(r, "response_id", folder, 4)
    result, checkpoint = os.path.join(scratch, "result"), os.path.join(scratch, "checkpoint")
    q = start_outcome_counts(parquet_stream(spark, folder, r.schema, files_per_trigger=1), result, checkpoint, available_now=False)
    q.processAllAvailable()
    q.stop()
    start_outcome_counts(parquet_stream(spark, folder, r.schema, files_per_trigger=1), result, checkpoint).awaitTermination()
    expected = r.groupBy(utc_date(F.col("requested_at")).alias("day"), outcome_class().alias("outcome")).count()
    got = spark.read.parquet(result)
    assert sorted(tuple(x) for x in got.collect()) == sorted(tuple(x) for x in expected.collect())


def test_link_discovery_over_several_batches_with_restart(spark, scratch):
    from lakeferry.streaming.link_discovery import LinkDiscovery

    root = data_dir("sf0.001")
    pages = tables.listing_pages(spark, root)
    folder = os.path.join(scratch, "pages")
    _split_by(pages, "page_id", folder, 3)
    handler = LinkDiscovery(os.path.join(scratch, "sightings"))
    checkpoint = os.path.join(scratch, "checkpoint")

    def start():
        stream = parquet_stream(spark, folder, pages.schema, files_per_trigger=1)
        return stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)

    q = start().trigger(processingTime="0 seconds").start()
    q.processAllAvailable()
    q.stop()
    first_file = sorted(f for f in os.listdir(folder) if f.startswith("part-") and f.endswith(".parquet"))[0]
    handler(spark.read.schema(pages.schema).parquet(os.path.join(folder, first_file)), 0)
    start().trigger(availableNow=True).start().awaitTermination()
    expected = first_per_name(valid_links(pages)).select("name", "page_id", "id", "url")
    assert sorted(tuple(x) for x in handler.result(spark).collect()) == sorted(tuple(x) for x in expected.collect())


def test_streams_read_tables_stored_as_folders(spark, scratch):
    root = data_dir("sf0.001")
    for name in ("status_updates", "file_ledger", "http_responses", "listing_pages"):
        spark.read.parquet(f"{root}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (stream_jobs.stream_status_updates, stream_jobs.stream_fetch_outcomes_daily, stream_jobs.stream_link_discovery):
        assert sorted(map(str, job(spark, scratch).collect())) == sorted(map(str, job(spark, root).collect()))
