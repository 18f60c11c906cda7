"""Ledger operators on hand-made rows, including the awkward ones."""

import datetime as dt

from pyspark.sql import functions as F

from lakeferry.operators import ledger as L
from lakeferry.operators.links import first_per_name
from lakeferry.schemas import LEDGER_SCHEMA

T0 = dt.datetime(2024, 1, 1)


def ledger_df(spark, rows):
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def test_update_status_sets_key_even_when_null(spark):
    led = ledger_df(
        spark,
        [
            (1, "a.zip", "u", T0, "uploaded", "/s/a.zip", "raw/a.zip"),
            (2, "b.zip", "u", T0, "staged", "/s/b.zip", None),
            (3, "b.zip", "u", T0, "error", "/s/b.zip", None),
        ],
    )
    events = spark.createDataFrame(
        [
            (1, "a.zip", "error", None, dt.datetime(2024, 2, 1)),
            (2, "b.zip", "uploaded", "raw/b.zip", dt.datetime(2024, 3, 1)),
            (3, "b.zip", "missing", None, dt.datetime(2024, 2, 1)),
            (4, "zzz", "uploaded", "raw/zzz", dt.datetime(2024, 2, 1)),
        ],
        "update_id long, name string, status string, object_key string, updated_at timestamp",
    )
    got = {r.id: (r.status, r.object_key) for r in L.update_status(led, events).collect()}
    assert got == {1: ("error", None), 2: ("uploaded", "raw/b.zip"), 3: ("uploaded", "raw/b.zip")}


def test_first_per_name_after_range(spark):
    links = spark.createDataFrame(
        [(1, 2, "x.zip", "u2"), (1, 5, "x.zip", "u5"), (2, 1, "A.zip", "a"), (2, 3, "a.zip", "b")],
        "page_id long, id int, name string, url string",
    )
    found = L.discover_files(links, ledger_df(spark, []), start_id=3, end_id=9)
    assert sorted((r.name, r.id) for r in found.collect()) == [("a.zip", 3), ("x.zip", 5)]
    firsts = first_per_name(links)
    assert sorted((r.name, r.id) for r in firsts.collect()) == [("A.zip", 1), ("a.zip", 3), ("x.zip", 2)]


def test_known_and_new_links_partition_the_links(spark):
    led = ledger_df(spark, [(1, "k.zip", "u", T0, None, None, None), (2, "k.zip", "v", T0, "error", None, None)])
    links = spark.createDataFrame(
        [(1, 1, "k.zip", "new-url"), (1, 2, "n.zip", "u"), (2, 1, "n.zip", "u"), (2, 2, "K.ZIP", "u")],
        "page_id long, id int, name string, url string",
    )
    known = {(r.page_id, r.id) for r in L.known_links(links, led).collect()}
    new = {(r.page_id, r.id) for r in L.new_links(links, led).collect()}
    assert known == {(1, 1)}
    assert new == {(1, 2), (2, 1), (2, 2)}


def test_check_constraints_reasons(spark):
    rows = [
        ("n" * 255, "u", T0, "staged"),
        ("n" * 256, "u", T0, "staged"),
        ("ok.zip", None, T0, "staged"),
        (None, "u", T0, "staged"),
        ("d.zip", "u", None, "staged"),
        ("s.zip", "u", T0, "s" * 51),
        ("ñ" * 255, "u", T0, "staged"),
    ]
    df = spark.createDataFrame(rows, "name string, url string, download_date timestamp_ntz, status string")
    accepted, rejected = L.check_constraints(df)
    assert sorted(len(r.name) for r in accepted.collect()) == [255, 255]
    reasons = sorted(r.reason for r in rejected.collect())
    assert reasons == ["name_too_long", "null_download_date", "null_name", "null_url", "status_too_long"]


def test_assign_ids_continue_sequence_in_page_order(spark):
    rows = spark.createDataFrame(
        [(3, 7, "c"), (1, 9, "b"), (1, 2, "a"), (2, 1, "d")], "page_id long, id int, name string"
    )
    got = sorted((r.id, r.name) for r in L.assign_ids(rows, 40).collect())
    assert got == [(41, "a"), (42, "b"), (43, "d"), (44, "c")]


def test_register_links_is_idempotent_and_leaves_rows(spark):
    led = ledger_df(spark, [(5, "old.zip", "u", T0, "error", None, None)])
    links = spark.createDataFrame(
        [(1, 1, "old.zip", "other"), (1, 2, "new.zip", "u2"), (2, 1, "../x", "u3"), (2, 2, "new.zip", "u4")],
        "page_id long, id int, name string, url string",
    )
    added, rejected, after = L.register_links(led, links, T0, "/stage")
    got = sorted((r.id, r.name, r.url, r.status, r.staging_path) for r in after.collect())
    assert got == [
        (5, "old.zip", "u", "error", None),
        (6, "new.zip", "u2", "staged", "/stage/new.zip"),
        (7, "../x", "u3", "error", None),
    ]
    assert rejected.count() == 0
    again, _, _ = L.register_links(after, links, T0, "/stage")
    assert again.count() == 0


def test_name_exists_is_exact(spark):
    led = ledger_df(spark, [(1, "a.zip", "u", T0, None, None, None), (2, "a.zip", "u", T0, "error", None, None)])
    got = {r.name: r.exists for r in L.name_exists(led, ["a.zip", "A.ZIP", " a.zip"]).collect()}
    assert got == {"a.zip": True, "A.ZIP": False, " a.zip": False}
    assert L.has_name(led, "a.zip") and not L.has_name(led, "b.zip")


def test_filter_prefix_empty_keeps_all(spark):
    led = ledger_df(spark, [(1, "a", "u", T0, "staged", None, None), (2, None, "u", T0, "staged", None, None)])
    assert L.filter_prefix(led, "").count() == 2
    assert L.filter_prefix(led, None).count() == 2
    assert L.filter_prefix(led, "a").where(F.col("id") == 1).count() == 1


def test_running_offsets_across_many_partitions(spark):
    from lakeferry.operators.ledger import running_offsets

    counts = spark.createDataFrame([(d, p, (p * 7 + d) % 5 + 1) for d in range(3) for p in range(200)], "d int, p long, n long")
    got = sorted((r.d, r.p, r.n, r._offset) for r in running_offsets(counts, ["d", "p"], "n", partitions=7).collect())
    total = 0
    for d, p, n, off in got:
        assert off == total
        total += n


def test_assign_ids_many_pages_are_contiguous(spark):
    rows = [(p, i, f"n{p}-{i}") for p in range(300) for i in (5, 2, 9) if (p + i) % 4]
    df = spark.createDataFrame(rows, "page_id long, id int, name string").repartition(5)
    got = sorted((r.id, r.page_id, r.name) for r in L.assign_ids(df, 1000).collect())
    assert [g[0] for g in got] == list(range(1001, 1001 + len(rows)))
    expected_order = sorted(rows, key=lambda r: (r[0], r[1]))
    assert [g[2] for g in got] == [r[2] for r in expected_order]
