"""Loading archives and the market report.  All records are made up for the tests."""

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import types as T

from lakeferry.operators import market
from lakeferry.plans.market import DECLARATION, load_archives, refresh_report
from lakeferry.sources import archives, change_store
from tests.conftest import data_dir
from tests.test_reference_sql import _duck, _norm

DAY = dt.datetime(2024, 2, 29, 23, 59, 59, 123456)
ODD = [
    (1, None, None, None, None, None), (2, 5, "", 0.1 + 0.2, DAY, ' "quoted", \n two lines \r\n'),
    (3, -(1 << 63), "NULL", 1e300, dt.datetime(1, 1, 1), "É ñ 　 \t"), (4, 5, '""', -0.0, DAY, "a" * 70_000),
]
HEADER = ",".join(DECLARATION.names) + "\n"


def text(rows):
    """Records as the archives hold them: values in quotes, NULL as nothing."""
    quoted = lambda v: "" if v is None else '"' + str(v).replace('"', '""') + '"'
    return HEADER + "".join(",".join(map(quoted, r)) + "\n" for r in rows)


def pack(folder, name, *members):
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        for i, member in enumerate(members):
            z.writestr(f"part-{i}.csv", member)
    with open(os.path.join(folder, name), "wb") as f:
        f.write(packed.getvalue())


def listed(spark, folder):
    return spark.createDataFrame([(n, os.path.join(folder, n)) for n in sorted(os.listdir(folder))], "archive string, path string")


def rows_of(load):
    return sorted(tuple(r) for r in load.records.collect())


@pytest.fixture()
def folder(scratch):
    os.makedirs(f"{scratch}/in")
    return f"{scratch}/in"


def test_records_come_back_exactly(spark, folder, scratch):
    pack(folder, "a.zip", text(ODD[:2]), text(ODD[2:]), "", HEADER)
    pack(folder, "b.zip")
    load = load_archives(listed(spark, folder), f"{scratch}/lake")
    assert rows_of(load) == [("a.zip", *r) for r in ODD] and load.quarantine.isEmpty()


def test_damaged_archives_give_no_rows(spark, folder, scratch):
    pack(folder, "good.zip", text(ODD))
    pack(folder, "late.zip", text(ODD), text(ODD[1:]).replace('"5"', '"five"'))  # its second file is broken
    pack(folder, "torn.zip", text(ODD))
    with open(f"{folder}/torn.zip", "r+b") as f:
        f.truncate(500)
    pack(folder, "flipped.zip", text(ODD))
    with open(f"{folder}/flipped.zip", "r+b") as f:
        f.seek(1000)
        f.write(b"####")
    open(f"{folder}/empty.zip", "w").close()
    files = listed(spark, folder).union(spark.createDataFrame([("gone.zip", f"{folder}/gone.zip")]))
    load = load_archives(files, f"{scratch}/lake")
    assert rows_of(load) == [("good.zip", *r) for r in ODD]
    found = {r.archive: r.error for r in load.quarantine.collect()}
    assert set(found) == {"late.zip", "torn.zip", "flipped.zip", "empty.zip", "gone.zip"} and all(found.values())


def test_reissued_archives_replace_their_records(spark, folder, scratch):
    pack(folder, "a.zip", text(ODD[:2]))
    pack(folder, "b.zip", text(ODD[2:]))
    files = listed(spark, folder)
    first = load_archives(files, f"{scratch}/lake")
    again = load_archives(files, f"{scratch}/lake")
    assert rows_of(again) == rows_of(first) and again.loaded.isEmpty()
    pack(folder, "a.zip", HEADER)
    pack(folder, "b.zip", text(ODD[1:]))
    third = load_archives(files, f"{scratch}/lake")
    assert rows_of(third) == [("b.zip", *r) for r in ODD[1:]] and third.loaded.count() == 2
    open(f"{folder}/b.zip", "w").close()  # a damaged issue leaves the last good one
    assert rows_of(load_archives(files, f"{scratch}/lake")) == rows_of(third)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_market_report_equals_its_sql(spark, scale):
    tables = [spark.read.parquet(f"{data_dir(scale)}/{t}.parquet") for t in ("orders", "customer", "nation")]
    got = {tuple(map(_norm, r[:3])): tuple(r[3:]) for r in market.market_report(*tables).collect()}
    con = _duck(data_dir(scale))
    for t in ("orders", "customer", "nation"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir(scale)}/{t}.parquet'")
    expected = {r[:3]: r[3:] for r in con.execute(market.MARKET_REPORT_SQL).fetchall()}
    assert got.keys() == expected.keys() and sum(n for n, _ in got.values()) == tables[0].count()
    assert all(got[k][0] == n and got[k][1] == pytest.approx(v) for k, (n, v) in expected.items())


def test_report_follows_reissued_archives(spark, folder, scratch):
    importers = spark.createDataFrame([(5, 1, "TOOLS"), (6, 9, None)], "c_custkey long, c_nationkey int, c_mktsegment string")
    nations = spark.createDataFrame([(1, "PERU")], "n_nationkey int, n_name string")
    march = dt.datetime(2024, 3, 1)
    issues = [
        {"a": [(1, 5, "P", 2.0, DAY, ""), (2, 5, "P", 4.0, DAY, "")], "b": [(3, 6, "P", None, march, "")]},
        {"a": [(1, 5, "P", 2.5, DAY, "")], "b": [(3, 6, "P", None, march, "")], "c": [(4, None, "P", 1.0, None, "")]},
    ]
    reports = []
    for issue in (*issues, issues[1]):
        for name, records in issue.items():
            pack(folder, f"{name}.zip", text(records))
        report = refresh_report(load_archives(listed(spark, folder), f"{scratch}/lake"), importers, nations, f"{scratch}/lake")
        rows = report.collect()
        reports.append(spark.createDataFrame(rows, report.schema))
        assert sorted(rows, key=repr) == sorted(market.market_report(
            spark.createDataFrame([r for own in issue.values() for r in own], DECLARATION), importers, nations).collect(), key=repr)
    february = dt.date(2024, 2, 1)
    assert sorted(map(tuple, market.changed_figures(*reports[:2]).collect()), key=repr) == [
        (None, None, None, 0, 1, None, 1.0), (february, "PERU", "TOOLS", 2, 1, 6.0, 2.5),
    ]
    assert market.changed_figures(*reports[1:]).isEmpty()


def test_changes_merge_and_compact(spark, scratch, monkeypatch):
    monkeypatch.setattr(change_store, "COMPACT_AFTER", 3)
    schema = T.StructType().add("id", "long").add("value", "string")
    store, state, history = change_store.ChangeStore(scratch, schema, ["id"]), {i: "0" for i in range(20)}, {}
    history[store.write(spark.createDataFrame(list(state.items()), schema))[0]] = dict(state)
    for turn in range(1, 6):
        new = {i: str(turn) for i in (turn, turn + 1, 20 + turn)}
        state |= new
        version, table = store.write_changes(spark.createDataFrame(list(new.items()), schema))
        history[version] = dict(state)
        assert {r.id: r.value for r in table.collect()} == state
    os.makedirs(f"{store.change_path(9)}/rows")  # a stopped writer
    assert store.latest_version() == 6 and os.path.exists(store.path(4)) and not os.path.exists(store.path(5))
    assert {v: {r.id: r.value for r in store.read(spark, v).collect()} for v in history} == history
