"""The import mart and its reports, against SQL and by their laws."""

import datetime as dt

import duckdb
import numpy as np
import pytest

from lakeferry.operators import import_mart, market_outlook
from lakeferry.plans import market_study

from tests.conftest import data_dir

TABLES = ("orders", "lineitem", "customer", "supplier", "part", "nation")


def by_sql(scale, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir(scale)}/{t}.parquet'")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_mart_equals_its_sql(spark, scale):
    mart, lost = market_study.write_import_mart(spark, data_dir(scale))
    assert sorted(map(tuple, mart.collect()), key=repr) == sorted(by_sql(scale, import_mart.BUILD_IMPORT_MART_SQL), key=repr)
    assert mart.count() + lost.count() == by_sql(scale, "SELECT count(*) FROM lineitem")[0][0]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,keys", [
    (market_study.origin_market_shares, import_mart.ORIGIN_MARKET_SHARES_SQL, 3),
    (market_study.import_price_index, import_mart.IMPORT_PRICE_INDEX_SQL, 2),
])
def test_reports_equal_their_sql(spark, scale, job, sql, keys):
    got = {tuple(r)[:keys]: tuple(r)[keys:] for r in job(spark, data_dir(scale)).collect()}
    expected = {r[:keys]: r[keys:] for r in by_sql(scale, sql)}
    assert got.keys() == expected.keys() and got
    for k, values in expected.items():
        assert [x is None for x in got[k]] == [x is None for x in values]
        assert [x for x in got[k] if x is not None] == pytest.approx([x for x in values if x is not None])


@pytest.fixture(scope="module")
def goods(spark):
    schema = ("declaration long, declared_on date, importer long, segment string, country string, product long, product_type string, "
              "origin string, quantity double, value double")

    def build(rows):
        return spark.createDataFrame(
            [(i, y and dt.date(y, 5, 1), 1, None, None, p, t, o, q, v) for i, (y, p, t, o, q, v) in enumerate(rows)], schema)
    return build


def test_shares_of_unknown_and_new_origins(goods):
    rows = goods([
        (2000, 1, "TIN", "PERU", 1.0, 30.0), (2000, 1, "TIN", None, 1.0, 10.0), (2001, 1, "TIN", "PERU", 1.0, 5.0),
        (2001, 1, "TIN", "CHILE", 1.0, 5.0), (2001, 1, None, "PERU", 1.0, None), (None, 1, "TIN", "PERU", 1.0, 8.0)])
    assert sorted(map(tuple, import_mart.origin_market_shares(rows).collect()), key=repr) == sorted([
        ("TIN", 2000, "PERU", 30.0, 0.75, None), ("TIN", 2000, None, 10.0, 0.25, None), ("TIN", 2001, "PERU", 5.0, 0.5, 0.75),
        ("TIN", 2001, "CHILE", 5.0, 0.5, 0.0), (None, 2001, "PERU", 0.0, None, None), ("TIN", None, "PERU", 8.0, 1.0, None)], key=repr)


def test_price_index_splits_price_from_quantity(goods):
    year = [(1, "TIN", "PERU", 4.0, 8.0), (2, "TIN", "PERU", 1.0, 9.0)]
    dearer = [(p, t, o, 3 * q, 3 * 1.5 * v) for p, t, o, q, v in year]
    rows = [(2000, *r) for r in year] + [(2001, *r) for r in dearer] + [(2001, 3, "TIN", "PERU", 1.0, 1e6), (2001, 1, "TIN", "PERU", 0.0, 7.0)]
    (found,) = import_mart.import_price_index(goods(rows)).collect()
    assert tuple(found)[:3] == ("TIN", 2001, 2) and tuple(found)[3:] == pytest.approx((1.5, 3.0))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_beats_last_year_and_sees_no_future(spark, scale):
    first, second = market_study.FORECAST_DATES
    rows = market_study.forecast_imports(spark, data_dir(scale)).collect()
    monthly = dict(((m, s), v) for m, s, v in by_sql(scale, """
        SELECT CAST(date_trunc('month', o_orderdate) AS DATE), c_mktsegment, sum(o_totalprice) FROM orders JOIN customer ON c_custkey = o_custkey
        WHERE o_totalprice IS NOT NULL AND o_orderdate IS NOT NULL AND c_mktsegment IS NOT NULL GROUP BY ALL"""))
    proof = [r for r in rows if r.month < second]
    assert len(rows) == 2 * len(proof) == 24 * len({s for _, s in monthly}) and all(r.forecast is not None for r in rows)
    assert all(r.actual is None for r in rows if r.month >= second)
    assert [r.actual for r in proof] == pytest.approx([monthly.get((r.month, r.segment), 0) for r in proof])
    repeated = sum(abs(r.actual - monthly.get((r.month.replace(year=r.month.year - 1), r.segment), 0)) for r in proof)
    assert sum(abs(r.actual - r.forecast) for r in proof) < repeated
    orders, importers = (spark.read.parquet(f"{data_dir(scale)}/{t}.parquet") for t in ("orders", "customer"))
    known = orders.where(f"o_orderdate < '{first}'")
    again = {(r.month, r.segment): r.forecast for r in market_outlook.forecast_imports(known, importers, (first, second)).collect()}
    assert [again[r.month, r.segment] for r in proof] == pytest.approx([r.forecast for r in proof])


def profiles_of(mart):
    spent = {}
    for r in mart.where("importer is not null and product_type is not null and value > 0").collect():
        own = spent.setdefault(r.importer, {})
        own[r.product_type] = own.get(r.product_type, 0) + r.value
    types = sorted({t for own in spent.values() for t in own})
    return {i: np.array([own.get(t, 0) for t in types]) / sum(own.values()) for i, own in spent.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_importers_are_in_their_nearest_segment(spark, scale):
    profiles = profiles_of(market_study.import_lines(spark, data_dir(scale)))
    found = market_study.segment_importers(spark, data_dir(scale)).collect()
    assert sorted(r.importer for r in found) == sorted(profiles) and {r.segment for r in found} == {1, 2, 3, 4, 5}
    centres = np.array([np.mean([profiles[r.importer] for r in found if r.segment == s], axis=0) for s in range(1, 6)])
    for r in found:
        away = np.linalg.norm(centres - profiles[r.importer], axis=1)
        assert r.distance == pytest.approx(away[r.segment - 1], abs=1e-9) and r.distance <= away.min() + 0.001


def test_fewer_profiles_give_fewer_segments(spark, goods):
    rows = goods([(2000, 1, "TIN", None, 1.0, 5.0), (2000, 2, "ZINC", None, 1.0, 5.0)])
    buyers = rows.crossJoin(spark.range(3)).selectExpr("id as importer", "product_type", "if(id = 0 and product_type = 'TIN', 15, value) as value")
    found = {r.importer: r for r in market_outlook.importer_segments(buyers).collect()}
    assert found[1].segment == found[2].segment != found[0].segment and all(r.distance == pytest.approx(0) for r in found.values())
    assert {r.segment for r in market_outlook.importer_segments(buyers.where("id > 0")).collect()} == {1}
    assert market_outlook.importer_segments(buyers.limit(0)).isEmpty()
