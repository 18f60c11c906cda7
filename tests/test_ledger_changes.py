"""The changes of successive runs rebuild the ledger they led to."""

from lakeferry.plans import ingest
from lakeferry.settings import recorded_run
from lakeferry.sources import tables
from lakeferry.sources.transport import ArchiveTransport

from tests.conftest import data_dir
from tests.helpers import fill_staging_from_listing, rows, workspace


def test_changes_lead_from_the_first_ledger_to_the_last(spark, scratch):
    root, ws, numbers = data_dir("sf0.001"), workspace(scratch), (3, 1, 2)
    fill_staging_from_listing(spark, root, ws)
    runs = [recorded_run(tables.ingest_runs(spark, root), i) for i in numbers]
    results = ingest.replay_results(
        tables.listing_pages(spark, root), tables.file_ledger(spark, root), runs, ws, ArchiveTransport(tables.http_responses(spark, root)))
    found = ingest.ledger_changes(spark, ws, dict(zip(numbers, results, strict=True))).collect()
    state = {r["id"]: tuple(r.values()) for r in rows(root, "file_ledger")}
    for run, result in zip(numbers, results, strict=True):
        for r in (r for r in found if r.run_id == run):
            assert (r.change == "added") == (r.id not in state) and state.get(r.id) != tuple(r)[2:]
            state[r.id] = tuple(r)[2:]
        assert sorted(state.values()) == sorted(map(tuple, result.ledger.collect()))
    assert {r.change for r in found} == {"added", "changed"} and len({(r.run_id, r.id) for r in found}) == len(found)
