"""The command line runs reports and a live run end to end."""

import os

from lakeferry.__main__ import main, report_jobs

from tests.conftest import data_dir


def test_report_names_cover_table_jobs():
    jobs = report_jobs()
    assert {"ledger_status_summary", "discover_files", "response_retries", "export_csv"} <= set(jobs)


def test_report_writes_parquet(spark, scratch):
    out = os.path.join(scratch, "summary")
    assert main(["report", "ledger_status_summary", "--tables", data_dir("sf0.001"), "--out", out], spark) == 0
    assert spark.read.parquet(out).count() > 0


def test_ingest_without_network_records_errors(spark, scratch, capsys):
    # A made-up page whose only link points at a closed local port.
    pages = spark.createDataFrame([(1, "http://127.0.0.1:9/list.htm", '<a href="/a.zip">a.zip</a>')], "page_id long, url string, html string")
    pages.write.parquet(os.path.join(scratch, "pages"))
    argv = ["ingest", "--pages", os.path.join(scratch, "pages"), "--ledger", os.path.join(scratch, "ledger"),
            "--staging", os.path.join(scratch, "stage"), "--lake", os.path.join(scratch, "lake"),
            "--work", os.path.join(scratch, "work"), "--timeout", "2", "--run-ts", "2024-01-01T00:00:00"]
    assert main(argv, spark) == 0
    assert "links=1 downloaded=0 uploaded=0" in capsys.readouterr().out
    from lakeferry.sources.ledger_store import open_ledger

    [row] = open_ledger(spark, os.path.join(scratch, "ledger")).collect()
    assert (row.name, row.status, row.url) == ("a.zip", "error", "http://127.0.0.1:9//a.zip")
