"""Versions of files that were overwritten, and the contents kept of them."""

import datetime as dt
import hashlib
import os

from lakeferry.operators.versions import archive_versions, keep_contents
from lakeferry.sources.storage import Area

OLD, NEW = b"PK\x03\x04old", b"PK\x03\x04new"


def test_versions_of_overwritten_files(spark, scratch):
    day = [dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 9)]
    served = [
        ("a", 7, 200, None, OLD), ("a", 0, 200, None, OLD), ("a", 1, 200, None, OLD), ("a", 2, 500, None, NEW), ("a", 3, 200, None, b"<html>"),
        ("a", 4, 206, None, OLD), ("a", 5, 200, None, NEW), ("a", 6, 200, "reset", OLD), ("A", 0, 200, None, NEW), ("b", 0, 200, None, None),
    ]
    responses = spark.createDataFrame(
        [(i, u, day[d], status, error, body) for i, (u, d, status, error, body) in enumerate(served)],
        "response_id long, url string, requested_at timestamp, status_code int, error string, body binary")
    digest = {body: hashlib.sha256(body).hexdigest() for body in (OLD, NEW)}
    found = archive_versions(responses).selectExpr(
        "url", "version", "sha256", "length", "day(valid_from) - 1", "day(valid_to) - 1", "responses").collect()
    assert sorted(map(tuple, found), key=repr) == [
        ("A", 1, digest[NEW], 7, 0, None, 1), ("a", 1, digest[OLD], 7, 0, 5, 3), ("a", 2, digest[NEW], 7, 5, 7, 1), ("a", 3, digest[OLD], 7, 7, None, 1)]
    assert archive_versions(responses.limit(0)).isEmpty()
    kept = keep_contents(responses, Area(f"{scratch}/kept")).collect()
    assert sorted(r.sha256 for r in kept) == sorted(digest.values()) and all(r.written for r in kept)
    for body, name in digest.items():
        with open(os.path.join(scratch, "kept", f"{name}.zip"), "rb") as f:
            assert f.read() == body
