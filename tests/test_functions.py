"""Column functions: href rule, name cleaning, LIKE prefixes, paths, hosts."""

from pyspark.sql import functions as F

from lakeferry.functions import clean_text, normalize_href, object_key, page_origin, staging_path, url_host
from lakeferry.functions.text import WHITESPACE

B = "http://base.example"

HREF_CASES = [
    ("\\a\\b.zip", f"{B}/a/b.zip"),
    ("\\\\a\\b.zip", f"{B}//a/b.zip"),
    ("/a/b.zip", f"{B}//a/b.zip"),
    ("a\\b.zip", f"{B}/a\\b.zip"),
    ("http://h/x.zip", "http://h/x.zip"),
    ("https://h/x", "https://h/x"),
    ("httpdocs/x", "httpdocs/x"),
    ("HTTP://h/x", f"{B}/HTTP://h/x"),
    ("", f"{B}/"),
    ("#top", f"{B}/#top"),
    ("mailto:a@b", f"{B}/mailto:a@b"),
    ("//cdn/x", f"{B}///cdn/x"),
    ("../x", f"{B}/../x"),
    (" http://h/x", f"{B}/ http://h/x"),
]


def test_normalize_href_rule(spark):
    df = spark.createDataFrame(HREF_CASES, "href string, expected string")
    got = df.select(normalize_href(F.col("href"), F.lit(B)).alias("u"), "expected").collect()
    assert [r.u for r in got] == [r.expected for r in got]


def test_page_origin_and_host(spark):
    df = spark.createDataFrame(
        [("http://Portal.example:8080/a/b.htm?x#y",), ("no-scheme/page",), ("https://h.example",)], "url string"
    )
    got = df.select(page_origin("url").alias("o"), url_host("url").alias("h")).collect()
    assert [(r.o, r.h) for r in got] == [
        ("http://Portal.example:8080", "portal.example:8080"),
        ("", ""),
        ("https://h.example", "h.example"),
    ]


def test_clean_text_matches_python_strip(spark):
    samples = ["\xa0f.zip ", "\n\t\tname\xa0\n\t", "  a  b  ", "　x ", "", " \t ", "Año  2024", "​z"]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = [r.n for r in df.select(clean_text("t").alias("n")).collect()]
    assert got == [s.strip() for s in samples]
    assert len(WHITESPACE) == 29


def test_staging_path_and_key(spark):
    df = spark.createDataFrame(
        [("a.zip",), ("../x",), ("/etc/x",), ("a/b",), (".",), ("..",), ("_a.zip",), ("x\x00y",), ("a\\b c.zip",)],
        "name string",
    )
    got = df.select(staging_path("name", "/stage").alias("p"), object_key("name", "raw").alias("k")).collect()
    assert [r.p for r in got] == [
        "/stage/a.zip", None, None, None, None, None, "/stage/_a.zip", None, "/stage/a\\b c.zip",
    ]
    assert got[0].k == "raw/a.zip"
