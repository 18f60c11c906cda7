"""CSV export: header, quoting, NULLs and the one-file sample export."""

import os

from lakeferry.plans.sample_export import generate_items, run_sample_export
from lakeferry.sources.csv_export import export_csv, read_csv_strings


def test_edge_values_round_trip(spark, scratch):
    rows = [(1, 'a"b'), (2, ""), (3, None), (4, "  spaced  "), (5, "x,y"), (6, "line\nbreak")]
    df = spark.createDataFrame(rows, "id long, name string")
    path = os.path.join(scratch, "out")
    export_csv(df, path, single_file=True)
    part = [f for f in os.listdir(path) if f.startswith("part-")][0]
    text = open(os.path.join(path, part), encoding="utf-8").read()
    assert text == 'id,name\n1,"a""b"\n2,\n3,\n4,  spaced  \n5,"x,y"\n6,"line\nbreak"\n'
    back = read_csv_strings(spark, path, ["id", "name"]).orderBy("id").collect()
    assert [r.name for r in back] == ['a"b', None, None, "  spaced  ", "x,y", "line\nbreak"]


def test_sample_export_is_exact(spark, scratch):
    assert [tuple(r) for r in generate_items(spark, 3).collect()] == [(1, "Item 1", 10), (2, "Item 2", 20), (3, "Item 3", 30)]
    target = run_sample_export(spark, os.path.join(scratch, "lake"))
    expected = "id,name,value\n" + "".join(f"{i},Item {i},{10 * i}\n" for i in range(1, 11))
    assert open(target, encoding="utf-8").read() == expected
