import csv
import json
import os

import pytest
from pyspark.sql import types as T

from quarry.sources import tables as S
from quarry.sources.records import read_csv_records


def test_csv_round_trip_with_list_cells(spark, tmp_path):
    df = spark.createDataFrame([("Paris", [1.5, 2.0], 3), ("Nîmes", None, None)],
                               "city string, temps array<double>, n int")
    out = S.write_csv(df, str(tmp_path / "csv"))
    back = S.read_csv(spark, out).collect()
    rows = {r["city"]: r for r in back}
    assert json.loads(rows["Paris"]["temps"]) == [1.5, 2.0] and rows["Paris"]["n"] == 3
    assert rows["Nîmes"]["temps"] is None and rows["Nîmes"]["n"] is None


def test_latin1_csv(spark, tmp_path):
    path = tmp_path / "people.csv"
    path.write_bytes("name,age\nJosé,31\nZoë,\n".encode("iso-8859-1"))
    rows = sorted(S.read_csv(spark, str(path), encoding="ISO-8859-1").collect())
    assert [r["name"] for r in rows] == ["José", "Zoë"] and rows[1]["age"] is None


def test_json_feed_replaces_previous(spark, tmp_path):
    path = str(tmp_path / "feed")
    S.write_json_feed(spark.createDataFrame([(1, "a"), (2, None)], "k int, v string"), path)
    S.write_json_feed(spark.createDataFrame([(3, "c")], "k int, v string"), path)
    path = S.newest_version(spark, path)
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType())])
    assert [tuple(r) for r in S.read_json(spark, path, schema).collect()] == [(3, "c")]


def test_json_array_file(spark, tmp_path):
    path = tmp_path / "records.json"
    path.write_text(json.dumps([{"name": "a", "score": 9.5}, {"name": "b", "score": None}]))
    rows = sorted(S.read_json(spark, str(path), multiline=True).collect(), key=lambda r: r["name"])
    assert rows[0]["score"] == 9.5 and rows[1]["score"] is None


def test_warehouse_table_fails_if_it_exists(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "x int")
    S.write_table(df, "quarry_test_table", str(tmp_path / "t"))
    assert spark.table("quarry_test_table").count() == 1
    with pytest.raises(Exception):
        S.write_table(df, "quarry_test_table", str(tmp_path / "t2"))
    spark.sql("DROP TABLE quarry_test_table")


def test_scan_files_skips_hidden(spark, tmp_path):
    theme = tmp_path / "dance"
    theme.mkdir()
    (theme / "a.mid").write_bytes(b"MThd1")
    (theme / ".hidden.mid").write_bytes(b"MThd2")
    rows = S.scan_files(spark, str(tmp_path), "*.mid").collect()
    assert [os.path.basename(r["path"]) for r in rows] == ["a.mid"] and bytes(rows[0]["content"]) == b"MThd1"


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("split", ["128m", "61b"])
def test_records_that_span_lines(spark, tmp_path, line_end, split):
    # Texts made up for the test: line breaks, quotes, commas and backslashes in every position.
    texts = [None, "a\nb", 'say "hi", ok\\', '\r\n lead\n\n"', "  ", '\\"', '""', "end\\", '"all"', "cr\r", "a,b", "é😀\x85", "\n" * 40, " x "]
    rows = [(i, text, texts[-i % len(texts)], i % 2) for i, text in enumerate(texts * 9)]
    for part in range(2):
        with open(tmp_path / f"{part}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, lineterminator=line_end)
            writer.writerows([("id", "a", "b", "n"), *rows[part::2]])
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("a", T.StringType()),
                           T.StructField("b", T.StringType()), T.StructField("n", T.IntegerType())])
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        if split == "61b":
            assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
        assert sorted(map(tuple, read_csv_records(spark, str(tmp_path), schema).collect())) == rows
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_records_of_an_empty_export(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.LongType())])
    (tmp_path / "none.csv").write_text("")
    (tmp_path / "header.csv").write_text("id\n\n")
    (tmp_path / "odd.csv").write_text("id\nten\n\n7")
    assert sorted(map(str, read_csv_records(spark, str(tmp_path), schema).collect())) == ["Row(id=7)", "Row(id=None)"]
