"""Raw JSON lines and CSV files staged as typed rows, broken records set apart."""

from __future__ import annotations

import csv
import io

import pytest
from oracle import assert_same, rows_of

from starweave.plans import intake


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_play_log_equals_reference_sql(spark, request, tables):
    root = request.getfixturevalue(tables)
    assert_same(intake.play_log_intake(spark, root), root, intake.PLAY_LOG_INTAKE_SQL)


def test_broken_lines_keep_their_text(spark, scratch):
    """Made-up lines: each breaks in its own way, or shows an odd but whole number."""
    good = '{"sessionId": 5, "itemInSession": "2", "ts": "1617235200001.0", "song": " a\\t\\u00e9 ", "userId": ""}'
    nested = '{"time": 1.617235200001E12, "user": {"id": "7"}, "session": {"id": 5.0, "item": 3}, "track": {"seconds": "1.5"}}'
    broken = ["", "null", "[]", "text", good[:-1], good + " x", good + good, good + "," + good, good + "] [",
              good.replace("5", "5.5"), good.replace('"2"', '"two"'), good.replace('"2"', "99999999999"), good.replace("ts", "TS")]
    lines = spark.createDataFrame([(i, "f.json", line) for i, line in enumerate([good, nested, *broken])],
                                  "line_id bigint, source_file string, line string")
    stored = intake.stage_apart(intake.play_lines(lines), f"{scratch}/staged")
    accepted = stored.where("accepted").orderBy("line_id").selectExpr(
        "user_id", "session_id", "item_in_session", "unix_millis(start_time)", "song", "length", "line").collect()
    assert [tuple(row) for row in accepted] == [
        (None, 5, 2, 1617235200001, " a\té ", None, None), (7, 5, 3, 1617235200001, None, 1.5, None)]
    assert [row["line"] for row in stored.where("NOT accepted").orderBy("line_id").collect()] == broken


def plain_records(content):
    """The records by the standard library's reader, which knows nothing of raw text."""
    return list(csv.reader(io.StringIO(content, newline="")))


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_exports_equal_a_plain_reader(spark, request, tables):
    root = request.getfixturevalue(tables)
    want = {}
    for name, content in spark.read.parquet(f"{root}/video_export_files.parquet").select("export_file", "content").collect():
        header, *records = plain_records(content)
        for number, fields in enumerate(records, 1):
            row = dict(zip(header, fields, strict=False))
            whole = len(fields) == len(header) and all(
                row[key].isascii() and row[key].isdigit() for key in ("category_id", "views", "likes"))
            want[name, number] = (True, *(row[key] or None for key in ("video_id", "title", "channel_title", "description")),
                                  int(row["category_id"]), int(row["views"]), int(row["likes"])) if whole else (False, *[None] * 7)
    got = intake.video_export_intake(spark, root)
    assert {tuple(row[:2]): tuple(row[2:]) for row in got.select(
        "export_file", "record", "accepted", "video_id", "title", "channel_title", "description", "category_id", "views",
        "likes").collect()} == want
    assert got.where("trending_date IS NOT NULL").count() > 0.9 * got.where("accepted").count()


def test_split_csv():
    records = intake.split_csv('a,b\r\n"x, ""y""\nz",\n\n1,"open\n2,3\r4\n"q"r,5')
    assert [record["fields"] for record in records] == [
        ["a", "b"], ['x, "y"\nz', ""], [""], ["1", '"open'], ["2", "3\r4"], ['"q"r', "5"]]
    assert records[1]["raw"] == '"x, ""y""\nz",'
    assert intake.split_csv("") == [] and len(intake.split_csv("a,b\n")) == 1
    assert intake.split_csv("a,")[0]["fields"] == ["a", ""]


def test_columns_in_any_order(spark):
    files = [("a.csv", "likes,views,category_id,video_id\n1,2,3,v\n1,2,3\n1,-2,3,v\n1,2,99999999999,v"), ("b.csv", "video_id\n"),
             ("c.csv", "video_id,views\nv,2"), ("d.csv", None), ("e.csv", "")]
    got = intake.export_records(spark.createDataFrame(files, "export_file string, content string")).select(
        "export_file", "record", "video_id", "likes", "views", "category_id", "title", "raw").orderBy("export_file", "record")
    broken = (None,) * 5
    assert rows_of(got) == [("a.csv", 1, "v", 1, 2, 3, None, None), ("a.csv", 2, *broken, "1,2,3"), ("a.csv", 3, *broken, "1,-2,3,v"),
                            ("a.csv", 4, *broken, "1,2,99999999999,v"), ("c.csv", 1, *broken, "v,2")]
