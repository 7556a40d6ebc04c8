"""Raw text staged as typed tables, with every broken record set apart.

* The play log arrives as JSON lines in two layouts; values are found by path.
* Trending videos arrive as whole CSV files, whose columns may stand in any order and
  whose fields may hold line breaks.

Each load writes its table once, in two folders: ``accepted=true`` holds the typed rows,
``accepted=false`` the records that could not be read, with their raw text and its place.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from starweave.functions.dates import parse_yy_dd_mm
from starweave.schemas import fields
from starweave.session import run_dir
from starweave.sources.tables import Tables


def stage_apart(rows: DataFrame, path: str) -> DataFrame:
    """Write rows with an ``accepted`` column to a folder for each outcome and return them as stored."""
    rows.write.partitionBy("accepted").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def only_if(condition: Column, columns: dict[str, Column]) -> list[Column]:
    """The columns where the condition holds, else nulls."""
    return [F.when(condition, column).alias(name) for name, column in columns.items()]

# --------------------------------------------------------------- play log


#: Where each column's value stands in the flat layout and in the nested one.
PLAY_PATHS = {
    "user_id": ("userId", "user.id"), "level": ("level", "user.level"), "page": ("page", "page"),
    "session_id": ("sessionId", "session.id"), "item_in_session": ("itemInSession", "session.item"),
    "start_time": ("ts", "time"), "song": ("song", "track.title"), "artist": ("artist", "track.artist.name"),
    "length": ("length", "track.seconds"),
}


def whole_number(text: Column, to: str) -> Column:
    """A number without fraction as ``to``; null for anything else, or if it doesn't fit."""
    number = F.when(~text.rlike(r"\s"), text.try_cast("decimal(38,18)"))
    return F.when(number == F.floor(number), number.try_cast(to))


def play_lines(lines: DataFrame) -> DataFrame:
    """Each JSON line's typed values; every line is parsed once, into a variant."""
    # within a list that ends in a checksum, anything after the object would show
    check = F.crc32("line")
    parsed = lines.withColumn("v", F.try_parse_json(F.concat(F.lit("["), "line", F.lit(","), check, F.lit("]"))))
    complete = ((F.try_variant_get("v", "$[1]", "bigint") == check)
                & F.schema_of_variant(F.try_variant_get("v", "$[0]", "variant")).startswith("OBJECT"))
    text = {name: F.coalesce(*(F.try_variant_get("v", f"$[0].{path}", "string") for path in dict.fromkeys(paths)))
            for name, paths in PLAY_PATHS.items()}
    values = text | {
        "user_id": whole_number(text["user_id"], "bigint"), "session_id": whole_number(text["session_id"], "bigint"),
        "item_in_session": whole_number(text["item_in_session"], "int"),
        "start_time": F.timestamp_millis(whole_number(text["start_time"], "bigint")),
        "length": text["length"].try_cast("double")}
    typed = parsed.select("line_id", "source_file", "line", complete.alias("complete"),
                          *(column.alias(name) for name, column in values.items()))
    accepted = F.coalesce(F.col("complete"), F.lit(False)) & F.col("session_id").isNotNull() & F.col(
        "item_in_session").isNotNull() & F.col("start_time").isNotNull()
    return typed.select("line_id", accepted.alias("accepted"), *only_if(accepted, {name: F.col(name) for name in values}),
                        *only_if(~accepted, {"source_file": F.col("source_file"), "line": F.col("line")}))


def play_log_intake(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stage the raw play log; lines without a whole object, or without its event's place and time, are set apart."""
    rows = play_lines(Tables(spark, root).raw_log_lines)
    return stage_apart(rows, out or run_dir(spark, "play_log_intake")).select("line_id", "accepted", *PLAY_PATHS)

# ---------------------------------------------------------- video exports


#: A field, quoted or not, and what ends it.  A quote that is never closed is an ordinary character.
CSV_FIELD = re.compile(r'("[^"]*(?:""[^"]*)*"(?=,|\r?\n|\Z)|(?:[^,\r\n]|\r(?!\n))*)(,|\r?\n|\Z)')


def split_csv(content: str) -> list[dict]:
    """The records of a CSV file, each with its raw text and its fields."""
    records, values, start, at = [], [], 0, 0
    while at < len(content) or values:
        found = CSV_FIELD.match(content, at)
        field, at = found[1], found.end()
        values.append(field[1:-1].replace('""', '"') if len(field) > 1 and field[0] == field[-1] == '"' else field)
        if found[2] != ",":
            records.append({"raw": content[start:found.start(2)], "fields": values})
            values, start = [], at
    return records


@F.arrow_udf(ArrayType(fields(("raw", "string"), ("fields", "array<string>"))))
def csv_records(contents: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("raw", pa.string()), ("fields", pa.list_(pa.string()))]))
    return pa.array([split_csv(content.as_py() or "") for content in contents], kind)


def export_records(files: DataFrame) -> DataFrame:
    """One row per record after each file's header, with the fields that the header names."""
    records = files.select("export_file", csv_records("content").alias("records"))
    rows = records.select("export_file", F.element_at("records", 1)["fields"].alias("header"),
                          F.posexplode("records").alias("record", "found")).where("record > 0")

    def field(name: str) -> Column:
        place = F.array_position("header", F.lit(name)).cast("int")
        return F.when(place > 0, F.try_element_at("found.fields", F.nullif(place, F.lit(0))))

    def digits(name: str, to: str) -> Column:
        return F.when(field(name).rlike(r"^[0-9]+\z"), field(name).try_cast(to))

    def text(name: str) -> Column:
        return F.nullif(field(name), F.lit(""))

    values = {"video_id": text("video_id"), "trending_date": parse_yy_dd_mm(field("trending_date")), "title": text("title"),
              "channel_title": text("channel_title"), "category_id": digits("category_id", "int"),
              "views": digits("views", "bigint"), "likes": digits("likes", "bigint"), "description": text("description")}
    typed = rows.select("export_file", "record", "found.raw", (F.size("found.fields") == F.size("header")).alias("whole"),
                        *(column.alias(name) for name, column in values.items()))
    accepted = F.col("whole") & F.col("category_id").isNotNull() & F.col("views").isNotNull() & F.col("likes").isNotNull()
    return typed.select("export_file", "record", accepted.alias("accepted"),
                        *only_if(accepted, {name: F.col(name) for name in values}), *only_if(~accepted, {"raw": F.col("raw")}))


def video_export_intake(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stage the exported CSV files; records with missing or surplus fields or bad numbers are set apart."""
    rows = export_records(Tables(spark, root).video_export_files)
    return stage_apart(rows, out or run_dir(spark, "video_export_intake")).drop("raw")


# --------------------------------------------------------- reference SQL (DuckDB)

_WHOLE = "CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(TRY_CAST({0} AS DECIMAL(38,4)) AS {1}) END"

PLAY_LOG_INTAKE_SQL = f"""
WITH j AS (SELECT line_id, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j FROM raw_log_lines),
t AS (SELECT line_id, {', '.join(
    'coalesce(' + ', '.join(f"json_extract_string(j, '$.{path}')" for path in paths) + f') AS {name}'
    for name, paths in PLAY_PATHS.items())} FROM j),
n AS (SELECT line_id, {_WHOLE.format('user_id', 'BIGINT')} AS user_id, level, page,
             {_WHOLE.format('session_id', 'BIGINT')} AS session_id, {_WHOLE.format('item_in_session', 'INTEGER')} AS item_in_session,
             epoch_ms({_WHOLE.format('start_time', 'BIGINT')}) AS start_time, song, artist,
             TRY_CAST(length AS DOUBLE) AS length FROM t),
a AS (SELECT *, session_id IS NOT NULL AND item_in_session IS NOT NULL AND start_time IS NOT NULL AS accepted FROM n)
SELECT line_id, accepted, {', '.join(f'CASE WHEN accepted THEN {name} END AS {name}' for name in PLAY_PATHS)} FROM a"""
