"""Query-first listening history: one keyed table per question.

Each table is unique on its primary key (a later write to the same key
replaces an earlier one) and laid out so that its question is a key lookup:
rows are hashed by the partition key and sorted by the clustering columns
inside each file.

* ``history_by_session``  (session_id, item_in_session) -> artist, title, length
* ``history_by_user``     (user_id, session_id, item_in_session) -> song and name
* ``listeners_by_song``   (song_title, user_id) -> the listener's name
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.text import nonempty, strict_long
from starweave.operators.loads import last_write_wins, next_version, use_namespace, write_keyed
from starweave.session import run_dir
from starweave.sources.tables import Tables
from starweave.sources.writers import join_files, write_csv_quoted

EVENT_ORDER = ("ts", "sessionId", "itemInSession")
EVENT_COLUMNS = {"artist": "artist", "first_name": "firstName", "gender": "gender",
                 "item_in_session": "itemInSession", "last_name": "lastName", "length": "length",
                 "level": "level", "location": "location", "session_id": "sessionId",
                 "song": "song", "user_id": "userId"}


def song_events(log: DataFrame) -> DataFrame:
    """Log rows that name an artist (copies kept)."""
    return log.where(nonempty(F.col("artist")))


def consolidate_events(log: DataFrame) -> DataFrame:
    """The eleven-column event table: length as a 32-bit float, user id as a number."""
    rows = song_events(log)
    cols = []
    for out, src in EVENT_COLUMNS.items():
        c = F.col(src)
        if out == "length":
            c = c.cast("float")
        elif out == "user_id":
            c = strict_long(c)
        elif out == "session_id":
            c = c.cast("bigint")
        cols.append(c.alias(out))
    return rows.select(*cols)


def by_session(log: DataFrame) -> DataFrame:
    rows = song_events(log).select(
        F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
        "artist", F.col("song").alias("song_title"), F.col("length").cast("float").alias("length"),
        *EVENT_ORDER)
    keyed = last_write_wins(rows, ["session_id", "item_in_session"], list(EVENT_ORDER))
    return keyed.select("session_id", "item_in_session", "artist", "song_title", "length")


def by_user(log: DataFrame) -> DataFrame:
    rows = song_events(log).where(nonempty(F.col("userId"))).select(
        strict_long(F.col("userId")).alias("user_id"), F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), "artist",
        F.col("song").alias("song_title"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), *EVENT_ORDER)
    keyed = last_write_wins(rows, ["user_id", "session_id", "item_in_session"], list(EVENT_ORDER))
    return keyed.select("user_id", "session_id", "item_in_session", "artist", "song_title",
                        "first_name", "last_name")


def by_song(log: DataFrame) -> DataFrame:
    rows = song_events(log).where(nonempty(F.col("userId"))).select(
        F.col("song").alias("song_title"), strict_long(F.col("userId")).alias("user_id"),
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        *EVENT_ORDER)
    keyed = last_write_wins(rows, ["song_title", "user_id"], list(EVENT_ORDER))
    return keyed.select("song_title", "user_id", "first_name", "last_name")


KEYED = {
    "history_by_session": (by_session, ["session_id"], ["item_in_session"]),
    "history_by_user": (by_user, ["user_id", "session_id"], ["item_in_session"]),
    "listeners_by_song": (by_song, ["song_title"], ["user_id"]),
}


def _keyed_job(spark: SparkSession, root: str, name: str, out: str | None) -> DataFrame:
    build, partition_key, clustering = KEYED[name]
    out = out or run_dir(spark, name)
    path = next_version(spark, out)
    write_keyed(build(Tables(spark, root).play_log), path, partition_key, clustering)
    return spark.read.parquet(path)


def history_by_session(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Which song was played at a given session and item."""
    return _keyed_job(spark, root, "history_by_session", out)


def history_by_user(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What a user played in a session, in item order, with the user's name."""
    return _keyed_job(spark, root, "history_by_user", out)


def listeners_by_song(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Who listened to a song: one row per title and user."""
    return _keyed_job(spark, root, "listeners_by_song", out)


def keyed_history_load(spark: SparkSession, root: str, out: str | None = None,
                       keyspace: str = "listening_history") -> DataFrame:
    """Write the consolidated events as one CSV file (header, every field quoted), create the
    keyspace, load the three keyed tables; returns the consolidated rows.

    Tasks write the file's parts side by side, which are then joined.
    """
    out = out or run_dir(spark, "keyed_history")
    log = Tables(spark, root).play_log
    events = consolidate_events(log)
    parts = next_version(spark, f"{out}/event_parts")
    write_csv_quoted(events, parts, header=False)
    join_files(spark, parts, f"{parts}/event_datafile_new.csv", ",".join(f'"{name}"' for name in events.columns) + "\n")
    current = spark.catalog.currentDatabase()
    use_namespace(spark, keyspace)
    try:
        for name, (build, partition_key, clustering) in KEYED.items():
            path = next_version(spark, f"{out}/{name}")
            write_keyed(build(log), path, partition_key, clustering)
            # the table only points at its newest version, so nothing stored is dropped
            spark.sql(f"DROP TABLE IF EXISTS `{name}`")
            spark.catalog.createTable(name, path=path, source="parquet")
    finally:
        spark.catalog.setCurrentDatabase(current)
    return events


# --------------------------------------------------------- reference SQL (DuckDB)

KEYED_HISTORY_LOAD_SQL = """
SELECT artist, firstName AS first_name, gender, itemInSession AS item_in_session,
       lastName AS last_name, CAST(length AS FLOAT) AS length, level, location,
       sessionId AS session_id, song, TRY_CAST(NULLIF(userId, '') AS BIGINT) AS user_id
FROM play_log WHERE artist <> ''"""

HISTORY_BY_SESSION_SQL = """
SELECT DISTINCT ON (sessionId, itemInSession) sessionId AS session_id,
       itemInSession AS item_in_session, artist, song AS song_title,
       CAST(length AS FLOAT) AS length
FROM play_log WHERE artist <> ''"""

HISTORY_BY_USER_SQL = """
SELECT DISTINCT ON (TRY_CAST(userId AS BIGINT), sessionId, itemInSession)
       TRY_CAST(userId AS BIGINT) AS user_id, sessionId AS session_id,
       itemInSession AS item_in_session, artist, song AS song_title,
       firstName AS first_name, lastName AS last_name
FROM play_log WHERE artist <> '' AND userId <> ''"""

LISTENERS_BY_SONG_SQL = """
SELECT song_title, user_id, first_name, last_name FROM (
  SELECT song AS song_title, TRY_CAST(userId AS BIGINT) AS user_id, firstName AS first_name,
         lastName AS last_name,
         row_number() OVER (PARTITION BY song, TRY_CAST(userId AS BIGINT)
                            ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS rn
  FROM play_log WHERE artist <> '' AND userId <> '')
WHERE rn = 1"""
