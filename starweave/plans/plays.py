"""The song-play star: songs, artists, users and time dimensions around a play fact.

The star is built from song files (one song and artist per file) and the
play log (one row per event; plays are ``page = 'NextSong'``).  Four load
profiles give four defensible answers and are all offered:

* ``rowstore``  one fact row per distinct play; songs found by exact title,
  artist name and duration against first-file-wins dimensions; ids 1..n in
  time order; users keep first names and the latest level.
* ``warehouse`` plays inner-joined to every matching song file, distinct
  tuples at whole-second time, ids from 0; dimensions as distinct rows.
* ``scheduled`` plays left-joined on whole-second durations, copies kept,
  MD5 play ids; dimensions reloaded and a quality gate run.
* ``lake``      plays joined on title and artist only, written as Parquet
  partitioned by year and month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starweave.functions.casting import cast_failures, conform, whole_long
from starweave.functions.dates import date_parts, epoch_ms_to_second, epoch_ms_to_timestamp
from starweave.functions.keys import hash_key, surrogate_key
from starweave.functions.text import nonempty, strict_long
from starweave.operators import quality as q
from starweave.operators.loads import load_dimension, load_fact, next_version, publish_version, restage
from starweave.operators.relational import first_by_key, lookup_first
from starweave.schemas import LOG_CONTRACT, LOG_SCHEMA, SONG_SCHEMA
from starweave.session import run_dir
from starweave.sources.readers import read_tree, tree_file_counts
from starweave.sources.tables import Tables
from starweave.sources.writers import write_partitioned

NEXT_SONG = "NextSong"
EVENT_ORDER = ("ts", "sessionId", "itemInSession")

# ------------------------------------------------------------------ staging


def _with_source(schema: StructType, df: DataFrame) -> StructType:
    if "source_file" in df.columns:
        return StructType(schema.fields + [StructField("source_file", StringType())])
    return schema


def stage_songs(songs: DataFrame) -> DataFrame:
    """Song files with the declared song schema (and the file each came from)."""
    return conform(songs, _with_source(SONG_SCHEMA, songs))


def stage_log(log: DataFrame) -> DataFrame:
    """The play log with the declared staging types (and its source file)."""
    return conform(log, _with_source(LOG_SCHEMA, log))


def plays(log: DataFrame) -> DataFrame:
    return log.where(F.col("page") == F.lit(NEXT_SONG))


def distinct_plays(log: DataFrame) -> DataFrame:
    """Plays with exact copies removed; (sessionId, itemInSession) identifies an event."""
    return plays(log).dropDuplicates(["sessionId", "itemInSession"])


def user_number(col: str = "userId") -> Column:
    return strict_long(F.col(col))

# --------------------------------------------------------------- dimensions


def songs_first(songs: DataFrame) -> DataFrame:
    """One row per song id from its first file (smallest source_file)."""
    picked = first_by_key(songs.select("song_id", "title", "artist_id", "year", "duration",
                                       "source_file"), ["song_id"], ["source_file"])
    return picked.select("song_id", "title", "artist_id", "year", "duration")


def songs_distinct(songs: DataFrame) -> DataFrame:
    """Distinct song rows with a song id; copies that differ in any field stay apart."""
    return (songs.where(F.col("song_id").isNotNull())
            .select("song_id", "title", "artist_id", "year", "duration").distinct())


ARTIST_COLS = {"name": "artist_name", "location": "artist_location",
               "latitude": "artist_latitude", "longitude": "artist_longitude"}


def artists_first(songs: DataFrame) -> DataFrame:
    """One row per artist id from its first file (smallest source_file)."""
    src = songs.select("artist_id", *[F.col(v).alias(k) for k, v in ARTIST_COLS.items()],
                       "source_file")
    return first_by_key(src, ["artist_id"], ["source_file"]).select("artist_id", *ARTIST_COLS)


def artists_distinct(songs: DataFrame) -> DataFrame:
    """Distinct artist rows with an artist id; spelling variants stay apart."""
    return (songs.where(F.col("artist_id").isNotNull())
            .select("artist_id", *[F.col(v).alias(k) for k, v in ARTIST_COLS.items()]).distinct())


USER_COLS = ("user_id", "first_name", "last_name", "gender", "level")


def _user_rows(log: DataFrame) -> DataFrame:
    return (plays(log).where(nonempty(F.col("userId")))
            .select(user_number().alias("user_id"), F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"), "gender", "level", *EVENT_ORDER))


def users_distinct(log: DataFrame) -> DataFrame:
    """Distinct (id, names, gender, level) over plays with a user id."""
    return _user_rows(log).select(*USER_COLS).distinct()


def users_current(log: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per user: names from the first play, level from the latest, by event time.

    New plays are merged into ``stored`` (an existing users table, or none):
    names keep their first value and the level takes the latest.  Arrival order
    is ignored, so a late file never overrides a newer level.
    """
    fresh = user_summaries(log)
    if stored is None:
        return fresh.select(*USER_COLS)
    return merge_users(stored, fresh).select(*USER_COLS)


def user_summaries(log: DataFrame) -> DataFrame:
    """Per user: first names and gender, latest level, and the first and last event
    positions they came from (kept so later merges can compare)."""
    batch = _user_rows(log)
    per_user = batch.groupBy("user_id").agg(
        F.min_by(F.struct("first_name", "last_name", "gender"),
                 F.struct(*EVENT_ORDER)).alias("first"),
        F.max_by(F.col("level"), F.struct(*EVENT_ORDER)).alias("level"),
        F.min(F.struct(*EVENT_ORDER)).alias("first_seen"),
        F.max(F.struct(*EVENT_ORDER)).alias("last_seen"))
    return per_user.select("user_id", "first.first_name", "first.last_name", "first.gender",
                           "level", "first_seen", "last_seen")


def merge_users(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge per-user summaries carrying ``first_seen``/``last_seen`` event positions."""
    both = stored.unionByName(fresh)
    merged = both.groupBy("user_id").agg(
        F.min_by(F.struct("first_name", "last_name", "gender"), F.col("first_seen")).alias("first"),
        F.max_by(F.col("level"), F.col("last_seen")).alias("level"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    return merged.select("user_id", "first.first_name", "first.last_name", "first.gender",
                         "level", "first_seen", "last_seen")


def time_rows(start_time: DataFrame, weekday_style: str) -> DataFrame:
    parts = date_parts(F.col("start_time"), weekday_style)
    if weekday_style != "name":
        parts["weekday"] = parts["weekday"].cast("string")
    return start_time.select("start_time", *[c.cast("int").alias(k) if k != "weekday"
                                             else c.alias(k) for k, c in parts.items()])


def time_of_plays(log: DataFrame) -> DataFrame:
    """Distinct play start times with milliseconds, weekday as a name."""
    starts = plays(log).select(epoch_ms_to_timestamp(F.col("ts")).alias("start_time")).distinct()
    return time_rows(starts, "name")


def time_of_events(log: DataFrame) -> DataFrame:
    """Distinct whole-second times of all events, weekday numbered from Sunday = 0."""
    starts = log.select(epoch_ms_to_second(F.col("ts")).alias("start_time")).distinct()
    return time_rows(starts, "sunday0")

# ------------------------------------------------------------- fact tables


FACT_COLS = ("songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
             "session_id", "location", "user_agent")


def song_catalog(songs: DataFrame) -> DataFrame:
    """(title, artist name, duration) -> song and artist, from first-file dimensions."""
    s = songs_first(songs)
    a = artists_first(songs).select("artist_id", "name")
    return s.join(a, "artist_id").select("title", "name", "duration", "song_id", "artist_id")


def match_songs(play_rows: DataFrame, songs: DataFrame) -> DataFrame:
    """Attach song_id and artist_id by exact title, artist name and duration.

    Among several matching songs the smallest song id wins; no match gives nulls.
    """
    return match_catalog(play_rows, song_catalog(songs))


def match_catalog(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """``match_songs`` against a prepared ``song_catalog``."""
    return lookup_first(play_rows, catalog,
                        on=[("song", "title"), ("artist", "name"), ("length", "duration")],
                        take=["song_id", "artist_id"], order_by=["song_id"])


def rowstore_fact(log: DataFrame, songs: DataFrame) -> DataFrame:
    """One row per distinct play, ids 1..n in (ts, sessionId, itemInSession) order."""
    matched = match_songs(distinct_plays(log), songs)
    rows = matched.select(*EVENT_ORDER, epoch_ms_to_timestamp(F.col("ts")).alias("start_time"),
                          user_number().alias("user_id"), "level", "song_id", "artist_id",
                          F.col("sessionId").alias("session_id"), "location",
                          F.col("userAgent").alias("user_agent"))
    numbered = surrogate_key(rows, list(EVENT_ORDER), "songplay_id", start=1)
    return numbered.select(*FACT_COLS)


def warehouse_tuples(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Distinct (time, user, level, song, artist, session, location, agent) tuples of plays
    that match a song file exactly."""
    p = plays(log)
    s = songs.select("title", "artist_name", "duration", "song_id", "artist_id")
    pairs = p.join(s, (p.song == s.title) & (p.artist == s.artist_name) & (p.length == s.duration))
    return pairs.select(epoch_ms_to_second(F.col("ts")).alias("start_time"),
                        user_number().alias("user_id"), "level", "song_id", "artist_id",
                        F.col("sessionId").alias("session_id"), "location",
                        F.col("userAgent").alias("user_agent")).distinct()


def warehouse_fact(log: DataFrame, songs: DataFrame) -> DataFrame:
    """The tuples of ``warehouse_tuples`` with ids from 0 in tuple order."""
    order = ["start_time", "user_id", "session_id", "song_id", "artist_id", "level", "location",
             "user_agent"]
    return surrogate_key(warehouse_tuples(log, songs), order, "songplay_id", start=0).select(*FACT_COLS)


SCHEDULED_COLS = ("playid", "start_time", "userid", "level", "song_id", "artist_id", "sessionid",
                  "location", "useragent")


def scheduled_fact(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Every play (copies kept) left-joined on title, artist and whole-second duration."""
    p = plays(log)
    s = songs.select("title", "artist_name", "duration", "song_id", "artist_id")
    cond = ((p.song == s.title) & (p.artist == s.artist_name)
            & (p.length.cast("bigint") == s.duration.cast("bigint")))
    joined = p.join(s, cond, "left")
    start = epoch_ms_to_second(F.col("ts"))
    return joined.select(
        hash_key(F.col("sessionId"), F.date_format(start, "yyyy-MM-dd HH:mm:ss")).alias("playid"),
        start.alias("start_time"), user_number().alias("userid"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("sessionid"), "location", F.col("userAgent").alias("useragent"))


LAKE_COLS = ("start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location",
             "user_agent", "year", "month")


def lake_fact(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Every play paired with every song file of the same title and artist name."""
    p = plays(log)
    s = songs.select("title", "artist_name", "song_id", "artist_id")
    pairs = p.join(s, (p.song == s.title) & (p.artist == s.artist_name))
    start = epoch_ms_to_timestamp(F.col("ts"))
    return pairs.select(start.alias("start_time"), F.col("userId").alias("user_id"), "level",
                        "song_id", "artist_id", F.col("sessionId").alias("session_id"), "location",
                        F.col("userAgent").alias("user_agent"),
                        F.year(start).alias("year"), F.month(start).alias("month"))

# ------------------------------------------------------------ whole stars


STAR_KEYS = {"songplays": "songplay_id", "users": "user_id", "songs": "song_id",
             "artists": "artist_id", "time": "start_time"}


def build_play_star(log: DataFrame, songs: DataFrame, profile: str = "rowstore") -> dict[str, DataFrame]:
    """The five tables of the song-play star under one load profile."""
    if profile == "rowstore":
        return {"songplays": rowstore_fact(log, songs), "users": users_current(log),
                "songs": songs_first(songs), "artists": artists_first(songs),
                "time": time_of_plays(log)}
    if profile == "warehouse":
        return {"songplays": warehouse_fact(log, songs), "users": users_distinct(log),
                "songs": songs_distinct(songs), "artists": artists_distinct(songs),
                "time": time_of_events(log)}
    if profile == "scheduled":
        fact = scheduled_fact(log, songs)
        time = time_rows(fact.select("start_time"), "sunday0")
        return {"songplays": fact, "users": users_distinct(log), "songs": songs_distinct(songs),
                "artists": artists_distinct(songs), "time": time}
    if profile == "lake":
        fact = lake_fact(log, songs)
        starts = plays(log).select(epoch_ms_to_timestamp(F.col("ts")).alias("start_time"))
        time = time_rows(starts, "sunday1").withColumn("year", F.year("start_time")) \
            .withColumn("month", F.month("start_time"))
        users = (plays(log).select(F.col("userId").alias("user_id"),
                                   F.col("firstName").alias("first_name"),
                                   F.col("lastName").alias("last_name"), "gender", "level")
                 .distinct())
        songs_any = songs_first(songs)
        return {"songplays": fact, "users": users, "songs": songs_any,
                "artists": artists_first(songs), "time": time}
    raise ValueError(f"unknown profile {profile!r}")


def star_checks(star: dict[str, DataFrame], unique_keys: bool = True,
                keys: dict[str, str] | None = None) -> list[q.Check]:
    """Row count and null-key checks for every table (and duplicate keys when asked)."""
    keys = {**STAR_KEYS, **(keys or {})}
    checks = []
    for table, df in star.items():
        key = keys[table]
        checks.append(q.row_count_check(table, df))
        checks.append(q.null_key_check(table, df, key))
        if unique_keys:
            dup = (df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                   .select(F.count(F.lit(1))))
            checks.append(q.Check(table, "duplicate_keys", dup, "eq", 0))
    return checks


def write_star(star: dict[str, DataFrame], out: str,
               partitions: dict[str, tuple[Sequence[str], Sequence[str]]] | None = None,
               many_folders: Sequence[str] = ()) -> dict[str, str]:
    """Write each table as a new version below ``out``; returns the versions' folders.

    A job can therefore be repeated with the same ``out``: readers of the last
    version are unaffected, and what a failed run left behind is passed over.

    ``partitions`` maps a table to its folder columns and the columns that order
    rows inside a folder; ``many_folders`` names the tables whose folders hold few rows each.
    """
    paths = {}
    for table, df in star.items():
        path = next_version(df.sparkSession, f"{out}/{table}")
        layout = (partitions or {}).get(table)
        if layout:
            write_partitioned(df, path, layout[0], layout[1], many_folders=table in many_folders)
        else:
            df.write.parquet(path)
        paths[table] = path
    return paths

# ------------------------------------------------------------------- jobs


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, root)
    return stage_log(t.play_log), stage_songs(t.song_files)


def songs_dim(spark: SparkSession, root: str) -> DataFrame:
    """Songs dimension, one row per song id, first file wins."""
    return songs_first(_inputs(spark, root)[1])


def songs_dim_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Songs dimension as distinct rows, the bulk-load way."""
    return songs_distinct(_inputs(spark, root)[1])


def artists_dim(spark: SparkSession, root: str) -> DataFrame:
    """Artists dimension, one row per artist id, first file wins."""
    return artists_first(_inputs(spark, root)[1])


def artists_dim_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Artists dimension as distinct rows; spelling variants stay separate."""
    return artists_distinct(_inputs(spark, root)[1])


def users_dim_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension as distinct attribute rows over plays."""
    return users_distinct(_inputs(spark, root)[0])


def users_dim_current(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Users dimension, one row per user: first names, latest level.

    The plays are merged into the stored users table below ``table_root`` (a
    new table when absent) and the merge is published as its next version.
    """
    from starweave.operators.loads import current_version
    log = _inputs(spark, root)[0]
    table_root = table_root or run_dir(spark, "users")
    previous = current_version(spark, table_root)
    fresh = user_summaries(log)
    merged = merge_users(spark.read.parquet(previous), fresh) if previous else fresh
    return spark.read.parquet(publish_version(merged, table_root)).select(*USER_COLS)


def time_dim(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension over play start times, milliseconds kept, weekday as a name."""
    return time_of_plays(_inputs(spark, root)[0])


def time_dim_all_events(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension over whole-second times of all events, weekday Sunday = 0."""
    return time_of_events(_inputs(spark, root)[0])


def play_star_rowstore(spark: SparkSession, root: str, out: str | None = None,
                       jdbc_url: str | None = None) -> DataFrame:
    """Build the row-store star, check its keys, write it (and publish it when a
    JDBC URL is given); returns the fact as stored."""
    from starweave.sources.writers import write_jdbc
    log, songs = _inputs(spark, root)
    out = out or run_dir(spark, "play_star_rowstore")
    paths = write_star(build_play_star(log, songs, "rowstore"), out)
    stored = {k: spark.read.parquet(p) for k, p in paths.items()}
    q.quality_gate(spark, star_checks(stored))
    if jdbc_url:
        for table, df in stored.items():
            write_jdbc(df, jdbc_url, table, mode="overwrite")
    return stored["songplays"].select(*FACT_COLS)


def play_star_warehouse(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stage songs and events, load distinct matched plays and four dimensions."""
    log, songs = _inputs(spark, root)
    out = out or run_dir(spark, "play_star_warehouse")
    log, songs = restage(log, f"{out}/staging_events"), restage(songs, f"{out}/staging_songs")
    paths = write_star(build_play_star(log, songs, "warehouse"), out)
    return spark.read.parquet(paths["songplays"]).select(*FACT_COLS)


def play_star_scheduled(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One scheduled run: restage, append the fact, reload dimensions, run the gate."""
    log, songs = _inputs(spark, root)
    out = out or run_dir(spark, "play_star_scheduled")
    log, songs = restage(log, f"{out}/staging_events"), restage(songs, f"{out}/staging_songs")
    star = build_play_star(log, songs, "scheduled")
    load_fact(star["songplays"], f"{out}/songplays")
    fact = spark.read.parquet(f"{out}/songplays")
    dimensions = {table: star[table] for table in ("users", "songs", "artists")}
    dimensions["time"] = time_rows(fact.select("start_time"), "sunday0")
    stored = {"songplays": fact} | {table: spark.read.parquet(load_dimension(rows, f"{out}/{table}"))
                                    for table, rows in dimensions.items()}
    keys = {"songplays": "playid", "users": "user_id", "songs": "song_id",
            "artists": "artist_id", "time": "start_time"}
    checks = []
    for table, df in stored.items():
        checks += [q.row_count_check(table, df), q.null_key_check(table, df, keys[table])]
    q.quality_gate(spark, checks, report_path=next_version(spark, f"{out}/_quality"))
    return fact.select(*SCHEDULED_COLS)


def play_star_lake(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the star as partitioned Parquet: songs by (year, artist), time and fact by
    (year, month); returns the fact as stored."""
    log, songs = _inputs(spark, root)
    out = out or run_dir(spark, "play_star_lake")
    star = build_play_star(log, songs, "lake")
    paths = write_star(star, out, partitions={
        "songs": (["year", "artist_id"], ["song_id"]),
        "time": (["year", "month"], ["start_time"]),
        "songplays": (["year", "month"], ["start_time", "session_id"])}, many_folders=["songs"])
    # with its declared schema, a fact without rows is an empty table
    return spark.read.schema(star["songplays"].schema).parquet(paths["songplays"]).select(*LAKE_COLS)


def star_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Row-count and null-key checks over the five row-store tables; fails if any fails."""
    log, songs = _inputs(spark, root)
    star = build_play_star(log, songs, "rowstore")
    report = run_dir(spark, "star_quality_gate")
    q.quality_gate(spark, star_checks(star, unique_keys=False), report_path=report)
    return spark.read.parquet(report)

# --------------------------------------------------------------- lookups


def _first_event(log: DataFrame) -> DataFrame:
    return log.where(nonempty(F.col("artist"))).orderBy("sessionId", "itemInSession").limit(1)


def song_at(spark: SparkSession, root: str, session: int | None = None,
            item: int | None = None) -> DataFrame:
    """Artist, title and length of the play at one session and item.

    Without arguments, the earliest (session, item) with an artist is looked up.
    """
    log = _inputs(spark, root)[0]
    if session is None or item is None:
        first = _first_event(log).select("sessionId", "itemInSession").first()
        if first is None:
            return spark.createDataFrame([], "artist string, song_title string, length float")
        session, item = first[0], first[1]
    hits = log.where((F.col("sessionId") == F.lit(session)) & (F.col("itemInSession") == F.lit(item))
                     & nonempty(F.col("artist")))
    # (session, item) identifies one event and its copies are exact, so they collapse to one row
    return (hits.select("artist", F.col("song").alias("song_title"),
                        F.col("length").cast("float").alias("length")).distinct())


def session_playlist(spark: SparkSession, root: str, user: int | None = None,
                     session: int | None = None) -> DataFrame:
    """A user's songs in one session, in item order, with the user's name.

    Without arguments, the session of the earliest (session, item) play by a known user.
    """
    log = _inputs(spark, root)[0]
    if user is None or session is None:
        first = (_first_event(log.where(nonempty(F.col("userId"))))
                 .select(user_number().alias("u"), "sessionId").first())
        if first is None:
            return spark.createDataFrame([], "item_in_session int, artist string, song_title string, "
                                             "first_name string, last_name string")
        user, session = first[0], first[1]
    hits = log.where((F.col("sessionId") == F.lit(session)) & (user_number() == F.lit(user))
                     & nonempty(F.col("artist")))
    rows = hits.select(F.col("itemInSession").alias("item_in_session"), "artist",
                       F.col("song").alias("song_title"), F.col("firstName").alias("first_name"),
                       F.col("lastName").alias("last_name"))
    return rows.dropDuplicates(["item_in_session"]).orderBy("item_in_session")


def song_listeners(spark: SparkSession, root: str, title: str | None = None) -> DataFrame:
    """Everyone who played a song title, by user id, named from their latest play of it.

    Without a title, the song of the earliest (session, item) play by a known user.
    """
    log = _inputs(spark, root)[0]
    known = log.where(nonempty(F.col("artist")) & nonempty(F.col("userId")))
    if title is None:
        first = _first_event(known).select("song").first()
        if first is None:
            return spark.createDataFrame([], "user_id bigint, first_name string, last_name string")
        title = first[0]
    hits = known.where(F.col("song") == F.lit(title)).select(
        user_number().alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), *EVENT_ORDER)
    picked = hits.groupBy("user_id").agg(
        F.max_by(F.struct("first_name", "last_name"), F.struct(*EVENT_ORDER)).alias("n"))
    return picked.select("user_id", "n.first_name", "n.last_name").orderBy("user_id")

# --------------------------------------------------------- log inspections


#: Names of log files, which may be compressed.
LOG_FILES = "*.{json,json.gz}"


def log_tree_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events and plays of each daily log at any depth below ``folder``; a day may be stored in several parts."""
    pages = read_tree(spark, folder, LOG_FILES, StructType([LOG_SCHEMA["page"]]))
    return tree_file_counts(pages.withColumn("source_file", F.regexp_replace("source_file", r"/part-[^/]*$", "")))


def play_file_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events and plays per log file, from the file each row arrived in."""
    log = Tables(spark, root).play_log
    return file_counts(log)


def file_counts(log: DataFrame, file_col: str = "source_file") -> DataFrame:
    """``source_file, rows, plays`` for a log that records each row's file."""
    return log.groupBy(F.col(file_col).alias("source_file")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("page") == F.lit(NEXT_SONG)).cast("bigint").alias("plays"))


INPUT_TABLES = ("song_files", "play_log", "trending_videos", "category_docs", "film",
                "film_language", "inventory", "rental", "payment", "patron", "product_reviews")


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every input table and whether it holds a row."""
    t = Tables(spark, root)
    return q.table_counts({name: t[name] for name in INPUT_TABLES})


def log_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Mismatches between the raw log's columns and the staging contract."""
    return q.check_schema(Tables(spark, root).play_log, LOG_CONTRACT)


def log_null_check(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per column of the raw log, in one pass."""
    return q.null_counts(Tables(spark, root).play_log)


def log_stage_conform(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stage the log with numeric user ids and registration times (failed values
    become null in the staged table) and report values and failures per column."""
    log = Tables(spark, root).play_log
    out = out or run_dir(spark, "staged_log")
    publish_version(staged_log(log), out)
    return cast_failures(log, {"userId": strict_long(F.col("userId")),
                               "registration": whole_long(F.col("registration"))})


def staged_log(log: DataFrame) -> DataFrame:
    """The log staged with numeric user ids and registration times; failures become null."""
    return log.withColumns({"userId": strict_long(F.col("userId")),
                            "registration": whole_long(F.col("registration"))})


def load_log_files(spark: SparkSession, folder: str, staging: str) -> DataFrame:
    """Load the log's JSON-lines files, at any depth below ``folder``, into the staging table at ``staging``.

    Each load starts a new, empty version of the table, so loading the same files
    again leaves the same rows.
    """
    lines = read_tree(spark, folder, LOG_FILES, LOG_SCHEMA).drop("source_file")
    return restage(staged_log(lines), staging)

# ------------------------------------------------------- listening analytics


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per log file and delay in days, the events that arrived after their own day.

    The file's day is the ``yyyy-MM-dd`` in its name; the event's day is the UTC
    day of ``ts``.  Only rows whose file day is later than their event day count.
    """
    log = Tables(spark, root).play_log
    file_day = F.try_to_date(F.regexp_extract("source_file", r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1),
                             "yyyy-MM-dd")
    event_day = F.to_date(epoch_ms_to_timestamp(F.col("ts")))
    delay = F.datediff(file_day, event_day)
    late = log.where(delay > 0).select("source_file", delay.alias("delay_days"), "page")
    return late.groupBy("source_file", "delay_days").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("page") == F.lit(NEXT_SONG)).cast("bigint").alias("plays"))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per listening session of a known user: plays, distinct songs, first and last
    play time and the minutes between them (copies of an event count once)."""
    p = plays(Tables(spark, root).play_log).where(nonempty(F.col("userId")))
    start = epoch_ms_to_timestamp(F.col("ts"))
    out = p.groupBy(user_number().alias("user_id"), F.col("sessionId").alias("session_id")).agg(
        F.count_distinct("itemInSession").alias("plays"),
        F.count_distinct("song", "artist").alias("songs"),
        F.min(start).alias("first_play"), F.max(start).alias("last_play"),
        ((F.max("ts") - F.min("ts")) / F.lit(60_000.0)).alias("minutes"))
    return out.select("user_id", "session_id", F.col("plays").cast("bigint"),
                      F.col("songs").cast("bigint"), "first_play", "last_play", "minutes")


def play_profile_report(spark: SparkSession, root: str) -> DataFrame:
    """How the four load profiles differ: fact rows, rows matched to a song and
    distinct users of the song-play fact under each profile."""
    log, songs = _inputs(spark, root)
    facts = {
        "rowstore": match_songs(distinct_plays(log), songs).select(
            user_number().alias("user_id"), "song_id"),
        # ids don't change the counts, and numbering would sort and store every row
        "warehouse": warehouse_tuples(log, songs).select("user_id", "song_id"),
        "scheduled": scheduled_fact(log, songs).select(F.col("userid").alias("user_id"), "song_id"),
        "lake": lake_fact(log, songs).select(F.col("user_id").try_cast("bigint").alias("user_id"),
                                             "song_id"),
    }
    out = None
    for profile, fact in facts.items():
        part = fact.agg(F.count(F.lit(1)).alias("rows"), F.count("song_id").alias("matched"),
                        F.count_distinct("user_id").alias("users")).select(
            F.lit(profile).alias("profile"), *[F.col(c).cast("bigint") for c in
                                               ("rows", "matched", "users")])
        out = part if out is None else out.unionByName(part)
    return out


# --------------------------------------------------------- reference SQL (DuckDB)
# Plain-SQL statements of what the jobs of the same name return, over views
# named after the input tables.  Lookups without arguments use the earliest
# (session, item) as the jobs do.

_FIRST_FILE = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key}
                  ORDER BY source_file) AS rn FROM song_files) WHERE rn = 1)"""
_USER = "TRY_CAST(NULLIF(userId, '') AS BIGINT)"
_WHOLE_SECOND = "epoch_ms((ts // 1000) * 1000)"
_PARTS = """hour(start_time) AS hour, day(start_time) AS day, week(start_time) AS week,
       month(start_time) AS month, year(start_time) AS year"""

SONGS_DIM_SQL = f"""
SELECT song_id, title, artist_id, year, duration FROM {_FIRST_FILE.format(key='song_id')}"""

SONGS_DIM_DISTINCT_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_files WHERE song_id IS NOT NULL"""

ARTISTS_DIM_SQL = f"""
SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude
FROM {_FIRST_FILE.format(key='artist_id')}"""

ARTISTS_DIM_DISTINCT_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_files WHERE artist_id IS NOT NULL"""

USERS_DIM_DISTINCT_SQL = f"""
SELECT DISTINCT {_USER} AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM play_log WHERE page = 'NextSong' AND userId <> ''"""

USERS_DIM_CURRENT_SQL = f"""
WITH p AS (SELECT {_USER} AS user_id, firstName, lastName, gender, level, ts, sessionId,
                  itemInSession
           FROM play_log WHERE page = 'NextSong' AND userId <> ''),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                     ORDER BY ts, sessionId, itemInSession) AS rn FROM p) WHERE rn = 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                     ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS rn FROM p) WHERE rn = 1)
SELECT f.user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
FROM f JOIN l ON f.user_id = l.user_id"""

TIME_DIM_SQL = f"""
SELECT start_time, {_PARTS}, dayname(start_time) AS weekday
FROM (SELECT DISTINCT epoch_ms(ts) AS start_time FROM play_log WHERE page = 'NextSong')"""

TIME_DIM_ALL_EVENTS_SQL = f"""
SELECT start_time, {_PARTS}, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM (SELECT DISTINCT {_WHOLE_SECOND} AS start_time FROM play_log)"""

_FIRST_PLAY = """(SELECT sessionId, itemInSession, userId, song FROM play_log
   WHERE artist <> '' {extra} ORDER BY sessionId, itemInSession LIMIT 1)"""

SONG_AT_SQL = f"""
SELECT DISTINCT p.artist, p.song AS song_title, CAST(p.length AS FLOAT) AS length
FROM play_log p JOIN {_FIRST_PLAY.format(extra='')} k
  ON p.sessionId = k.sessionId AND p.itemInSession = k.itemInSession
WHERE p.artist <> ''"""

SESSION_PLAYLIST_SQL = f"""
SELECT DISTINCT p.itemInSession AS item_in_session, p.artist, p.song AS song_title,
       p.firstName AS first_name, p.lastName AS last_name
FROM play_log p JOIN {_FIRST_PLAY.format(extra="AND userId <> ''")} k
  ON p.sessionId = k.sessionId AND TRY_CAST(p.userId AS BIGINT) = TRY_CAST(k.userId AS BIGINT)
WHERE p.artist <> ''
ORDER BY 1"""

SONG_LISTENERS_SQL = f"""
WITH h AS (SELECT {_USER} AS user_id, firstName, lastName, ts, sessionId, itemInSession
           FROM play_log WHERE artist <> '' AND userId <> ''
             AND song = (SELECT song FROM {_FIRST_PLAY.format(extra="AND userId <> ''")}))
SELECT user_id, firstName AS first_name, lastName AS last_name
FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS rn FROM h)
WHERE rn = 1 ORDER BY user_id"""

_ROWSTORE_CATALOG = f"""
s AS {_FIRST_FILE.format(key='song_id')},
a AS {_FIRST_FILE.format(key='artist_id')},
c AS (SELECT s.title, a.artist_name AS name, s.duration, min(s.song_id) AS song_id
      FROM s JOIN a ON s.artist_id = a.artist_id GROUP BY 1, 2, 3),
m AS (SELECT c.title, c.name, c.duration, c.song_id, s.artist_id FROM c JOIN s ON c.song_id = s.song_id)"""

PLAY_STAR_ROWSTORE_SQL = f"""
WITH p AS (SELECT DISTINCT ON (sessionId, itemInSession) * FROM play_log WHERE page = 'NextSong'),
{_ROWSTORE_CATALOG}
SELECT row_number() OVER (ORDER BY p.ts, p.sessionId, p.itemInSession) AS songplay_id,
       epoch_ms(p.ts) AS start_time, {_USER} AS user_id, p.level, m.song_id, m.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM p LEFT JOIN m ON p.song = m.title AND p.artist = m.name AND p.length = m.duration"""

PLAY_STAR_WAREHOUSE_SQL = f"""
WITH t AS (
  SELECT DISTINCT {_WHOLE_SECOND.replace('ts', 'p.ts')} AS start_time, {_USER.replace('userId', 'p.userId')} AS user_id,
         p.level, s.song_id, s.artist_id, p.sessionId AS session_id, p.location,
         p.userAgent AS user_agent
  FROM play_log p JOIN song_files s
    ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
  WHERE p.page = 'NextSong')
SELECT row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST,
         session_id NULLS FIRST, song_id NULLS FIRST, artist_id NULLS FIRST, level NULLS FIRST,
         location NULLS FIRST, user_agent NULLS FIRST) - 1 AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM t"""

PLAY_STAR_SCHEDULED_SQL = f"""
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(epoch_ms((p.ts // 1000) * 1000), '%Y-%m-%d %H:%M:%S')) AS playid,
       epoch_ms((p.ts // 1000) * 1000) AS start_time, TRY_CAST(NULLIF(p.userId, '') AS BIGINT) AS userid,
       p.level, s.song_id, s.artist_id, p.sessionId AS sessionid, p.location,
       p.userAgent AS useragent
FROM play_log p LEFT JOIN song_files s
  ON p.song = s.title AND p.artist = s.artist_name AND trunc(p.length) = trunc(s.duration)
WHERE p.page = 'NextSong'"""

PLAY_STAR_LAKE_SQL = """
SELECT epoch_ms(p.ts) AS start_time, p.userId AS user_id, p.level, s.song_id, s.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
       year(epoch_ms(p.ts)) AS year, month(epoch_ms(p.ts)) AS month
FROM play_log p JOIN song_files s ON p.song = s.title AND p.artist = s.artist_name
WHERE p.page = 'NextSong'"""

STAR_QUALITY_GATE_SQL = f"""
WITH n AS (
  SELECT 'songplays' AS t, (SELECT count(*) FROM (SELECT DISTINCT sessionId, itemInSession
          FROM play_log WHERE page = 'NextSong')) AS rows_, 0 AS nulls
  UNION ALL
  SELECT 'users', count(DISTINCT {_USER}) + max(CASE WHEN {_USER} IS NULL THEN 1 ELSE 0 END),
         max(CASE WHEN {_USER} IS NULL THEN 1 ELSE 0 END)
  FROM play_log WHERE page = 'NextSong' AND userId <> ''
  UNION ALL
  SELECT 'songs', count(DISTINCT song_id) + max(CASE WHEN song_id IS NULL THEN 1 ELSE 0 END),
         max(CASE WHEN song_id IS NULL THEN 1 ELSE 0 END) FROM song_files
  UNION ALL
  SELECT 'artists', count(DISTINCT artist_id) + max(CASE WHEN artist_id IS NULL THEN 1 ELSE 0 END),
         max(CASE WHEN artist_id IS NULL THEN 1 ELSE 0 END) FROM song_files
  UNION ALL
  SELECT 'time', count(DISTINCT ts), 0 FROM play_log WHERE page = 'NextSong')
SELECT t AS table_name, 'rows' AS check_name, rows_ AS value, 'gt' AS op, 0 AS expected,
       rows_ > 0 AS passed FROM n
UNION ALL
SELECT t, 'null_keys', nulls, 'eq', 0, nulls = 0 FROM n"""

PLAY_FILE_COUNTS_SQL = """
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM play_log GROUP BY source_file"""

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, count(*) > 0 AS not_empty FROM {t}"
    for t in INPUT_TABLES)

_LOG_COLUMNS = ("artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
                "level", "location", "method", "page", "registration", "sessionId", "song",
                "status", "ts", "userAgent", "userId", "source_file")

LOG_NULL_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls FROM play_log"
    for c in _LOG_COLUMNS)

LOG_STAGE_CONFORM_SQL = """
SELECT 'userId' AS column_name, count(userId) AS "values",
       count(*) FILTER (WHERE userId IS NOT NULL AND (NOT regexp_full_match(userId, '[+-]?[0-9]+')
                        OR TRY_CAST(userId AS BIGINT) IS NULL)) AS failures
FROM play_log
UNION ALL
SELECT 'registration', count(registration),
       count(*) FILTER (WHERE registration IS NOT NULL AND (isnan(registration)
                        OR registration < -9.223372036854775808e18
                        OR registration >= 9.223372036854775808e18
                        OR registration <> floor(registration)))
FROM play_log"""

LATE_ARRIVALS_SQL = """
WITH d AS (SELECT source_file, page,
                  date_diff('day', CAST(epoch_ms(ts) AS DATE),
                            CAST(try_strptime(regexp_extract(source_file,
                                 '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE))
                    AS delay_days
           FROM play_log)
SELECT source_file, delay_days, count(*) AS rows, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM d WHERE delay_days > 0 GROUP BY 1, 2"""

SESSION_SUMMARY_SQL = f"""
SELECT {_USER} AS user_id, sessionId AS session_id, count(DISTINCT itemInSession) AS plays,
       count(DISTINCT (song, artist)) FILTER (WHERE song IS NOT NULL AND artist IS NOT NULL) AS songs,
       min(epoch_ms(ts)) AS first_play, max(epoch_ms(ts)) AS last_play,
       (max(ts) - min(ts)) / 60000.0 AS minutes
FROM play_log WHERE page = 'NextSong' AND userId <> ''
GROUP BY 1, 2"""

PLAY_PROFILE_REPORT_SQL = f"""
SELECT 'rowstore' AS profile, count(*) AS rows, count(song_id) AS matched,
       count(DISTINCT user_id) AS users FROM ({PLAY_STAR_ROWSTORE_SQL})
UNION ALL
SELECT 'warehouse', count(*), count(song_id), count(DISTINCT user_id) FROM ({PLAY_STAR_WAREHOUSE_SQL})
UNION ALL
SELECT 'scheduled', count(*), count(song_id), count(DISTINCT userid) FROM ({PLAY_STAR_SCHEDULED_SQL})
UNION ALL
SELECT 'lake', count(*), count(song_id), count(DISTINCT TRY_CAST(user_id AS BIGINT))
FROM ({PLAY_STAR_LAKE_SQL})"""
