"""What listeners play next, and how long they stay at a subscription level.

Both jobs read the play log.  Rows equal in (sessionId, itemInSession) are
copies of one event and count once.  Sessions and users are ordered piece by
piece, and the pieces are then put together, so no task sorts all rows of a
session or user.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.functions.dates import epoch_ms_to_timestamp
from starweave.functions.text import nonempty
from starweave.plans.plays import distinct_plays, user_number
from starweave.sources.tables import Tables

#: Item numbers of a session that are ordered together.
BLOCK_ITEMS = 1000
DAY_MS = 86_400_000


def neighbours(rows: DataFrame, key: str, order: str, value: str, block: int = BLOCK_ITEMS) -> DataFrame:
    """``value`` and ``next`` for each two rows of a ``key`` that follow each other by the number ``order``."""
    rows = rows.withColumn("block", F.floor(F.col(order) / block))
    inside = rows.select(value, F.lead(value).over(Window.partitionBy(key, "block").orderBy(order)).alias("next"))
    ends = rows.groupBy(key, "block").agg(F.min_by(value, order).alias("first"), F.max_by(value, order).alias(value))
    across = ends.select(value, F.lead("first").over(Window.partitionBy(key).orderBy("block")).alias("next"))
    return inside.union(across).where(F.col("next").isNotNull())


def next_song_suggestions(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For every song the ``k`` songs most often played right after it in a session.

    A song is a (song, artist) pair.  Plays without either are passed over, and
    a song that follows itself is no suggestion.
    """
    log = Tables(spark, root).play_log.where("song is not null and artist is not null")
    songs = distinct_plays(log).select("sessionId", "itemInSession", F.struct("song", "artist").alias("played"))
    counted = (neighbours(songs, "sessionId", "itemInSession", "played").where("played <> next")
               .groupBy("played", "next").agg(F.count("*").alias("follows")))
    best = Window.partitionBy("played").orderBy(F.desc("follows"), "next")
    return counted.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "played.song", "played.artist", "rank", F.col("next.song").alias("next_song"),
        F.col("next.artist").alias("next_artist"), "follows")


def level_periods(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join rows of equal ``level`` that follow each other by ``start``; ``period`` numbers the results from 1."""
    ordered = Window.partitionBy(*keys).orderBy("start")
    changed = F.coalesce(F.lag("level").over(ordered) != F.col("level"), F.lit(True))
    return (rows.withColumn("changed", changed.cast("int")).withColumn("period", F.sum("changed").over(ordered))
            .groupBy(*keys, "period").agg(F.min("start").alias("start"), F.min("level").alias("level"),
                                          F.sum("plays").alias("plays")))


def user_level_history(spark: SparkSession, root: str) -> DataFrame:
    """Users with history: a row for each period that a user stayed at one subscription level.

    A period ends when the next one starts; the last has no end.  Plays count
    by their own time, whichever file they arrived in.
    """
    log = Tables(spark, root).play_log.where(nonempty(F.col("userId")))
    plays = distinct_plays(log).select(
        user_number().alias("user_id"), F.expr(f"ts div {DAY_MS}").alias("day"), "level",
        F.struct("ts", "sessionId", "itemInSession").alias("start"), F.lit(1).cast("bigint").alias("plays"))
    periods = level_periods(level_periods(plays, ["user_id", "day"]).drop("period"), ["user_id"])
    start = epoch_ms_to_timestamp(F.col("start.ts"))
    return periods.select(
        "user_id", F.col("period").cast("int"), "level", start.alias("start_time"),
        F.lead(start).over(Window.partitionBy("user_id").orderBy("period")).alias("end_time"), "plays")


def song_match_repair(spark: SparkSession, root: str, seconds: float = 30) -> DataFrame:
    """The catalogue song meant by each played song that equals none.

    Title and artist may differ in case and in spaces around them, the length by up to ``seconds``; the
    nearest length wins.
    """
    t = Tables(spark, root)
    log = t.play_log.where("song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL")
    played = distinct_plays(log).groupBy("song", "artist", "length").agg(F.count("*").alias("plays"))
    catalogue = t.song_files.select("title", "artist_name", "duration", "song_id", "artist_id", "source_file")
    exact = catalogue.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length"))
    unmatched = played.join(exact, ["song", "artist", "length"], "left_anti").withColumns(
        {"k_song": F.lower(F.trim("song")), "k_artist": F.lower(F.trim("artist"))})
    known = catalogue.select(F.lower(F.trim("title")).alias("k_song"), F.lower(F.trim("artist_name")).alias("k_artist"),
                             "duration", "song_id", "artist_id", "source_file")
    off = F.col("duration") - F.col("length")
    near = unmatched.join(known, ["k_song", "k_artist"]).where(F.abs(off) <= seconds)
    best = near.groupBy("song", "artist", "length").agg(F.min_by(
        F.struct("song_id", "artist_id", off.alias("seconds_off")), F.struct(F.abs(off), "song_id", "source_file")).alias("best"))
    return unmatched.join(best, ["song", "artist", "length"], "left").select("song", "artist", "length", "plays", "best.*")


# --------------------------------------------------------- reference SQL (DuckDB)

_PLAYS = "(SELECT DISTINCT ON (sessionId, itemInSession) * FROM play_log WHERE page = 'NextSong')"

NEXT_SONG_SUGGESTIONS_SQL = f"""
WITH n AS (SELECT song, artist, lead(song) OVER w AS next_song, lead(artist) OVER w AS next_artist
           FROM {_PLAYS} WHERE song IS NOT NULL AND artist IS NOT NULL
           WINDOW w AS (PARTITION BY sessionId ORDER BY itemInSession)),
c AS (SELECT song, artist, next_song, next_artist, count(*) AS follows FROM n
      WHERE next_song IS NOT NULL AND (song <> next_song OR artist <> next_artist) GROUP BY ALL)
SELECT song, artist, CAST(row_number() OVER (PARTITION BY song, artist
         ORDER BY follows DESC, next_song, next_artist) AS INTEGER) AS rank, next_song, next_artist, follows
FROM c QUALIFY rank <= 5"""

USER_LEVEL_HISTORY_SQL = f"""
WITH p AS (SELECT CAST(userId AS BIGINT) AS user_id, level, ts, sessionId, itemInSession,
                  level IS DISTINCT FROM lag(level) OVER w AS changed
           FROM {_PLAYS} WHERE userId <> ''
           WINDOW w AS (PARTITION BY CAST(userId AS BIGINT) ORDER BY ts, sessionId, itemInSession)),
n AS (SELECT *, sum(CAST(changed AS INTEGER)) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession) AS period
      FROM p),
g AS (SELECT user_id, period, min(level) AS level, epoch_ms(min(ts)) AS start_time, count(*) AS plays
      FROM n GROUP BY ALL)
SELECT user_id, CAST(period AS INTEGER) AS period, level, start_time,
       lead(start_time) OVER (PARTITION BY user_id ORDER BY period) AS end_time, plays
FROM g"""

SONG_MATCH_REPAIR_SQL = """
WITH p AS (SELECT song, artist, length, count(*) AS plays
           FROM (SELECT DISTINCT ON (sessionId, itemInSession) * FROM play_log WHERE page = 'NextSong')
           WHERE song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL GROUP BY ALL),
u AS (SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM song_files f
      WHERE f.title = p.song AND f.artist_name = p.artist AND f.duration = p.length)),
c AS (SELECT u.song, u.artist, u.length, f.song_id, f.artist_id, f.duration - u.length AS seconds_off
      FROM u JOIN song_files f ON lower(trim(f.title, ' ')) = lower(trim(u.song, ' '))
           AND lower(trim(f.artist_name, ' ')) = lower(trim(u.artist, ' ')) AND abs(f.duration - u.length) <= 30
      QUALIFY row_number() OVER (PARTITION BY u.song, u.artist, u.length ORDER BY abs(f.duration - u.length), f.song_id, f.source_file) = 1)
SELECT song, artist, length, plays, song_id, artist_id, seconds_off FROM u LEFT JOIN c USING (song, artist, length)"""
