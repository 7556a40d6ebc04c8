"""Incremental loads driven by Structured Streaming.

New input files are read as a file stream with a declared schema and handled
batch by batch with ``foreachBatch`` under an available-now trigger, so a run
processes whatever has arrived and stops.  The stream checkpoint records
which files were handled, so a restart neither skips nor repeats a file.

``foreachBatch`` is at-least-once: a batch may be replayed after a failure.
Facts are stored partitioned by day and only ever grow: a batch appends the
plays that the days it touches don't hold yet, so replaying it adds nothing.
Where a better row may arrive later, all versions are kept and the reader takes
the best of each key.  The end state does not depend on how files were grouped
into batches, and no stored file is replaced or removed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from starweave.functions.dates import epoch_ms_to_timestamp, parse_yy_dd_mm
from starweave.functions.keys import surrogate_key
from starweave.functions.text import strict_long
from starweave.operators import quality as q
from starweave.operators.loads import _fs, current_version, next_version, publish_version
from starweave.operators.relational import first_by_key
from starweave.plans import plays as play_plans
from starweave.plans import trending as trending_plans
from starweave.schemas import LOG_SCHEMA, VIDEO_SCHEMA
from starweave.session import checkpointed, ensure_utc


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def new_rows(batch: DataFrame, path: str, day: str, keys: Sequence[str]) -> DataFrame:
    """The rows of ``batch`` whose keys are not stored yet; only the days it touches are read."""
    spark = batch.sparkSession
    if not _exists(spark, path):
        return batch
    touched = [row[0] for row in batch.select(day).distinct().collect()]
    # a declared schema, as a stopped first write leaves a folder without files
    schema = StructType([field for field in batch.schema if field.name in (day, *keys)])
    stored = spark.read.schema(schema).parquet(path).where(F.col(day).isin(touched))
    return batch.join(stored.select(*keys), list(keys), "left_anti").select(*batch.columns)


def append_days(rows: DataFrame, path: str, day: str) -> None:
    """Append rows to their day partitions; a day with most of them is written by several tasks."""
    spread = F.xxhash64(*[F.col(c) for c in rows.columns])
    rows.repartitionByRange(F.col(day), spread).write.mode("append").partitionBy(day).parquet(path)


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None],
                  checkpoint: str) -> None:
    """Process every file that has arrived, batch by batch, then stop."""
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()

# ------------------------------------------------------------- song plays


PLAY_FACT_COLS = ("songplay_id", "session_id", "item_in_session", "start_time", "user_id", "level",
                  "song_id", "artist_id", "location", "user_agent")


#: The log's fields that the star is made from.
PLAY_INPUT = ("page", *play_plans.EVENT_ORDER, "userId", "firstName", "lastName", "gender", "level",
              "song", "artist", "length", "location", "userAgent")


def _play_rows(batch: DataFrame, catalog: DataFrame) -> DataFrame:
    p = play_plans.distinct_plays(batch)
    matched = play_plans.match_catalog(p, catalog)
    start = epoch_ms_to_timestamp(F.col("ts"))
    return matched.select(
        "ts", F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
        start.alias("start_time"), strict_long(F.col("userId")).alias("user_id"), "level",
        "song_id", "artist_id", "location", F.col("userAgent").alias("user_agent"),
        F.to_date(start).alias("event_date"))


class PlayStarLoader:
    """Keeps the song-play star below ``target`` current as log files arrive.

    Tables: ``songplays`` (partitioned by event_date), ``users`` (versioned),
    ``songs`` and ``artists`` (written once) and
    ``time`` (partitioned by event_date), plus a quality report per batch.
    Ids continue from the highest one stored, whatever the size of a batch.
    """

    def __init__(self, songs: DataFrame, target: str):
        self.songs = songs
        self.target = target.rstrip("/")
        self._catalog: DataFrame | None = None

    def catalog(self) -> DataFrame:
        """The (title, artist, duration) song lookup, built once and checkpointed:
        song files do not change while the stream runs."""
        if self._catalog is None:
            self._catalog = checkpointed(play_plans.song_catalog(self.songs))
        return self._catalog

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        # several tables are made from the batch, but its files are read and parsed once
        arrived = play_plans.plays(batch).select(*PLAY_INPUT).persist(StorageLevel.DISK_ONLY)
        rows = _play_rows(arrived, self.catalog()).persist(StorageLevel.DISK_ONLY)
        try:
            self._load(arrived, rows, batch_id)
        finally:
            rows.unpersist()
            arrived.unpersist()

    def _load(self, arrived: DataFrame, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        facts = f"{self.target}/songplays"
        fresh = new_rows(rows, facts, "event_date", ["session_id", "item_in_session"])
        numbered = surrogate_key(fresh, ["ts", "session_id", "item_in_session"], "songplay_id",
                                 start=self._next_id(spark))
        # numbered rows lie in the order of time, so a task already holds few days
        numbered.select(*PLAY_FACT_COLS, "event_date").write.mode("append").partitionBy("event_date").parquet(facts)
        self._refresh_users(arrived)
        starts = rows.select("start_time", "event_date").distinct()
        times = new_rows(starts, f"{self.target}/time", "event_date", ["start_time"])
        append_days(play_plans.time_rows(times, "name").withColumn("event_date", F.to_date("start_time")),
                    f"{self.target}/time", "event_date")
        for table, build in (("songs", play_plans.songs_first), ("artists", play_plans.artists_first)):
            # song files do not change while the stream runs, so the first batch writes their tables
            if current_version(spark, f"{self.target}/{table}") is None:
                publish_version(build(self.songs), f"{self.target}/{table}")
        days = [r[0] for r in starts.select("event_date").distinct().collect()]
        self._check(spark, batch_id, days)

    def _next_id(self, spark: SparkSession) -> int:
        """One more than the highest id stored so far."""
        return (self.fact(spark).agg(F.max("songplay_id")).first()[0] or 0) + 1

    def fact(self, spark: SparkSession) -> DataFrame:
        """The stored song plays; an empty table while no play has arrived."""
        none = _play_rows(spark.createDataFrame([], LOG_SCHEMA), self.catalog()).withColumn(
            "songplay_id", F.lit(0).cast("bigint")).select(*PLAY_FACT_COLS, "event_date")
        path = f"{self.target}/songplays"
        return spark.read.schema(none.schema).parquet(path) if _exists(spark, path) else none

    def _refresh_users(self, batch: DataFrame) -> None:
        spark = batch.sparkSession
        fresh = play_plans.user_summaries(batch)
        root = f"{self.target}/users"
        previous = current_version(spark, root)
        merged = (play_plans.merge_users(spark.read.parquet(previous), fresh) if previous else fresh)
        publish_version(merged, root)

    def _check(self, spark: SparkSession, batch_id: int, days: list) -> None:
        """Checks over what this batch touched: its day partitions and the users table."""
        users = spark.read.parquet(current_version(spark, f"{self.target}/users"))
        checks = [q.null_key_check("users", users, "user_id")]
        if days:
            fact = self.fact(spark).where(F.col("event_date").isin(days))
            checks += [q.row_count_check("songplays", fact), q.null_key_check("songplays", fact, "songplay_id")]
        q.quality_gate(spark, checks, report_path=next_version(spark, f"{self.target}/_quality/batch={batch_id}"))


def play_star_stream(spark: SparkSession, landing: str, schema: StructType, songs: DataFrame,
                     target: str, checkpoint: str, fmt: str = "json",
                     files_per_batch: int | None = None) -> DataFrame:
    """Run the incremental song-play load over every file in ``landing``; return the fact."""
    ensure_utc(spark)
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    loader = PlayStarLoader(songs, target)
    run_available(reader.load(landing), loader.handle, checkpoint)
    return loader.fact(spark).select(*PLAY_FACT_COLS)


def current_users(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(current_version(spark, f"{target}/users")).select(*play_plans.USER_COLS)

# ------------------------------------------------------------ trending videos


DAILY_COLS = ("video_id", "trending_date", "category_id", "publish_time", "views", "likes",
              "dislikes", "comment_count")
DAILY_ROWS = StructType([field for field in VIDEO_SCHEMA if field.name != "trending_date"]
                        + [StructField("trending_date", DateType())])


class TrendingLoader:
    """Keeps the daily-grain trending fact and the video dimension current.

    Rows whose chart date does not parse go to ``quarantine`` with their raw
    text.  The others are stored by chart day; between two rows of the same
    (video, day) the larger views, then likes, win (remaining columns break
    ties), whichever batch they arrive in.  ``daily`` gives the winners.  The
    video dimension keeps each video's row from its latest chart day by the
    same rule.  A batch only adds its own rows to it, so that its cost doesn't
    grow with the videos stored; ``videos`` is current after every batch, and
    ``publish_videos`` stores it as a new version.
    """

    def __init__(self, target: str):
        self.target = target.rstrip("/")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("chart_date", parse_yy_dd_mm(F.col("trending_date")))
        bad = rows.where(F.col("chart_date").isNull()).drop("chart_date")
        quarantine = f"{self.target}/quarantine/batch={batch_id}"
        # a replayed batch has the same rows, so what it set apart before still holds
        if current_version(batch.sparkSession, quarantine) is None:
            publish_version(bad, quarantine)
        good = rows.where(F.col("chart_date").isNotNull())
        full = good.drop("trending_date").withColumnRenamed("chart_date", "trending_date").select(*DAILY_ROWS.names)
        append_days(self._best(full), f"{self.target}/daily", "trending_date")
        self._keep_latest(full)

    @staticmethod
    def _best(rows: DataFrame) -> DataFrame:
        return first_by_key(rows, ["video_id", "trending_date"], ["views", "likes"], descending=True)

    def daily(self, spark: SparkSession) -> DataFrame:
        """The fact: the best row of each video and chart day."""
        path = f"{self.target}/daily"
        stored = (spark.read.schema(DAILY_ROWS).parquet(path) if _exists(spark, path)
                  else spark.createDataFrame([], DAILY_ROWS))
        return self._best(stored).select(*DAILY_COLS)

    def _keep_latest(self, rows: DataFrame) -> None:
        """Add each video's latest row to those that arrived since the dimension was last published."""
        self._latest(rows).write.mode("append").parquet(self._arrived(rows.sparkSession))

    @staticmethod
    def _latest(rows: DataFrame) -> DataFrame:
        return first_by_key(rows, ["video_id"], ["trending_date", "views", "likes"], descending=True)

    def _arrived(self, spark: SparkSession) -> str:
        """Where rows are kept until the next version of the dimension; each version has a folder of its own."""
        published = current_version(spark, f"{self.target}/video")
        return f"{self.target}/video_arrivals/after-{published.rsplit('/', 1)[1] if published else 'none'}"

    def videos(self, spark: SparkSession) -> DataFrame:
        """Each video's row from its latest chart day: the published version with all that arrived since."""
        paths = [current_version(spark, f"{self.target}/video"), self._arrived(spark)]
        stored = [path for path in paths if path and _exists(spark, path)]
        # the schema is declared, as a stopped first write leaves a folder without files
        return self._latest(spark.read.schema(DAILY_ROWS).parquet(*stored) if stored
                            else spark.createDataFrame([], DAILY_ROWS))

    def publish_videos(self, spark: SparkSession) -> None:
        """Publish the video dimension, if rows arrived since its last version."""
        if _exists(spark, self._arrived(spark)):
            publish_version(self.videos(spark), f"{self.target}/video")


def trending_stream(spark: SparkSession, landing: str, schema: StructType, target: str,
                    checkpoint: str, fmt: str = "parquet",
                    files_per_batch: int | None = None) -> DataFrame:
    """Run the incremental trending load over every export in ``landing``; return the fact."""
    ensure_utc(spark)
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    loader = TrendingLoader(target)
    run_available(reader.load(landing), loader.handle, checkpoint)
    loader.publish_videos(spark)
    return loader.daily(spark)


def current_videos(spark: SparkSession, target: str) -> DataFrame:
    chosen = TrendingLoader(target).videos(spark)
    return trending_plans.video_rows(chosen.withColumnRenamed("trending_date", "chart_date"))


def equal_sets(a: DataFrame, b: DataFrame, cols: Sequence[str]) -> bool:
    """True when both hold the same multiset of rows over ``cols``."""
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).limit(1).count() == 0 and b.exceptAll(a).limit(1).count() == 0
