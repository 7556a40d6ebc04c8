"""Trending videos: a star of one fact and two dimensions, and two reports.

Inputs are daily chart exports (one row per video per chart day, dates
written ``yy.dd.MM``) and nested category documents (one per region).

A video's *chosen row* is its row with the latest parsed chart date (an
unparseable date loses to any date); among rows of that date the larger
views, then likes, win, and any remaining tie is broken by the other columns
so the choice never depends on input order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.dates import parse_yy_dd_mm
from starweave.functions.keys import surrogate_key
from starweave.functions.text import split_tags
from starweave.operators import quality as q
from starweave.operators.loads import next_version
from starweave.operators.relational import first_by_key, top_k
from starweave.plans.intake import stage_apart
from starweave.schemas import CATEGORY_DOC_SCHEMA, VIDEO_SCHEMA
from starweave.session import run_dir
from starweave.sources.readers import read_csv_multiline, read_json_documents
from starweave.sources.tables import Tables
from starweave.sources.writers import write_partitioned, write_sorted

FACT_COLS = ("video_id", "trending_date", "category_id", "publish_time", "views", "likes",
             "dislikes", "comment_count")
VIDEO_COLS = ("video_id", "title", "channel_title", "tags", "comments_disabled",
              "ratings_disabled", "video_error_or_removed")


def parsed(videos: DataFrame) -> DataFrame:
    """Exports with ``chart_date``: the parsed chart day, null when it does not parse."""
    return videos.withColumn("chart_date", parse_yy_dd_mm(F.col("trending_date")))


def chosen_rows(videos: DataFrame) -> DataFrame:
    """One row per video: latest chart day, then larger views, then larger likes."""
    rows = parsed(videos.drop("description", "thumbnail_link"))
    return first_by_key(rows, ["video_id"], ["chart_date", "views", "likes"], descending=True)


def fact_rows(chosen: DataFrame) -> DataFrame:
    return chosen.select("video_id", F.col("chart_date").alias("trending_date"), "category_id",
                         "publish_time", "views", "likes", "dislikes", "comment_count")


def video_rows(chosen: DataFrame) -> DataFrame:
    return chosen.select("video_id", "title", "channel_title", split_tags(F.col("tags")).alias("tags"),
                         "comments_disabled", "ratings_disabled", "video_error_or_removed")


def category_pairs(docs: DataFrame) -> DataFrame:
    """Distinct (category_id, title) pairs from the documents' items; ids must be integers."""
    items = docs.select(F.explode("items").alias("item"))
    raw_id = F.col("item.id")
    cid = F.when(raw_id.rlike(r"^[+-]?[0-9]+\z"), raw_id.try_cast("int"))
    pairs = items.select(cid.alias("category_id"), F.col("item.snippet.title").alias("title"))
    return pairs.where(F.col("category_id").isNotNull()).distinct()


def daily_rows(videos: DataFrame) -> DataFrame:
    """One row per (video, parsed chart day); between differing rows the larger views,
    then likes, win.  Rows whose date does not parse are left out."""
    rows = parsed(videos).where(F.col("chart_date").isNotNull())
    picked = first_by_key(rows, ["video_id", "chart_date"], ["views", "likes"], descending=True)
    return picked.select("video_id", F.col("chart_date").alias("trending_date"), "category_id",
                         "publish_time", "views", "likes", "dislikes", "comment_count")

# ------------------------------------------------------------------- jobs


def category_dim(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct category id and title pairs, stored ordered by category id."""
    out = out or run_dir(spark, "category_dim")
    path = next_version(spark, out)
    write_sorted(category_pairs(Tables(spark, root).category_docs), path, ["category_id", "title"])
    return spark.read.parquet(path)


def video_dim(spark: SparkSession, root: str) -> DataFrame:
    """One row per video from its chosen row, tags as a list."""
    return video_rows(chosen_rows(Tables(spark, root).trending_videos))


def trending_fact_daily(spark: SparkSession, root: str) -> DataFrame:
    """The trending fact at (video, chart day) grain."""
    return daily_rows(Tables(spark, root).trending_videos)


def build_trending_star(spark: SparkSession, videos: DataFrame, docs: DataFrame, out: str) -> DataFrame:
    """Build dimensions and a fact per video, write them as Parquet (the fact partitioned
    by chart day), load them back as the warehouse tables, check all are non-empty,
    then fail if any check failed.  Returns the loaded fact."""
    chosen = chosen_rows(videos)
    fact = surrogate_key(fact_rows(chosen), ["video_id"], "id", start=1)
    # each run writes new versions, so it can be repeated and never harms readers of the last one
    paths = {name: next_version(spark, f"{out}/{name}") for name in ("trending", "video", "category", "_quality")}
    tables = {"trending": fact, "video": video_rows(chosen), "category": category_pairs(docs)}
    write_sorted(tables["category"], paths["category"], ["category_id", "title"])
    tables["video"].write.parquet(paths["video"])
    write_partitioned(fact, paths["trending"], ["trending_date"], ["video_id"])
    # declared types: those of folder names would be guessed, and an all-null date has none
    loaded = {name: spark.read.schema(rows.schema).parquet(paths[name]) for name, rows in tables.items()}
    q.quality_gate(spark, [q.row_count_check(n, df) for n, df in loaded.items()],
                   report_path=paths["_quality"])
    return loaded["trending"].select("id", *FACT_COLS)


def trending_star(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The star of the stored tables."""
    t = Tables(spark, root)
    return build_trending_star(spark, t.trending_videos, t.category_docs, out or run_dir(spark, "trending_star"))


def load_trending_exports(spark: SparkSession, videos: str, docs: str, out: str) -> DataFrame:
    """Build the star from raw files: CSV exports with line breaks in fields, and nested JSON documents.

    Videos are staged first, in new folders below ``out``; records that don't fit the schema are set apart there
    with their raw text.
    """
    raw = read_csv_multiline(spark, videos, VIDEO_SCHEMA, broken="raw")
    staged = stage_apart(raw.withColumn("accepted", F.col("raw").isNull()), next_version(spark, f"{out}/staged"))
    return build_trending_star(spark, staged.where("accepted").select(*VIDEO_SCHEMA.names),
                               read_json_documents(spark, docs, CATEGORY_DOC_SCHEMA), out)


def _fact_with_categories(t: Tables) -> DataFrame:
    fact = fact_rows(chosen_rows(t.trending_videos))
    cats = category_pairs(t.category_docs)
    return fact.join(cats, "category_id")


def top_trending_videos(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` videos by views with title, category title and likes."""
    t = Tables(spark, root)
    chosen = chosen_rows(t.trending_videos)
    cats = category_pairs(t.category_docs).withColumnRenamed("title", "category")
    joined = chosen.select("video_id", "title", "category_id", "likes", "views").join(cats, "category_id")
    grouped = joined.groupBy("video_id", "title", "category", "likes").agg(
        F.max("views").alias("views"))
    return top_k(grouped, [F.col("views").desc_nulls_last(), F.col("video_id").asc(),
                           F.col("category").asc()], k).select("video_id", "title", "category",
                                                                "likes", "views")


def top_trending_categories(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` categories by total views of their videos."""
    joined = _fact_with_categories(Tables(spark, root))
    grouped = joined.groupBy("category_id", "title").agg(
        F.sum(F.col("views").cast("bigint")).alias("total_views"))
    return top_k(grouped, [F.col("total_views").desc_nulls_last(), F.col("category_id").asc(),
                           F.col("title").asc()], k)


def trending_channel_report(spark: SparkSession, root: str) -> DataFrame:
    """Per channel title, its videos, the days on which one of them trended, and their peak views."""
    rows = parsed(Tables(spark, root).trending_videos.select("channel_title", "video_id", "trending_date", "views"))
    return rows.groupBy("channel_title").agg(
        F.count_distinct("video_id").alias("videos"), F.count_distinct("chart_date").alias("chart_days"),
        F.max("views").alias("peak_views"))


def trending_tag_report(spark: SparkSession, root: str) -> DataFrame:
    """Per tag, the videos that carry it and the sums of their highest views, likes and dislikes.

    A video carries a tag once, and counts in full under each of its tags.
    """
    rows = Tables(spark, root).trending_videos.select("video_id", "tags", "views", "likes", "dislikes")
    peaks = rows.groupBy("video_id").agg(*(F.max(c).alias(c) for c in ("views", "likes", "dislikes")))
    carried = (rows.select("video_id", "tags").distinct().select("video_id", F.explode(split_tags(F.col("tags"))).alias("tag"))
               .where("tag <> ''").distinct())
    return carried.join(peaks, "video_id").groupBy("tag").agg(
        F.count("*").alias("videos"), *(F.sum(c).alias(c) for c in ("views", "likes", "dislikes")))


def trending_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Video ids on more than one exported row, most frequent first."""
    return q.duplicate_keys(Tables(spark, root).trending_videos.select("video_id"), ["video_id"])


def category_id_clashes(spark: SparkSession, root: str) -> DataFrame:
    """Category ids carrying more than one title across documents."""
    pairs = category_pairs(Tables(spark, root).category_docs)
    grouped = pairs.groupBy("category_id").agg(F.array_sort(F.collect_set("title")).alias("titles"))
    return (grouped.withColumn("n", F.size("titles").cast("bigint")).where(F.col("n") > 1)
            .orderBy("category_id"))


# --------------------------------------------------------- reference SQL (DuckDB)

_PARSED = """(SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\\.[0-9]{2}\\.[0-9]{2}')
        THEN TRY_CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) END AS chart_date
   FROM trending_videos)"""

_CHOSEN = f"""(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id
     ORDER BY chart_date DESC NULLS LAST, views DESC, likes DESC, title DESC, channel_title DESC,
              tags DESC, description DESC) AS rn FROM {_PARSED}) WHERE rn = 1)"""

_PAIRS = """(SELECT DISTINCT TRY_CAST(it.id AS INTEGER) AS category_id, it.snippet.title AS title
   FROM (SELECT unnest(items) AS it FROM category_docs)
   WHERE regexp_full_match(it.id, '[+-]?[0-9]+') AND TRY_CAST(it.id AS INTEGER) IS NOT NULL)"""

CATEGORY_DIM_SQL = f"SELECT category_id, title FROM {_PAIRS}"

VIDEO_DIM_SQL = f"""
SELECT video_id, title, channel_title,
       CASE WHEN tags IS NULL OR tags = '[none]' THEN []::VARCHAR[]
            ELSE string_split(replace(tags, '"', ''), '|') END AS tags,
       comments_disabled, ratings_disabled, video_error_or_removed
FROM {_CHOSEN}"""

TRENDING_STAR_SQL = f"""
SELECT row_number() OVER (ORDER BY video_id) AS id, video_id, chart_date AS trending_date,
       category_id, publish_time, views, likes, dislikes, comment_count
FROM {_CHOSEN}"""

TRENDING_FACT_DAILY_SQL = f"""
SELECT video_id, chart_date AS trending_date, category_id, publish_time, views, likes, dislikes,
       comment_count
FROM (SELECT *, row_number() OVER (PARTITION BY video_id, chart_date
                ORDER BY views DESC, likes DESC, title DESC, category_id DESC, publish_time DESC,
                         dislikes DESC, comment_count DESC) AS rn
      FROM {_PARSED} WHERE chart_date IS NOT NULL)
WHERE rn = 1"""

TOP_TRENDING_VIDEOS_SQL = f"""
SELECT f.video_id, f.title, c.title AS category, f.likes, max(f.views) AS views
FROM {_CHOSEN} f JOIN {_PAIRS} c ON f.category_id = c.category_id
GROUP BY 1, 2, 3, 4
ORDER BY views DESC, video_id, category LIMIT 10"""

TOP_TRENDING_CATEGORIES_SQL = f"""
SELECT c.category_id, c.title, sum(CAST(f.views AS BIGINT)) AS total_views
FROM {_CHOSEN} f JOIN {_PAIRS} c ON f.category_id = c.category_id
GROUP BY 1, 2 ORDER BY total_views DESC, category_id, title LIMIT 10"""

TRENDING_DUPLICATE_KEYS_SQL = """
SELECT video_id, count(*) AS n FROM trending_videos GROUP BY video_id HAVING count(*) > 1
ORDER BY n DESC, video_id"""

CATEGORY_ID_CLASHES_SQL = f"""
SELECT category_id, list_sort(list(title)) AS titles, count(*) AS n
FROM {_PAIRS} GROUP BY category_id HAVING count(*) > 1 ORDER BY category_id"""

TRENDING_CHANNEL_REPORT_SQL = """
SELECT channel_title, count(DISTINCT video_id) AS videos,
       count(DISTINCT TRY_STRPTIME(CASE WHEN regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
                                        THEN '20' || trending_date END, '%Y.%d.%m')) AS chart_days,
       max(views) AS peak_views
FROM trending_videos GROUP BY channel_title"""

TRENDING_TAG_REPORT_SQL = """
WITH v AS (SELECT video_id, max(views) AS views, max(likes) AS likes, max(dislikes) AS dislikes
           FROM trending_videos GROUP BY video_id),
t AS (SELECT DISTINCT video_id, unnest(string_split(replace(tags, '"', ''), '|')) AS tag
      FROM trending_videos WHERE tags <> '[none]')
SELECT tag, count(*) AS videos, CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(dislikes) AS BIGINT) AS dislikes
FROM t JOIN v USING (video_id) WHERE tag <> '' GROUP BY tag"""
