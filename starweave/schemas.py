"""Declared schemas of the raw inputs and staging tables.

Reads use these instead of inference: inference costs an extra pass, and a
JSON value read under an inferred or mismatched type silently becomes null.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DataType, DateType, DecimalType,
                               DoubleType, FloatType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

_TYPES: dict[str, DataType] = {
    "string": StringType(), "int": IntegerType(), "bigint": LongType(), "double": DoubleType(),
    "float": FloatType(), "boolean": BooleanType(), "date": DateType(),
    "timestamp": TimestampNTZType(), "array<string>": ArrayType(StringType()),
    "decimal(1,0)": DecimalType(1, 0), "decimal(8,2)": DecimalType(8, 2),
}


def fields(*pairs: tuple[str, str | DataType]) -> StructType:
    """A schema from (name, type) pairs; types are named as in Spark SQL."""
    return StructType([StructField(n, _TYPES[t] if isinstance(t, str) else t, True)
                       for n, t in pairs])


# One song per file: the song and its artist.
SONG_SCHEMA = fields(
    ("song_id", "string"), ("title", "string"), ("duration", "double"), ("year", "int"),
    ("num_songs", "int"), ("artist_id", "string"), ("artist_name", "string"),
    ("artist_location", "string"), ("artist_latitude", "double"), ("artist_longitude", "double"))

# The play log as staged: keys and counters widened to 64 bits.
LOG_SCHEMA = fields(
    ("artist", "string"), ("auth", "string"), ("firstName", "string"), ("gender", "string"),
    ("itemInSession", "int"), ("lastName", "string"), ("length", "double"), ("level", "string"),
    ("location", "string"), ("method", "string"), ("page", "string"), ("registration", "double"),
    ("sessionId", "bigint"), ("song", "string"), ("status", "int"), ("ts", "bigint"),
    ("userAgent", "string"), ("userId", "string"))

# The staging contract the raw log is checked against (32-bit session ids).
LOG_CONTRACT = fields(
    ("artist", "string"), ("auth", "string"), ("firstName", "string"), ("gender", "string"),
    ("itemInSession", "int"), ("lastName", "string"), ("length", "double"), ("level", "string"),
    ("location", "string"), ("method", "string"), ("page", "string"), ("registration", "double"),
    ("sessionId", "int"), ("song", "string"), ("status", "int"), ("ts", "bigint"),
    ("userAgent", "string"), ("userId", "string"))

# The consolidated event file behind the keyed listening-history tables.
EVENT_SCHEMA = fields(
    ("artist", "string"), ("first_name", "string"), ("gender", "string"),
    ("item_in_session", "int"), ("last_name", "string"), ("length", "float"),
    ("level", "string"), ("location", "string"), ("session_id", "bigint"), ("song", "string"),
    ("user_id", "bigint"))

# Trending-video exports (CSV with a header and quoted line breaks).
VIDEO_SCHEMA = fields(
    ("video_id", "string"), ("trending_date", "string"), ("title", "string"),
    ("channel_title", "string"), ("category_id", "int"), ("publish_time", "timestamp"),
    ("tags", "string"), ("views", "int"), ("likes", "int"), ("dislikes", "int"),
    ("comment_count", "int"), ("thumbnail_link", "string"), ("comments_disabled", "boolean"),
    ("ratings_disabled", "boolean"), ("video_error_or_removed", "boolean"),
    ("description", "string"))

# Category documents: one nested JSON document per region.
CATEGORY_DOC_SCHEMA = fields(
    ("etag", "string"), ("kind", "string"),
    ("items", ArrayType(fields(
        ("etag", "string"), ("id", "string"), ("kind", "string"),
        ("snippet", fields(("assignable", "boolean"), ("channelId", "string"),
                           ("title", "string")))))))

# Product reviews as exported (headerless CSV, the list column in braces).
REVIEW_SCHEMA = fields(
    ("customer_id", "string"), ("review_date", "date"), ("review_rating", "int"),
    ("review_votes", "int"), ("review_helpful_votes", "int"), ("product_id", "string"),
    ("product_title", "string"), ("product_sales_rank", "bigint"), ("product_group", "string"),
    ("product_category", "string"), ("product_subcategory", "string"),
    ("similar_product_ids", "array<string>"))

# Ticket sales as ';'-separated gzip text.
TICKET_SCHEMA = fields(
    ("id", "double"), ("sporting_event_id", "double"), ("sport_location_id", "double"),
    ("seat_level", "decimal(1,0)"), ("seat_section", "string"), ("seat_row", "string"),
    ("seat", "string"), ("ticketholder_id", "double"), ("ticket_price", "decimal(8,2)"))
