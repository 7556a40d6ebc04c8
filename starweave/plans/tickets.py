"""Ticket sales loaded from ';'-separated gzip text, in many parts or as one file.

Parts are read side by side.  A single gzip file can't be split, so one task
unpacks it and its rows are then spread over the cluster; its size sets the load's time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.schemas import TICKET_SCHEMA
from starweave.sources.readers import read_gzip_delimited


def load_summary(tickets: DataFrame, layout: str) -> DataFrame:
    return tickets.agg(F.count(F.lit(1)).cast("bigint").alias("tickets"),
                       F.sum("ticket_price").cast("decimal(18,2)").alias("total_price")).select(
        F.lit(layout).alias("layout"), "tickets", "total_price")


def load_tickets(spark: SparkSession, parts: str, single: str) -> DataFrame:
    """Load both layouts with the declared schema; a row for each with its count and total price."""
    spread = spark.sparkContext.defaultParallelism
    return load_summary(read_gzip_delimited(spark, parts, TICKET_SCHEMA, sep=";"), "parts").union(
        load_summary(read_gzip_delimited(spark, single, TICKET_SCHEMA, sep=";", spread=spread), "single"))
