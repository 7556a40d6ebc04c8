"""Text, array and full-text expressions, all native to Catalyst."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def capitalize(col: Column) -> Column:
    """Upper-case the first character and lower-case the rest of the whole text."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substr(col, F.lit(2))))


def split_tags(col: Column) -> Column:
    """Tag text to a list: null or exactly ``[none]`` gives an empty list; otherwise
    every double quote is removed and the text split on ``|``, empty elements kept."""
    empty = F.array().cast("array<string>")
    return (F.when(col.isNull() | (col == F.lit("[none]")), empty)
            .otherwise(F.split(F.translate(col, '"', ""), r"\|", -1)))


def nonempty(col: Column) -> Column:
    """True when the text is neither null nor the empty string."""
    return col.isNotNull() & (col != F.lit(""))


def strict_long(col: Column) -> Column:
    """Text to a 64-bit integer when it is an optional sign and digits, else null."""
    return F.when(col.rlike(r"^[+-]?[0-9]+\z"), col.try_cast("bigint"))


# English stop words dropped from full-text terms (they keep their positions).
FULLTEXT_STOP_WORDS = ("a", "an", "and", "in", "of", "the", "who")


def fulltext_terms(df: DataFrame, key: str, text: Column,
                   stop_words: Sequence[str] = FULLTEXT_STOP_WORDS) -> DataFrame:
    """One row per (key, term) with the ascending word positions of the term.

    Words are maximal runs of letters of any script, lower-cased and numbered
    from 1; stop words are dropped after numbering.  No stemming.
    """
    words = F.transform(F.regexp_extract_all(text, F.lit(r"(\p{L}+)"), 1), lambda w: F.lower(w))
    exploded = df.select(F.col(key), F.posexplode(words).alias("pos", "term"))
    kept = exploded.where(~F.col("term").isin(list(stop_words)))
    grouped = kept.groupBy(key, "term").agg(
        F.array_sort(F.collect_list((F.col("pos") + 1).cast("int"))).alias("positions"))
    return grouped
