"""Late returns, channel report and the film feed."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_same

from starweave.plans import rental, trending
from starweave.sources.tables import Tables


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_reports(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(rental.rental_late_returns(spark, root), root, rental.RENTAL_LATE_RETURNS_SQL)
    assert spark.table("rental_late_returns").count() > 0
    assert_same(trending.trending_channel_report(spark, root), root, trending.TRENDING_CHANNEL_REPORT_SQL)


def test_film_feed_updates_adds_and_repeats(spark, medium, scratch):
    t = Tables(spark, medium)
    merged = {row.film_id: row for row in rental.film_feed_merge(spark, medium, out=scratch).collect()}
    old = {row.film_id: row for row in t.film.collect()}
    feed = {row.p_partkey: row for row in t.part.collect() if row.p_name is not None}
    assert merged.keys() == old.keys() | feed.keys()
    for film_id, row in merged.items():
        if film_id not in feed:
            assert row == old[film_id]
            continue
        assert (row.title, row.description) == (feed[film_id].p_name, feed[film_id].p_type)
        assert row.last_update == dt.datetime(2023, 1, 1)
        if film_id in old:
            assert row[3:-1] == old[film_id][3:-1]
        else:
            assert [str(x) for x in row[3:-1]] == ["None", "1", "None", "3", "4.99", "None", "19.99", "G", "None"]
    again = rental.film_feed_merge(spark, medium, out=scratch)
    assert {row.film_id: row for row in again.collect()} == merged
