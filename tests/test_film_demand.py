"""Film reports and repaired song matches against their reference SQL."""

from __future__ import annotations

import pytest
from oracle import assert_same

from starweave.plans import film_demand, listening

JOBS = {"actor_revenue_shares": film_demand, "film_stock_demand": film_demand, "film_suggestions": film_demand,
        "song_match_repair": listening}


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["small", "odd"])
def test_matches_reference_sql(spark, request, tables, name):
    root = request.getfixturevalue(tables)
    assert_same(getattr(JOBS[name], name)(spark, root), root, getattr(JOBS[name], name.upper() + "_SQL"))
