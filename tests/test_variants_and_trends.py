"""Variant groups, trending products, model release and the replay of online lists, against SQL and made-up rows."""

from __future__ import annotations

from datetime import datetime

import pytest

from ratingsmith.operators import variants
from ratingsmith.operators.online_quality import numbered_events
from ratingsmith.plans import online
from ratingsmith.sources import tables
from ratingsmith.streaming import trending
from tests.conftest import assert_same_rows, duck_for


def _seconds(rows):
    return [(int(row[0].timestamp()), *row[1:]) for row in rows]


def test_a_long_chain_is_one_group(spark):
    """Each vector is close to the next only; the most rated product of the group is its main one."""
    from math import cos, sin
    vectors = spark.createDataFrame([(i, [cos(i * 0.2), sin(i * 0.2), 0.0]) for i in range(12)] + [(50, [0.0, 0.0, 1.0]), (51, [0.0] * 3)],
                                    "product_id long, features array<float>")
    ratings = spark.createDataFrame([(7,), (7,), (4,), (4,), (50,)], "product_id long")
    got = variants.variant_groups(vectors, ratings).collect()
    assert sorted(tuple(r) for r in got) == [(i, 0, 4, 12) for i in range(12)]
    assert variants.variant_groups(vectors.where("product_id > 40"), ratings).collect() == []


@pytest.mark.parametrize("which", ["odd_dir", "sf0001"])
def test_replayed_lists_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = online.online_quality_job(spark, data_dir).collect()
    assert_same_rows(rows, duck_for(data_dir).execute(online.ONLINE_QUALITY_SQL).fetchall())
    assert len(rows) == 20 and rows[0].shown


def test_places_across_days(spark):
    rows = [(i, i % 2, 1, 4.0, (i * 37_003) % 400_000) for i in range(60)]
    given = spark.createDataFrame(rows, "event_id long, user_id long, product_id long, score double, event_ts long")
    got = {r.event_id: r.place for r in numbered_events(given).collect()}
    for user in (0, 1):
        own = sorted((r for r in rows if r[1] == user), key=lambda r: (r[4], r[0]))
        assert [got[r[0]] for r in own] == list(range(1, 31))
