"""The freeway profile agrees with the jobs it is made of."""

import pytest
from metrosense.jobs import profile
from tests.compare import canon


@pytest.fixture(scope="module")
def top(spark, sf001):
    return {r.Segment: r for r in profile.profile_frame(spark, sf001).collect()}


def test_top_rows_equal_all_freeway_rows(spark, sf001, top):
    every = {r.Segment: r for r in profile.all_freeway_profiles(spark, sf001).collect()}
    assert len(top) == 10 and set(top) <= set(every)
    for seg, row in top.items():
        assert canon(row) == canon(every[seg]), seg
