"""The ten detectors against their reference SQL, on the generated tables."""

import pytest

from trafficlens.plans import detectors as D
from tests.conftest import assert_same

NAMES = list(D.DETECTORS)


@pytest.mark.parametrize("name", NAMES)
def test_detector_matches_sql(spark, sf01, name):
    df = D.run_detector(spark, sf01, name)
    n = assert_same(df, D.detector_sql(name), sf01)
    assert n >= 0


@pytest.mark.parametrize("name", ["conn_count_dest", "equal_sized_orig", "similar_sized_dest", "packet_count_orig"])
def test_detector_on_odd_rows(spark, odd, name):
    assert_same(D.run_detector(spark, odd, name), D.detector_sql(name), odd)
