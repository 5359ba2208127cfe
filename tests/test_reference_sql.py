"""Jobs against their reference SQL (DuckDB) at sf0.01, and the detectors on the odd tables."""

import pytest
from trafficlens.plans import (
    alerts,
    detectors,
)


def test_detector_sql_names_cover_all():
    assert len(detectors.DETECTORS) == 10
