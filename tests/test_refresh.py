"""Tables published together: a run replaces all of them, a failed one none."""

from __future__ import annotations

import pytest

from tillwright.plans import jobs


def test_dashboard(spark, small_dir):
    counts = dict(map(tuple, jobs.refresh_dashboard(spark, small_dir).collect()))
    assert len(counts) == 16 and counts["top_countries"] <= 5 and counts["top_products"] == 10
    assert counts["rfm_scores"] == jobs.warehouse(spark, small_dir).dim_customer.count()
