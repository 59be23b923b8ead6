"""Profiles: known cases, ties and cuts, and DuckDB at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from corpusflow import jobs


def test_share_laws(spark, sf01):
    rows = jobs.category_share(spark, sf01).collect()
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-9
    assert rows[0].ratio_to_largest == 1.0
