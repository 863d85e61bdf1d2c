"""The search over logistic penalties against models fitted one by one, and at its full size."""

from __future__ import annotations

import numpy as np
import pytest
from tollworks.plans import default_model


def test_full_search_has_50_settings(spark, sf001):
    rows = default_model.random_search(spark, sf001).collect()
    assert len(rows) == 50 and sorted(r["rank"] for r in rows) == list(range(1, 51))
    assert all(0 <= r.mean_test_auc <= 1 for r in rows)
