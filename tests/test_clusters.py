"""Clusters of frame models: planted groups on made-up rows, and the laws on a whole table."""

from datetime import date

import numpy as np
import pytest
from eyeledger.plans.clusters import product_clusters
from eyeledger.session import run_folder
from tests.test_persons import landed, line


def test_planted_groups_are_found_in_any_row_order(spark):
    groups = ["ABC", "DEF", "G"]
    rows = [line("1", f"{g}{i}", date(2025, 1, 1), "1") | {"product_name": m} for g in groups for i in range(6) for m in g]
    rows += [line("1", "both", date(2025, 1, 1), "1") | {"product_name": m} for m in "CD"] + [line("1", "", date(2025, 1, 1), "1") | {"product_name": "Z"}]
    for given in (rows, rows[::-1] + rows[:5]):
        found = product_clusters(landed(spark, "order_lines", *given), run_folder(spark, "test-clusters"))
        assert {(r["product_name"], r["cluster"], r["size"]) for r in found.collect()} == {(m, g[0], len(g)) for g in groups for m in g}
    assert product_clusters(landed(spark, "order_lines"), run_folder(spark, "test-clusters")).count() == 0
