"""Approximate reports within their allowed error of exact counts."""

from collections import Counter

import pytest

from relkit.plans import reports
from tests.conftest import data_dir
from tests.models import load_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_visitors_within_error(spark, folder):
    d = data_dir(folder)
    people = {}
    for v in load_rows(d, "visit"):
        if v["id_master_class"] is not None:
            people.setdefault(v["id_master_class"], set())
            if v["id_person"] is not None:
                people[v["id_master_class"]].add(v["id_person"])
    got = {r["id_master_class"]: r["visitors_estimate"] for r in reports.approx_distinct_visitors(spark, d).collect()}
    assert set(got) == set(people)
    for k, s in people.items():
        assert abs(got[k] - len(s)) <= 0.05 * len(s) + 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_liked_within_error(spark, folder):
    d = data_dir(folder)
    counts = Counter(r["id_master_class"] for r in load_rows(d, "like_to_master_class") if r["id_master_class"] is not None)
    n = sum(counts.values())
    ranked = sorted(counts.values(), reverse=True)
    c5 = ranked[4] if len(ranked) >= 5 else 0
    rows = reports.approx_top_liked_classes(spark, d).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    for r in rows:
        assert abs(r["likes_estimate"] - counts[r["id_master_class"]]) <= 0.001 * n
        assert counts[r["id_master_class"]] >= c5 - 0.002 * n
    returned = {r["id_master_class"] for r in rows}
    assert all(k in returned for k, c in counts.items() if c > c5 + 0.002 * n)
