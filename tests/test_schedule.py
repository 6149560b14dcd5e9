"""Lector double-booking against a brute-force pairwise check."""

import pytest

from relkit.operators import reports as R
from relkit.sources.tables import read_table
from tests.conftest import data_dir
from tests.models import load_rows, parse_ts


def brute_force(rows):
    """Every class overlapping another class of its lector, checked pair by pair."""
    classes = []
    for r in rows:
        s, f = parse_ts(r["start"]), parse_ts(r["finish"])
        if r["id_lector"] is not None and s is not None and f is not None and f > s:
            classes.append((r["id_lector"], r["id"], s, f))
    out = set()
    for a in classes:
        for b in classes:
            if a[1] != b[1] and a[0] == b[0] and a[2] < b[3] and b[2] < a[3]:
                out.add((a[0], a[1]))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("bucket", [30 * 24 * 3600, 3600])
def test_conflicts_match_pairwise(spark, folder, bucket):
    d = data_dir(folder)
    want = brute_force(load_rows(d, "master_class"))
    got = {(r["id_lector"], r["id"]) for r in R.lector_schedule_conflicts(read_table(spark, d, "master_class"),
                                                                        bucket).collect()}
    assert got == want


def test_candidates_beyond_the_first_ranks(spark):
    """Ten lectors; all but the two worst lead a class at the time of the open one, some of it long."""
    from relkit.operators.candidates import lector_candidates
    classes = [(i, i, "2015-01-01 10:00", "2015-01-01 12:00" if i % 2 else "2016-01-01 12:00", False) for i in range(1, 9)]
    classes += [(9, 9, "2015-01-01 09:00", "2015-01-01 11:00", True), (10, 10, "2015-01-01 12:00", "2015-01-01 13:00", None),
                (11, None, "2015-01-01 11:00", "2015-01-01 12:00", None), (12, 99, "2014-01-01 11:00", "2014-01-01 11:01", None)]
    stars = [("lector", 1, i, 5 if i < 9 else 1) for i in range(1, 11)]
    got = lector_candidates(spark, spark.createDataFrame(classes, "id long, id_lector long, start string, finish string, spend boolean"),
                            spark.createDataFrame([(i, "n", "s") for i in range(1, 11)], "id long, name string, sername string"),
                            spark.createDataFrame(stars, "type_duty string, id_evaluator_person long, id_evaluated_person long, count int"),
                            first_ranks=2)
    assert sorted(tuple(r)[:3] for r in got.collect()) == [(11, 1, 9), (11, 2, 10), *((12, i, i) for i in range(1, 6))]
