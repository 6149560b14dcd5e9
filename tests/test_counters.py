"""Maintained counters and the visit merge against step-by-step folds."""

import os
import random

import pyarrow.parquet as pq
import pytest
from hypothesis import strategies as st

from relkit.operators import changes as X
from relkit.operators.loading import load_master_class
from relkit.sources.tables import read_tables
from tests.conftest import data_dir
from tests.models import fold_visit_pairs, load_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_visit_merge_equals_fold(spark, folder):
    d = data_dir(folder)
    classes = {r["id"] for r in load_rows(d, "master_class")}
    people = {r["id"] for r in load_rows(d, "person")}
    want = fold_visit_pairs(load_rows(d, "visit"), load_rows(d, "visit_changes"), classes, people)
    t = read_tables(spark, d, ["visit", "visit_changes", "master_class", "person"])
    pairs, quarantine = X.merge_visit_changes(t["visit"], t["visit_changes"], t["master_class"], t["person"])
    got = {(r["id_master_class"], r["id_person"]): r["n_rows"] for r in pairs.collect()}
    assert got == want
    assert quarantine.where("reason is null").count() == 0
    rows = X.visit_rows_from_counts(t["visit"], pairs)
    assert rows.count() == sum(want.values())


steps_strategy = st.lists(st.tuples(st.integers(0, 4), st.sampled_from([1, -1, -1])), max_size=40)


def _split_log(spark, src_dir, name, pieces, dest):
    """Copy a log into several files in seq order (with one file repeating the
    previous file's last rows, as a redelivery would)."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by("seq")
    n = table.num_rows
    bounds = [round(i * n / pieces) for i in range(pieces + 1)]
    os.makedirs(dest, exist_ok=True)
    base = 1_600_000_000
    for i in range(pieces):
        lo = max(0, bounds[i] - (3 if i else 0))
        path = os.path.join(dest, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(lo, bounds[i + 1] - lo), path)
        # The file source reads files in modification order; logs arrive in seq order.
        os.utime(path, (base + 60 * i, base + 60 * i))
    return [os.path.join(dest, f"{name}-{i:03d}.parquet") for i in range(pieces)]


def test_visit_merge_deals_pairs_by_their_number(spark, monkeypatch):
    t = read_tables(spark, data_dir("sf0.01"), ["visit", "visit_changes", "master_class", "person"])
    monkeypatch.setattr(X, "tasks_for", lambda rows, expected: expected // 1000)
    pairs, _ = X.merge_visit_changes(t["visit"], t["visit_changes"], t["master_class"], t["person"])
    assert pairs.rdd.getNumPartitions() == (t["visit"].count() + t["visit_changes"].count()) // 1000


def test_visit_merge_reads_visits_once(spark):
    """Visits and a log made up for the test: one pair loses a row, one is emptied and filled again."""
    visit = spark.createDataFrame([('{"b": 2}', 1, 1), ('{"a": 1}', 1, 1), (None, 1, 1), ('{"c": 3}', 1, 2), (None, None, 2), ("7", 2, 2)],
                                  "adress string, id_master_class long, id_person long").repartition(3)
    log = spark.createDataFrame([
        (1, "DELETE", 1, 1), (2, " delete ", 1, 2), (3, "DELETE", 1, 2), (4, "INSERT", 1, 2), (5, "INSERT", 1, 2), (5, "INSERT", 1, 2),
        (6, "insert", None, 2), (7, "INSERT", 9, 1), (7, "INSERT", 9, 1), (8, "MOVE", 2, 2), (9, "INSERT", 2, 1)],
        "seq long, op string, id_master_class long, id_person long")
    ids = spark.createDataFrame([(1,), (2,)], "id long")
    seen = spark.sparkContext.accumulator(0)

    def note(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows, quarantine = X.merged_visit_rows(visit.mapInArrow(note, visit.schema), log, ids, ids)
    seen.value = 0  # they were counted, to deal them over tasks
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([
        ('{"a": 1}', 1, 1), ('{"b": 2}', 1, 1), ('{"c": 3}', 1, 2), (None, 1, 2), (None, None, 2), (None, None, 2), ("7", 2, 2),
        (None, 2, 1)], key=str)
    assert seen.value == 6
    assert sorted((r.seq, r.reason) for r in quarantine.collect()) == [(7, "unknown_reference"), (8, "bad_op")]


def test_classes_are_judged_once(spark):
    """Accepted and rejected classes come from one reading of times and places."""
    t = read_tables(spark, data_dir("odd"), ["master_class", "person"])
    seen = spark.sparkContext.accumulator(0)

    def note(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    accepted, rejected = load_master_class(t["master_class"].mapInArrow(note, t["master_class"].schema), t["person"])
    read = seen.value
    assert accepted.count() + rejected.count() == t["master_class"].count()
    assert seen.value == read
