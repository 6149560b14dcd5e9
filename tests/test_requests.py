"""Requested deletes and key changes against a one-request-at-a-time model."""

import copy

import pandas as pd
import pytest
from pyspark.sql import functions as F

from relkit import domain as D
from relkit.operators import requests as Q
from relkit.sources.tables import read_tables
from tests.compare import assert_same_rows, norm
from tests.conftest import data_dir
from tests.models import apply_requests, load_rows

NAMES = [t.name for t in D.DOMAIN_TABLES]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_apply_change_requests_matches_model(spark, folder):
    tables_dir = data_dir(folder)
    model = {n: load_rows(tables_dir, n) for n in NAMES}
    want = apply_requests(model, load_rows(tables_dir, "change_requests"))
    t = read_tables(spark, tables_dir, NAMES + ["change_requests"])
    folded = Q.fold_requests(spark, t["change_requests"], t)
    got = [tuple(r) for r in Q.outcomes(folded).collect()]
    assert sorted(got) == sorted(want)
    after = Q.apply_fates(folded, t)
    for name in NAMES:
        rows = [tuple(norm(r[c]) for c in after[name].columns) for r in after[name].collect()]
        expected = [tuple(norm(r[c]) for c in after[name].columns) for r in model[name]]
        assert_same_rows(rows, expected)


def test_counters_left_to_a_recount_need_no_visits_or_comments(spark):
    t = read_tables(spark, data_dir("odd"), NAMES)
    folded = spark.createDataFrame([("fate", 7, None, None, "person", 1, None, True), ("fate", 8, None, None, "comments", 2, 900, False)],
                                   Q.OUT_SCHEMA)
    lowered, left = Q.apply_fates(folded, t), Q.apply_fates(folded, t, lower_counters=False)
    for name, counter, counted in (("master_class", "visitors_count", "visit"), ("person", "comments_count", "comments")):
        reads = lambda df: any(f"/{counted}.parquet" in f for f in df.inputFiles())
        assert reads(lowered[name]) and not reads(left[name])
        assert left[name].columns == lowered[name].columns
        rows = [[tuple(norm(v) for v in r) for r in df.drop(counter).collect()] for df in (left[name], lowered[name])]
        assert_same_rows(*rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_update_key_cascade_counts_moved_references(spark, folder):
    tables_dir = data_dir(folder)
    before = {n: load_rows(tables_dir, n) for n in NAMES}
    model = copy.deepcopy(before)
    apply_requests(model, load_rows(tables_dir, "change_requests"), ops=("rekey",))
    want = []
    for fk in D.FOREIGN_KEYS:
        changed = sum(1 for a, b in zip(before[fk.table], model[fk.table]) if a[fk.column] != b[fk.column])
        want.append((fk.table, fk.column, changed))
    t = read_tables(spark, tables_dir, NAMES + ["change_requests"])
    folded = Q.fold_requests(spark, t["change_requests"].where(F.col("op") == "rekey"), t)
    got = [tuple(r) for r in Q.moved_references(folded, t).collect()]
    assert sorted(got) == sorted(want)


def fold_facts(facts):
    columns = ["kind", "rid", "tgt", "op", "a", "b", "classes_gone", "keys_gone"]
    return Q._fold(pd.DataFrame([dict(zip(columns, f)) for f in facts], columns=columns)).to_dict("records")


def person(number, exists, classes_gone=Q.ALWAYS):
    return ("id", None, "person", None, number, exists, classes_gone, Q.ALWAYS)


def test_many_key_changes_of_one_person():
    """A person's id changes 50,000 times; the deletion works once the last class has gone."""
    n = 50_000
    facts = [person(1, 1, classes_gone=n), ("req", 0, "person", "delete", 1, None)]
    facts += [person(i + 1, 0) for i in range(1, n + 1)] + [("req", i, "person", "rekey", i, i + 1) for i in range(1, n + 1)]
    facts.append(("req", n + 1, "person", "delete", n + 1, None))
    outcomes = {r["rid"]: r["reason"] for r in fold_facts(facts) if r["kind"] == "outcome"}
    assert outcomes.pop(0) == "restricted"
    assert len(outcomes) == n + 1 and set(outcomes.values()) == {None}


def test_value_moved_away_and_back_is_not_moved():
    facts = [person(5, 1), person(6, 0), ("req", 1, "person", "rekey", 5, 6), ("req", 2, "person", "rekey", 6, 5)]
    moved = {r["a"]: r["b"] for r in fold_facts(facts) if r["kind"] == "fate"}
    assert moved == {6: 5}  # 5 is 5 again; what named 6 while nobody had that id went along


def test_requests_around_one_person_do_not_share_a_task(spark):
    """Person 1 leads 300 classes, whose ids change before they are deleted."""
    n = 300
    tables = {name: table.limit(0) for name, table in read_tables(spark, data_dir("sf0.01"), NAMES).items()}
    empty = tables["master_class"]
    classes = spark.range(1, n + 1).withColumn("id_lector", F.lit(1).cast("long"))
    tables["master_class"] = empty.unionByName(classes, allowMissingColumns=True)
    tables["person"] = tables["person"].unionByName(spark.range(1, 3), allowMissingColumns=True)
    requests = [(0, "person", "delete", 1, None), (1, "person", "rekey", 1, 7), (2 * n + 4, "person", "delete", 7, None)]
    for i in range(1, n + 1):
        requests += [(2 * i + 1, "master_class", "rekey", i, n + i), (2 * i + 2, "master_class", "delete", n + i, None)]
    requests.append((2 * n + 3, "person", "delete", 2, None))
    frame = spark.createDataFrame(requests, "request_id long, target_table string, op string, key_id long, new_key_id long")
    folded = Q.fold_requests(spark, frame, tables)
    outcomes = {r.request_id: r.reason for r in Q.outcomes(folded).collect()}
    assert outcomes.pop(0) == "restricted" and len(outcomes) == 2 * n + 3 and set(outcomes.values()) == {None}
    reqs = frame.selectExpr("request_id AS rid", "target_table AS tgt", "op", "key_id AS a", "new_key_id AS b")
    shared = Q._in_components(spark, reqs, tables, None).groupBy("component").count()
    assert shared.agg(F.max("count")).first()[0] == 5  # three requests and two ids of person 1


def test_unrelated_requests_are_folded_in_several_tasks(spark):
    tables = {name: table.limit(0) for name, table in read_tables(spark, data_dir("sf0.01"), NAMES).items()}
    frame = spark.range(200).selectExpr("id AS request_id", "'comments' AS target_table", "'delete' AS op", "id AS key_id",
                                        "CAST(NULL AS long) AS new_key_id")
    outcomes = Q.outcomes(Q.fold_requests(spark, frame, tables))
    assert outcomes.count() == 200 and outcomes.select(F.input_file_name()).distinct().count() > 1
