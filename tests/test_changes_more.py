"""Comment log merge, consecutive ids, one-statement insert and the exact rating table function."""

import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from relkit.operators import changes as X
from relkit.operators.generate import last_id
from relkit.operators.ids import number_rows
from relkit.plans import changes, reports
from relkit.session import new_path
from relkit.sources.tables import read_tables, table_path
from relkit.sources.versions import create_table, latest_version, open_table
from tests.conftest import data_dir
from tests.models import fold_comments, load_rows, op_of, ordered_log


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_comment_log_merge_equals_model(spark, folder):
    d = data_dir(folder)
    rows = load_rows(d, "comments")
    comments = fold_comments(rows, load_rows(d, "comment_changes"), {r["id"] for r in load_rows(d, "person")},
                             max(r["id"] for r in rows))
    t = read_tables(spark, d, ["comments", "comment_changes", "person"])
    result, _, _ = X.merge_comment_changes(spark, t["comments"], t["comment_changes"], t["person"],
                                           last_id(t["comments"]))
    got = {r["id"]: (r["id_commentator"], r["comment_text"]) for r in result.collect()}
    assert got == comments


def test_deletes_change_the_tables_as_counted(spark):
    t = read_tables(spark, data_dir("sf0.01"), ["change_requests", "person", "master_class", "comments", "visit", "messages",
                                                "person_comment", "master_class_comment", "rating_evaluation",
                                                "like_to_master_class"])
    counts, after = X.delete_cascade(t["change_requests"], t["master_class"], t["comments"], t["visit"],
                                     t["person_comment"], t["master_class_comment"])
    for r in counts.collect():
        kept = after[r["table_name"]]
        assert t[r["table_name"]].count() - kept.count() == r["n_deleted"]
        assert kept.exceptAll(t[r["table_name"]]).isEmpty()
    counts, after = X.delete_set_null(t["change_requests"], t)
    for r in counts.collect():
        nulls = [df[r["table_name"]].where(F.col(r["column_name"]).isNull()).count() for df in (t, after)]
        assert nulls[1] - nulls[0] == r["n_nulled"]
        assert after[r["table_name"]].count() == t[r["table_name"]].count()


def test_number_rows_ignores_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("seq")).repartition(13)
    a = {r["seq"]: r["id"] for r in number_rows(spark, df, "seq", 101, partitions=3).collect()}
    b = {r["seq"]: r["id"] for r in number_rows(spark, df.repartition(2), "seq", 101, partitions=9).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(101, 5101))
    assert [a[s] for s in sorted(a)] == list(range(101, 5101))


def test_insert_rows_all_or_nothing(spark):
    d = data_dir("sf0.01")
    t = read_tables(spark, d, ["visit", "visit_changes", "master_class", "person"])
    classes = {r["id"] for r in load_rows(d, "master_class")}
    people = {r["id"] for r in load_rows(d, "person")}
    day = datetime.date(2015, 8, 12)
    batch = [r for r in ordered_log(load_rows(d, "visit_changes"))
             if op_of(r["op"]) == "INSERT" and r["ts"].date() == day]
    bad = [r for r in batch if (r["id_master_class"] is not None and r["id_master_class"] not in classes)
           or (r["id_person"] is not None and r["id_person"] not in people)]
    rows, bad_rows = X.insert_batch(t["visit"], t["visit_changes"], t["master_class"], t["person"], "2015-08-12")
    assert rows.count() == len(batch)
    assert bad_rows.count() == len(bad)
    total = changes.insert_rows(spark, d).agg(F.sum("n_rows")).first()[0]
    assert total == len(load_rows(d, "visit")) + (0 if bad else len(batch))


def test_inserted_rows_reach_other_sessions(spark):
    d = data_dir("sf0.01")
    visit = read_tables(spark, d, ["visit"])["visit"]
    n, outcomes = visit.count(), set()
    table = new_path(spark, "visit_table")
    create_table(spark, table, [table_path(d, "visit")])
    for day in ("2015-08-12", "2015-08-13", "2015-08-14", "2015-08-15"):
        before = latest_version(spark, table)[0]
        returned = changes.insert_rows(spark, d, day, table).agg(F.sum("n_rows")).first()[0]
        session = spark.newSession()
        seen, version = open_table(session, table, visit.schema).count(), latest_version(session, table)[0]
        assert seen == returned and (seen > n) == (version > before)
        outcomes.add(version > before)
        n = seen
    assert True in outcomes
    assert open_table(spark, table, visit.schema, version=1).count() == visit.count()


def test_lectors_rating_table_is_exact_and_callable(spark):
    d = data_dir("sf0.01")
    stars = {}
    for r in load_rows(d, "rating_evaluation"):
        if r["type_duty"] == "lector" and r["count"] is not None:
            stars.setdefault(r["id_evaluated_person"], []).append(r["count"])
    names = {r["id"]: (r["name"], r["sername"]) for r in load_rows(d, "person")}
    want = sorted((names[k] + ((Decimal(sum(v)) / Decimal(len(v))).quantize(Decimal("1e-16"), ROUND_HALF_UP),))
                  for k, v in stars.items() if k in names)
    got = reports.lectors_rating_table(spark, d)
    assert str(got.schema["rating"].dataType) == "DecimalType(30,16)"
    rows = [tuple(r) for r in got.collect() if r["rating"] is not None]
    assert sorted(rows) == want
    again = spark.sql("SELECT count(*) AS n FROM get_lectors_rating_table()").first()["n"]
    assert again == got.count()


def test_deletes_are_dealt_by_the_number_of_visits(spark, monkeypatch):
    monkeypatch.setattr(X, "tasks_for", lambda rows, expected: expected // 1000)
    pair = [F.col("id") % 7, F.col("id") % 4000]
    visit = spark.range(16_000).select(F.lit(None).cast("string").alias("adress"), pair[0].alias("id_master_class"), pair[1].alias("id_person"))
    changes = spark.range(70).select(F.lit(" delete").alias("op"), pair[0].alias("id_master_class"), pair[1].alias("id_person"))
    kept = X.delete_rows(visit, changes)
    sizes = [r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 8 and max(sizes) < 3000
    gone = {(i % 7, i % 4000) for i in range(70)}
    assert sum(sizes) == sum((i % 7, i % 4000) not in gone for i in range(16_000))
