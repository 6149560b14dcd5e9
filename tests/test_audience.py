"""Catchments and daily histories of classes against one-row-at-a-time models."""

import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from relkit.operators import candidates as C
from relkit.operators import similar as S
from relkit.plans import reports
from relkit.sources.tables import read_table
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import data_dir
from tests.json_model import Bad, equal, parse
from tests.models import load_rows, op_of


def street(text):
    document = None if text is None else parse(text)
    value = document.get("street") if document is not Bad and isinstance(document, dict) else None
    return value if isinstance(value, str) else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catchment_equals_model(spark, folder):
    d = data_dir(folder)
    streets = defaultdict(Counter)
    for v in load_rows(d, "visit"):
        if (s := street(v["adress"])) is not None:
            streets[v["id_master_class"]][s] += 1
    want = []
    for c in load_rows(d, "master_class"):
        own, seen = street(c["place"]), streets[c["id"]]
        top = min(seen, key=lambda s: (-seen[s], s), default=None)
        want.append((c["id"], own, seen.total(), seen[own], top))
    assert sorted(map(tuple, reports.class_catchment(spark, d).collect())) == sorted(want)


def history(classes, changes):
    count = {c["id"]: c["visitors_count"] or 0 for c in classes}
    days = {}
    for r in sorted({r["seq"]: r for r in changes}.values(), key=lambda r: (r["ts"], r["seq"])):
        key, op = r["id_master_class"], op_of(r["op"])
        if key in count and op in ("INSERT", "DELETE"):
            day = days.setdefault((key, r["ts"].date()), [0, 0, 0])
            if op == "INSERT":
                count[key], day[0] = count[key] + 1, day[0] + 1
            elif count[key] > 0:
                count[key], day[1] = count[key] - 1, day[1] + 1
            day[2] = count[key]
    return sorted((*key, *day) for key, day in days.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_equals_model(spark, folder):
    d = data_dir(folder)
    want = history(load_rows(d, "master_class"), load_rows(d, "visit_changes"))
    assert sorted(map(tuple, reports.visitors_history(spark, d).collect())) == want


@pytest.mark.parametrize("busy", [0, 3, 30])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_similar_classes_whoever_counts_as_busy(spark, folder, busy):
    d = data_dir(folder)
    got = S.similar_classes(spark, read_table(spark, d, "master_class"), read_table(spark, d, "visit"), busy=busy)
    assert_same_rows(spark_rows(got), duck_rows(d, reports.SIMILAR_CLASSES_SQL))


def usual_addresses(people, visits):
    """One row per visitor with a located address, by comparing every document with those seen."""
    seen = defaultdict(list)
    for v in visits:
        if v["id_person"] in people and street(v["adress"]) is not None:
            document = parse(v["adress"])
            same = next((a for a in seen[v["id_person"]] if equal(a[0], document)), None)
            if same is None:
                seen[v["id_person"]].append([document, [v["adress"]]])
            else:
                same[1].append(v["adress"])
    rows = []
    for who, found in seen.items():
        texts = min((texts for _, texts in found), key=lambda texts: (-len(texts), min(texts)))
        rows.append((who, sum(len(texts) for _, texts in found), len(found), min(texts), street(min(texts))))
    return sorted(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_usual_addresses_equal_model(spark, folder):
    d = data_dir(folder)
    got = reports.visitor_addresses(spark, d).collect()
    assert sorted(tuple(r)[:5] for r in got) == usual_addresses({p["id"] for p in load_rows(d, "person")}, load_rows(d, "visit"))


def test_words_of_subjects_and_blank_firms(spark):
    rows = [(1, "Clay, clay & GLAZE", "Kiln Ltd", True), (2, "glaze", "Ärzte", None), (3, "Clay", "Kiln Ltd", False),
            (4, "glaze CLAY", " \u00a0\n", None), (5, "CLAY-glaze", None, False), (6, "clay", None, True),
            (7, None, None, None), (8, "...", "", None), (9, "чай №5", "Kiln Ltd", None), (10, "ЧАЙ", "", None)]
    got = C.sponsor_candidates(spark.createDataFrame(rows, "id long, subject string, helper_firms string, spend boolean"))
    assert sorted(map(tuple, got.collect())) == [(4, 1, "Kiln Ltd", 3), (4, 2, "Ärzte", 1), (5, 1, "Kiln Ltd", 3),
                                                 (5, 2, "Ärzte", 1), (10, 1, "Kiln Ltd", 1)]


def test_firms_and_subjects_of_one_word_are_counted_in_many_tasks(spark):
    asked = spark.range(400).select(F.concat(F.lit("common "), "id").alias("subject"), F.lit("common").alias("word"))
    helped = spark.range(100).select(F.lit("common").alias("word"), F.concat(F.lit("Firm "), "id").alias("firm"), F.lit(2).alias("n"))
    matches = C._firm_matches(asked, helped, task_rows=1000)
    sizes = [r["count"] for r in matches.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 400 * 100 and max(sizes) < 5000
    assert matches.where("matches != 2").isEmpty()


def test_popular_class_receives_no_pairs(spark):
    """Everyone visits class 0 and two others; its pairs are counted at the other classes."""
    visitors = spark.range(300).select(F.col("id").alias("person"), F.explode(F.array(
        F.lit(0).cast("long"), F.col("id") % 50 + 1, F.col("id") % 30 + 100)).alias("id"))
    classes = visitors.groupBy("id").agg(F.count("*").alias("size")).withColumn("own", F.lit(None).cast("long"))
    pairs = S._pairs_in_common(visitors, classes, 900).collect()
    assert all(p.a != 0 for p in pairs) and len({(p.a, p.b) for p in pairs}) == len(pairs)
    assert sum(p.shared for p in pairs) == 900
    assert {p.a: p.shared for p in pairs if p.b == 0} == {**dict.fromkeys(range(1, 51), 6), **dict.fromkeys(range(100, 130), 10)}


def test_pairs_that_enough_others_surpass_are_not_ranked(spark):
    """One person visits all 40 classes, and class i has i - 1 visitors of its own."""
    visit = spark.range(1, 41).select(F.col("id").alias("id_master_class"), F.explode(F.expr(
        "concat(array(0L), transform(sequence(1L, id), n -> if(n = id, null, 1000 * id + n)))")).alias("id_person"))
    visitors = visit.where("id_person is not null").toDF("id", "person")
    pairs = S._pairs_in_common(visitors, visitors.groupBy("id").agg(F.count("*").alias("size")), 780)
    assert pairs.count() == 780
    assert S._both_ways(pairs).count() == 6 * 5 + 34 * 6
    got = S.similar_classes(spark, spark.range(1, 41), visit).collect()
    assert sorted((r.id, r.place_no, r.similar_id) for r in got) == [
        (i, n, other) for i in range(1, 41) for n, other in enumerate([x for x in range(1, 7) if x != i][:5], 1)]


def test_visitors_are_dealt_over_tasks_by_the_pairs_they_send(spark, monkeypatch):
    monkeypatch.setattr(S, "PAIRS_SENT_BY_TASK", 10)
    visitors = spark.range(400).select((F.col("id") % 40).alias("id"), (F.col("id") % 100).alias("person"))
    sizes = visitors.groupBy("id").agg(F.count("*").alias("size"))
    plan = S._pairs_in_common(visitors, sizes, 1230)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(person#\d+L?, 123\), REPARTITION_BY_NUM", plan)


def test_visited_classes_are_left_out_without_another_join(spark, capsys):
    person = spark.createDataFrame([(1,), (2,)], "id long")
    classes = spark.createDataFrame([(1, None), (2, False), (3, False)], "id long, spend boolean")
    visit = spark.createDataFrame([(1, 1), (2, 1), (1, 2), (2, 2), (3, 2), (3, 2)], "id_master_class long, id_person long")
    found = S.recommend_classes(spark, person, classes, visit)
    assert [tuple(r) for r in found.collect()] == [(1, 1, 3, 1.0, 2)]
    found.explain()
    assert "LeftAnti" not in capsys.readouterr().out


def test_recommendations_are_added_up_in_small_tasks_where_visits_meet(spark, monkeypatch):
    monkeypatch.setattr(S, "PAIRS_COUNTED_BY_TASK", 2)
    person = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    classes = spark.createDataFrame([(1, True), (2, None), (3, False), (4, False)], "id long, spend boolean")
    visit = spark.createDataFrame([(1, 1), (1, 1), (2, 1), (1, 2), (2, 2), (3, 2), (1, 3), (1, 9), (3, 9), (None, 3), (2, None),
                                   (8, 3), (8, 2)], "id_master_class long, id_person long")
    found = S.recommend_classes(spark, person, classes, visit)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 3, 0.833333333, 2), (3, 1, 2, 0.5, 1), (3, 2, 3, 0.5, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    above = plan[plan.index("Window"):plan.index("REPARTITION_BY_NUM")]
    assert above.count("Exchange") == 1 and "hashpartitioning(person" in above
