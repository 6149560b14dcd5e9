"""Validated loads against row-by-row Python models."""

import pytest

from relkit import domain as D
from relkit.operators import loading as LD
from relkit.plans import loads
from relkit.sources.tables import read_table
from tests.compare import assert_same_rows, norm
from tests.conftest import data_dir
from tests.json_model import Bad, parse
from tests.models import cut, load_rows, model_load_person, parse_ts, too_long

FOLDERS = ["sf0.01", "odd"]


def rows_of(df):
    return [tuple(norm(r[c]) for c in df.columns) for r in df.collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_person_first_come(spark, folder):
    d = data_dir(folder)
    want = model_load_person(load_rows(d, "person"))
    accepted, quarantine = LD.load_person(spark, read_table(spark, d, "person"))
    assert_same_rows(rows_of(accepted), [tuple(norm(r[c]) for c in accepted.columns) for r in want])
    assert accepted.count() + quarantine.count() == len(load_rows(d, "person"))
    assert quarantine.where("size(rules) = 0").count() == 0


def model_classes(rows, people):
    out = []
    for r in rows:
        s, f = parse_ts(r["start"]), parse_ts(r["finish"])
        price = r["price"] if r["price"] is not None else 0
        visitors = r["visitors_count"] if r["visitors_count"] is not None else 0
        ok = (r["subject"] is not None and s is not None and f is not None
              and not too_long(r["subject"], 70) and not too_long(r["helper_firms"], 100)
              and f >= s and price >= 0 and visitors >= 0
              and (r["place"] is None or parse(r["place"]) is not Bad)
              and (r["id_creater"] is None or r["id_creater"] in people)
              and (r["id_lector"] is None or r["id_lector"] in people))
        if ok:
            r = dict(r, subject=cut(r["subject"], 70), helper_firms=cut(r["helper_firms"], 100), start=s, finish=f,
                     spend=r["spend"] if r["spend"] is not None else False, price=price, visitors_count=visitors)
            out.append(r)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_master_class(spark, folder):
    d = data_dir(folder)
    people = {r["id"] for r in model_load_person(load_rows(d, "person"))}
    want = model_classes(load_rows(d, "master_class"), people)
    accepted, _ = LD.load_person(spark, read_table(spark, d, "person"))
    got, _ = LD.load_master_class(read_table(spark, d, "master_class"), accepted)
    assert_same_rows(rows_of(got), [tuple(norm(r[c]) for c in got.columns) for r in want])


@pytest.mark.parametrize("folder", FOLDERS)
def test_child_loads(spark, folder):
    d = data_dir(folder)
    people_rows = model_load_person(load_rows(d, "person"))
    people = {r["id"] for r in people_rows}
    classes = {r["id"] for r in model_classes(load_rows(d, "master_class"), people)}
    comments = {r["id"] for r in load_rows(d, "comments")
                if r["comment_text"] is not None and not too_long(r["comment_text"], 300)
                and (r["id_commentator"] is None or r["id_commentator"] in people)}
    acc_people, _ = LD.load_person(spark, read_table(spark, d, "person"))
    acc_classes, _ = LD.load_master_class(read_table(spark, d, "master_class"), acc_people)
    acc_comments, _ = LD.load_comments(read_table(spark, d, "comments"), acc_people)
    assert {r["id"] for r in acc_comments.collect()} == comments

    def ref(v, ids):
        return v is None or v in ids

    visits = [(v["adress"], v["id_master_class"], v["id_person"]) for v in load_rows(d, "visit")
              if ref(v["id_master_class"], classes) and ref(v["id_person"], people)
              and (v["adress"] is None or parse(v["adress"]) is not Bad)]
    got, _ = LD.load_visit(read_table(spark, d, "visit"), acc_classes, acc_people)
    assert_same_rows(rows_of(got), visits)

    likes, seen = [], set()
    for r in load_rows(d, "like_to_master_class"):
        pair = (r["id_evaluator_person"], r["id_master_class"])
        if not (ref(pair[0], people) and ref(pair[1], classes)):
            continue
        if None in pair:
            likes.append(pair)
        elif pair not in seen:
            seen.add(pair)
            likes.append(pair)
    got, _ = LD.load_like_to_master_class(read_table(spark, d, "like_to_master_class"), acc_classes, acc_people)
    assert_same_rows(rows_of(got), likes)

    valid = {}
    for r in load_rows(d, "rating_evaluation"):
        key = (r["type_duty"], r["id_evaluator_person"], r["id_evaluated_person"])
        if (r["type_duty"] in ("lector", "organizer") and key[1] in people and key[2] in people
                and (r["count"] is None or 1 <= r["count"] <= 5)):
            valid.setdefault(key, set()).add(r["count"])
    ratings = [k + (next(iter(v)),) for k, v in valid.items() if len(v) == 1]
    got, _ = LD.load_rating_evaluation(read_table(spark, d, "rating_evaluation"), acc_people)
    assert_same_rows(rows_of(got), ratings)

    links = {("person", r["id_person"], r["id_comment"]) for r in load_rows(d, "person_comment")
             if r["id_person"] in people and r["id_comment"] in comments}
    links |= {("master_class", r["id_master_class"], r["id_comment"]) for r in load_rows(d, "master_class_comment")
              if r["id_master_class"] in classes and r["id_comment"] in comments}
    pc, mcc, _ = LD.load_comment_links(read_table(spark, d, "person_comment"),
                                       read_table(spark, d, "master_class_comment"), acc_people, acc_classes,
                                       acc_comments)
    got = {("person",) + tuple(r) for r in pc.collect()} | {("master_class",) + tuple(r) for r in mcc.collect()}
    assert got == links

    messages = [(m["id_sender"], m["id_recipient"], m["date_of_sending"], cut(m["message_text"], 300))
                for m in load_rows(d, "messages")
                if ref(m["id_sender"], people) and ref(m["id_recipient"], people)
                and m["message_text"] is not None and not too_long(m["message_text"], 300)]
    got, _ = LD.load_messages(read_table(spark, d, "messages"), acc_people)
    assert_same_rows(rows_of(got), [tuple(norm(v) for v in m) for m in messages])


def test_load_database_report(spark):
    d = data_dir("odd")
    from relkit.session import new_path
    out = new_path(spark, "db")
    report = {r["table_name"]: r for r in loads.load_database(spark, d, out).collect()}
    loaded = loads.open_loaded_database(spark, out)
    assert {n: df.count() for n, df in loaded.items()} == {n: r["accepted"] for n, r in report.items()}
    visits = loaded["visit"].groupBy("id_master_class").count()
    counters = loaded["master_class"].join(visits, loaded["master_class"]["id"] == visits["id_master_class"], "left")
    assert counters.where("coalesce(count, 0) != visitors_count").count() == 0
    with pytest.raises(RuntimeError):
        loads.open_loaded_database(spark, new_path(spark, "never-loaded"))
    assert set(report) == {t.name for t in D.DOMAIN_TABLES}
    for name, r in report.items():
        assert r["rows_in"] == len(load_rows(d, name))
        assert r["accepted"] + r["rejected"] == r["rows_in"]
    assert report["person"]["accepted"] == len(model_load_person(load_rows(d, "person")))


def test_quarantine_summary_counts_every_rejected_row(spark):
    d = data_dir("odd")
    summary = [tuple(r) for r in loads.quarantine_summary(spark, d).collect()]
    report = {r["table_name"]: r["rejected"] for r in loads.load_database(spark, d).collect()}
    people = {r["id"] for r in model_load_person(load_rows(d, "person"))}
    for table, rejected in report.items():
        counts = [n for t, _, n in summary if t == table]
        assert max(counts, default=0) <= rejected <= sum(counts)
    unknown = sum(r["id_commentator"] is not None and r["id_commentator"] not in people for r in load_rows(d, "comments"))
    assert dict((s[:2], s[2]) for s in summary).get(("comments", "foreign_key:id_commentator"), 0) == unknown


def test_load_values_defaults_and_ids(spark):
    # Made-up literal rows for the test.
    rows = [("KFU", "cv", "Ann", "Lee", "ann", "pw", None, "1990-05-01", "a@x.test", LD.DEFAULT),
            (None, "cv2", "Bob", "Ray", "bob", "pw", "1", None, "b@x.test", None)]
    cols = ["education", "cv", "name", "sername", "login", "password", "telephone", "birthday", "email", "photo"]
    out = sorted(LD.literal_rows(spark, D.PERSON, cols, rows, 11).collect())
    assert [r["id"] for r in out] == [11, 12]
    assert out[0]["photo"] == "empty.jpg" and out[1]["photo"] is None
    assert out[0]["comments_count"] == 0 and str(out[0]["birthday"]) == "1990-05-01"
    assert out[1]["description_info"] is None


def test_rejected_rows_stay_as_they_came(spark):
    """People and classes made up for the test."""
    from pyspark.sql import functions as F
    d = data_dir("odd")
    person, master_class, rating = (read_table(spark, d, n) for n in ("person", "master_class", "rating_evaluation"))
    accepted, refused = LD.load_person(spark, person)
    accepted = accepted.persist()
    assert refused.drop("rules").select(*person.columns).exceptAll(person).count() == 0
    _, refused = LD.load_master_class(master_class, accepted)
    assert refused.drop("rules").select(*master_class.columns).exceptAll(master_class).count() == 0
    kept, refused = LD.load_rating_evaluation(rating, accepted)
    assert kept.count() + refused.count() == rating.count()
    chain = [(i, f"login{i // 2}", f"mail{(i + 1) // 2}") for i in range(1, 60)]  # each row clashes with the next
    decided = LD._greedy_unique(spark, spark.createDataFrame(chain, "id long, login string, email string"), ["login", "email"])
    assert [r.id for r in decided.where(F.col("ok")).orderBy("id").collect()] == list(range(1, 60, 2))


def test_reports_as_sql_functions(spark):
    from relkit.operators import reports as R
    d = data_dir("sf0.01")
    person, rating, comments, links = (read_table(spark, d, n) for n in ("person", "rating_evaluation", "comments", "person_comment"))
    R.register_report_functions(spark, person, rating, comments, links)
    for sql, want in (("get_organizers_rating()", R.organizers_rating(person, rating)),
                      ("comments_for_person(1)", R.comments_for_person(person, comments, links, 1))):
        assert sorted(map(str, spark.sql(f"SELECT * FROM {sql}").collect())) == sorted(map(str, want.collect()))


def test_wide_rows_stay_where_they_lie(spark):
    """Also where tables are too large to be sent to all tasks, as a low limit pretends here."""
    d, limit = data_dir("sf0.01"), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "20k")
    try:
        people = LD.load_person(spark, read_table(spark, d, "person"))[0]
        messages = LD.load_messages(read_table(spark, d, "messages"), read_table(spark, d, "person"))[0]
        for table in (people, messages):
            assert "SortMergeJoin" not in table._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
