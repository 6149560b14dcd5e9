"""Generators (reproducible, uniform) and the XML / CSV round trips."""

import pytest
from pyspark.sql import functions as F

from relkit.operators import generate as G
from relkit.plans import exports
from relkit.sources import export as E
from relkit.sources.tables import read_table
from tests.compare import assert_same_rows, norm
from tests.conftest import data_dir
from tests.models import load_rows

# Upper 0.001 quantiles of chi-square for the degrees of freedom used below.
CHI2_999 = {9: 27.877, 19: 43.820}


def chi2_ok(counts, n, k):
    expected = n / k
    stat = sum((counts.get(i, 0) - expected) ** 2 / expected for i in range(1, k + 1))
    return stat < CHI2_999[k - 1]


def test_gen_person_labels(spark):
    rows = {r["id"]: r for r in G.gen_person(spark, 1000, 50).collect()}
    assert sorted(rows) == list(range(51, 1051))
    assert rows[51]["login"] == "test_login_1" and rows[1050]["email"] == "test_email_1000"
    narrow = {r["id"]: r["cv"] for r in G.gen_person(spark, 120, 0, width=2).collect()}
    assert narrow[99] == "test_cv_99" and narrow[100] == "test_cv_##"


def test_gen_master_class_reproducible_and_uniform(spark):
    a = G.gen_master_class(spark, 20000, 7, seed=3, lectors=10, max_price=20, partitions=3)
    b = G.gen_master_class(spark, 20000, 7, seed=3, lectors=10, max_price=20, partitions=11)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    lectors = {r[0]: r[1] for r in a.groupBy("id_lector").count().collect()}
    assert set(lectors) == set(range(1, 11)) and chi2_ok(lectors, 20000, 10)
    prices = {int(r[0]): r[1] for r in a.groupBy("price").count().collect()}
    assert chi2_ok(prices, 20000, 20)
    assert a.where(F.col("place") != G.DEFAULT_PLACE).count() == 0


def test_gen_visit_draws_existing_ids(spark):
    classes = spark.range(0, 10).select((F.col("id") * 3 + 100).alias("id"))
    people = spark.range(0, 20).select((F.col("id") * 5 + 7).alias("id"))
    a = G.gen_visit(spark, 20000, 9, classes, people, partitions=4)
    b = G.gen_visit(spark, 20000, 9, classes.repartition(3), people.repartition(5), partitions=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    cls = {(r[0] - 100) // 3 + 1: r[1] for r in a.groupBy("id_master_class").count().collect()}
    assert chi2_ok(cls, 20000, 10)
    ppl = {(r[0] - 7) // 5 + 1: r[1] for r in a.groupBy("id_person").count().collect()}
    assert chi2_ok(ppl, 20000, 20)
    assert a.where("adress is not null").count() == 0
    fixed = G.gen_visit(spark, 1000, 9, classes=5, people=6)
    assert fixed.agg(F.min("id_master_class"), F.max("id_master_class")).first() == (1, 5)


def test_random_int_column_reproducible(spark):
    from relkit.plans import primitives
    d = data_dir("sf0.01")
    a = {r["id"]: r["value"] for r in primitives.random_int_column(spark, d, n=10).collect()}
    b = {r["id"]: r["value"] for r in primitives.random_int_column(spark, d, n=10).repartition(5).collect()}
    assert a == b and set(a.values()) <= set(range(1, 11))
    assert chi2_ok({v: sum(1 for x in a.values() if x == v) for v in range(1, 11)}, len(a), 10)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exports_round_trip(spark, folder):
    d = data_dir(folder)
    person = read_table(spark, d, "person")
    back = exports.export_xml(spark, d)
    assert_same_rows([tuple(norm(v) for v in r) for r in back.collect()],
                     [tuple(norm(v) for v in r) for r in person.collect()])
    comments = read_table(spark, d, "comments")
    assert_same_rows([tuple(r) for r in exports.export_csv(spark, d).collect()], [tuple(r) for r in comments.collect()])


def test_csv_quoting_rules(spark):
    # Made-up values exercising each quoting rule.
    df = spark.createDataFrame([(1, 'a"b'), (2, " lead"), (3, ""), (4, None), (5, "x,y"), (6, "line\nbreak"),
                                (7, "plain")], "id long, t string")
    lines = [r["value"] for r in df.select(E.csv_field(F.col("t")).alias("value")).collect()]
    assert lines == ['"a""b"', '" lead"', '""', "", '"x,y"', '"line\nbreak"', "plain"]


@pytest.mark.parametrize("write, read", [(E.export_csv, E.read_csv), (E.export_xml, E.read_xml)])
def test_exports_keep_white_space_and_column_names(spark, write, read):
    rows = [(1, "a\rb"), (2, "a\r\nb"), (3, "\n"), (4, " "), (5, ""), (6, None), (7, "\r\n\t"), (8, " <b>&amp; ")]
    df = spark.createDataFrame(rows, "id long, `2 xml.names, _x0020_ & \u0446` string").coalesce(1)
    back = read(spark, write(spark, df), df.schema)
    assert back.columns == df.columns
    assert sorted(map(tuple, back.collect())) == rows


FORMS = [(E.export_csv, E.read_csv), (E.export_xml, E.read_xml)]


@pytest.mark.parametrize("write, read", FORMS)
def test_exports_of_one_column_keep_nulls(spark, write, read):
    rows = [None, "", "a", None, 'x "quoted"\n\nline', "\n", '"', "a,b", None, '""\n"', " "]
    df = spark.createDataFrame([(r,) for r in rows], "education string").coalesce(1)
    back = [r[0] for r in read(spark, write(spark, df), df.schema).collect()]
    assert sorted(back, key=str) == sorted(rows, key=str)


@pytest.mark.parametrize("write, read", FORMS)
def test_exports_keep_repeated_names_and_control_characters(spark, write, read):
    df = spark.sql("""SELECT id, concat('a', chr(id), '_x0001_') AS text, id + 1 AS id, '\\t' AS ID, uuid AS id
                      FROM (SELECT id, CAST(NULL AS STRING) AS uuid FROM range(1, 32))""")
    back = read(spark, write(spark, df), df.schema)
    assert back.columns == df.columns
    assert sorted(map(tuple, back.collect())) == [(i, f"a{chr(i)}_x0001_", i + 1, "\t", None) for i in range(1, 32)]


@pytest.mark.parametrize("write, read", FORMS)
def test_exports_restore_nested_values(spark, write, read):
    df = spark.sql("""SELECT array(1, NULL, 3) AS a, named_struct('t', TIMESTAMP '2015-08-12 18:00:00.123456', 'n', CAST(NULL AS INT)) AS s,
                             map('k "x"', array(1.5D)) AS m, X'00FF' AS b, array('x', NULL, '\\n') AS words, CAST(NULL AS ARRAY<INT>) AS none""")
    assert read(spark, write(spark, df), df.schema).collect() == df.collect()


def test_query_with_repeated_names_is_exported(spark):
    query = "SELECT m.id, p.id, p.education FROM master_class m JOIN person p ON p.id = m.id_lector"
    for form in ("xml", "csv"):
        back = exports.export_query(spark, data_dir("sf0.01"), query, form)
        assert back.columns == ["id", "id", "education"]
        assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in spark.sql(query).collect()])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_class_pages_hold_people_and_comments(spark, folder):
    d = data_dir(folder)
    people = {p["id"]: (p["id"], p["name"], p["sername"]) for p in load_rows(d, "person")}
    comments = {c["id"]: c for c in load_rows(d, "comments")}
    linked = {(r["id_master_class"], r["id_comment"]) for r in load_rows(d, "master_class_comment")}
    lists = {}
    for id_class, id_comment in sorted(pair for pair in linked if None not in pair and pair[1] in comments):
        c = comments[id_comment]
        lists.setdefault(id_class, []).append((id_comment, people.get(c["id_commentator"], (None, None))[1], c["comment_text"]))
    want = {c["id"]: (c["subject"], people.get(c["id_creater"]), people.get(c["id_lector"]), lists.get(c["id"], []))
            for c in load_rows(d, "master_class")}
    rows = exports.class_pages(spark, d).collect()
    assert len(rows) == len(want)
    plain = lambda r: None if r is None else tuple(r)
    assert {r["id"]: (r["subject"], plain(r["organizer"]), plain(r["lector"]), [tuple(c) for c in r["comments"]]) for r in rows} == want


def test_nested_xml_keeps_every_value(spark):
    schema = "id long, who struct<name:string,`a b`:double>, list array<struct<t:string,deep:array<int>>>, words array<string>"
    texts = ["", " ", "\n\t", "<a>&amp;\"'", "x\x01y", " padded ", "]]>", "a\r\nb", None]
    rows = [(i, (t, 0.5), [(t, [1, None]), (None, []), ("z", None)], [t, "", None]) for i, t in enumerate(texts)]
    rows += [(20, None, None, None), (21, (None, None), [], []), (22, (None, 1.0), [None], [None])]
    df = spark.createDataFrame(rows, schema)
    back = E.read_nested_xml(spark, E.export_nested_xml(spark, df), df.schema)
    assert back.orderBy("id").collect() == df.orderBy("id").collect()
