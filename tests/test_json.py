"""JSON place filters against a Python model of the same rules."""

import pytest

from relkit.functions import json as J
from relkit.plans import quality, reports
from relkit.sources.tables import read_table
from tests.conftest import data_dir
from tests.json_model import Bad, contains, equal, has_key, parse
from tests.models import load_rows


# Made-up documents covering each rule, next to the table's own.
EXTRA = ['{"street":"Linden Row","house_num":2.0}', '{"house_num":2e0,"street":"Linden Row"}', '{"house_num":"2"}',
         '{"street":null}', '["street","house_num"]', '"street"', '[2]', '2', '{}', '[]', '{"a":1}{"b":2}',
         '{"a":1} x', '{"a":{"b":1,"b":2}}', ' {"street" : "Linden Row" , "house_num" : 2 } ', 'NaN', '',
         '{"house_num":[2]}', '{"x":[1,{"house_num":2}]}', '[{"house_num":2}]', '{"house_num":2}}', '[2]]', '{"house_num":2}]', '{"house_num":1e-19}',
         '{"house_num":0}', '{"street":"Linden\\u0020Row"}']


def documents(spark, folder):
    rows = [(r["id"], r["place"]) for r in load_rows(data_dir(folder), "master_class")]
    rows += [(-(i + 1), d) for i, d in enumerate(EXTRA)]
    return rows, spark.createDataFrame(rows, "id long, place string")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_filters_match_model(spark, folder):
    rows, df = documents(spark, folder)
    literal_eq = '{"street": "Linden Row", "house_num": 2}'
    literals_ct = ['{"house_num": 2}', '[2]', '2', '{"x": [{"house_num": 2}]}', '{}', '[]']
    keys = ["street", "house_num"]
    exprs = {"wf": J.well_formed("place"), "eq": J.doc_equals("place", literal_eq),
             "any": J.doc_has_any_key("place", keys), "all": J.doc_has_all_keys("place", keys),
             "ft": J.field_text("place", "street") == "Linden Row", "st": J.field_string("place", "street")}
    for i, lit in enumerate(literals_ct):
        exprs[f"ct{i}"] = J.doc_contains("place", lit)
    got = {r["id"]: r for r in df.select("id", *[e.alias(n) for n, e in exprs.items()]).collect()}
    for pid, text in rows:
        doc = parse(text)
        ok = doc is not Bad
        r = got[pid]
        assert (r["wf"] if text is not None else None) == (ok if text is not None else None), text
        assert r["eq"] == (ok and equal(doc, parse(literal_eq))), text
        for i, lit in enumerate(literals_ct):
            assert r[f"ct{i}"] == (ok and contains(doc, parse(lit))), (text, lit)
        assert r["any"] == (ok and any(has_key(doc, k) for k in keys)), text
        assert r["all"] == (ok and all(has_key(doc, k) for k in keys)), text
        street = doc.get("street") if ok and isinstance(doc, dict) else None
        assert bool(r["ft"]) == (street == "Linden Row"), text
        assert r["st"] == (street if isinstance(street, str) else None), text


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_classes_by_street_and_validate(spark, folder):
    d = data_dir(folder)
    places = [(r["id"], r["place"]) for r in load_rows(d, "master_class")]
    want_bad = {i for i, p in places if p is not None and parse(p) is Bad}
    got_bad = {r["id"] for r in quality.json_validate(spark, d).collect()}
    assert got_bad == want_bad
    streets = {}
    for _, p in places:
        doc = parse(p)
        if doc is not Bad and isinstance(doc, dict) and isinstance(doc.get("street"), str):
            streets[doc["street"]] = streets.get(doc["street"], 0) + 1
    got = {r["street"]: r["classes"] for r in reports.classes_by_street(spark, d).collect()}
    assert got == streets


def test_adress_documents(spark):
    d = data_dir("odd")
    visits = load_rows(d, "visit")
    want = sum(1 for v in visits if v["adress"] is not None and parse(v["adress"]) is Bad)
    assert quality.json_validate_adress(spark, d).count() == want


def test_filter_jobs_keep_whole_rows(spark):
    d = data_dir("sf0.01")
    mc = read_table(spark, d, "master_class")
    out = quality.json_contains(spark, d)
    assert out.columns == mc.columns
    assert out.count() == mc.where(J.doc_contains("place", '{"house_num": 2}')).count()


def test_numbers_by_value_and_as_written(spark):
    docs = spark.createDataFrame([(i, d) for i, d in enumerate(
        ['{"n":1e-19}', '{"n":0}', '{"n":1e25}', '{"n":10000000000000000000000000}', '{"n":2.0}', '{"n":2}'])], "i int, d string")
    match = lambda cond: [r.i for r in docs.where(cond).orderBy("i").collect()]
    assert match(J.doc_equals("d", '{"n":0}')) == [1]
    assert match(J.doc_contains("d", '{"n":1e25}')) == [2, 3]
    assert match(J.doc_contains("d", '{"n":2}')) == [4, 5]
    assert match(J.field_text("d", "n") == "2.0") == [4] and match(J.field_text("d", "n") == "2") == [5]
