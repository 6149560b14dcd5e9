"""Hand-derived answers on a few example rows."""

import pytest
from pyspark.sql import functions as F

from relkit import domain as D
from relkit.operators import reports as R
from relkit.operators import requests as Q

# People and classes made up for the tests.
PEOPLE = [(1, "Anna", "Reed", "Art School"), (2, "Boris", "Holm", "Evening College"), (3, "Carla", "Stone", "self-taught"),
          (4, "David", "Marsh", "Art School"), (5, "Elena", "Frost", "Navy"), (6, "Felix", "Grove", "School of Baking"),
          (7, "Greta", "Lund", "Music School"), (8, "Hanna", "Vale", "Art School"), (9, "Ivan", "Brook", "Art School"),
          (10, "Julia", "Park", "Conservatory")]
CLASSES = [(1, "sourdough bread", 9, 6), (2, "bicycle repair", 2, 3), (3, "watercolours", 8, 8),
           (4, "chess openings", 8, 4), (5, "knots, and why", 2, 5)]
VISITS = [(3, 6), (1, 5), (2, 4), (2, 3), (1, 1), (1, 7)]
LIKES = [(1, 1), (7, 2), (4, 1), (5, 2), (3, 2)]
RATINGS = [("lector", 3, 8, 3), ("lector", 2, 6, 5), ("organizer", 3, 8, 5), ("lector", 7, 4, 2)]
COMMENTS = [(1, 1, "c1"), (2, 2, "c2"), (3, 4, "c3")]
PERSON_COMMENT = [(5, 1), (5, 2), (8, 3)]


@pytest.fixture(scope="module")
def seed(spark):
    def frame(spec, rows):
        return spark.createDataFrame(rows, spec.schema)

    def person_row(p):
        i, name, sername, edu = p
        return (i, edu, f"cv{i}", name, sername, f"login{i}", "pw", None, None, f"m{i}@x.test", None, 0, "info")

    def class_row(c):
        i, subject, creator, lector = c
        return (i, subject, creator, None, lector, "2015-08-12 18:00", "2015-08-12 21:00", None, None, None, 0)

    return {
        "person": frame(D.PERSON, [person_row(p) for p in PEOPLE]),
        "master_class": frame(D.MASTER_CLASS, [class_row(c) for c in CLASSES]),
        "visit": frame(D.VISIT, [(None, c, p) for c, p in VISITS]),
        "like_to_master_class": frame(D.LIKE, LIKES),
        "rating_evaluation": frame(D.RATING, RATINGS),
        "comments": frame(D.COMMENTS, COMMENTS),
        "person_comment": frame(D.PERSON_COMMENT, PERSON_COMMENT),
        "master_class_comment": frame(D.MASTER_CLASS_COMMENT, []),
        "messages": frame(D.MESSAGES, []),
    }


def test_reports(seed):
    t = seed
    assert [tuple(r) for r in R.lectors_rating(t["person"], t["rating_evaluation"]).collect()] == [
        ("Felix", "Grove", 5.0), ("Hanna", "Vale", 3.0), ("David", "Marsh", 2.0)]
    assert [tuple(r) for r in R.organizers_rating(t["person"], t["rating_evaluation"]).collect()] == [
        (8, "Hanna", "Vale", 5.0)]
    about5 = R.comments_for_person(t["person"], t["comments"], t["person_comment"], 5).collect()
    assert sorted(map(tuple, about5)) == [("Anna", "c1"), ("Boris", "c2")]
    about8 = R.comments_for_person(t["person"], t["comments"], t["person_comment"], 8).collect()
    assert [tuple(r) for r in about8] == [("David", "c3")]
    top = R.top_master_classes(t["master_class"], t["like_to_master_class"], view_name=None).collect()
    assert [tuple(r) for r in top] == [("bicycle repair", 3), ("sourdough bread", 2), ("watercolours", 0),
                                       ("chess openings", 0), ("knots, and why", 0)]
    cohort = R.cohort_visitors(t["master_class"], t["visit"], t["person"], "Art School").collect()
    assert sorted(map(tuple, cohort)) == [("bicycle repair", 1), ("sourdough bread", 1)]


def requests_frame(spark, rows):
    return spark.createDataFrame([(i + 1, None, t, op, k, n) for i, (t, op, k, n) in enumerate(rows)],
                                 D.CHANGE_REQUESTS.schema)


@pytest.mark.parametrize("request_row, outcome", [
    (("person", "delete", 10, None), ("applied", None)),
    (("person", "delete", 1, None), ("applied", None)),
    (("person", "delete", 6, None), ("rejected", "restricted")),
    (("person", "delete", 7, None), ("rejected", "null_key")),
    (("master_class", "delete", 2, None), ("applied", None)),
    (("comments", "delete", 3, None), ("applied", None)),
    (("person", "rekey", 8, 80), ("applied", None)),
    (("person", "rekey", 8, 9), ("rejected", "key_exists")),
    (("person", "delete", 99, None), ("rejected", "not_found")),
])
def test_change_scenarios(spark, seed, request_row, outcome):
    folded = Q.fold_requests(spark, requests_frame(spark, [request_row]), seed)
    assert tuple(Q.outcomes(folded).first())[1:] == outcome
    after = Q.apply_fates(folded, seed)
    t, op, key, new = request_row
    if (t, op, key) == ("person", "delete", 1):
        assert sorted(map(tuple, after["visit"].select("id_master_class", "id_person").collect())) == [
            (1, 5), (1, 7), (2, 3), (2, 4), (3, 6)]
        assert (None, 1) in [tuple(r) for r in after["like_to_master_class"].collect()]
        about5 = R.comments_for_person(after["person"], after["comments"], after["person_comment"], 5).collect()
        assert [tuple(r) for r in about5] == [("Boris", "c2")]
    if (t, op, key) == ("master_class", "delete", 2):
        likes = R.likes_per_class(after["master_class"], after["like_to_master_class"]).collect()
        assert ("bicycle repair", 3) not in map(tuple, likes) and (None, 0) in map(tuple, likes)
        assert after["visit"].where("id_master_class = 2").count() == 0
    if (t, op, key) == ("comments", "delete", 3):
        assert after["person_comment"].where("id_comment = 3").count() == 0
    if (t, op, key, new) == ("person", "rekey", 8, 80):
        mc = {r["id"]: (r["id_creater"], r["id_lector"]) for r in after["master_class"].collect()}
        assert mc[3] == (80, 80) and mc[4] == (80, 4)
        assert after["rating_evaluation"].where("id_evaluated_person = 80").count() == 2
        assert [tuple(r) for r in after["person_comment"].where("id_comment = 3").collect()] == [(80, 3)]


def test_namesakes_and_null_means(spark, seed):
    # A made-up namesake of person 6 rated as lector, and a person whose only rating has no stars.
    people = seed["person"].unionByName(spark.createDataFrame(
        [(11, None, "cv", "Felix", "Grove", "l11", "pw", None, None, "m11@x.test", None, 0, "info"),
         (12, None, "cv", "Null", "Stars", "l12", "pw", None, None, "m12@x.test", None, 0, "info")], D.PERSON.schema))
    ratings = seed["rating_evaluation"].unionByName(spark.createDataFrame(
        [("lector", 1, 11, 4), ("lector", 2, 11, 3), ("lector", 3, 12, None)], D.RATING.schema))
    rows = [tuple(r) for r in R.lectors_rating(people, ratings).collect()]
    assert rows[0] == ("Null", "Stars", None)
    assert ("Felix", "Grove", 5.0) in rows and ("Felix", "Grove", 3.5) in rows
    assert len(rows) == 5


def test_counter_follows_the_row_named_at_deletion_time(spark, seed):
    from tests.models import apply_requests
    tables = dict(seed)
    tables["master_class"] = seed["master_class"].withColumn(
        "visitors_count", F.when(F.col("id") == 1, F.lit(3)).otherwise(F.col("visitors_count")))
    # Person 10 visits class 1 and the not-yet-existing class id 77.
    tables["visit"] = seed["visit"].unionByName(spark.createDataFrame([(None, 77, 10), (None, 1, 10)], D.VISIT.schema))
    requests = [("person", "delete", 10, None), ("master_class", "rekey", 1, 77)]
    folded = Q.fold_requests(spark, requests_frame(spark, requests), tables)
    after = Q.apply_fates(folded, tables)
    got = {r["id"]: r["visitors_count"] for r in after["master_class"].collect()}
    model = {n: [r.asDict() for r in df.collect()] for n, df in tables.items()}
    apply_requests(model, [r.asDict() for r in requests_frame(spark, requests).collect()])
    assert got == {r["id"]: r["visitors_count"] for r in model["master_class"]}
    assert got[77] == 2
