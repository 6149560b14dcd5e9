"""The refreshed database against a load followed by one-change-at-a-time models."""

from collections import Counter

import pytest

from relkit.plans.loads import load_database, open_loaded_database
from relkit.plans.refresh import NAMES, refresh_database
from tests.conftest import data_dir
from tests.models import apply_requests, fold_comments, fold_visit_pairs, load_rows


def counted(rows, columns):
    return Counter(tuple(r[c] for c in columns) for r in rows)


@pytest.mark.parametrize("folder", ["odd"])
def test_refresh_equals_models(spark, folder, tmp_path):
    d = data_dir(folder)
    load_database(spark, d, str(tmp_path / "loaded"))
    want = {n: [r.asDict() for r in df.collect()] for n, df in open_loaded_database(spark, str(tmp_path / "loaded")).items()}
    loaded = {n: len(rows) for n, rows in want.items()}
    classes, people = ({r["id"] for r in want[n]} for n in ("master_class", "person"))
    pairs = fold_visit_pairs(want["visit"], load_rows(d, "visit_changes"), classes, people)
    want["visit"] = [{"id_master_class": c, "id_person": p} for (c, p), n in pairs.items() for _ in range(n)]
    comments = fold_comments(want["comments"], load_rows(d, "comment_changes"), people,
                             max(r["id"] for r in load_rows(d, "comments")))
    gone = {r["id"] for r in want["comments"]} - comments.keys()
    want["comments"] = [{"id": i, "id_commentator": a, "comment_text": t} for i, (a, t) in comments.items()]
    for links in ("person_comment", "master_class_comment"):
        want[links] = [r for r in want[links] if r["id_comment"] not in gone]
    outcomes = apply_requests(want, load_rows(d, "change_requests"))
    visits, written = (Counter(r[c] for r in want[t]) for t, c in (("visit", "id_master_class"), ("comments", "id_commentator")))
    for table, column, counts in (("master_class", "visitors_count", visits), ("person", "comments_count", written)):
        for r in want[table]:
            r[column] = counts[r["id"]]

    out = str(tmp_path / "current")
    report = {r.table_name: (r.rows_loaded, r.rows_final) for r in refresh_database(spark, d, out).collect()}
    assert report == {n: (loaded[n], len(want[n])) for n in NAMES}
    for name, df in open_loaded_database(spark, out).items():
        columns = [c for c in df.columns if c != "adress"]
        assert counted(df.collect(), columns) == counted(want[name], columns), name
    assert sorted(map(tuple, spark.read.parquet(f"{out}/_requests").collect())) == sorted(outcomes)
    rejected = {r.table_name for r in spark.read.parquet(f"{out}/_quarantine").select("table_name").distinct().collect()}
    assert {"visit_changes", "comment_changes", "person"} <= rejected
