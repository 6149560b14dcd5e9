"""Change jobs: deletes, key changes, log merges and maintained counters.

Each job writes its changed tables to fresh folders in the shared folder (see
:func:`relkit.sources.store.write_new`) and returns its summary DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.operators import changes as X
from relkit.operators import counters as K
from relkit.operators import people as P
from relkit.operators.generate import last_id as max_id
from relkit.plans.quality import temporal_sql
from relkit.session import new_path
from relkit.sources.store import write_and_read, write_new
from relkit.sources.tables import read_table, read_tables, table_path
from relkit.sources.versions import append, create_table, open_table


def delete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir, ["visit", "visit_changes"])
    return X.pair_counts(X.delete_rows(t["visit"], t["visit_changes"]))


def delete_restrict(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir, ["change_requests", "master_class"])
    return X.delete_restrict(t["change_requests"], t["master_class"])


def delete_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir, ["change_requests", "master_class", "comments", "visit",
                                        "person_comment", "master_class_comment"])
    counts, tables = X.delete_cascade(t["change_requests"], t["master_class"], t["comments"], t["visit"],
                                      t["person_comment"], t["master_class_comment"])
    for name, df in tables.items():
        write_new(spark, df, name)
    return counts


def delete_set_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir, ["change_requests", "person", "master_class", "rating_evaluation",
                                        "person_comment", "like_to_master_class", "comments", "messages"])
    counts, changed = X.delete_set_null(t["change_requests"], t)
    for name, df in changed.items():
        write_new(spark, df, name)
    return counts


def update_where(spark: SparkSession, tables_dir: str, as_of: str = "2016-01-01 00:00") -> DataFrame:
    return X.update_where(read_table(spark, tables_dir, "master_class"), as_of).select("id", "spend")


def maintain_visitors_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir, ["master_class", "visit_changes"])
    counters = K.maintained_visitors(t["master_class"], t["visit_changes"])
    saved = write_and_read(spark, counters, "visitors_count")
    write_new(spark, K.replace_counter(t["master_class"], saved, "visitors_count"), "master_class")
    return saved


def maintain_comments_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir, ["person", "comment_changes"])
    counters = K.maintained_comments(t["person"], t["comment_changes"])
    saved = write_and_read(spark, counters, "comments_count")
    write_new(spark, K.replace_counter(t["person"], saved, "comments_count"), "person")
    return saved


def apply_visit_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir, ["visit", "visit_changes", "master_class", "person"])
    visit, quarantine = X.merged_visit_rows(t["visit"], t["visit_changes"], t["master_class"], t["person"])
    saved = write_and_read(spark, visit, "visit")
    write_new(spark, quarantine, "visit_changes_quarantine")
    return write_and_read(spark, X.pair_counts(saved), "visit_pairs")


def insert_rows(spark: SparkSession, tables_dir: str, day: str = "2015-08-12", table: str | None = None) -> DataFrame:
    """Append one day's subscribe events as one statement: all rows or none.

    ``table`` is the versioned visit table (relkit.sources.versions) that takes the batch; by
    default a new one that starts with the visits of ``tables_dir``.  The acceptance and the bad
    rows are written to folders of their own."""
    t = read_tables(spark, tables_dir, ["visit", "visit_changes", "master_class", "person"])
    if table is None:
        table = new_path(spark, "visit_table")
        create_table(spark, table, [table_path(tables_dir, "visit")])
    batch, bad = X.insert_batch(t["visit"], t["visit_changes"], t["master_class"], t["person"], day)
    accepted = write_and_read(spark, bad, "insert_rows_bad").isEmpty()
    if accepted:
        append(spark, table, batch)
    write_new(spark, spark.createDataFrame([(accepted, table)], "accepted boolean, table string"), "insert_rows_status")
    return X.pair_counts(open_table(spark, table, t["visit"].schema))


def assign_ids(spark: SparkSession, tables_dir: str, last_id: int | None = None) -> DataFrame:
    t = read_tables(spark, tables_dir, ["comments", "comment_changes"])
    start = max_id(t["comments"]) if last_id is None else last_id
    return X.assign_comment_ids(spark, t["comment_changes"], start)


def merge_comments(spark: SparkSession, t: dict[str, DataFrame], last_id: int) -> tuple[dict[str, DataFrame], DataFrame]:
    """(tables, quarantine) after the comment log: comments and the two tables of links to
    them, and the rejected changes."""
    result, deleted, quarantine = X.merge_comment_changes(spark, t["comments"], t["comment_changes"], t["person"], last_id)
    gone = write_and_read(spark, deleted, "deleted_comments")
    links = {name: t[name].join(gone, t[name]["id_comment"] == gone["id"], "left_anti")
             for name in ("person_comment", "master_class_comment")}
    return {"comments": write_and_read(spark, result, "comments")} | links, quarantine


def apply_comment_changes(spark: SparkSession, tables_dir: str, last_id: int | None = None) -> DataFrame:
    t = read_tables(spark, tables_dir, ["comments", "comment_changes", "person",
                                        "person_comment", "master_class_comment"])
    tables, quarantine = merge_comments(spark, t, max_id(t["comments"]) if last_id is None else last_id)
    for name in ("person_comment", "master_class_comment"):
        write_new(spark, tables[name], name)
    write_new(spark, quarantine, "comment_changes_quarantine")
    return tables["comments"]


def merge_duplicate_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep one account of each person registered more than once and write the changed
    tables; return the merged ids with the number of values moved."""
    t = read_tables(spark, tables_dir, ["person", *(name for name, columns in P.REFERENCES.items() if columns)])
    merged = write_and_read(spark, P.duplicate_people(spark, t["person"]), "merged_people")
    for name, df in P.merge_people(merged, t).items():
        write_new(spark, df, name)
    return P.moved_references(merged, t)


# ---- reference SQL (DuckDB dialect, tables as views under their own names) ----------------

DELETE_ROWS_SQL = """
SELECT id_master_class, id_person, count(*) AS n_rows FROM visit v
WHERE NOT EXISTS (SELECT 1 FROM visit_changes c
                  WHERE upper(trim(c.op)) = 'DELETE' AND c.id_master_class = v.id_master_class
                    AND c.id_person = v.id_person)
GROUP BY ALL"""

DELETE_RESTRICT_SQL = """
SELECT r.request_id, r.key_id, count(DISTINCT m.id) AS n_classes
FROM change_requests r JOIN master_class m ON r.key_id = m.id_creater OR r.key_id = m.id_lector
WHERE r.target_table = 'person' AND r.op = 'delete'
GROUP BY r.request_id, r.key_id"""

DELETE_CASCADE_SQL = """
WITH dc AS (SELECT DISTINCT key_id AS id FROM change_requests
            WHERE target_table = 'master_class' AND op = 'delete' AND key_id IN (SELECT id FROM master_class)),
     dk AS (SELECT DISTINCT key_id AS id FROM change_requests
            WHERE target_table = 'comments' AND op = 'delete' AND key_id IN (SELECT id FROM comments))
SELECT 'visit' AS table_name, count(*) AS n_deleted FROM visit WHERE id_master_class IN (SELECT id FROM dc)
UNION ALL SELECT 'master_class_comment', count(*) FROM master_class_comment
  WHERE id_master_class IN (SELECT id FROM dc) OR id_comment IN (SELECT id FROM dk)
UNION ALL SELECT 'person_comment', count(*) FROM person_comment WHERE id_comment IN (SELECT id FROM dk)"""

DELETE_SET_NULL_SQL = """
WITH dp AS (SELECT DISTINCT key_id AS id FROM change_requests
            WHERE target_table = 'person' AND op = 'delete' AND key_id IN (SELECT id FROM person)
              AND key_id NOT IN (SELECT id_creater FROM master_class WHERE id_creater IS NOT NULL)
              AND key_id NOT IN (SELECT id_lector FROM master_class WHERE id_lector IS NOT NULL)
              AND key_id NOT IN (SELECT id_evaluator_person FROM rating_evaluation WHERE id_evaluator_person IS NOT NULL)
              AND key_id NOT IN (SELECT id_evaluated_person FROM rating_evaluation WHERE id_evaluated_person IS NOT NULL)
              AND key_id NOT IN (SELECT id_person FROM person_comment WHERE id_person IS NOT NULL)),
     dc AS (SELECT DISTINCT key_id AS id FROM change_requests
            WHERE target_table = 'master_class' AND op = 'delete' AND key_id IN (SELECT id FROM master_class))
SELECT 'like_to_master_class' AS table_name, 'id_evaluator_person' AS column_name,
       count(*) FILTER (WHERE id_evaluator_person IN (SELECT id FROM dp)) AS n_nulled FROM like_to_master_class
UNION ALL SELECT 'like_to_master_class', 'id_master_class',
       count(*) FILTER (WHERE id_master_class IN (SELECT id FROM dc)) FROM like_to_master_class
UNION ALL SELECT 'comments', 'id_commentator', count(*) FILTER (WHERE id_commentator IN (SELECT id FROM dp)) FROM comments
UNION ALL SELECT 'messages', 'id_sender', count(*) FILTER (WHERE id_sender IN (SELECT id FROM dp)) FROM messages
UNION ALL SELECT 'messages', 'id_recipient', count(*) FILTER (WHERE id_recipient IN (SELECT id FROM dp)) FROM messages"""

ASSIGN_IDS_SQL = """
SELECT seq, (SELECT max(id) FROM comments) + row_number() OVER (ORDER BY seq) AS id
FROM (SELECT DISTINCT seq FROM comment_changes WHERE upper(trim(op)) = 'INSERT')"""


UPDATE_WHERE_SQL = f"""
SELECT id, CASE WHEN {temporal_sql('finish')} < TIMESTAMP '2016-01-01 00:00' THEN true ELSE spend END AS spend
FROM master_class"""

MERGE_DUPLICATE_PEOPLE_SQL = """
WITH RECURSIVE names AS (
  SELECT id, 'login' AS kind, lower(trim(login)) AS name FROM person WHERE trim(login) <> ''
  UNION ALL SELECT id, 'email', lower(trim(email)) FROM person WHERE trim(email) <> ''),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM names a JOIN names b USING (kind, name)),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
merged AS (SELECT a AS id, min(b) AS kept_id FROM reached GROUP BY a HAVING min(b) < a),
named AS (
  SELECT id_creater AS id FROM master_class UNION ALL SELECT id_lector FROM master_class
  UNION ALL SELECT id_person FROM visit UNION ALL SELECT id_evaluator_person FROM like_to_master_class
  UNION ALL SELECT id_evaluator_person FROM rating_evaluation UNION ALL SELECT id_evaluated_person FROM rating_evaluation
  UNION ALL SELECT id_commentator FROM comments UNION ALL SELECT id_person FROM person_comment
  UNION ALL SELECT id_sender FROM messages UNION ALL SELECT id_recipient FROM messages)
SELECT m.id, m.kept_id, count(n.id) AS n_moved FROM merged m LEFT JOIN named n ON n.id = m.id GROUP BY ALL"""


def _all_tables(spark, tables_dir):
    from relkit import domain as D
    return read_tables(spark, tables_dir, [t.name for t in D.DOMAIN_TABLES] + ["change_requests"])


def apply_change_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all requests in order; write the nine tables; return the outcomes."""
    from relkit.operators import requests as Q
    t = _all_tables(spark, tables_dir)
    folded = Q.fold_requests(spark, t["change_requests"], t)
    for name, df in Q.apply_fates(folded, t).items():
        write_new(spark, df, name)
    return Q.outcomes(folded)


def update_key_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the key changes only, in order; write the changed tables; return
    the moved references per foreign-key column."""
    from relkit.operators import requests as Q
    t = _all_tables(spark, tables_dir)
    folded = Q.fold_requests(spark, t["change_requests"].where(F.col("op") == "rekey"), t)
    for name, df in Q.apply_fates(folded, t).items():
        write_new(spark, df, name)
    return Q.moved_references(folded, t)
