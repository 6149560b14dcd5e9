"""Validated load jobs: each reads the raw tables, applies the declared rules
in dependency order and writes accepted rows and quarantine to new folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit import domain as D
from relkit.operators import checks as C
from relkit.operators import loading as LD
from relkit.operators.generate import last_id
from relkit.session import new_path
from relkit.sources.store import write_and_read, write_new
from relkit.sources.tables import read_table, read_tables


def _people(spark, tables_dir):
    accepted, quarantine = LD.load_person(spark, read_table(spark, tables_dir, "person"))
    return write_and_read(spark, accepted, "person"), quarantine


def load_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    accepted, quarantine = LD.load_person(spark, read_table(spark, tables_dir, "person"))
    saved = write_and_read(spark, accepted, "person")
    write_new(spark, quarantine, "person_quarantine")
    return saved


def load_master_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    people, _ = _people(spark, tables_dir)
    accepted, quarantine = LD.load_master_class(read_table(spark, tables_dir, "master_class"), people)
    write_new(spark, quarantine, "master_class_quarantine")
    return write_and_read(spark, accepted, "master_class")


def load_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    people, _ = _people(spark, tables_dir)
    accepted, quarantine = LD.load_comments(read_table(spark, tables_dir, "comments"), people)
    write_new(spark, quarantine, "comments_quarantine")
    return write_and_read(spark, accepted, "comments")


def load_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    people, _ = _people(spark, tables_dir)
    classes, _ = LD.load_master_class(read_table(spark, tables_dir, "master_class"), people)
    accepted, quarantine = LD.load_visit(read_table(spark, tables_dir, "visit"), classes, people)
    write_new(spark, quarantine, "visit_quarantine")
    return write_and_read(spark, accepted, "visit")


def load_like_to_master_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    people, _ = _people(spark, tables_dir)
    classes, _ = LD.load_master_class(read_table(spark, tables_dir, "master_class"), people)
    accepted, quarantine = LD.load_like_to_master_class(
        read_table(spark, tables_dir, "like_to_master_class"), classes, people)
    write_new(spark, quarantine, "like_to_master_class_quarantine")
    return write_and_read(spark, accepted, "like_to_master_class")


def load_rating_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    people, _ = _people(spark, tables_dir)
    accepted, quarantine = LD.load_rating_evaluation(read_table(spark, tables_dir, "rating_evaluation"), people)
    write_new(spark, quarantine, "rating_evaluation_quarantine")
    return write_and_read(spark, accepted, "rating_evaluation")


def load_comment_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    people, _ = _people(spark, tables_dir)
    classes, _ = LD.load_master_class(read_table(spark, tables_dir, "master_class"), people)
    comments, _ = LD.load_comments(read_table(spark, tables_dir, "comments"), people)
    pc, mcc, quarantine = LD.load_comment_links(read_table(spark, tables_dir, "person_comment"),
                                                read_table(spark, tables_dir, "master_class_comment"),
                                                people, classes, comments)
    pc_saved = write_and_read(spark, pc, "person_comment")
    mcc_saved = write_and_read(spark, mcc, "master_class_comment")
    write_new(spark, quarantine, "comment_links_quarantine")
    return (pc_saved.select(F.lit("person").alias("kind"), F.col("id_person").alias("id_target"), "id_comment")
            .unionByName(mcc_saved.select(F.lit("master_class").alias("kind"),
                                          F.col("id_master_class").alias("id_target"), "id_comment")))


def load_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    people, _ = _people(spark, tables_dir)
    accepted, quarantine = LD.load_messages(read_table(spark, tables_dir, "messages"), people)
    write_new(spark, quarantine, "messages_quarantine")
    return write_and_read(spark, accepted, "messages")


def load_database(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load all nine tables in dependency order into one new folder.

    Tables are written under ``<out>`` (person and master_class first under
    ``<out>/_staging``, then again with their recomputed counters), and the
    folder is published by writing ``<out>/_PUBLISHED`` (the list of tables)
    only after every load succeeded; readers open a load only through that
    marker, so a failed run leaves nothing visible.  Returns
    (table_name, rows_in, accepted, rejected)."""
    out = out_dir or new_path(spark, "database")
    raw = read_tables(spark, tables_dir, [t.name for t in D.DOMAIN_TABLES])
    staged = {}

    def stage(name, df):
        # Parents are staged (their counters are rewritten at the end); every
        # other table is written once, straight to its published place.
        folder = "_staging" if name in ("person", "master_class") else ""
        path = os.path.join(out, folder, name) if folder else os.path.join(out, name)
        df.write.mode("errorifexists").parquet(path)
        staged[name] = spark.read.parquet(path)
        return staged[name]

    quarantine = []
    people_acc, q = LD.load_person(spark, raw["person"])
    people = stage("person", people_acc)
    quarantine.append(q.select(F.lit("person").alias("table_name"), F.to_json(F.struct(*raw["person"].columns)).alias("row"), "rules"))
    for name, fn in (("master_class", lambda: LD.load_master_class(raw["master_class"], people)),
                     ("comments", lambda: LD.load_comments(raw["comments"], people))):
        acc, q = fn()
        stage(name, acc)
        quarantine.append(q.select(F.lit(name).alias("table_name"), F.to_json(F.struct(*raw[name].columns)).alias("row"), "rules"))
    classes, comments = staged["master_class"], staged["comments"]
    for name, fn in (("visit", lambda: LD.load_visit(raw["visit"], classes, people)),
                     ("like_to_master_class", lambda: LD.load_like_to_master_class(raw["like_to_master_class"], classes, people)),
                     ("rating_evaluation", lambda: LD.load_rating_evaluation(raw["rating_evaluation"], people)),
                     ("messages", lambda: LD.load_messages(raw["messages"], people))):
        acc, q = fn()
        stage(name, acc)
        quarantine.append(q.select(F.lit(name).alias("table_name"), F.to_json(F.struct(*raw[name].columns)).alias("row"), "rules"))
    pc, mcc, q = LD.load_comment_links(raw["person_comment"], raw["master_class_comment"], people, classes, comments)
    stage("person_comment", pc)
    stage("master_class_comment", mcc)
    quarantine.append(q.select("table_name", F.to_json(F.struct("id_target", "id_comment")).alias("row"), "rules"))
    # Counters recomputed from the loaded rows, as a trigger backfill would.
    mc_new, pe_new = C.with_recounted(classes, people, staged["visit"], comments)
    for name, df in (("master_class", mc_new), ("person", pe_new)):
        path = os.path.join(out, name)
        df.write.mode("errorifexists").parquet(path)
    from functools import reduce
    reduce(lambda a, b: a.unionByName(b), quarantine).write.mode("errorifexists").parquet(
        os.path.join(out, "_quarantine"))
    report = reduce(lambda a, b: a.unionByName(b), [
        raw[t].agg(F.count(F.lit(1)).alias("rows_in")).select(F.lit(t).alias("table_name"), "rows_in")
        .join(spark.read.parquet(os.path.join(out, t)).agg(F.count(F.lit(1)).alias("accepted"))
              .select(F.lit(t).alias("table_name"), "accepted"), "table_name")
        for t in raw])
    report = report.select("table_name", "rows_in", "accepted", (F.col("rows_in") - F.col("accepted")).alias("rejected"))
    report_path = os.path.join(out, "_report")
    report.write.mode("errorifexists").parquet(report_path)
    publish(spark, out, list(raw))
    return spark.read.parquet(report_path)


def publish(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Make the finished tables of ``folder`` visible to open_loaded_database."""
    marker = spark.createDataFrame([(name,) for name in names], "table_name string").coalesce(1)
    marker.write.mode("errorifexists").parquet(os.path.join(folder, "_PUBLISHED"))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that load_database rejected, per table and broken rule; a row that breaks
    several rules counts under each."""
    out = new_path(spark, "database")
    load_database(spark, tables_dir, out)
    return (spark.read.parquet(os.path.join(out, "_quarantine")).select("table_name", F.explode("rules").alias("rule"))
            .groupBy("table_name", "rule").agg(F.count("*").alias("n_rows")))


def open_loaded_database(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The tables of a finished load_database or refresh_database run; refuses a folder
    whose run did not publish (failed or still running)."""
    try:
        names = [r["table_name"] for r in spark.read.parquet(os.path.join(out_dir, "_PUBLISHED")).collect()]
    except Exception as exc:
        raise RuntimeError(f"{out_dir} holds no published load") from exc
    return {n: spark.read.parquet(os.path.join(out_dir, n)) for n in names}


# Invented people in the form of an insert statement: one row leaves a value to its
# default, one gives an explicit NULL.
SAMPLE_COLUMNS = ["education", "cv", "name", "sername", "login", "password", "telephone", "birthday", "email", "photo"]
SAMPLE_PEOPLE = [
    ("Harbour College", "Teaches pottery", "Ada", "Quill", "ada.quill", "made-up-1", None, "1988-02-29",
     "ada@quill.example", LD.DEFAULT),
    (None, "Restores clocks", "Tomas", "Fenn", "tfenn", "made-up-2", "555-0100", None, "tomas@fenn.example", "tomas.jpg"),
    ("Night School 4", "Bakes bread", "Ines", "Marlow", "ines_m", "made-up-3", LD.DEFAULT, LD.DEFAULT,
     "ines@marlow.example", None),
]


def load_values(spark: SparkSession, tables_dir: str, columns: list[str] = SAMPLE_COLUMNS,
                rows: list[tuple] = SAMPLE_PEOPLE) -> DataFrame:
    """Literal person rows as typed rows, with defaults and ids after the last one issued."""
    start = last_id(read_table(spark, tables_dir, "person"))
    return LD.literal_rows(spark, D.PERSON, columns, rows, start + 1)
