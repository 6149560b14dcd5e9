"""The relational building blocks the service's queries use, each as a job
over the whole tables: scans, projections, filters, the four join forms,
grouped counts and means, ordering, top-k and generated columns.

They are plain DataFrame calls; the report jobs compose the same calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.functions.hashing import uniform_int
from relkit.functions.text import label
from relkit.operators import reports as R
from relkit.sources.tables import read_table


def scan_table(spark: SparkSession, tables_dir: str, table: str = "master_class") -> DataFrame:
    """Every row and column of one table."""
    return read_table(spark, tables_dir, table)


def project_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected, qualified and renamed columns: each comment with its author's name."""
    c = read_table(spark, tables_dir, "comments").alias("c")
    p = read_table(spark, tables_dir, "person").alias("p")
    return c.join(p, F.col("c.id_commentator") == F.col("p.id")).select(
        F.col("c.id").alias("comment_id"), F.col("p.name").alias("author_name"), F.col("c.comment_text"))


def filter_equals(spark: SparkSession, tables_dir: str, duty: str = "lector") -> DataFrame:
    """Ratings whose duty equals a literal."""
    return read_table(spark, tables_dir, "rating_evaluation").where(F.col("type_duty") == F.lit(duty))


def filter_compound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes satisfying a compound predicate: priced at or above 0 and
    either never visited or with a non-negative stored visitor count."""
    mc = read_table(spark, tables_dir, "master_class")
    return mc.where((F.col("price") >= 0) & ((F.col("visitors_count") >= 0) | F.col("visitors_count").isNull()))


def join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each class with its lector's columns (inner equi-join)."""
    return R.class_lector_join(read_table(spark, tables_dir, "master_class"), read_table(spark, tables_dir, "person"))


def join_full_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes and likes full outer joined: classes without likes and likes
    without a known class both stay.  Written as likes with their classes plus
    the classes without likes, since Spark can split a popular class's likes in
    a left join but not in a full one."""
    mc = read_table(spark, tables_dir, "master_class").select("id", "subject")
    likes = read_table(spark, tables_dir, "like_to_master_class")
    liked = likes.select("id_master_class").distinct()
    unliked = mc.join(liked, mc["id"] == liked["id_master_class"], "left_anti")
    return (likes.join(mc, mc["id"] == likes["id_master_class"], "left")
            .select("id", "subject", "id_evaluator_person", "id_master_class")
            .unionByName(unliked, allowMissingColumns=True))


def join_semi(spark: SparkSession, tables_dir: str, edu: str = "Kelvar University") -> DataFrame:
    """Visits whose person is in a cohort (membership in a subquery)."""
    cohort = read_table(spark, tables_dir, "person").where(F.col("education") == F.lit(edu))
    visit = read_table(spark, tables_dir, "visit")
    return visit.join(cohort, visit["id_person"] == cohort["id"], "left_semi")


def join_derived(spark: SparkSession, tables_dir: str, id_num: int = 1) -> DataFrame:
    """Three tables through a filtered, aliased link subquery: comments about a person with authors."""
    t = lambda n: read_table(spark, tables_dir, n)
    return R.comments_for_person(t("person"), t("comments"), t("person_comment"), id_num)


def agg_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL likers per liked class value (NULL class included as a group)."""
    likes = read_table(spark, tables_dir, "like_to_master_class")
    return likes.groupBy("id_master_class").agg(F.count("id_evaluator_person").alias("n"))


def agg_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the non-NULL stars per rated person."""
    rating = read_table(spark, tables_dir, "rating_evaluation")
    return rating.groupBy("id_evaluated_person").agg(F.avg("count").alias("rating"))


def agg_by_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likes per class grouped by the class key with its subject shown; two
    classes with one subject stay two rows."""
    mc = read_table(spark, tables_dir, "master_class")
    likes = read_table(spark, tables_dir, "like_to_master_class")
    per = likes.groupBy(F.col("id_master_class").alias("id")).agg(F.count("id_master_class").alias("n"))
    return mc.join(per, "id", "left").select("id", "subject", F.coalesce("n", F.lit(0)).alias("count"))


def sort_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated people ordered by mean stars, best first, NULL means first."""
    return agg_avg(spark, tables_dir).orderBy(F.col("rating").desc_nulls_first(), F.col("id_evaluated_person"))


def top_k(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k most liked classes."""
    return R.top_master_classes(read_table(spark, tables_dir, "master_class"),
                                read_table(spark, tables_dir, "like_to_master_class"), k, view_name=None)


def random_int_column(spark: SparkSession, tables_dir: str, n: int = 10000, seed: int = 1) -> DataFrame:
    """A reproducible integer uniform in 1..n for every class."""
    mc = read_table(spark, tables_dir, "master_class")
    return mc.select("id", uniform_int(seed, "pick", F.col("id"), n).alias("value"))


def label_column(spark: SparkSession, tables_dir: str, prefix: str = "test_login_", width: int = 5) -> DataFrame:
    """A prefix followed by the fixed-width number of each person id."""
    return read_table(spark, tables_dir, "person").select("id", label(prefix, F.col("id"), width).alias("label"))


# ---- reference SQL (DuckDB dialect) ------------------------------------------------------

SCAN_TABLE_SQL = "SELECT * FROM master_class"
PROJECT_ALIAS_SQL = """SELECT c.id AS comment_id, p.name AS author_name, c.comment_text
FROM comments c JOIN person p ON c.id_commentator = p.id"""
FILTER_EQUALS_SQL = "SELECT * FROM rating_evaluation WHERE type_duty = 'lector'"
FILTER_COMPOUND_SQL = "SELECT * FROM master_class WHERE price >= 0 AND (visitors_count >= 0 OR visitors_count IS NULL)"
JOIN_FULL_OUTER_SQL = """SELECT m.id, m.subject, l.id_evaluator_person, l.id_master_class
FROM master_class m FULL OUTER JOIN like_to_master_class l ON m.id = l.id_master_class"""
JOIN_SEMI_SQL = """SELECT * FROM visit WHERE id_person IN (SELECT id FROM person WHERE education = 'Kelvar University')"""
AGG_COUNT_SQL = "SELECT id_master_class, count(id_evaluator_person) AS n FROM like_to_master_class GROUP BY 1"
AGG_AVG_SQL = 'SELECT id_evaluated_person, avg("count") AS rating FROM rating_evaluation GROUP BY 1'
AGG_BY_PRIMARY_KEY_SQL = """SELECT m.id, m.subject, count(l.id_master_class) AS count
FROM master_class m LEFT JOIN like_to_master_class l ON l.id_master_class = m.id GROUP BY m.id, m.subject"""
LABEL_COLUMN_SQL = """SELECT id, 'test_login_' || CASE WHEN length(replace(CAST(id AS VARCHAR), '-', '')) <= 5
  THEN CAST(id AS VARCHAR) ELSE '#####' END AS label FROM person"""
