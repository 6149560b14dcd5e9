"""Data-quality, JSON and counter-audit jobs over a folder of the service's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit import domain as D
from relkit.functions import json as J
from relkit.functions.temporal import parse_minute_timestamp
from relkit.operators import checks as C
from relkit.operators.loading import apply_defaults as fill_defaults
from relkit.sources.store import write_new
from relkit.sources.tables import read_table, read_tables

DOMAIN = [t.name for t in D.DOMAIN_TABLES]


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.check_not_null(read_tables(spark, tables_dir, list(C.NOT_NULL_COLUMNS)))


def check_enum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.check_enum(read_table(spark, tables_dir, "rating_evaluation"))


def check_predicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir, ["master_class", "rating_evaluation"])
    return C.check_predicate(t["master_class"], t["rating_evaluation"])


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.check_unique(read_tables(spark, tables_dir, list(C.UNIQUE_KEYS)))


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.check_primary_key(read_tables(spark, tables_dir, list(C.PRIMARY_KEYS)))


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.check_foreign_key(read_tables(spark, tables_dir, DOMAIN))


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.conform_schema(read_tables(spark, tables_dir, list(C.LENGTH_LIMITS)))


def validate_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.validate_database(read_tables(spark, tables_dir, DOMAIN))


def counter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir, ["master_class", "person", "visit", "comments"])
    return C.counter_audit(t["master_class"], t["person"], t["visit"], t["comments"])


def backfill_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recount visitors and written comments, write master_class and person
    with the counters replaced, and return (entity, id, counter)."""
    t = read_tables(spark, tables_dir, ["master_class", "person", "visit", "comments"])
    mc, pe = C.with_recounted(t["master_class"], t["person"], t["visit"], t["comments"])
    mc_path = write_new(spark, mc, "master_class")
    pe_path = write_new(spark, pe, "person")
    mc_new = spark.read.parquet(mc_path)
    pe_new = spark.read.parquet(pe_path)
    return (mc_new.select(F.lit("master_class").alias("entity"), "id",
                          F.col("visitors_count").cast("long").alias("counter"))
            .unionByName(pe_new.select(F.lit("person").alias("entity"), "id",
                                       F.col("comments_count").cast("long").alias("counter"))))


def parse_temporal(spark: SparkSession, tables_dir: str) -> DataFrame:
    mc = read_table(spark, tables_dir, "master_class")
    return mc.select("id", parse_minute_timestamp("start").alias("start_ts"),
                     parse_minute_timestamp("finish").alias("finish_ts"))


def apply_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    mc = fill_defaults(read_table(spark, tables_dir, "master_class"), D.MASTER_CLASS)
    return mc.select("id", "spend", "price", "visitors_count")


def apply_person_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_defaults(read_table(spark, tables_dir, "person"), D.PERSON)


# ---- JSON place documents ------------------------------------------------------------------

def json_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    mc = read_table(spark, tables_dir, "master_class")
    return mc.where(F.col("place").isNotNull() & ~J.well_formed("place")).select("id", "place")


def json_validate_adress(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = read_table(spark, tables_dir, "visit")
    return v.where(F.col("adress").isNotNull() & ~J.well_formed("adress"))


def json_equals(spark: SparkSession, tables_dir: str,
                literal: str = '{"street": "Linden Row", "house_num": 2}') -> DataFrame:
    return read_table(spark, tables_dir, "master_class").where(J.doc_equals("place", literal))


def json_contains(spark: SparkSession, tables_dir: str, literal: str = '{"house_num": 2}') -> DataFrame:
    return read_table(spark, tables_dir, "master_class").where(J.doc_contains("place", literal))


def json_has_any_key(spark: SparkSession, tables_dir: str, keys=("street", "house_num")) -> DataFrame:
    return read_table(spark, tables_dir, "master_class").where(J.doc_has_any_key("place", list(keys)))


def json_has_all_keys(spark: SparkSession, tables_dir: str, keys=("street", "house_num")) -> DataFrame:
    return read_table(spark, tables_dir, "master_class").where(J.doc_has_all_keys("place", list(keys)))


def json_field_text(spark: SparkSession, tables_dir: str, key: str = "street",
                    value: str = "Linden Row") -> DataFrame:
    mc = read_table(spark, tables_dir, "master_class")
    return mc.where(F.coalesce(J.field_text("place", key) == F.lit(value), F.lit(False)))


# ---- reference SQL (DuckDB dialect, tables as views under their own names) ----------------

CHECK_ENUM_SQL = """
SELECT type_duty AS value, count(*) AS n_rows FROM rating_evaluation
WHERE type_duty IS NOT NULL AND type_duty NOT IN ('lector', 'organizer') GROUP BY 1"""

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows FROM {t} WHERE \"{c}\" IS NULL HAVING count(*) > 0"
    for t, cols in C.NOT_NULL_COLUMNS.items() for c in cols)

# Text timestamps as parse_minute_timestamp reads them, in DuckDB terms.
_TS = """CASE WHEN regexp_full_match({c}, '([0-9]{{4}}|[0-9]{{5}})-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?')
  THEN try_strptime(CASE WHEN length(split_part({c}, '-', 1)) = 5
                         THEN substr({c}, 1, 1) || substr({c}, 3) ELSE {c} END
                    || CASE WHEN length({c}) IN (16, 17) THEN ':00' ELSE '' END, '%Y-%m-%d %H:%M:%S') END"""


def temporal_sql(column: str) -> str:
    return _TS.format(c=column)


CHECK_PREDICATE_SQL = f"""
SELECT * FROM (
  SELECT 'master_class' AS table_name, 'finish_not_before_start' AS rule,
         count(*) FILTER (WHERE {temporal_sql('finish')} < {temporal_sql('start')}) AS n_rows FROM master_class
  UNION ALL SELECT 'master_class', 'price_not_negative', count(*) FILTER (WHERE price < 0) FROM master_class
  UNION ALL SELECT 'master_class', 'visitors_not_negative', count(*) FILTER (WHERE visitors_count < 0) FROM master_class
  UNION ALL SELECT 'rating_evaluation', 'stars_in_range', count(*) FILTER (WHERE "count" NOT BETWEEN 1 AND 5)
  FROM rating_evaluation) WHERE n_rows > 0"""

PARSE_TEMPORAL_SQL = f"""
SELECT id, {temporal_sql('start')} AS start_ts, {temporal_sql('finish')} AS finish_ts FROM master_class"""

CHECK_UNIQUE_SQL = """
SELECT 'person' AS table_name, 'login' AS columns, login AS value, count(*) AS n_rows FROM person
WHERE login IS NOT NULL GROUP BY login HAVING count(*) > 1
UNION ALL SELECT 'person', 'email', email, count(*) FROM person WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'visit', 'id_master_class+id_person', id_master_class || ',' || id_person, count(*) FROM visit
WHERE id_master_class IS NOT NULL AND id_person IS NOT NULL GROUP BY id_master_class, id_person HAVING count(*) > 1
UNION ALL SELECT 'like_to_master_class', 'id_evaluator_person+id_master_class', id_evaluator_person || ',' || id_master_class,
count(*) FROM like_to_master_class WHERE id_evaluator_person IS NOT NULL AND id_master_class IS NOT NULL
GROUP BY id_evaluator_person, id_master_class HAVING count(*) > 1"""


def _pk_sql(table, cols):
    key = " || ',' || ".join(f"coalesce(CAST({c} AS VARCHAR), 'NULL')" for c in cols)
    any_null = " OR ".join(f"{c} IS NULL" for c in cols)
    return (f"SELECT '{table}' AS table_name, CASE WHEN {any_null} THEN 'null_part' ELSE 'repeated' END AS rule, "
            f"{key} AS row_key, count(*) AS n_rows FROM {table} GROUP BY ALL "
            f"HAVING bool_or({any_null}) OR count(*) > 1")


CHECK_PRIMARY_KEY_SQL = " UNION ALL ".join(_pk_sql(t, cols) for t, cols in C.PRIMARY_KEYS.items())

CHECK_FOREIGN_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{fk.table}' AS table_name, '{fk.column}' AS column_name, {fk.column} AS value, count(*) AS n_rows "
    f"FROM {fk.table} WHERE {fk.column} IS NOT NULL AND {fk.column} NOT IN (SELECT id FROM {fk.parent}) "
    f"GROUP BY {fk.column}" for fk in D.FOREIGN_KEYS)

CONFORM_SCHEMA_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, id, '{c}' AS column_name, CAST(length({c}) AS INTEGER) AS length FROM {t} "
    f"WHERE length({c}) > {n} AND length(rtrim({c}, ' ')) > {n}"
    for t, cols in C.LENGTH_LIMITS.items() for c, n in cols.items())

COUNTER_AUDIT_SQL = """
WITH counts AS (
  SELECT 'master_class' AS entity, m.id, coalesce(m.visitors_count, 0)::BIGINT AS stored,
         (SELECT count(*) FROM visit v WHERE v.id_master_class = m.id) AS actual FROM master_class m
  UNION ALL
  SELECT 'person', p.id, coalesce(p.comments_count, 0)::BIGINT,
         (SELECT count(*) FROM comments c WHERE c.id_commentator = p.id) FROM person p)
SELECT entity, id, stored, actual, stored - actual AS diff FROM counts WHERE stored <> actual"""

BACKFILL_COUNTERS_SQL = """
SELECT 'master_class' AS entity, m.id, (SELECT count(*) FROM visit v WHERE v.id_master_class = m.id) AS counter
FROM master_class m
UNION ALL
SELECT 'person', p.id, (SELECT count(*) FROM comments c WHERE c.id_commentator = p.id) FROM person p"""

APPLY_DEFAULTS_SQL = """
SELECT id, coalesce(spend, false) AS spend, coalesce(price, 0)::DECIMAL(18,2) AS price,
       coalesce(visitors_count, 0) AS visitors_count FROM master_class"""
