"""Export jobs: write a table or a query's result as XML or CSV to a new folder and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relkit import domain as D
from relkit.operators import reports as R
from relkit.sources import export as E
from relkit.sources.tables import read_table

COMMENTS_ON_CLASSES_SQL = """
SELECT m.id, m.subject, p.name AS author, c.comment_text
FROM master_class_comment l
JOIN master_class m ON m.id = l.id_master_class
JOIN comments c ON c.id = l.id_comment
LEFT JOIN person p ON p.id = c.id_commentator"""


def export_xml(spark: SparkSession, tables_dir: str, table: str = "person") -> DataFrame:
    df = read_table(spark, tables_dir, table)
    return E.read_xml(spark, E.export_xml(spark, df), df.schema)


def export_csv(spark: SparkSession, tables_dir: str, table: str = "comments") -> DataFrame:
    df = read_table(spark, tables_dir, table)
    return E.read_csv(spark, E.export_csv(spark, df), df.schema)


def export_query(spark: SparkSession, tables_dir: str, query: str = COMMENTS_ON_CLASSES_SQL, form: str = "xml") -> DataFrame:
    """The result of any SQL query over the service's tables, which become views of the
    session; ``form`` is xml or csv."""
    write, read = {"xml": (E.export_xml, E.read_xml), "csv": (E.export_csv, E.read_csv)}[form]
    for spec in D.DOMAIN_TABLES:
        read_table(spark, tables_dir, spec.name).createOrReplaceTempView(spec.name)
    df = spark.sql(query)
    return read(spark, write(spark, df), df.schema)


def class_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every class with its organiser, lector and comments as one nested XML element, read back."""
    t = lambda n: read_table(spark, tables_dir, n)
    df = R.class_pages(t("master_class"), t("person"), t("master_class_comment"), t("comments"))
    return E.read_nested_xml(spark, E.export_nested_xml(spark, df), df.schema)
