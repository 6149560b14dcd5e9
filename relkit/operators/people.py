"""People registered more than once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit import domain as D
from relkit.operators.graph import connected_components
from relkit.sources.store import write_and_read

REFERENCES = {spec.name: [fk.column for fk in D.FOREIGN_KEYS if fk.table == spec.name and fk.parent == "person"]
              for spec in D.DOMAIN_TABLES}


def duplicate_people(spark: SparkSession, person: DataFrame) -> DataFrame:
    """(id, kept_id) for every person who is the same as one with a smaller id.

    Logins and emails identify people, whatever their case and surrounding spaces;
    blank ones identify nobody.  Sameness carries over chains of any length."""
    links = []
    for column in ("login", "email"):
        named = (person.select("id", F.lower(F.trim(column)).alias("name")).where("name != ''"))
        first = named.groupBy("name").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
        links.append(named.join(first, "name").where("id != first").select(F.col("id").alias("src"), F.col("first").alias("dst")))
    edges = write_and_read(spark, links[0].unionByName(links[1]), "same-people")
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
    return (connected_components(spark, nodes, edges).where("node != component")
            .select(F.col("node").alias("id"), F.col("component").alias("kept_id")))


def moved_references(merged: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """(id, kept_id, n_moved): how many values in all tables name each merged person."""
    named = reduce(DataFrame.unionByName, [
        tables[name].select(F.explode(F.array(*columns)).alias("id")) for name, columns in REFERENCES.items() if columns])
    counts = named.join(merged.select("id"), "id", "left_semi").groupBy("id").agg(F.count("*").alias("n"))
    return merged.join(counts, "id", "left").select("id", "kept_id", F.coalesce("n", F.lit(0)).alias("n_moved"))


def merge_people(merged: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The table person without the merged people, and the tables that refer to people
    with each merged id replaced by the kept one."""
    out = {"person": tables["person"].join(merged, "id", "left_anti").select(*tables["person"].columns)}
    for name, columns in REFERENCES.items():
        if columns:
            table = tables[name]
            for column in columns:
                new = merged.select(F.col("id").alias("_old"), F.col("kept_id").alias("_new"))
                table = (table.join(new, F.col(column) == F.col("_old"), "left")
                         .withColumn(column, F.coalesce("_new", column)).drop("_old", "_new"))
            out[name] = table.select(*tables[name].columns)
    return out
