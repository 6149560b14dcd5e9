"""The service's current database, built from the raw extracts, the change logs and the requests."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit import domain as D
from relkit.operators import checks as C
from relkit.operators import requests as Q
from relkit.operators.changes import merged_visit_rows
from relkit.operators.generate import last_id
from relkit.plans.changes import merge_comments
from relkit.plans.loads import load_database, open_loaded_database, publish
from relkit.session import new_path
from relkit.sources.store import write_and_read
from relkit.sources.tables import read_table, read_tables

NAMES = [t.name for t in D.DOMAIN_TABLES]


def _rejected(name: str, log: DataFrame) -> DataFrame:
    """Rejected log rows in the form of load_database's quarantine."""
    columns = [c for c in log.columns if c != "reason"]
    return log.select(F.lit(name).alias("table_name"), F.to_json(F.struct(*columns)).alias("row"),
                      F.array("reason").alias("rules"))


def refresh_database(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """(table_name, rows_loaded, rows_final) of the nine tables after a validated load, the visit
    log, the comment log and the change requests, in this order, with counters recomputed.

    The tables are written to a new folder, with the rejected rows and log entries in
    ``_quarantine`` and the outcome of every request in ``_requests``.  The folder is
    published last; a failed run leaves databases published before as they were."""
    out, loaded_dir = out_dir or new_path(spark, "current-database"), new_path(spark, "database")
    load_report = load_database(spark, tables_dir, loaded_dir)
    loaded = open_loaded_database(spark, loaded_dir)
    t = loaded | read_tables(spark, tables_dir, ["visit_changes", "comment_changes", "change_requests"])

    # no request needs the visits to be judged, so they are merged as the final table is written
    t["visit"], bad_visits = merged_visit_rows(t["visit"], t["visit_changes"], t["master_class"], t["person"])
    comments, bad_comments = merge_comments(spark, t, last_id(read_table(spark, tables_dir, "comments")))
    t |= comments

    folded = Q.fold_requests(spark, t["change_requests"], t)
    final = Q.apply_fates(folded, t, lower_counters=False)
    parents = {name: write_and_read(spark, final.pop(name), name) for name in ("master_class", "person")}

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(os.path.join(out, name))
        return spark.read.schema(df.schema).parquet(os.path.join(out, name))

    written = {name: write(name, df) for name, df in final.items()}
    classes, people = C.with_recounted(parents["master_class"], parents["person"], written["visit"], written["comments"])
    written |= {"master_class": write("master_class", classes), "person": write("person", people)}
    write("_requests", Q.outcomes(folded))
    write("_quarantine", spark.read.parquet(os.path.join(loaded_dir, "_quarantine"))
          .unionByName(_rejected("visit_changes", bad_visits)).unionByName(_rejected("comment_changes", bad_comments)))

    counts = reduce(DataFrame.unionByName, [written[name].agg(F.count("*").alias("rows_final")).select(
        F.lit(name).alias("table_name"), "rows_final") for name in NAMES])
    report = write("_report", load_report.select("table_name", F.col("accepted").alias("rows_loaded")).join(counts, "table_name"))
    publish(spark, out, NAMES)
    return report
