"""Data changes and referential actions as bulk DataFrame transformations.

Parquet tables are immutable, so each change returns new DataFrames; callers
write them to new locations.  Deleted keys are joined to the child tables (a
semi or anti join per foreign key), so a change touches each child row once
whatever the number of deleted keys.  A row reached by two delete paths is
marked by both joins and removed once; true duplicates in a keyless table
each count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relkit import domain as D
from relkit.functions.temporal import parse_minute_timestamp
from relkit.functions.text import breaks_length, cut_to_length
from relkit.operators.counters import normalized_op
from relkit.operators.ids import number_rows
from relkit.operators.refs import flag_known
from relkit.operators.spread import tasks_for


def requested_keys(requests: DataFrame, target: str, op: str) -> DataFrame:
    """Distinct key_id of requests with the given target table and operation."""
    return (requests.where((F.col("target_table") == target) & (F.col("op") == op))
            .select(F.col("key_id").alias("key")).distinct())


def existing(keys: DataFrame, parent: DataFrame) -> DataFrame:
    return keys.join(parent.select(F.col("id").alias("key")), "key", "left_semi")


def _flag(df: DataFrame, col: str, keys: DataFrame, flag: str) -> DataFrame:
    """``df`` with boolean ``flag``: its ``col`` is one of ``keys``."""
    marked = keys.select(F.col("key").alias(f"_{flag}_k"), F.lit(True).alias(flag))
    return (df.join(marked, F.col(col) == F.col(f"_{flag}_k"), "left")
            .drop(f"_{flag}_k").withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


# ---- deletes -------------------------------------------------------------------------

def delete_restrict(requests: DataFrame, master_class: DataFrame) -> DataFrame:
    """(request_id, key_id, n_classes) for person deletions refused because a
    class names the person as creator or lector."""
    naming = (master_class.select("id", F.explode(F.array("id_creater", "id_lector")).alias("pid"))
              .where(F.col("pid").isNotNull()).distinct()
              .groupBy("pid").agg(F.count(F.lit(1)).alias("n_classes")))
    reqs = requests.where((F.col("target_table") == "person") & (F.col("op") == "delete"))
    return reqs.join(naming, reqs["key_id"] == naming["pid"]).select("request_id", "key_id", "n_classes")


def delete_cascade(requests: DataFrame, master_class: DataFrame, comments: DataFrame,
                   visit: DataFrame, person_comment: DataFrame, master_class_comment: DataFrame):
    """Remove the children of requested class and comment deletions.

    Returns (counts, tables): counts is (table_name, n_deleted) for visit,
    master_class_comment and person_comment, zero included; tables holds the
    three child tables without the deleted rows."""
    dead_classes = existing(requested_keys(requests, "master_class", "delete"), master_class)
    dead_comments = existing(requested_keys(requests, "comments", "delete"), comments)
    v = _flag(visit, "id_master_class", dead_classes, "_gone")
    mcc = _flag(_flag(master_class_comment, "id_master_class", dead_classes, "_g1"),
                "id_comment", dead_comments, "_g2").withColumn("_gone", F.col("_g1") | F.col("_g2"))
    pc = _flag(person_comment, "id_comment", dead_comments, "_gone")
    marked = {"visit": v, "master_class_comment": mcc, "person_comment": pc}
    counts = reduce(lambda a, b: a.unionByName(b), [
        df.agg(F.count(F.when(F.col("_gone"), 1)).alias("n_deleted"))
          .select(F.lit(name).alias("table_name"), "n_deleted")
        for name, df in marked.items()])
    originals = {"visit": visit, "master_class_comment": master_class_comment, "person_comment": person_comment}
    tables = {name: df.where(~F.col("_gone")).select(*originals[name].columns) for name, df in marked.items()}
    return counts, tables


SET_NULL_COLUMNS = (("like_to_master_class", "id_evaluator_person", "person"),
                    ("like_to_master_class", "id_master_class", "master_class"),
                    ("comments", "id_commentator", "person"),
                    ("messages", "id_sender", "person"),
                    ("messages", "id_recipient", "person"))


def deletable_people(requests: DataFrame, person: DataFrame, master_class: DataFrame,
                     rating: DataFrame, person_comment: DataFrame) -> DataFrame:
    """Requested person deletions that are allowed: the person exists and no
    class (creator, lector), rating or person_comment row names them."""
    asked = existing(requested_keys(requests, "person", "delete"), person)
    blockers = (master_class.select(F.explode(F.array("id_creater", "id_lector")).alias("key"))
                .unionByName(rating.select(F.explode(F.array("id_evaluator_person", "id_evaluated_person"))
                                           .alias("key")))
                .unionByName(person_comment.select(F.col("id_person").alias("key")))
                .where(F.col("key").isNotNull()))
    return asked.join(blockers, "key", "left_anti")


def delete_set_null(requests: DataFrame, tables: dict[str, DataFrame]):
    """Clear references to deleted people and classes in the tables that keep their rows.

    Returns (counts, changed): counts is (table_name, column_name, n_nulled)
    for the five cleared columns, zero included; changed maps table name to
    the new table."""
    dead = {"person": deletable_people(requests, tables["person"], tables["master_class"],
                                       tables["rating_evaluation"], tables["person_comment"]),
            "master_class": existing(requested_keys(requests, "master_class", "delete"), tables["master_class"])}
    changed, counts = {}, []
    for table in ("like_to_master_class", "comments", "messages"):
        df = tables[table]
        original = df.columns
        for t, column, parent in SET_NULL_COLUMNS:
            if t != table:
                continue
            flag = f"_null_{column}"
            df = _flag(df, column, dead[parent], flag)
        count_cols = [F.count(F.when(F.col(f"_null_{c}"), 1)).alias(c)
                      for t, c, _ in SET_NULL_COLUMNS if t == table]
        counts.append(df.agg(*count_cols).select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).alias("n_nulled")) for t, c, _ in SET_NULL_COLUMNS if t == table])).alias("s"))
            .select("s.*"))
        for t, column, _ in SET_NULL_COLUMNS:
            if t == table:
                df = df.withColumn(column, F.when(F.col(f"_null_{column}"), F.lit(None).cast("long"))
                                   .otherwise(F.col(column)))
        changed[table] = df.select(*original)
    return reduce(lambda a, b: a.unionByName(b), counts), changed


def delete_rows(visit: DataFrame, visit_changes: DataFrame) -> DataFrame:
    """Unsubscribe: remove every visit row whose pair is named by a DELETE
    event (all copies); pairs with a NULL part match nothing.

    Pairs are a few bytes each once compressed, so visits are dealt by their number."""
    pair = ["id_master_class", "id_person"]
    chosen = (visit_changes.where(normalized_op("op") == "DELETE")
              .where(F.col("id_master_class").isNotNull() & F.col("id_person").isNotNull())
              .select(*pair).distinct().withColumn("_chosen", F.lit(True)))
    dealt = visit.repartition(_pair_tasks(visit), *pair)
    return dealt.join(chosen, pair, "left").where(F.col("_chosen").isNull()).drop("_chosen")


def pair_counts(visit: DataFrame) -> DataFrame:
    """(id_master_class, id_person, n_rows) with NULLs grouped together."""
    return visit.groupBy("id_master_class", "id_person").agg(F.count(F.lit(1)).alias("n_rows"))


# ---- updates -------------------------------------------------------------------------

def update_where(master_class: DataFrame, as_of: str) -> DataFrame:
    """spend becomes true for classes whose finish is before ``as_of``
    ('YYYY-MM-DD HH:MM'); other rows keep spend as stored."""
    cutoff = parse_minute_timestamp(F.lit(as_of))
    finished = F.coalesce(parse_minute_timestamp("finish") < cutoff, F.lit(False))
    return master_class.withColumn("spend", F.when(finished, F.lit(True)).otherwise(F.col("spend")))


# ---- merges of change logs --------------------------------------------------------------

def pair_key(cm="id_master_class", cp="id_person"):
    """The (class, person) pair as one key; struct equality treats NULL fields
    as equal, so (NULL, 5) rows group and join together."""
    return F.struct(F.col(cm).alias("m"), F.col(cp).alias("p"))


def unknown_reference(log: DataFrame, master_class: DataFrame, person: DataFrame) -> DataFrame:
    """``log`` with boolean ``bad_ref``: a non-NULL class or person id names no row."""
    flagged = flag_known(flag_known(log, "id_master_class", master_class, "_mc_ok"), "id_person", person, "_p_ok")
    bad = ((F.col("id_master_class").isNotNull() & ~F.col("_mc_ok"))
           | (F.col("id_person").isNotNull() & ~F.col("_p_ok")))
    return flagged.withColumn("bad_ref", bad).drop("_mc_ok", "_p_ok")


def visit_change_steps(visit_changes: DataFrame, master_class: DataFrame, person: DataFrame):
    """Split the visit log into accepted steps (id_master_class, id_person, seq, d) and
    quarantined events with a reason ('unknown_reference' or 'bad_op').

    Rows that share a seq are copies and count once.  They are dropped from the few
    columns of each side, not from the log."""
    log = unknown_reference(visit_changes.withColumn("_op", normalized_op("op")), master_class, person)
    reason = (F.when(~F.col("_op").isin("INSERT", "DELETE") | F.col("_op").isNull(), F.lit("bad_op"))
              .when((F.col("_op") == "INSERT") & F.col("bad_ref"), F.lit("unknown_reference")))
    log = log.withColumn("reason", reason)
    quarantine = log.where(F.col("reason").isNotNull()).dropDuplicates(["seq"]).select(*visit_changes.columns, "reason")
    steps = (log.where(F.col("reason").isNull())
             .select("id_master_class", "id_person", "seq", F.when(F.col("_op") == "INSERT", 1).otherwise(-1).alias("d"))
             .dropDuplicates(["seq"]))
    return steps, quarantine


def _pair_tasks(*tables: DataFrame) -> int:
    """Into how many tasks to deal the pairs of some tables.  A join would deal fewer than the
    session's number anew."""
    least = int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, tasks_for(tables[0], sum(t.count() for t in tables)))


def _walk_pairs(visit: DataFrame, steps: DataFrame, tasks: int) -> DataFrame:
    """Visit rows (seq NULL) and steps, each with its place in its pair, the pair's visit rows
    before the log (had) and their number after it (n_rows).

    The rows of a pair come first, in the order in which they are kept.  With S_k the running
    sum of its steps, ``had`` rows become ``S_n + max(had, -min_k S_k)``.  One shuffle and one
    sort serve all windows."""
    rows = (visit.select("adress", "id_master_class", "id_person", F.lit(None).cast("long").alias("seq"), F.lit(0).alias("d"))
            .unionByName(steps.withColumn("adress", F.lit(None).cast("string")))
            .repartition(tasks, "id_person", "id_master_class"))
    pair = Window.partitionBy("id_person", "id_master_class")
    in_order = pair.orderBy("seq", F.col("adress").asc_nulls_last())
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumns({"place": F.row_number().over(in_order), "s": F.sum("d").over(so_far)})
            .withColumns({"had": F.count(F.when(F.col("seq").isNull(), 1)).over(pair),
                          "total": F.sum("d").over(pair), "low": F.min("s").over(pair)})
            .withColumn("n_rows", F.col("total") + F.greatest(F.col("had"), -F.col("low")))
            .drop("d", "s", "total", "low"))


def merge_visit_changes(visit: DataFrame, visit_changes: DataFrame, master_class: DataFrame, person: DataFrame):
    """Apply the subscribe/unsubscribe log to the visit table.

    Each pair's row count is a counter: INSERT +1, DELETE -1 when above 0, in
    seq order.  Returns (pairs, quarantine): pairs is (id_master_class,
    id_person, n_rows) for pairs still present."""
    steps, quarantine = visit_change_steps(visit_changes, master_class, person)
    walked = _walk_pairs(visit, steps, _pair_tasks(visit, visit_changes))
    return walked.where("place = 1 AND n_rows > 0").select("id_master_class", "id_person", "n_rows"), quarantine


def merged_visit_rows(visit: DataFrame, visit_changes: DataFrame, master_class: DataFrame, person: DataFrame):
    """(visit, quarantine): the visit table after the log, as ``merge_visit_changes`` counts it.

    A pair's rows are kept (with their address) up to its new number, added rows get a NULL
    address."""
    steps, quarantine = visit_change_steps(visit_changes, master_class, person)
    walked = _walk_pairs(visit, steps, _pair_tasks(visit, visit_changes))
    kept = F.col("seq").isNull() & (F.col("place") <= F.col("n_rows"))
    added = F.when(F.col("place") == 1, F.greatest(F.col("n_rows") - F.col("had"), F.lit(0))).otherwise(0).cast("int")
    rows = (walked.withColumns({"kept": kept, "added": added}).where("kept OR added > 0")
            .withColumn("adress", F.explode(F.concat(F.when(F.col("kept"), F.array("adress")).otherwise(F.array().cast("array<string>")),
                                                     F.array_repeat(F.lit(None).cast("string"), F.col("added"))))))
    return rows.select(*visit.columns), quarantine


def visit_rows_from_counts(visit: DataFrame, pairs: DataFrame) -> DataFrame:
    """The visit table holding ``n_rows`` rows per pair: existing rows are kept
    (with their address) up to that number, added rows get a NULL address."""
    key = pair_key()
    tasks = _pair_tasks(visit)
    existing_rows = visit.withColumn("_key", key).repartition(tasks, "_key")
    target = pairs.select(key.alias("_key"), "n_rows").repartition(tasks, "_key")

    w = Window.partitionBy("_key").orderBy(F.col("adress").asc_nulls_last())
    kept = (existing_rows.withColumn("_rn", F.row_number().over(w)).join(target, "_key")
            .where(F.col("_rn") <= F.col("n_rows")).select(*visit.columns))
    have = existing_rows.groupBy("_key").agg(F.count(F.lit(1)).alias("_have"))
    added = (pairs.withColumn("_key", key).repartition(tasks, "_key").join(have, "_key", "left")
             .withColumn("_extra", F.col("n_rows") - F.coalesce(F.col("_have"), F.lit(0)))
             .where(F.col("_extra") > 0)
             .select(F.lit(None).cast("string").alias("adress"), "id_master_class", "id_person",
                     F.explode(F.sequence(F.lit(1), F.col("_extra").cast("int"))).alias("_i"))
             .select(*visit.columns))
    return kept.unionByName(added)


def insert_batch(visit: DataFrame, visit_changes: DataFrame, master_class: DataFrame,
                 person: DataFrame, day: str):
    """One day's subscribe events as a single statement.

    Returns (batch, bad): batch is the (adress, id_master_class, id_person)
    rows to append, one per distinct seq; bad is the batch rows whose class or
    person is unknown.  The caller appends only when ``bad`` is empty."""
    batch = (visit_changes.where((normalized_op("op") == "INSERT") & (F.to_date("ts") == F.lit(day).cast("date")))
             .dropDuplicates(["seq"]))
    flagged = unknown_reference(batch, master_class, person)
    bad = flagged.where(F.col("bad_ref")).drop("bad_ref")
    rows = batch.select(F.lit(None).cast("string").alias("adress"), "id_master_class", "id_person")
    return rows, bad


# ---- comments ----------------------------------------------------------------------------

def new_comment_rows(comment_changes: DataFrame) -> DataFrame:
    """INSERT rows of the comment log, one per distinct seq."""
    return comment_changes.dropDuplicates(["seq"]).where(normalized_op("op") == "INSERT")


def assign_comment_ids(spark: SparkSession, comment_changes: DataFrame, last_id: int) -> DataFrame:
    """(seq, id) for every new comment: last_id+1, last_id+2, ... in ascending seq."""
    return number_rows(spark, new_comment_rows(comment_changes).select("seq"), "seq", last_id + 1)


def merge_comment_changes(spark: SparkSession, comments: DataFrame, comment_changes: DataFrame,
                          person: DataFrame, last_id: int):
    """Apply the comment insert/delete log.

    Accepted inserts (text present and within 300 characters after cutting an
    excess of spaces; author NULL or a known person) get consecutive ids in seq
    order.  A DELETE removes the comment with its id, an inserted one only when
    the delete comes later in the log.  Returns (comments, deleted_ids,
    quarantine)."""
    limit = D.COMMENTS.column("comment_text").max_len
    log = comment_changes.dropDuplicates(["seq"]).withColumn("_op", normalized_op("op"))
    inserts = log.where(F.col("_op") == "INSERT")
    inserts = flag_known(inserts, "id_commentator", person, "_author_ok")
    reason = (F.when(F.col("comment_text").isNull(), F.lit("not_null:comment_text"))
              .when(breaks_length("comment_text", limit), F.lit("length:comment_text"))
              .when(F.col("id_commentator").isNotNull() & ~F.col("_author_ok"), F.lit("foreign_key:id_commentator")))
    inserts = inserts.withColumn("reason", reason)
    accepted = inserts.where(F.col("reason").isNull()).select(
        "seq", "id_commentator", cut_to_length("comment_text", limit).alias("comment_text"))
    numbered = number_rows(spark, accepted, "seq", last_id + 1)
    deletes = log.where((F.col("_op") == "DELETE") & F.col("id").isNotNull()).select(
        F.col("id").alias("del_id"), F.col("seq").alias("del_seq"))
    # originals: any delete naming them removes them.
    kept_old = comments.join(deletes, comments["id"] == deletes["del_id"], "left_anti")
    # inserted: only a later delete removes them.
    later = numbered.join(deletes, (numbered["id"] == deletes["del_id"]) & (deletes["del_seq"] > numbered["seq"]),
                          "left_semi")
    kept_new = numbered.join(later.select("seq"), "seq", "left_anti").select("id", "id_commentator", "comment_text")
    result = kept_old.select("id", "id_commentator", "comment_text").unionByName(kept_new)
    deleted_ids = (comments.select("id").join(deletes, comments["id"] == deletes["del_id"], "left_semi")
                   .unionByName(later.select("id"))).distinct()
    quarantine = (inserts.where(F.col("reason").isNotNull()).select(*comment_changes.columns, "reason")
                  .unionByName(log.where(~F.col("_op").isin("INSERT", "DELETE") | F.col("_op").isNull())
                               .select(*comment_changes.columns, F.lit("bad_op").alias("reason"))))
    return result, deleted_ids, quarantine
