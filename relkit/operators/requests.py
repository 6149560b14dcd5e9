"""Deletes and key changes requested of the service, applied in request order.

A request's outcome depends on the state the earlier requests left: a key
changed to 9 can be changed again, a deleted class no longer blocks the
deletion of its lector, a deleted comment no longer makes its person's
deletion clear a primary-key column.  The work is split so that requests only
share a task if they name the same ids:

1. Ids are linked by key changes alone, and the links are split into connected
   components.  Components are independent, so they are dealt over groups of bounded
   size, each folded in request_id order by ``applyInPandas``.
2. People never decide what happens to classes and comments, so these are folded
   first.  That tells when each reference to a person goes away.
3. References only ever go away, so all that a person's deletion needs to know is
   when the last one has gone: one number for each named person, from a grouped
   maximum, however many classes the person leads.  Then people are folded.
4. The folds return each request's outcome and the fate of every named id
   (moved to a final id, or deleted); joins carry the fates into all nine
   tables and the counters.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relkit import domain as D
from relkit.operators.graph import connected_components
from relkit.operators.spread import tasks_for
from relkit.session import ship_package, work_dir
from relkit.sources.store import write_and_read

TARGETS = ("person", "master_class", "comments")
OUT_SCHEMA = "kind string, rid long, outcome string, reason string, tgt string, a long, b long, deleted boolean"
ALWAYS, NEVER = -2**62, 2**62  # request ids before and after all others
GROUP_REQUESTS = 50_000  # requests folded together


def _node(table_col, id_col):
    return F.concat_ws(":", table_col, id_col.cast("string"))


class _Value:
    """One current id and all references that hold it, which move together.

    row is the original id of the row that has this id now, None while references
    dangle; named lists the original values that have come to be this one.  The last
    class reference to a person goes with request classes_gone, the last one that is part
    of a key with keys_gone."""
    __slots__ = ("now", "row", "named", "classes_gone", "keys_gone", "deleted_by", "joined")

    def __init__(self, now: int):
        self.now, self.row, self.named = now, None, [now]
        self.classes_gone = self.keys_gone = ALWAYS
        self.deleted_by = self.joined = None


def _current(value: _Value) -> _Value:
    """The value that this one has joined, if any."""
    end = value
    while end.joined is not None:
        end = end.joined
    while value.joined is not None:
        value.joined, value = end, value.joined
    return end


def _fold(rows: pd.DataFrame) -> pd.DataFrame:
    """Apply the requests of some whole components in request_id order; all are of one table.

    A key change moves one _Value, whatever number of references hold it, so the time
    for a request does not grow with the component."""
    at: dict[int, _Value] = {}
    requests, records, table = [], [], rows["tgt"].iloc[0]
    for r in rows.itertuples(index=False):
        if r.kind == "req":
            requests.append((int(r.rid), r.op, int(r.a), None if pd.isna(r.b) else int(r.b)))
        else:
            at[int(r.a)] = v = _Value(int(r.a))
            v.row = v.now if r.b else None
            v.classes_gone, v.keys_gone = int(r.classes_gone), int(r.keys_gone)
    original = dict(at)

    def attach(values: list[int], row: int | None, rid: int):
        """From this request on, references to these ids name this row."""
        records.extend(dict(kind="seg", tgt=table, a=v, b=row, rid=rid) for v in values)

    for number, v in original.items():
        attach([number], v.row, ALWAYS)

    def rekey(rid: int, key: int, new: int | None) -> str | None:
        there = at.get(new)
        if new is None or (there is not None and there.row is not None):
            return "key_exists"
        moved = at.pop(key)
        moved.now, at[new] = new, moved
        if there is not None:  # references that dangled until now
            there.joined = moved
            moved.classes_gone = max(moved.classes_gone, there.classes_gone)
            moved.keys_gone = max(moved.keys_gone, there.keys_gone)
            moved.named += there.named
            attach(there.named, moved.row, rid)
        return None

    def delete(rid: int, key: int) -> str | None:
        v = at[key]
        if v.classes_gone > rid:
            return "restricted"
        if v.keys_gone > rid:
            return "null_key"
        attach(v.named, None, rid)
        v.now, v.row, v.deleted_by = None, None, rid
        del at[key]
        return None

    for rid, op, key, new in sorted(requests, key=lambda r: r[0]):
        if key not in at or at[key].row is None or op not in ("rekey", "delete"):
            reason = "not_found"
        else:
            reason = rekey(rid, key, new) if op == "rekey" else delete(rid, key)
        records.append(dict(kind="outcome", rid=rid, outcome="rejected" if reason else "applied", reason=reason))
    for number, v in original.items():
        v = _current(v)
        if v.now != number:
            records.append(dict(kind="fate", tgt=table, a=number, b=v.now, deleted=v.now is None, rid=v.deleted_by))
    columns = ["kind", "rid", "outcome", "reason", "tgt", "a", "b", "deleted"]
    return pd.DataFrame({c: pd.Series([r.get(c) for r in records], dtype=object) for c in columns})


def _in_components(spark: SparkSession, reqs: DataFrame, tables: dict[str, DataFrame], gone: DataFrame | None) -> DataFrame:
    """Requests (rid, tgt, op, a, b) and the ids they name, each with its component.

    gone: (id, classes_gone, keys_gone) of people; ids that it lacks have no references."""
    named = write_and_read(spark, reqs.select("tgt", F.col("a").alias("id")).unionByName(
        reqs.where("op = 'rekey'").select("tgt", F.col("b").alias("id"))).where("id IS NOT NULL").distinct(), "named-ids")
    # Parent tables are only scanned and matched against the few named ids.
    existing = reduce(DataFrame.unionByName, [
        tables[t].select(F.lit(t).alias("tgt"), "id").join(named.where(F.col("tgt") == t), ["tgt", "id"], "left_semi")
        for t in TARGETS]).distinct()
    facts = named.join(existing.withColumn("b", F.lit(1).cast("long")), ["tgt", "id"], "left")
    if gone is not None:
        facts = facts.join(gone, "id", "left")
    since = lambda c: (F.coalesce(c, F.lit(ALWAYS)) if gone is not None else F.lit(ALWAYS)).alias(c)
    facts = facts.select(F.lit("id").alias("kind"), F.lit(None).cast("long").alias("rid"), "tgt",
                         F.lit(None).cast("string").alias("op"), F.col("id").alias("a"), F.coalesce("b", F.lit(0)).alias("b"),
                         since("classes_gone"), since("keys_gone"))
    edges = reqs.where("op = 'rekey' AND b IS NOT NULL").select(_node(F.col("tgt"), F.col("a")).alias("src"),
                                                                _node(F.col("tgt"), F.col("b")).alias("dst"))
    comps = connected_components(spark, named.select(_node(F.col("tgt"), F.col("id")).alias("node")), edges)
    rows = reqs.select(F.lit("req").alias("kind"), "rid", "tgt", "op", "a", "b", F.lit(None).cast("long").alias("classes_gone"),
                       F.lit(None).cast("long").alias("keys_gone")).unionByName(facts)
    return rows.withColumn("node", _node(F.col("tgt"), F.col("a"))).join(comps, "node").drop("node")


def references_gone(folded: DataFrame, people: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """(id, classes_gone, keys_gone): with which request the last reference to each of the people
    (id) goes that restricts a deletion, or is part of a key.  ``folded`` holds the fates of
    classes and comments."""
    def deleted(table: str, column: str) -> DataFrame:
        return _fates(folded, table, "f").where("f_gone").select(F.col("f_old").alias(column), F.col("f_rid").alias("t"))

    classes = (tables["master_class"].select("id", F.explode(F.array("id_creater", "id_lector")).alias("person"))
               .join(deleted("master_class", "id"), "id", "left").select("person", "t", F.lit("classes_gone").alias("what")))
    ratings = tables["rating_evaluation"].select(
        F.explode(F.array("id_evaluator_person", "id_evaluated_person")).alias("person"), F.lit(None).cast("long").alias("t"))
    links = (tables["person_comment"].select(F.col("id_person").alias("person"), "id_comment")
             .join(deleted("comments", "id_comment"), "id_comment", "left").select("person", "t"))
    refs = classes.unionByName(ratings.unionByName(links).withColumn("what", F.lit("keys_gone")))
    last = F.max(F.coalesce("t", F.lit(NEVER)))
    return (refs.join(people.withColumnRenamed("id", "person"), "person", "left_semi").groupBy(F.col("person").alias("id"))
            .pivot("what", ["classes_gone", "keys_gone"]).agg(last))


def fold_requests(spark: SparkSession, requests: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Outcome rows, id fates and the times at which ids named rows, of all requests (see OUT_SCHEMA).

    They are written, as are the named ids, so that joins know how few they are and leave the
    large tables where they lie."""
    work_dir(spark)
    ship_package(spark)
    reqs = requests.where(F.col("target_table").isin(*TARGETS)).select(
        F.col("request_id").alias("rid"), F.col("target_table").alias("tgt"), "op",
        F.col("key_id").alias("a"), F.col("new_key_id").alias("b"))
    groups = tasks_for(reqs, reqs.count(), GROUP_REQUESTS)

    def fold(rows: DataFrame) -> DataFrame:
        dealt = rows.withColumn("dealt", F.pmod(F.xxhash64("component"), F.lit(groups))).repartition(groups, "tgt", "dealt")
        return write_and_read(spark, dealt.groupBy("tgt", "dealt").applyInPandas(_fold, OUT_SCHEMA), "folded")

    others = fold(_in_components(spark, reqs.where("tgt != 'person'"), tables, None))
    of_people = reqs.where("tgt = 'person'")
    people = write_and_read(spark, of_people.select(F.explode(F.array("a", "b")).alias("id")).where("id IS NOT NULL").distinct(),
                            "named-people")
    gone = write_and_read(spark, references_gone(others, people, tables), "references-gone")
    return others.unionByName(fold(_in_components(spark, of_people, tables, gone)))


def outcomes(folded: DataFrame) -> DataFrame:
    return folded.where(F.col("kind") == "outcome").select(F.col("rid").alias("request_id"), "outcome", "reason")


def _fates(folded: DataFrame, target: str, prefix: str) -> DataFrame:
    return (folded.where((F.col("kind") == "fate") & (F.col("tgt") == target))
            .select(F.col("a").alias(f"{prefix}_old"), F.col("b").alias(f"{prefix}_new"),
                    F.col("deleted").alias(f"{prefix}_gone"), F.col("rid").alias(f"{prefix}_rid")))


def _follow(df: DataFrame, column: str, fates: DataFrame, prefix: str, on_delete: str) -> DataFrame:
    """Carry the fates of ``column``'s parent into it: a moved value takes the
    new id; a deleted one makes the row go (cascade) or the value NULL."""
    f = fates.select(*[F.col(c).alias(c.replace(prefix, f"{prefix}_{column}")) for c in fates.columns])
    old, new, gone = (f"{prefix}_{column}_old", f"{prefix}_{column}_new", f"{prefix}_{column}_gone")
    joined = df.join(f, F.col(column) == F.col(old), "left")
    is_gone = F.coalesce(F.col(gone), F.lit(False))
    if on_delete == "cascade":
        joined = joined.where(~is_gone)
    value = F.when(is_gone, F.lit(None).cast("long")).when(F.col(old).isNotNull(), F.col(new)).otherwise(F.col(column))
    return joined.withColumn(f"_changed_{column}", F.col(old).isNotNull() & ~is_gone).withColumn(
        column, value).drop(old, new, gone)


def apply_fates(folded: DataFrame, tables: dict[str, DataFrame], lower_counters: bool = True) -> dict[str, DataFrame]:
    """All nine tables after the applied requests, counters lowered per deleted
    visit and per deleted comment (never below 0).

    Without ``lower_counters`` they stay as they are, for callers that count the rows anew;
    then each table is read for itself alone."""
    fates = {t: _fates(folded, t, "f") for t in TARGETS}
    out = {}
    for spec in D.DOMAIN_TABLES:
        df = tables[spec.name]
        if spec.name in TARGETS:
            df = _follow(df, "id", fates[spec.name], "f", "cascade")
        for fk in D.FOREIGN_KEYS:
            if fk.table == spec.name:
                df = _follow(df, fk.column, fates[fk.parent], "f",
                             "cascade" if fk.on_delete == "cascade" else "set_null")
        out[spec.name] = df.select(*spec.names)
    if not lower_counters:
        return out
    # Visits removed with a deleted person lower the counter of the class that their class
    # value named at that moment; a deleted comment lowers the counter of its author then.
    people_gone = fates["person"].where("f_gone").select(F.col("f_old").alias("id_person"), F.col("f_rid").alias("t"))
    visits = tables["visit"].join(people_gone, "id_person").select(F.col("id_master_class").alias("w"), "t")
    comments_gone = fates["comments"].where("f_gone").select(F.col("f_old").alias("id"), F.col("f_rid").alias("t"))
    comments = tables["comments"].join(comments_gone, "id").select(F.col("id_commentator").alias("w"), "t")
    out["master_class"] = _lower(out["master_class"], _lost(folded, "master_class", visits), "visitors_count")
    out["person"] = _lower(out["person"], _lost(folded, "person", comments), "comments_count")
    return out


def _lost(folded: DataFrame, target: str, events: DataFrame) -> DataFrame:
    """(id, k): how many of the events (w, t) meant each row of ``target`` that still exists at
    the end, by its final id; w is the value that named the row when request t was applied."""
    after = Window.partitionBy("w").orderBy("from_rid")
    segs = (folded.where((F.col("kind") == "seg") & (F.col("tgt") == target))
            .select(F.col("a").alias("w"), F.col("b").alias("row"), F.col("rid").alias("from_rid"))
            .withColumn("to_rid", F.lead("from_rid").over(after)))
    in_play = (events.join(segs, "w")
               .where((F.col("from_rid") < F.col("t")) & (F.col("to_rid").isNull() | (F.col("t") < F.col("to_rid"))))
               .where(F.col("row").isNotNull()).select("row"))
    elsewhere = events.join(segs.select("w").distinct(), "w", "left_anti").select(F.col("w").alias("row"))
    return (in_play.unionByName(elsewhere)
            .join(_fates(folded, target, "f"), F.col("row") == F.col("f_old"), "left")
            .where(~F.coalesce(F.col("f_gone"), F.lit(False)))
            .select(F.coalesce(F.col("f_new"), F.col("row")).alias("id"))
            .groupBy("id").agg(F.count(F.lit(1)).alias("k")))


def _lower(table: DataFrame, lost: DataFrame, column: str) -> DataFrame:
    """Lower ``column`` by k one step at a time, never below 0 (a value at or
    below 0 stays as it is)."""
    dtype = table.schema[column].dataType
    s = F.col(column)
    lowered = F.when(F.col("k").isNull() | s.isNull() | (s <= 0), s).otherwise(F.greatest(F.lit(0), s - F.col("k")))
    return table.join(lost, "id", "left").withColumn(column, lowered.cast(dtype)).select(*table.columns)


def moved_references(folded: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, n_changed) for every foreign-key column: values
    moved to a new id by the applied key changes, zero included."""
    parts = []
    for fk in D.FOREIGN_KEYS:
        f = _fates(folded, fk.parent, "f").where(~F.col("f_gone"))
        n = (tables[fk.table].select(fk.column).join(f, F.col(fk.column) == F.col("f_old"), "left_semi")
             .agg(F.count(F.lit(1)).alias("n_changed")))
        parts.append(n.select(F.lit(fk.table).alias("table_name"), F.lit(fk.column).alias("column_name"),
                              "n_changed"))
    return reduce(lambda a, b: a.unionByName(b), parts)
