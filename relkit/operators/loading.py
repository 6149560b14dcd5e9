"""Validated loading of raw tables: declared types, rules, defaults and references.

Each load returns ``(accepted, quarantine)``: the rows that enter the loaded
table and the rejected rows with every rule they break (``rules``: an array of
'not_null:C', 'length:C', 'unique:C', 'enum:C', 'check:C', 'json:C',
'parse:C', 'foreign_key:C').  References are checked against the rows the
parent's load accepted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit import domain as D
from relkit.functions import json as J
from relkit.functions.temporal import parse_minute_timestamp
from relkit.functions.text import breaks_length, cut_to_length
from relkit.operators.refs import flag_known
from relkit.session import work_dir
from relkit.sources.store import write_and_read


def _rules(pairs: list[tuple[str, Column]]) -> Column:
    """Array of the names of broken rules (empty when the row is clean)."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]), lambda x: x.isNotNull())


def _known(df: DataFrame, col: str, parent_ids: DataFrame, flag: str) -> DataFrame:
    return flag_known(df, col, parent_ids, flag)


def _ref_rule(col: str, flag: str) -> tuple[str, Column]:
    return (f"foreign_key:{col}", F.col(col).isNotNull() & ~F.col(flag))


def _length_rules(spec: D.Table) -> list[tuple[str, Column]]:
    return [(f"length:{c.name}", breaks_length(c.name, c.max_len)) for c in spec.columns if c.max_len]


def _cut_all(df: DataFrame, spec: D.Table) -> DataFrame:
    return df.withColumns({c.name: cut_to_length(c.name, c.max_len) for c in spec.columns if c.max_len})


def _split(df: DataFrame, rules: list[tuple[str, Column]], columns: list[str]):
    """Rows that break none of the rules, and the others with those they break.  The names of
    the rules are put together for the others only."""
    broken = reduce(Column.__or__, [F.coalesce(cond, F.lit(False)) for _, cond in rules])
    return df.where(~broken).select(*columns), df.where(broken).withColumn("rules", _rules(rules)).select(*columns, "rules")


# ---- person: first come, first served on login and email ------------------------------

def _greedy_unique(spark: SparkSession, cand: DataFrame, keys: list[str]) -> DataFrame:
    """(id, ok) with ok true for the accepted rows, taking the candidates in ascending
    id: a row is accepted unless an already accepted row has the same value in
    one of ``keys``.

    Rounds of group minima: a row is refused once an earlier row sharing a key
    value is accepted, and accepted once it is the smallest open id in every
    group it belongs to.  Each round decides at least the smallest open row and
    hands only open and newly accepted rows to the next; rows with unique
    values are decided in the first round.  Grouped minima are combined
    map-side, so one hot value does not land in a single task."""
    work_dir(spark)
    state = cand.select("id", *keys, F.lit(False).alias("ok"))
    accepted, rounds = None, 0
    while True:
        judged, refused, first = state, F.lit(False), F.lit(True)
        for i, k in enumerate(keys):
            groups = (state.where(F.col(k).isNotNull()).groupBy(k)
                      .agg(F.min(F.when(F.col("ok"), F.col("id"))).alias(f"_in{i}"), F.min("id").alias(f"_first{i}")))
            judged = judged.join(groups, k, "left")
            refused = refused | F.coalesce(F.col(f"_in{i}") < F.col("id"), F.lit(False))
            first = first & F.coalesce(F.col(f"_first{i}") == F.col("id"), F.lit(True))
        state = judged.where(~F.col("ok") & ~refused).select("id", *keys, first.alias("ok")).checkpoint(eager=True)
        new = state.where("ok").select("id", "ok")
        accepted, rounds = new if accepted is None else accepted.unionByName(new), rounds + 1
        if rounds % 16 == 0:
            accepted = accepted.checkpoint(eager=True)  # keeps the plan short
        if state.where(~F.col("ok")).isEmpty():
            return accepted


def load_person(spark: SparkSession, person: DataFrame):
    """Refused people are found from ids, logins and emails alone and written, so that the wide
    rows are matched against few ids where they lie."""
    spec = D.PERSON
    checks = [(f"not_null:{c.name}", F.col(c.name).isNull())
              for c in spec.columns if c.required and c.name != "id"] + _length_rules(spec)
    cut = _cut_all(person.withColumn("_row_rules", _rules(checks)), spec)
    clean = F.size("_row_rules") == 0
    names = cut.select("id", "login", "email", "_row_rules")
    # Only rows that share a login or an email have to be decided one after another.
    cand, shared = names.where(clean).drop("_row_rules"), {}
    for k in ("login", "email"):
        repeated = cand.where(F.col(k).isNotNull()).groupBy(k).agg(F.count("*").alias("n")).where("n > 1").select(k)
        shared[k] = write_and_read(spark, repeated.withColumn(f"_{k}", F.lit(True)), f"shared-{k}")
    rivals = (cand.join(shared["login"], "login", "left").join(shared["email"], "email", "left")
              .where("_login OR _email").select("id", "login", "email"))
    rivals = write_and_read(spark, rivals, "rivals")
    late = rivals.join(_greedy_unique(spark, rivals, ["login", "email"]).select("id"), "id", "left_anti").where("id IS NOT NULL")
    late = write_and_read(spark, late.withColumn("_row_rules", F.array().cast("array<string>")), "late-people")
    refused = write_and_read(spark, names.where(~clean).unionByName(late), "refused-people")
    # A refused row breaks 'unique' on whichever value an earlier accepted row holds.
    winners, rules = cand.join(late.select("id"), "id", "left_anti"), [F.col("_row_rules")]
    for k in ("login", "email"):
        first = winners.join(refused.select(k), k, "left_semi").groupBy(k).agg(F.min("id").alias(f"_{k}_id"))
        refused = refused.join(first, k, "left")
        rules.append(F.when(F.col(f"_{k}_id") < F.col("id"), F.array(F.lit(f"unique:{k}"))).otherwise(F.array().cast("array<string>")))
    refused = write_and_read(spark, refused.select("id", F.concat(*rules).alias("rules")), "refused-people-rules")
    accepted = cut.where(clean).join(late.select("id"), "id", "left_anti").withColumns({
        "photo": F.coalesce(F.col("photo"), F.lit("empty.jpg")),
        "comments_count": F.coalesce(F.col("comments_count"), F.lit(0)),
    })
    return accepted.select(*spec.names), person.select(*spec.names).join(refused, "id")  # rejected rows as they came


def load_master_class(master_class: DataFrame, people: DataFrame):
    """Classes are judged once and written with their times and the rules they break, as reading
    times and place documents takes far longer than writing them."""
    spec = D.MASTER_CLASS
    df = _known(_known(master_class, "id_creater", people, "_c_ok"), "id_lector", people, "_l_ok")
    start, finish = parse_minute_timestamp("start"), parse_minute_timestamp("finish")
    df = df.withColumn("_start", start).withColumn("_finish", finish)
    rules = [
        ("not_null:subject", F.col("subject").isNull()),
        ("not_null:start", F.col("start").isNull()),
        ("not_null:finish", F.col("finish").isNull()),
        ("parse:start", F.col("start").isNotNull() & F.col("_start").isNull()),
        ("parse:finish", F.col("finish").isNotNull() & F.col("_finish").isNull()),
        *_length_rules(spec),
        ("check:finish", F.coalesce(F.col("_finish") < F.col("_start"), F.lit(False))),
        ("check:price", F.coalesce(F.col("price"), F.lit(0)) < 0),
        ("check:visitors_count", F.coalesce(F.col("visitors_count"), F.lit(0)) < 0),
        ("json:place", F.col("place").isNotNull() & ~J.well_formed("place")),
        _ref_rule("id_creater", "_c_ok"),
        _ref_rule("id_lector", "_l_ok"),
    ]
    judged = write_and_read(master_class.sparkSession, df.select(*spec.names, "_start", "_finish", _rules(rules).alias("rules")),
                            "judged-classes")
    accepted = (_cut_all(judged.where(F.size("rules") == 0), spec).withColumn("start", F.col("_start"))
                .withColumn("finish", F.col("_finish")).select(*spec.names))
    return apply_defaults(accepted, spec), judged.where(F.size("rules") > 0).select(*spec.names, "rules")


def load_comments(comments: DataFrame, people: DataFrame):
    spec = D.COMMENTS
    df = _known(comments, "id_commentator", people, "_a_ok")
    rules = [("not_null:comment_text", F.col("comment_text").isNull()),
             *_length_rules(spec), _ref_rule("id_commentator", "_a_ok")]
    accepted, quarantine = _split(df, rules, spec.names)
    return _cut_all(accepted, spec), quarantine


def load_visit(visit: DataFrame, classes: DataFrame, people: DataFrame):
    df = _known(_known(visit, "id_master_class", classes, "_c_ok"), "id_person", people, "_p_ok")
    rules = [_ref_rule("id_master_class", "_c_ok"), _ref_rule("id_person", "_p_ok"),
             ("json:adress", F.col("adress").isNotNull() & ~J.well_formed("adress"))]
    return _split(df, rules, D.VISIT.names)


def load_like_to_master_class(likes: DataFrame, classes: DataFrame, people: DataFrame):
    """Valid likes; a complete pair is kept once, rows with a NULL part each
    stay.  Surplus repeats go to quarantine with rule 'unique:...'."""
    df = _known(_known(likes, "id_evaluator_person", people, "_p_ok"), "id_master_class", classes, "_c_ok")
    rules = [_ref_rule("id_evaluator_person", "_p_ok"), _ref_rule("id_master_class", "_c_ok")]
    valid, rejected = _split(df, rules, D.LIKE.names)
    complete = F.col("id_evaluator_person").isNotNull() & F.col("id_master_class").isNotNull()
    pairs = valid.where(complete).groupBy(*D.LIKE.names).agg(F.count(F.lit(1)).alias("_n"))
    accepted = pairs.select(*D.LIKE.names).unionByName(valid.where(~complete))
    surplus = (pairs.where(F.col("_n") > 1)
               .select(*D.LIKE.names, F.explode(F.sequence(F.lit(2), F.col("_n").cast("int"))).alias("_i"))
               .select(*D.LIKE.names, F.array(F.lit("unique:id_evaluator_person+id_master_class")).alias("rules")))
    return accepted, rejected.unionByName(surplus)


def load_rating_evaluation(rating: DataFrame, people: DataFrame):
    """Valid ratings, exact repeats collapsed; a key held by two different
    valid rows is ambiguous and all its rows are rejected."""
    df = (_known(_known(rating, "id_evaluator_person", people, "_e_ok"), "id_evaluated_person", people, "_d_ok"))
    rules = [
        ("not_null:type_duty", F.col("type_duty").isNull()),
        ("enum:type_duty", F.col("type_duty").isNotNull() & ~F.col("type_duty").isin(*D.DUTIES)),
        ("not_null:id_evaluator_person", F.col("id_evaluator_person").isNull()),
        ("not_null:id_evaluated_person", F.col("id_evaluated_person").isNull()),
        _ref_rule("id_evaluator_person", "_e_ok"), _ref_rule("id_evaluated_person", "_d_ok"),
        ("check:count", F.coalesce(~F.col("count").between(D.STARS_MIN, D.STARS_MAX), F.lit(False))),
    ]
    valid, rejected = _split(df, rules, D.RATING.names)
    key = list(D.RATING.primary_key)
    copies = valid.groupBy(*D.RATING.names).agg(F.count(F.lit(1)).alias("_n"))
    distinct_rows = copies.select(*D.RATING.names)
    per_key = distinct_rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_versions"))
    accepted = distinct_rows.join(per_key.where(F.col("_versions") == 1).select(*key), key, "left_semi")
    ambiguous = (valid.join(per_key.where(F.col("_versions") > 1).select(*key), key, "left_semi")
                 .withColumn("rules", F.array(F.lit("unique:" + "+".join(key)))))
    surplus = (copies.where(F.col("_n") > 1).join(per_key.where(F.col("_versions") == 1).select(*key), key, "left_semi")
               .withColumn("_i", F.explode(F.sequence(F.lit(2), F.col("_n").cast("int"))))
               .select(*D.RATING.names, F.array(F.lit("unique:" + "+".join(key))).alias("rules")))
    return accepted, rejected.unionByName(ambiguous).unionByName(surplus)


def load_comment_links(person_comment: DataFrame, master_class_comment: DataFrame,
                       people: DataFrame, classes: DataFrame, comments: DataFrame):
    """Valid link pairs, repeats collapsed.  Returns (person_comment,
    master_class_comment, quarantine)."""
    def one(df, target_col, targets, table):
        marked = _known(_known(df, target_col, targets, "_t_ok"), "id_comment", comments, "_k_ok")
        rules = [(f"not_null:{target_col}", F.col(target_col).isNull()),
                 ("not_null:id_comment", F.col("id_comment").isNull()),
                 _ref_rule(target_col, "_t_ok"), _ref_rule("id_comment", "_k_ok")]
        valid, rejected = _split(marked, rules, [target_col, "id_comment"])
        pairs = valid.groupBy(target_col, "id_comment").agg(F.count(F.lit(1)).alias("_n"))
        surplus = (pairs.where(F.col("_n") > 1)
                   .select(target_col, "id_comment", F.explode(F.sequence(F.lit(2), F.col("_n").cast("int"))).alias("_i"))
                   .select(target_col, "id_comment", F.array(F.lit(f"unique:{target_col}+id_comment")).alias("rules")))
        bad = rejected.unionByName(surplus).select(
            F.lit(table).alias("table_name"), F.col(target_col).alias("id_target"), "id_comment", "rules")
        return pairs.select(target_col, "id_comment"), bad
    pc, pc_bad = one(person_comment, "id_person", people, "person_comment")
    mcc, mcc_bad = one(master_class_comment, "id_master_class", classes, "master_class_comment")
    return pc, mcc, pc_bad.unionByName(mcc_bad)


def load_messages(messages: DataFrame, people: DataFrame):
    spec = D.MESSAGES
    df = _known(_known(messages, "id_sender", people, "_s_ok"), "id_recipient", people, "_r_ok")
    rules = [("not_null:message_text", F.col("message_text").isNull()),
             ("not_null:date_of_sending", F.col("date_of_sending").isNull()),
             *_length_rules(spec), _ref_rule("id_sender", "_s_ok"), _ref_rule("id_recipient", "_r_ok")]
    accepted, quarantine = _split(df, rules, spec.names)
    return _cut_all(accepted, spec), quarantine


# ---- defaults and literal rows ---------------------------------------------------------

def apply_defaults(df: DataFrame, spec: D.Table) -> DataFrame:
    """Fill the declared defaults where a value was not given (NULL in a raw
    extract); given values, even invalid ones, are kept."""
    return df.withColumns({c.name: F.coalesce(F.col(c.name), F.lit(c.default).cast(c.dtype))
                           for c in spec.columns if c.has_default and c.name in df.columns})


class _Default:
    """The DEFAULT marker in literal rows."""

    def __repr__(self):
        return "DEFAULT"


DEFAULT = _Default()


def literal_rows(spark: SparkSession, spec: D.Table, columns: list[str], rows: list[tuple],
                 first_id: int) -> DataFrame:
    """Rows written under a column list (values, NULL as None, or DEFAULT),
    typed by the declared schema, with declared defaults for unlisted columns
    and DEFAULT values and ids first_id, first_id + 1, ... in literal order.

    The literal rows are the statement's own text, so they are small by nature;
    they become one DataFrame via ``createDataFrame``."""
    unknown = [c for c in columns if c not in spec.names or c == "id"]
    if unknown:
        raise ValueError(f"not insertable columns of {spec.name}: {unknown}")
    data = []
    for i, row in enumerate(rows):
        if len(row) != len(columns):
            raise ValueError(f"row {i} has {len(row)} values for {len(columns)} columns")
        values = dict(zip(columns, row))
        out = [i]
        for c in spec.columns:
            if c.name == "id":
                continue
            v = values.get(c.name, DEFAULT)
            is_default = v is DEFAULT
            out += [None if is_default else (None if v is None else str(v)), is_default]
        data.append(tuple(out))
    fields = ["_pos int"]
    for c in spec.columns:
        if c.name != "id":
            fields += [f"`{c.name}` string", f"`_d_{c.name}` boolean"]
    raw = spark.createDataFrame(data, ", ".join(fields))
    exprs = [(F.lit(int(first_id)) + F.col("_pos")).cast("long").alias("id")]
    for c in spec.columns:
        if c.name == "id":
            continue
        default = F.lit(c.default).cast(c.dtype) if c.has_default else F.lit(None).cast(c.dtype)
        exprs.append(F.when(F.col(f"_d_{c.name}"), default).otherwise(F.col(c.name).cast(c.dtype)).alias(c.name))
    return raw.select(*exprs)
