"""Plain-Python models of the jobs, applied row by row, for checking results."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from relkit import domain as D


def load_rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def apply_requests(tables: dict[str, list[dict]], requests: list[dict], ops=("delete", "rekey")):
    """Apply requests one at a time to in-memory tables; returns the outcomes."""
    out = []
    refs = {t: [fk for fk in D.FOREIGN_KEYS if fk.parent == t] for t in ("person", "master_class", "comments")}

    def lower(row, col):
        if row[col] is not None and row[col] > 0:
            row[col] -= 1

    for r in sorted(requests, key=lambda r: r["request_id"]):
        if r["op"] not in ops:
            continue
        t, key, new = r["target_table"], r["key_id"], r["new_key_id"]
        ids = {row["id"] for row in tables[t]}
        if key not in ids:
            out.append((r["request_id"], "rejected", "not_found"))
            continue
        if r["op"] == "rekey":
            if new in ids:
                out.append((r["request_id"], "rejected", "key_exists"))
                continue
            for row in tables[t]:
                if row["id"] == key:
                    row["id"] = new
            for fk in refs[t]:
                for row in tables[fk.table]:
                    if row[fk.column] == key:
                        row[fk.column] = new
            out.append((r["request_id"], "applied", None))
            continue
        if t == "person":
            if any(key in (m["id_creater"], m["id_lector"]) for m in tables["master_class"]):
                out.append((r["request_id"], "rejected", "restricted"))
                continue
            if (any(key in (x["id_evaluator_person"], x["id_evaluated_person"]) for x in tables["rating_evaluation"])
                    or any(x["id_person"] == key for x in tables["person_comment"])):
                out.append((r["request_id"], "rejected", "null_key"))
                continue
            classes = {m["id"]: m for m in tables["master_class"]}
            kept = []
            for v in tables["visit"]:
                if v["id_person"] == key:
                    if v["id_master_class"] in classes:
                        lower(classes[v["id_master_class"]], "visitors_count")
                else:
                    kept.append(v)
            tables["visit"] = kept
            for table, col in (("like_to_master_class", "id_evaluator_person"), ("comments", "id_commentator"),
                               ("messages", "id_sender"), ("messages", "id_recipient")):
                for row in tables[table]:
                    if row[col] == key:
                        row[col] = None
        elif t == "master_class":
            tables["visit"] = [v for v in tables["visit"] if v["id_master_class"] != key]
            tables["master_class_comment"] = [x for x in tables["master_class_comment"] if x["id_master_class"] != key]
            for row in tables["like_to_master_class"]:
                if row["id_master_class"] == key:
                    row["id_master_class"] = None
        else:
            gone = [c for c in tables["comments"] if c["id"] == key]
            people = {p["id"]: p for p in tables["person"]}
            for c in gone:
                if c["id_commentator"] in people:
                    lower(people[c["id_commentator"]], "comments_count")
            for table in ("person_comment", "master_class_comment"):
                tables[table] = [x for x in tables[table] if x["id_comment"] != key]
        tables[t] = [row for row in tables[t] if row["id"] != key]
        out.append((r["request_id"], "applied", None))
    return out


def op_of(value):
    return None if value is None else value.strip(" ").upper()


def ordered_log(rows: list[dict]) -> list[dict]:
    """Log rows in ascending seq, one per seq."""
    seen, out = set(), []
    for r in sorted(rows, key=lambda r: r["seq"]):
        if r["seq"] not in seen:
            seen.add(r["seq"])
            out.append(r)
    return out


def fold_counters(parents: list[dict], stored: str, log: list[dict], key: str) -> dict:
    """Counter per parent id after applying the log one change at a time."""
    value = {p["id"]: (p[stored] if p[stored] is not None else 0) for p in parents}
    for r in ordered_log(log):
        k, op = r[key], op_of(r["op"])
        if k not in value:
            continue
        if op == "INSERT":
            value[k] += 1
        elif op == "DELETE" and value[k] > 0:
            value[k] -= 1
    return value


def fold_visit_pairs(visit, log, class_ids, person_ids) -> dict:
    """Row count per (class, person) pair after the subscribe/unsubscribe log."""
    m: dict = {}
    for v in visit:
        pair = (v["id_master_class"], v["id_person"])
        m[pair] = m.get(pair, 0) + 1
    for r in ordered_log(log):
        pair, op = (r["id_master_class"], r["id_person"]), op_of(r["op"])
        if op == "INSERT":
            if (pair[0] is not None and pair[0] not in class_ids) or (pair[1] is not None and pair[1] not in person_ids):
                continue
            m[pair] = m.get(pair, 0) + 1
        elif op == "DELETE" and m.get(pair, 0) > 0:
            m[pair] -= 1
    return {p: n for p, n in m.items() if n > 0}


def fold_comments(comments, log, person_ids, last_id: int) -> dict:
    """(author, text) per comment id after the insert and delete log."""
    kept = {r["id"]: (r["id_commentator"], r["comment_text"]) for r in comments}
    for r in ordered_log(log):
        op, text = op_of(r["op"]), r["comment_text"]
        if op == "INSERT":
            if text is None or too_long(text, 300) or (r["id_commentator"] not in person_ids | {None}):
                continue
            last_id += 1
            kept[last_id] = (r["id_commentator"], cut(text, 300))
        elif op == "DELETE":
            kept.pop(r["id"], None)
    return kept


import datetime as _dt
import re as _re

_TS = _re.compile(r"([0-9]{4}|[0-9]{5})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?")


def parse_ts(text):
    m = _TS.fullmatch(text) if text is not None else None
    if not m:
        return None
    year = m.group(1)
    if len(year) == 5:
        year = year[0] + year[2:]
    try:
        return _dt.datetime(int(year), int(m.group(2)), int(m.group(3)), int(m.group(4)), int(m.group(5)),
                            int(m.group(6) or 0))
    except ValueError:
        return None


def too_long(v, limit):
    return v is not None and len(v) > limit and len(v.rstrip(" ")) > limit


def cut(v, limit):
    return v[:limit] if v is not None and len(v) > limit else v


def model_load_person(rows):
    spec = D.PERSON
    accepted, logins, emails = [], set(), set()
    for r in sorted(rows, key=lambda r: r["id"]):
        if any(r[c.name] is None for c in spec.columns if c.required and c.name != "id"):
            continue
        if any(too_long(r[c.name], c.max_len) for c in spec.columns if c.max_len):
            continue
        r = dict(r)
        for c in spec.columns:
            if c.max_len:
                r[c.name] = cut(r[c.name], c.max_len)
        if r["login"] in logins or r["email"] in emails:
            continue
        logins.add(r["login"])
        emails.add(r["email"])
        r["photo"] = r["photo"] if r["photo"] is not None else "empty.jpg"
        r["comments_count"] = r["comments_count"] if r["comments_count"] is not None else 0
        accepted.append(r)
    return accepted
