"""The service's declared tables: columns, types, lengths, defaults, keys and references.

The rules are declared by the service but not enforced in the raw extracts;
the check and load jobs in :mod:`relkit.operators` find and handle breaches.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (BooleanType, DataType, DateType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampNTZType)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: DataType
    required: bool = False          # NOT NULL
    max_len: int | None = None      # VARCHAR(n), in Unicode characters
    default: object = None          # value filled in when not given
    has_default: bool = False


@dataclass(frozen=True)
class ForeignKey:
    table: str
    column: str
    parent: str
    parent_column: str = "id"
    on_delete: str = "restrict"     # restrict | cascade | set_null


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    json_columns: tuple[str, ...] = ()
    key_columns: tuple[str, ...] = field(default=())   # columns shown in a row key

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c.name, c.dtype, True) for c in self.columns])

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]


S, L, I = StringType(), LongType(), IntegerType()
PRICE = DecimalType(18, 2)

PERSON = Table("person", (
    Column("id", L, required=True),
    Column("education", S, max_len=100),
    Column("cv", S, required=True, max_len=300),
    Column("name", S, required=True, max_len=70),
    Column("sername", S, required=True, max_len=70),
    Column("login", S, required=True, max_len=70),
    Column("password", S, required=True, max_len=255),
    Column("telephone", S, max_len=13),
    Column("birthday", DateType()),
    Column("email", S, required=True, max_len=30),
    Column("photo", S, max_len=255, default="empty.jpg", has_default=True),
    Column("comments_count", I, default=0, has_default=True),
    Column("description_info", S, required=True),
), primary_key=("id",), unique=(("login",), ("email",)), key_columns=("id",))

# start and finish arrive as text and are parsed on load (see relkit.functions.temporal).
MASTER_CLASS = Table("master_class", (
    Column("id", L, required=True),
    Column("subject", S, required=True, max_len=70),
    Column("id_creater", L),
    Column("helper_firms", S, max_len=100),
    Column("id_lector", L),
    Column("start", S, required=True),
    Column("finish", S, required=True),
    Column("spend", BooleanType(), default=False, has_default=True),
    Column("place", S),
    Column("price", PRICE, default=0, has_default=True),
    Column("visitors_count", I, default=0, has_default=True),
), primary_key=("id",), json_columns=("place",), key_columns=("id",))

VISIT = Table("visit", (
    Column("adress", S),
    Column("id_master_class", L),
    Column("id_person", L),
), json_columns=("adress",), key_columns=("id_master_class", "id_person"))

LIKE = Table("like_to_master_class", (
    Column("id_evaluator_person", L),
    Column("id_master_class", L),
), unique=(("id_evaluator_person", "id_master_class"),),
    key_columns=("id_evaluator_person", "id_master_class"))

RATING = Table("rating_evaluation", (
    Column("type_duty", S, required=True),
    Column("id_evaluator_person", L, required=True),
    Column("id_evaluated_person", L, required=True),
    Column("count", I),
), primary_key=("type_duty", "id_evaluator_person", "id_evaluated_person"),
    key_columns=("type_duty", "id_evaluator_person", "id_evaluated_person"))

COMMENTS = Table("comments", (
    Column("id", L, required=True),
    Column("id_commentator", L),
    Column("comment_text", S, required=True, max_len=300),
), primary_key=("id",), key_columns=("id",))

PERSON_COMMENT = Table("person_comment", (
    Column("id_person", L, required=True),
    Column("id_comment", L, required=True),
), primary_key=("id_person", "id_comment"), key_columns=("id_person", "id_comment"))

MASTER_CLASS_COMMENT = Table("master_class_comment", (
    Column("id_master_class", L, required=True),
    Column("id_comment", L, required=True),
), primary_key=("id_master_class", "id_comment"), key_columns=("id_master_class", "id_comment"))

MESSAGES = Table("messages", (
    Column("id_sender", L),
    Column("id_recipient", L),
    Column("date_of_sending", TimestampNTZType(), required=True),
    Column("message_text", S, required=True, max_len=300),
), key_columns=("id_sender", "id_recipient", "date_of_sending"))

VISIT_CHANGES = Table("visit_changes", (
    Column("seq", L), Column("ts", TimestampNTZType()), Column("op", S),
    Column("id_master_class", L), Column("id_person", L),
))

COMMENT_CHANGES = Table("comment_changes", (
    Column("seq", L), Column("ts", TimestampNTZType()), Column("op", S),
    Column("id", L), Column("id_commentator", L), Column("comment_text", S),
))

CHANGE_REQUESTS = Table("change_requests", (
    Column("request_id", L), Column("requested_at", TimestampNTZType()),
    Column("target_table", S), Column("op", S), Column("key_id", L), Column("new_key_id", L),
))

DOMAIN_TABLES: tuple[Table, ...] = (PERSON, MASTER_CLASS, VISIT, LIKE, RATING, COMMENTS,
                                   PERSON_COMMENT, MASTER_CLASS_COMMENT, MESSAGES)
LOG_TABLES: tuple[Table, ...] = (VISIT_CHANGES, COMMENT_CHANGES, CHANGE_REQUESTS)
TABLES: dict[str, Table] = {t.name: t for t in DOMAIN_TABLES + LOG_TABLES}

# Allowed values of rating_evaluation.type_duty.
DUTIES = ("lector", "organizer")
STARS_MIN, STARS_MAX = 1, 5

# Every foreign key of the domain, with its action when the parent row is deleted.
# All of them follow a parent's key change (ON UPDATE CASCADE).
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("master_class", "id_creater", "person", on_delete="restrict"),
    ForeignKey("master_class", "id_lector", "person", on_delete="restrict"),
    ForeignKey("visit", "id_master_class", "master_class", on_delete="cascade"),
    ForeignKey("visit", "id_person", "person", on_delete="cascade"),
    ForeignKey("like_to_master_class", "id_evaluator_person", "person", on_delete="set_null"),
    ForeignKey("like_to_master_class", "id_master_class", "master_class", on_delete="set_null"),
    ForeignKey("rating_evaluation", "id_evaluator_person", "person", on_delete="set_null"),
    ForeignKey("rating_evaluation", "id_evaluated_person", "person", on_delete="set_null"),
    ForeignKey("comments", "id_commentator", "person", on_delete="set_null"),
    ForeignKey("person_comment", "id_person", "person", on_delete="set_null"),
    ForeignKey("person_comment", "id_comment", "comments", on_delete="cascade"),
    ForeignKey("master_class_comment", "id_master_class", "master_class", on_delete="cascade"),
    ForeignKey("master_class_comment", "id_comment", "comments", on_delete="cascade"),
    ForeignKey("messages", "id_sender", "person", on_delete="set_null"),
    ForeignKey("messages", "id_recipient", "person", on_delete="set_null"),
)


def references_to(parent: str) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.parent == parent]
