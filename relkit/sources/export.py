"""XML and CSV sinks that round-trip every value exactly.

Both write one file per task, so nothing is collected to the driver, into a
new folder that is never the one being read.  Columns are told apart by their
position, so a query may return the same name more than once.  Arrays, maps and
structs are written as JSON, binary values as base64.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, DataType, MapType, StringType, StructField, StructType,
                               VariantType)

from relkit.sources.store import new_path

XSI_NS = "http://www.w3.org/2001/XMLSchema-instance"
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _numbered(df: DataFrame) -> tuple[DataFrame, list[Column]]:
    """df with its columns named by position, and each of them as text."""
    df = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    return df, [to_text(F.col(f.name), f.dataType) for f in df.schema.fields]


def to_text(value: Column, kind: DataType) -> Column:
    if isinstance(kind, (ArrayType, MapType, StructType, VariantType)):
        return F.to_json(value, JSON_OPTIONS)
    return F.base64(value) if isinstance(kind, BinaryType) else value.cast("string")


def from_text(text: Column, kind: DataType) -> Column:
    if isinstance(kind, VariantType):
        return F.parse_json(text)
    if isinstance(kind, (ArrayType, MapType, StructType)):
        return F.from_json(text, kind, JSON_OPTIONS)
    return F.unbase64(text) if isinstance(kind, BinaryType) else text.cast(kind)


# ---- XML ------------------------------------------------------------------------------

NOT_IN_XML = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"


def _column(name: str) -> Column:
    """A column by its exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def element_name(column: str) -> str:
    """A column name as an XML name: characters that may not stand there become _xHHHH_,
    as SQL/XML writes them."""
    return re.sub(r"_(?=x)|^(?=[xX][mM][lL])[xX]|^[^A-Za-z_]|[^A-Za-z0-9_.-]", lambda m: f"_x{ord(m[0]):04X}_", column)


def _elements(columns: list[str]) -> dict[str, list[int]]:
    """The positions of the columns that each element name stands for; names that differ
    in case only share one, as Spark does not tell them apart."""
    names, places = {}, {}
    for i, column in enumerate(columns):
        name = element_name(column)
        places.setdefault(names.setdefault(name.lower(), name), []).append(i)
    return places


TEXT_ELEMENT = StructType([StructField(n, StringType()) for n in ("_VALUE", "@blank", "@xsi:nil", "@base64")])


def _text_element(t: Column) -> Column:
    coded = t.rlike(NOT_IN_XML)
    return F.struct(F.when(t.isNull(), F.lit(True)).alias("@xsi:nil"), F.when(coded, F.lit(True)).alias("@base64"),
                    F.when(t.rlike(r"\A\s+\z") & ~coded, t).alias("@blank"),
                    F.when(coded, F.base64(F.encode(t, "UTF-8"))).otherwise(t).alias("_VALUE"))


def _marked(element: Column, name: str) -> Column:
    return F.coalesce(F.lower(element[name]) == "true", F.lit(False))


def _element_value(element: Column, kind: DataType) -> Column:
    text = F.coalesce(element["@blank"], element["_VALUE"], F.lit(""))
    text = F.when(_marked(element, "@base64"), F.decode(F.unbase64(text), "UTF-8")).otherwise(text)
    return from_text(F.when(~_marked(element, "@xsi:nil"), text), kind)


def _write_xml(elements: DataFrame, path: str, root_tag: str, row_tag: str) -> None:
    (elements.write.format("xml")
     .option("rootTag", f'{root_tag} xmlns:xsi="{XSI_NS}"')
     .option("rowTag", row_tag)
     .option("attributePrefix", "@")
     .option("validateName", "false")
     .option("nullValue", None)
     .mode("errorifexists").save(path))


def _load_xml(spark: SparkSession, path: str, wire: StructType, row_tag: str) -> DataFrame:
    return (spark.read.format("xml").option("rowTag", row_tag).option("ignoreSurroundingSpaces", "false")
            .option("ignoreNamespace", "false").option("valueTag", "_VALUE").option("attributePrefix", "@")
            .schema(wire).load(path))


def export_xml(spark: SparkSession, df: DataFrame, path: str | None = None,
               root_tag: str = "table", row_tag: str = "row") -> str:
    """Write ``df`` as XML: ``<table>`` of ``<row>`` elements, one child per
    column; NULL is an empty element with ``xsi:nil="true"``.  Markup is
    escaped, and surrounding spaces and newlines are kept.  Readers may skip text
    made only of white space, so such an element repeats it in the attribute
    ``blank``.  Text with characters that XML cannot hold, such as most control
    characters, is written in base64 and marked ``base64="true"``.  Columns of the
    same name become elements of the same name, in their order."""
    path = path or new_path(spark, "xml")
    columns, (df, texts) = df.columns, _numbered(df)

    children = [(_text_element(texts[at[0]]) if len(at) == 1 else F.array(*[_text_element(texts[i]) for i in at])).alias(name)
                for name, at in _elements(columns).items()]
    _write_xml(df.select(*children), path, root_tag, row_tag)
    return path


def read_xml(spark: SparkSession, path: str, schema: StructType, row_tag: str = "row") -> DataFrame:
    """Read an export back with the given names and types: a nil element is NULL, an
    empty element without the nil attribute is the empty string."""
    places = _elements(schema.names)
    wire = StructType([StructField(name, TEXT_ELEMENT if len(at) == 1 else ArrayType(TEXT_ELEMENT)) for name, at in places.items()])
    elements = {at: _column(name)[n] if len(places[name]) > 1 else _column(name)
                for name in places for n, at in enumerate(places[name])}
    return _load_xml(spark, path, wire, row_tag).select(
        *[_element_value(elements[i], f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])


# ---- nested XML -----------------------------------------------------------------------

ITEM = "item"


def _nested_element(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        parts = [F.when(value.isNotNull(), _nested_element(value[f.name], f.dataType)).alias(element_name(f.name)) for f in kind]
    elif isinstance(kind, ArrayType):
        parts = [F.transform(value, lambda item: _nested_element(item, kind.elementType)).alias(ITEM)]
    else:
        return _text_element(to_text(value, kind))
    return F.struct(F.when(value.isNull(), F.lit(True)).alias("@xsi:nil"), *parts)


def _nested_wire(kind: DataType) -> StructType:
    if isinstance(kind, StructType):
        parts = [StructField(element_name(f.name), _nested_wire(f.dataType)) for f in kind]
    elif isinstance(kind, ArrayType):
        parts = [StructField(ITEM, ArrayType(_nested_wire(kind.elementType)))]
    else:
        return TEXT_ELEMENT
    return StructType([StructField("@xsi:nil", StringType()), *parts])


def _nested_value(element: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        value = F.struct(*[_nested_value(element[element_name(f.name)], f.dataType).alias(f.name) for f in kind])
    elif isinstance(kind, ArrayType):
        items = F.transform(element[ITEM], lambda item: _nested_value(item, kind.elementType))
        value = F.coalesce(items, F.array().cast(kind))
    else:
        return _element_value(element, kind)
    return F.when(~_marked(element, "@xsi:nil"), value)


def export_nested_xml(spark: SparkSession, df: DataFrame, path: str | None = None,
                      root_tag: str = "table", row_tag: str = "row") -> str:
    """Write ``df`` as XML like :func:`export_xml`, but with structs as nested elements and
    arrays as lists of ``<item>``.  The names within one struct must differ, and no field
    may be called like ``row_tag``."""
    path = path or new_path(spark, "xml")
    _write_xml(df.select(*[_nested_element(_column(f.name), f.dataType).alias(element_name(f.name)) for f in df.schema]),
               path, root_tag, row_tag)
    return path


def read_nested_xml(spark: SparkSession, path: str, schema: StructType, row_tag: str = "row") -> DataFrame:
    """Read a nested export back with the given schema."""
    wire = StructType([StructField(element_name(f.name), _nested_wire(f.dataType)) for f in schema])
    return _load_xml(spark, path, wire, row_tag).select(
        *[_nested_value(_column(element_name(f.name)), f.dataType).alias(f.name) for f in schema])


# ---- CSV ------------------------------------------------------------------------------

def csv_field(text: Column) -> Column:
    """One CSV field: NULL is empty and unquoted; a value with a comma, quote,
    CR/LF or leading or trailing space, and the empty string, are quoted with
    inner quotes doubled; anything else is written as is."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    needs = text.rlike('[,"\\r\\n]|^ | $|^$')
    return F.when(text.isNull(), F.lit("")).when(needs, quoted).otherwise(text)


def export_csv(spark: SparkSession, df: DataFrame, path: str | None = None) -> str:
    """Write ``df`` as headerless CSV lines built JVM-side, one file per task."""
    path = path or new_path(spark, "csv")
    df, texts = _numbered(df)
    df.select(F.concat_ws(",", *map(csv_field, texts)).alias("value")).write.option("lineSep", "\n").mode("errorifexists").text(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export back: quoted fields may span lines, spaces are kept,
    an empty unquoted field is NULL and "" is the empty string."""
    if len(schema.fields) == 1:
        raw = _single_fields(spark, path)
    else:
        wire = StructType([StructField(f"c{i}", StringType()) for i in range(len(schema.fields))])
        raw = (spark.read.schema(wire).option("header", "false").option("multiLine", "true").option("lineSep", "\n")
               .option("quote", '"').option("escape", '"')
               .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
               .option("nullValue", None).option("emptyValue", "")
               .csv(path))
    return raw.select(*[from_text(F.col(f"c{i}"), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])


def _single_fields(spark: SparkSession, path: str) -> DataFrame:
    """(c0) of an export of one column, where a NULL is an empty line.  Spark's CSV reader
    skips those, so lines are read as text, and joined while a quote is open."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("at"))
    before = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    until = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    starts = F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 0
    records = (lines.withColumn("quotes", quotes).withColumn("starts", starts.cast("int"))
               .withColumn("record", F.sum("starts").over(until)).groupBy("file", "record")
               .agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("lines")))
    field = F.array_join(F.col("lines.value"), "\n")
    plain = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return records.select(F.when(field.startswith('"'), plain).when(field != "", field).alias("c0"))
