"""Strict decoding of JSON against a declared schema.

JSON text is parsed once with ``from_json`` into a struct whose fields are
VARIANTs, one per declared top-level field.  Each declared field is then taken
only if its JSON type matches the declared type: strings for strings, numbers
for doubles, booleans for booleans, objects for structs.  A missing field, a
JSON null or a value of the wrong JSON type gives NULL while the other fields
keep their values; unknown fields are ignored.  The same per-field types also
tell *why* a record is unusable, for quarantine.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
END = "_end_of_text"

Getter = Callable[[str], Column]


def parse(text: Column) -> Column:
    """JSON text to one VARIANT; NULL when the text is not valid JSON."""
    return F.try_parse_json(text)


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with ``name``, evaluated once per row however often later expressions use it.

    The optimizer copies a projected expression into every expression above it; it leaves a generator alone.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def object_fields(text: Column, schema: T.StructType) -> Column:
    """A struct with one VARIANT per declared field, or NULL when the text is not exactly one JSON object.

    The parser stops at the end of the first value.  The text is therefore parsed as the first of two
    array elements, the second being an end mark: text after the object then moves or hides the mark.
    """
    ddl = ", ".join(f"`{f.name}`: variant" for f in schema.fields) + f", `{END}`: variant"
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    both = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END}":1}}]')), f"array<struct<{ddl}>>", strict)
    only = lambda a: F.when((F.size(a) == 2) & F.get(a, F.lit(1)).getField(END).isNotNull(), F.get(a, F.lit(0)))
    return F.get(F.transform(F.array(both), only), F.lit(0))  # the lambda keeps it to one parse


def parsed_is_object(parsed: Column) -> Column:
    return parsed.isNotNull()


def json_type(v: Column) -> Column:
    """Type name of a VARIANT value (STRING, BIGINT, OBJECT<...>, VOID for null)."""
    return F.schema_of_variant(v)


def field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$['{name}']", "variant")


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("ARRAY"), F.lit(False))


def _type_ok(kind: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        return kind == "STRING"
    if isinstance(data_type, (T.DoubleType, T.FloatType, T.DecimalType, T.LongType, T.IntegerType)):
        return kind.rlike(_NUMERIC)
    if isinstance(data_type, T.BooleanType):
        return kind == "BOOLEAN"
    if isinstance(data_type, T.StructType):
        return kind.startswith("OBJECT")
    if isinstance(data_type, T.ArrayType):
        return kind.startswith("ARRAY")
    raise TypeError(f"unsupported declared type {data_type}")


def typed_value(v: Column, data_type: T.DataType) -> Column:
    """A VARIANT value as ``data_type`` when its JSON type matches, else NULL."""
    if isinstance(data_type, T.StructType):
        return decode_object(v, data_type)
    return F.when(_type_ok(json_type(v), data_type), F.try_variant_get(v, "$", data_type.simpleString()))


def decode_fields(get: Getter, schema: T.StructType, finish: dict[str, Callable[[Column], Column]] | None = None) -> Column:
    """A struct of ``schema`` whose field ``name`` is decoded from the VARIANT ``get(name)``."""
    finish = finish or {}
    out = []
    for f in schema.fields:
        val = typed_value(get(f.name), f.dataType)
        if f.name in finish:
            val = finish[f.name](val)
        out.append(val.alias(f.name))
    return F.struct(*out)


def decode_object(v: Column, schema: T.StructType, finish=None) -> Column:
    """A VARIANT object decoded into a struct of ``schema``; NULL when ``v`` is not an object."""
    return F.when(is_object(v), decode_fields(lambda n: field(v, n), schema, finish))


def has_bad_type(get: Getter, schema: T.StructType) -> Column:
    """Whether some declared field holds a non-null value of the wrong JSON type (nested too)."""
    out = F.lit(False)
    for f in schema.fields:
        fv = get(f.name)
        kind = json_type(fv)
        wrong = F.coalesce(fv.isNotNull() & (kind != "VOID") & ~_type_ok(kind, f.dataType), F.lit(False))
        if isinstance(f.dataType, T.StructType):
            nested = has_bad_type(lambda n, fv=fv: field(fv, n), f.dataType)
            wrong = wrong | F.coalesce(kind.startswith("OBJECT") & nested, F.lit(False))
        out = out | wrong
    return out
