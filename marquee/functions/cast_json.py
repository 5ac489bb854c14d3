"""Lists of objects in JSON text, such as the cast list, as typed arrays.

A film's ``cast``, ``crew`` and ``genres`` columns hold JSON arrays of objects.
Each is decoded to a fixed set of fields, which are integers or text.  A key
that is missing, null or holds a value of another type gives a null field;
other keys are ignored.  Text that is not one complete JSON array of objects
gives a null list; ``[]`` an empty one.

The text is read as the only element of a list inside an object, so anything
that follows its array is a syntax error, a second element or a second key.
Spark's JSON reader
(``from_json``) nulls a non-integer in an integer field, but reads a number or
literal found in a text field as its text.  So rows whose text shows such a
value under a text key (rare) are decoded through a Variant with a type check
per field; every other row takes the faster JSON reader.  Both are built-in
expressions, and ``CASE WHEN`` runs only the branch a row needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CAST_ENTRY = T.StructType([
    T.StructField("order", T.IntegerType()),
    T.StructField("cast_id", T.IntegerType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("character", T.StringType()),
    T.StructField("credit_id", T.StringType()),
])
CREW_ENTRY = T.StructType([T.StructField("name", T.StringType()), T.StructField("job", T.StringType())])
NAMED_ENTRY = T.StructType([T.StructField("name", T.StringType())])

CAST_FIELDS = [f.name for f in CAST_ENTRY.fields]

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_WHOLE_ARRAY = r"^\s*\[[\s\S]*\]\s*$"


def _mistyped_text(entry: T.StructType) -> str:
    """A text field whose value starts like a number, list, object or true/false."""
    names = "|".join(f.name for f in entry.fields if isinstance(f.dataType, T.StringType))
    return rf'"(?:{names})"\s*:\s*[-0-9\[{{tf]'


def _field(value: Column, field: T.StructField) -> Column:
    found = F.try_variant_get(value, f"$.{field.name}", "variant")
    kind = F.schema_of_variant(found)
    if isinstance(field.dataType, T.IntegerType):
        return F.when(kind.isin(*_INTEGER_KINDS), F.try_variant_get(value, f"$.{field.name}", "int"))
    return F.when(kind == "STRING", F.try_variant_get(value, f"$.{field.name}", "string"))


def _decode_strict(parsed: Column, entry: T.StructType) -> Column:
    entries = F.try_variant_get(parsed, "$.only[0]", "array<variant>")
    objects = F.forall(entries, lambda e: F.schema_of_variant(e).startswith("OBJECT"))
    return F.when(objects, F.transform(entries, lambda e: F.struct(*[_field(e, f).alias(f.name) for f in entry.fields])))


def decode_objects(c: Column, entry: T.StructType) -> Column:
    """Decode JSON text to an array of ``entry`` structs; null unless it is one whole array of objects."""
    outer = F.concat(F.lit('{"only":['), c, F.lit("]}"))
    parsed = F.try_parse_json(outer)
    keys = F.size(F.try_variant_get(parsed, "$", "map<string,variant>"))
    alone = (keys == 1) & F.try_variant_get(parsed, "$.only[1]", "variant").isNull()
    whole = T.StructType([T.StructField("only", T.ArrayType(T.ArrayType(entry)))])
    fast = F.from_json(outer, whole, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})["only"]
    return F.when(c.rlike(_WHOLE_ARRAY) & alone,
                  F.when(c.rlike(_mistyped_text(entry)), _decode_strict(parsed, entry)).otherwise(F.get(fast, F.lit(0))))


def decode_cast(c: Column) -> Column:
    """Decode cast JSON text to ``array<struct<...>>``; null unless a whole array of objects."""
    return decode_objects(c, CAST_ENTRY)
