"""Reading JSON text columns under declared schemas.

Feeds land as JSON text. Spark's ``from_json`` reads them in the JVM with a
declared schema: JSON numbers and booleans in string fields become their text,
integers widen to doubles, and a wrongly typed value becomes null while the
rest of the record is kept (the original text is reported in a corrupt-record
field).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# The declared account schema, in declared order: twelve string fields and
# the nested address with its location.
LOCATION_TYPE = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
])
ADDRESS_TYPE = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("location", LOCATION_TYPE),
    T.StructField("placeId", T.StringType()),
    T.StructField("region", T.StringType()),
])
ACCOUNT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("created", T.StringType()),
    T.StructField("updated", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("address", ADDRESS_TYPE),
    T.StructField("national_identity", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("is_active", T.StringType()),
])
ACCOUNT_FIELDS = [f.name for f in ACCOUNT_SCHEMA.fields]
ACCOUNT_STRING_FIELDS = [f for f in ACCOUNT_FIELDS if f != "address"]

# Leaf paths of the account schema with their declared kinds, in declared order.
ACCOUNT_LEAVES = [
    ("id", "string"), ("created", "string"), ("updated", "string"), ("email", "string"),
    ("password", "string"), ("first_name", "string"), ("last_name", "string"),
    ("gender", "string"), ("phone_number", "string"), ("address.address", "string"),
    ("address.location.lat", "double"), ("address.location.lng", "double"),
    ("address.placeId", "string"), ("address.region", "string"),
    ("national_identity", "string"), ("role", "string"), ("is_active", "string"),
]

# PERMISSIVE keeps bad records as rows; non-numeric tokens such as "NaN" in a
# double field count as wrongly typed rather than becoming NaN.
PERMISSIVE = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}


def with_corrupt(schema: T.StructType) -> T.StructType:
    """``schema`` plus the corrupt-record text field."""
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])


# Closes the wrappers below. A text that isn't one value can't put it where it belongs.
END = "end of the text"
OBJECT_START = r"^\s*\{\s*[\"}]"
ARRAY_START = r"^\s*\["


def _is_one(text: Column, start: str) -> Column:
    # Anything after the value would end the wrapper early, break it or add a key.
    keys = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit(f',"{END}":0}}')))
    return F.coalesce(text.rlike(start) & (keys == F.array(F.lit("v"), F.lit(END))), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object and nothing else; false for null,
    invalid JSON, arrays, scalars, empty text, text after the object, a second
    object, and keys in single quotes."""
    return _is_one(text, OBJECT_START)


def is_json_array(text: Column) -> Column:
    """True when the text is one JSON array and nothing else."""
    return _is_one(text, ARRAY_START)


def parse_json_object(text: Column) -> Column:
    """The text as a variant, null unless it is a single JSON object."""
    return F.when(is_json_object(text), F.try_parse_json(text))


def _text_leaves(schema: T.StructType, path: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    """Paths of the text fields of a schema and of the structs in it."""
    found = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StructType):
            found += _text_leaves(f.dataType, (*path, f.name))
        elif isinstance(f.dataType, T.StringType):
            found.append((*path, f.name))
    return found


def _at(record: Column, path: tuple[str, ...]) -> Column:
    for name in path:
        record = record[name]
    return record


def _without(record: Column, nested: Column, order: list, schema: T.StructType, path: tuple[str, ...] = ()) -> Column:
    """``record`` with null for the text fields that ``nested``, in the order
    of their paths, calls true."""
    fields = []
    for f in schema.fields:
        here = (*path, f.name)
        value = _at(record, here)
        if isinstance(f.dataType, T.StructType):
            value = F.when(value.isNotNull(), _without(record, nested, order, f.dataType, here))
        elif here in order:
            value = F.when(~nested[order.index(here)], value)
        fields.append(value.alias(f.name))
    return F.struct(*fields)


def _bound(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def read_json_object(text: Column, schema: T.StructType) -> Column:
    """Struct of ``schema`` fields plus ``_corrupt_record``.

    The corrupt field holds the text when it is not a single JSON object, in
    which case all other fields are null, or when any declared field had a
    wrong type, an object or array in a text field included; it is null for
    null text. The text is parsed once; only an array followed by a comma, or
    a text field that begins like an object or array, asks for another look.
    Select the struct first and its fields from there, so that it is read once.
    """
    wrapper = T.StructType([T.StructField("v", T.ArrayType(schema)), T.StructField(END, T.IntegerType()), T.StructField(CORRUPT, T.StringType())])
    leaves = _text_leaves(schema)

    def judged(record: Column, mistyped: Column) -> Column:
        return F.struct(*[record[f.name].alias(f.name) for f in schema.fields], F.when(mistyped, text).alias(CORRUPT))

    def read(parsed: Column) -> Column:
        single = (F.size(parsed["v"]) == 1) & (parsed[END] == 0) & text.rlike(OBJECT_START) & (~text.rlike(r"\}\s*\]\s*,") | is_json_object(text))
        record = parsed["v"][0]
        suspect = F.exists(F.array(*[_at(record, p) for p in leaves]), lambda t: t.startswith("{") | t.startswith("["))
        kinds = _bound(F.try_parse_json(text), lambda v: F.array(*[
            F.coalesce(variant_kind(v, "$." + ".".join(p)).rlike("^(OBJECT|ARRAY)"), F.lit(False)) for p in leaves]))
        wrong = parsed[CORRUPT].isNotNull()
        looked = _bound(kinds, lambda nested: judged(_without(record, nested, leaves, schema), wrong | F.exists(nested, lambda n: n)))
        none = F.lit(None).cast(schema)
        return F.when(~F.coalesce(single, F.lit(False)), judged(none, F.lit(True))).when(suspect, looked).otherwise(judged(record, wrong))

    return _bound(F.from_json(F.concat(F.lit('{"v":['), text, F.lit(f'],"{END}":0}}')), wrapper, PERMISSIVE), read)


def json_integer(text: Column, path: str) -> Column:
    """A JSON integer at ``path`` as a 64-bit integer, else null.

    Strings, decimals, booleans and objects give null: the value must have
    been written as an integer in the JSON text.
    """
    v = parse_json_object(text)
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    return F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
                  F.try_variant_get(v, path, "bigint"))


def variant_kind(v: Column, path: str) -> Column:
    """The JSON kind at ``path`` of a variant: 'STRING', 'BIGINT',
    'DECIMAL(..)', 'DOUBLE', 'BOOLEAN', 'OBJECT<..>', 'ARRAY<..>', 'VOID' for a
    JSON null, or SQL null when the path is absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def kind_is_number(kind: Column) -> Column:
    """A variant kind that is a JSON number (integer, decimal or double)."""
    return (kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
            | kind.startswith("DECIMAL"))


def kind_is_integer(kind: Column) -> Column:
    """A variant kind that is a JSON integer."""
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
