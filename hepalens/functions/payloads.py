"""Message payload decoding and JSON record parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hepalens import spec


#: Runs of well-formed UTF-8, one alternative for each length and its limits.
_UTF8_SEQUENCES = (
    r"(?s)(?:[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]"
    r"|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]|\xF0[\x90-\xBF][\x80-\xBF]{2}"
    r"|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2})"
)

#: Only standard JSON counts: no single quotes, and no NaN or Infinity in numbers.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value: str | Column = "value") -> Column:
    """Bytes read as UTF-8, each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def lenient_text(value: str | Column = "value") -> Column:
    """Bytes read as UTF-8 with every byte outside a valid sequence dropped.

    Replacement characters that the sender wrote are valid and stay.
    """
    raw = _col(value).cast("string")
    # Each byte as one character, so that a pattern can tell valid sequences from stray bytes.
    bytewise = F.decode(_col(value).cast("binary"), "ISO-8859-1")
    kept = F.encode(F.regexp_replace(bytewise, f"({_UTF8_SEQUENCES})|.", "$1"), "ISO-8859-1")
    return F.when(F.is_valid_utf8(raw), raw).otherwise(kept.cast("string"))


def is_empty_payload(value: str | Column = "value") -> Column:
    """Null, zero bytes, only white space, or the JSON literal null."""
    v = _col(value)
    text = v.cast("string")
    return (
        v.isNull()
        | (F.length(v) == 0)
        | text.rlike(r"^\s*$")
        | text.rlike(r"^\s*null\s*$")
    )


def _parse_schema(schema: T.StructType) -> T.StructType:
    """Text fields are parsed as VARIANT so their JSON type can be checked."""
    return T.StructType(
        [
            T.StructField(f.name, T.VariantType() if isinstance(f.dataType, T.StringType) else f.dataType)
            for f in schema.fields
        ]
    )


#: Key of the object that follows a payload while it is parsed.
_END = "$end"


def parse_record(text: str | Column, schema: T.StructType = spec.RECORD_SCHEMA) -> Column:
    """JSON object → record struct (text fields still as VARIANT; see ``record_columns``).

    Names match case-sensitively, extra keys are ignored, and a value of the
    wrong JSON type nulls only its own field.  Text that is not exactly one JSON
    object gives null.

    The parser stops at the end of the first value, so the text is read as the
    first of two elements.  The second holds a hash of the text: it is only found
    there if the text neither ends the array nor adds elements of its own.
    """
    t = _col(text)
    mark = F.xxhash64(t)
    element = T.StructType([*_parse_schema(schema).fields, T.StructField(_END, T.LongType())])
    array = F.concat(F.lit("["), t, F.lit(f',{{"{_END}":'), mark.cast("string"), F.lit("}]"))
    parsed = F.from_json(array, T.ArrayType(element), STRICT_JSON)

    def first_of_two(values: Column) -> Column:
        return F.when((F.size(values) == 2) & (F.get(values, 1)[_END] == mark), F.get(values, 0))

    # Naming the parsed array in a lambda makes Spark parse each text once.
    return F.get(F.transform(F.array(parsed), first_of_two), 0)


def is_json_object(text: str | Column) -> Column:
    """True when the text parses as one JSON object."""
    return parse_record(text).isNotNull()


def record_columns(struct_col: str, schema: T.StructType = spec.RECORD_SCHEMA) -> list[Column]:
    """Top-level typed columns from a parsed record struct, in schema order.

    A text field holds its value only when the JSON value was a string; a
    number, boolean, object or array there gives null.
    """
    out = []
    for f in schema.fields:
        c = F.col(f"{struct_col}.{f.name}")
        if isinstance(f.dataType, T.StringType):
            c = F.when(F.schema_of_variant(c) == F.lit("STRING"), c.cast("string"))
        out.append(c.alias(f.name))
    return out


def decoded_key(key: str | Column = "key") -> Column:
    """The message key as text (the sending site); null stays null."""
    return payload_text(key)
