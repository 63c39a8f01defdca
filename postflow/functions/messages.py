"""Reading JSON message values and request bodies.

A message value is *readable* when it is valid UTF-8 holding one JSON object with no
leading byte-order mark. Each value is parsed once into a variant; fields are then
read from the variant with typed getters, so a message is never parsed twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from postflow.functions.columns import as_column
from postflow.schema import BOM

# Reasons a value is unreadable, in the order they are tested.
ISSUES = ("null", "empty", "encoding", "bom", "syntax", "not_object")

# Ends the array that a text is wrapped in; no text can know it.
_END = uuid.uuid4().hex

_OBJECT_START = r"^[ \t\r\n]*[{]"


def value_text(col) -> Column:
    """Message bytes as text (no validation; invalid bytes stay as they are)."""
    return as_column(col).cast("string")


def _last_values(text: Column) -> Column:
    """A JSON value in which an object repeats a key, as a variant with each key's last value.

    If only nested objects repeat keys, they and the values beside them are kept as text. A
    value that is no object is kept as text, too.
    """

    def last(entries: Column) -> Column:
        later = lambda n: F.slice(entries, n + 2, F.size(entries))
        kept = F.filter(entries, lambda e, n: ~F.exists(later(n), lambda x: x["key"] == e["key"]))
        return F.to_variant_object(F.map_from_entries(kept))

    def read(kind: str) -> Column:
        return F.get(F.transform(F.array(F.map_entries(F.from_json(text, f"map<string,{kind}>"))), last), F.lit(0))

    return F.when(text.startswith("{"), F.coalesce(read("variant"), read("string"))).otherwise(text.cast("variant"))


def parse_single_value(text) -> Column:
    """Variant of the one JSON value that the text holds; null if it holds anything else.

    Spark's parser stops behind the first value. Inside an array whose last item is known,
    trailing text or a second value breaks the syntax or moves that item. The variant parser
    refuses objects that repeat a key, which JSON allows; those are read another way.
    """
    framed = F.concat(F.lit("["), as_column(text), F.lit(f',"{_END}"]'))
    alone = F.transform(
        F.array(F.try_parse_json(framed)),
        lambda v: F.when(F.try_variant_get(v, "$[1]", "string") == _END, F.try_variant_get(v, "$[0]", "variant")),
    )
    repeating = F.transform(
        F.array(F.from_json(framed, "array<string>")),
        lambda items: F.when((F.size(items) == 2) & (F.get(items, F.lit(1)) == _END), _last_values(F.get(items, F.lit(0)))),
    )
    return F.coalesce(F.get(alone, F.lit(0)), F.get(repeating, F.lit(0)))


def read_issue(value) -> Column:
    """Why a binary message value cannot be read as an object, or null when it can."""
    v = as_column(value)
    text = value_text(v)
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(F.octet_length(v) == 0, F.lit("empty"))
        .when(~F.is_valid_utf8(text), F.lit("encoding"))
        .when(text.startswith(BOM), F.lit("bom"))
        .when(parse_single_value(text).isNull(), F.lit("syntax"))
        .when(~text.rlike(_OBJECT_START), F.lit("not_object"))
    )


def parse_object(text) -> Column:
    """Variant of a JSON object held in text, or null when the text is not one."""
    t = as_column(text)
    return F.when(
        t.rlike(_OBJECT_START) & ~t.startswith(BOM), parse_single_value(t)
    )


def parse_message(value) -> Column:
    """Variant of a readable binary message value, or null."""
    text = value_text(value)
    return F.when(F.is_valid_utf8(text), parse_object(text))


def strip_bom(text) -> Column:
    """Remove one leading byte-order mark."""
    t = as_column(text)
    return F.when(t.startswith(BOM), F.substr(t, F.lit(2))).otherwise(t)


def _path(name: str) -> str:
    return "$." + name


def json_kind(v, name: str) -> Column:
    """Variant type name of a field (``STRING``, ``BIGINT``, ``VOID``...); null if absent."""
    return F.schema_of_variant(F.try_variant_get(as_column(v), _path(name), "variant"))


def json_present(v, name: str) -> Column:
    """True when the field exists and is not JSON null."""
    kind = json_kind(v, name)
    return kind.isNotNull() & (kind != F.lit("VOID"))


def json_text(v, name: str) -> Column:
    """The field as text: a string's content or a scalar's JSON text; null if absent."""
    return F.try_variant_get(as_column(v), _path(name), "string")


def json_string(v, name: str) -> Column:
    """The field when it is a JSON string, else null."""
    return F.when(json_kind(v, name) == F.lit("STRING"), json_text(v, name))


def json_int(v, name: str, type_: str = "int") -> Column:
    """The field when it is a JSON integer that fits ``type_``, else null."""
    return F.when(
        json_kind(v, name) == F.lit("BIGINT"),
        F.try_variant_get(as_column(v), _path(name), type_),
    )


def json_int_or_digits(v, name: str, type_: str = "int") -> Column:
    """A JSON integer, or a quoted run of digits with an optional minus sign."""
    kind = json_kind(v, name)
    text = json_text(v, name)
    return (
        F.when(kind == F.lit("BIGINT"), F.try_variant_get(as_column(v), _path(name), type_))
        .when((kind == F.lit("STRING")) & text.rlike(r"^-?[0-9]+\z"), text.try_cast(type_))
    )


def encode_json(*cols) -> Column:
    """Serialise columns as one UTF-8 JSON object, nulls written out, as binary."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).cast("binary")
