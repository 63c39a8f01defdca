"""Record-level operators: read post records out of messages, validate them, and
clean them by the legacy, batch or unified rules.

All of them are narrow (no shuffle): each output row depends on one input row, so
they run inside one scan stage on batch and streaming input alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.counts import legacy_count, scaled_count
from postflow.functions.messages import (
    json_int,
    json_int_or_digits,
    json_kind,
    json_present,
    json_string,
    json_text,
    parse_message,
    parse_object,
    read_issue,
    strip_bom,
)
from postflow.functions.text import null_placeholders, split_tags, strip_marker
from postflow.schema import INT_FIELDS, POST_FIELDS, PROFILE_FIELD, TEXT_FIELDS

_VARIANT = "_post"


def with_parsed(df: DataFrame, parsed: Column) -> DataFrame:
    """Add the parsed variant as a column computed exactly once per row.

    A filter on a projected column is pushed below the projection with the
    column's expression substituted, which would parse every value again for the
    filter. Producing the variant from a one-element ``explode`` (a Generate,
    deterministic and keeping every row) keeps filters on it above the parse.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(_VARIANT))


def _field_columns(v: Column, fields, profile: bool, strict=()) -> dict:
    cols = {}
    for name in fields:
        if name in INT_FIELDS:
            cols[name] = json_int(v, name)
        elif name in strict:
            cols[name] = json_string(v, name)
        else:
            cols[name] = json_text(v, name)
    if profile:
        cols[PROFILE_FIELD] = json_int(v, PROFILE_FIELD, "bigint")
    return cols


def read_posts(
    df: DataFrame,
    value: str = "value",
    fields=POST_FIELDS,
    profile: bool = True,
    issue: bool = False,
    strict=(),
) -> DataFrame:
    """Add the post fields read from a binary JSON message column.

    Adds ``readable`` (the value is a UTF-8 JSON object without a byte-order mark),
    the requested post fields and, with ``profile``, the integer ``profile_id``.
    Text fields take a string's content (other scalars their JSON text); ``index``
    and ``downloaded`` are null unless they are 32-bit JSON integers; absent or
    null keys give null, and an unreadable value gives all fields null. Fields
    named in ``strict`` are null unless they are JSON strings. With ``issue`` the
    reason a value is unreadable is added as ``read_issue``.
    """
    parsed = with_parsed(df, parse_message(F.col(value)))
    v = F.col(_VARIANT)
    cols = {"readable": v.isNotNull()}
    if issue:
        cols["read_issue"] = read_issue(F.col(value))
    cols.update(_field_columns(v, fields, profile, strict))
    return parsed.withColumns(cols).drop(_VARIANT)


def read_bodies(
    df: DataFrame, body: str = "body", fields=POST_FIELDS, profile: bool = True, strict=()
) -> DataFrame:
    """Add the post fields read from a text column holding one JSON object each.

    A leading byte-order mark is skipped, as archived objects start with one. Fields
    named in ``strict`` are null unless they are JSON strings.
    """
    parsed = with_parsed(df, parse_object(strip_bom(F.col(body))))
    v = F.col(_VARIANT)
    cols = {"readable": v.isNotNull()}
    cols.update(_field_columns(v, fields, profile, strict))
    return parsed.withColumns(cols).drop(_VARIANT)


def _field_errors(v: Column) -> Column:
    checks = []
    for name in POST_FIELDS:
        kind = json_kind(v, name)
        if name in INT_FIELDS:
            well_typed = json_int_or_digits(v, name).isNotNull()
        else:
            well_typed = kind == F.lit("STRING")
        checks.append(
            F.when(~json_present(v, name), F.lit("missing:" + name)).when(
                ~well_typed, F.lit("type:" + name)
            )
        )
    return F.filter(F.array(*checks), lambda e: e.isNotNull())


def validate_records(df: DataFrame, body: str = "body") -> DataFrame:
    """Validate JSON text bodies against the post record.

    Adds ``status`` ('accepted' or 'rejected'), ``errors`` (codes in field order:
    ``missing:FIELD`` for an absent or null field, ``type:FIELD`` for a wrongly
    typed one, or exactly ``['malformed']`` when the body is not one JSON object)
    and the eleven fields as sent; rejected rows carry null fields. Text fields
    must be JSON strings; ``index`` and ``downloaded`` must be 32-bit integers,
    bare or as a quoted run of digits. Extra keys are dropped.
    """
    parsed = with_parsed(df, parse_object(F.col(body)))
    v = F.col(_VARIANT)
    with_errors = parsed.withColumn(
        "errors",
        F.when(v.isNull(), F.array(F.lit("malformed"))).otherwise(_field_errors(v)),
    )
    ok = F.size("errors") == 0
    fields = {}
    for name in POST_FIELDS:
        value = json_int_or_digits(v, name) if name in INT_FIELDS else json_text(v, name)
        fields[name] = F.when(ok, value)
    return (
        with_errors.withColumn("status", F.when(ok, "accepted").otherwise("rejected"))
        .withColumns(fields)
        .drop(_VARIANT)
    )


def split_valid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected rows of ``validate_records`` output."""
    return (
        validated.filter(F.col("status") == "accepted"),
        validated.filter(F.col("status") == "rejected"),
    )


def clean_legacy(df: DataFrame) -> DataFrame:
    """Clean post fields as the serving table has always been filled.

    Placeholders are kept, tags are split on every comma, the save marker is
    removed and follower counts follow the legacy rule (int).
    """
    return df.withColumns(
        {
            "tag_list": split_tags("tag_list"),
            "follower_count": legacy_count("follower_count"),
            "save_location": strip_marker("save_location"),
        }
    )


def clean_unified(df: DataFrame) -> DataFrame:
    """Clean post fields by the unified rules, keeping every column.

    The four placeholders become null, tags are split on every comma, the save
    marker is removed and follower counts are scaled exactly (bigint).
    """
    nulled = null_placeholders(df)
    return nulled.withColumns(
        {
            "tag_list": split_tags("tag_list"),
            "follower_count": scaled_count("follower_count"),
            "save_location": strip_marker("save_location"),
        }
    )


def clean_batch(df: DataFrame, count_mode: str = "scaled") -> DataFrame:
    """Batch cleaning: the unified rules, then ``index`` and ``downloaded`` dropped.

    With ``count_mode='compat'`` follower counts follow the legacy rule instead.
    Columns other than the post fields pass through unchanged.
    """
    if count_mode == "scaled":
        cleaned = clean_unified(df)
    else:
        cleaned = null_placeholders(df).withColumns(
            {
                "tag_list": split_tags("tag_list"),
                "follower_count": legacy_count("follower_count"),
                "save_location": strip_marker("save_location"),
            }
        )
    return cleaned.drop(*INT_FIELDS)


def post_columns(prefix=(), suffix=()) -> list[str]:
    """The eleven post fields framed by extra leading and trailing columns."""
    return [*prefix, *POST_FIELDS, *suffix]




# The stream cleaning steps, one operator each ----------------------------------------


def decode_messages(df: DataFrame, value: str = "value", keep=("timestamp",)) -> DataFrame:
    """Message bytes as text, with the kept columns (the other source columns dropped).

    A cast rather than a decode, so invalid UTF-8 never raises.
    """
    return df.select(F.col(value).cast("string").alias(value), *keep)


def parse_json(df: DataFrame, column: str = "value", schema=None) -> DataFrame:
    """Parse a JSON text column against a declared schema, permissively.

    Bad input gives a struct of nulls and never drops the row (``from_json`` in
    ``PERMISSIVE`` mode); fields of the wrong type are null on their own.
    """
    from postflow.schema import POST_RECORD

    schema = POST_RECORD if schema is None else schema
    return df.withColumn(column, F.from_json(F.col(column), schema, {"mode": "PERMISSIVE"}))


def flatten_struct(df: DataFrame, column: str = "value", keep=("timestamp",)) -> DataFrame:
    """Promote a struct column's fields to columns, followed by the kept columns."""
    return df.select(f"{column}.*", *keep)


def null_sentinels(df: DataFrame, sentinels: dict | None = None) -> DataFrame:
    """Null exact placeholder texts per column: ``{column: text or [texts]}``."""
    from postflow.schema import PLACEHOLDERS

    sentinels = PLACEHOLDERS if sentinels is None else sentinels
    cols = {}
    for column, texts in sentinels.items():
        if column not in df.columns:
            continue
        texts = [texts] if isinstance(texts, str) else list(texts)
        cols[column] = F.when(F.col(column).isin(*texts), F.lit(None)).otherwise(F.col(column))
    return df.withColumns(cols)


def cast_integers(df: DataFrame, columns=("downloaded", "follower_count", "index"), to: str = "int") -> DataFrame:
    """Cast columns leniently: text is trimmed and its fraction dropped; junk or
    overflow gives null. Numeric columns use a plain ``try_cast``."""
    from pyspark.sql import types as T

    from postflow.functions.counts import lenient_int

    cols = {}
    for c in columns:
        if c not in df.columns:
            continue
        if isinstance(df.schema[c].dataType, T.StringType):
            cols[c] = lenient_int(F.col(c)).try_cast(to)
        else:
            cols[c] = F.col(c).try_cast(to)
    return df.withColumns(cols)


def drop_columns(df: DataFrame, columns=INT_FIELDS) -> DataFrame:
    return df.drop(*columns)


def validate_events(df: DataFrame, column: str = "body") -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected rows of ``validate_records``."""
    return split_valid(validate_records(df, column))


def clean_stream(messages: DataFrame, count_mode: str = "scaled", sentinels: bool = True) -> DataFrame:
    """Clean topic messages: twelve columns, one row per message, stateless.

    ``count_mode='scaled'`` and ``sentinels=True`` give the unified rules;
    ``count_mode='compat'`` with ``sentinels=False`` gives the serving table's
    legacy rules. Works on batch and streaming input alike.
    """
    from postflow.schema import SERVING_COLUMNS

    records = read_posts(messages, fields=POST_FIELDS, profile=False)
    if sentinels:
        records = null_placeholders(records)
    count = scaled_count("follower_count") if count_mode == "scaled" else legacy_count("follower_count")
    cleaned = records.withColumns(
        {
            "tag_list": split_tags("tag_list"),
            "follower_count": count,
            "save_location": strip_marker("save_location"),
        }
    )
    return cleaned.select(*SERVING_COLUMNS)


__all__ = [
    "decode_messages",
    "parse_json",
    "flatten_struct",
    "null_sentinels",
    "cast_integers",
    "drop_columns",
    "validate_events",
    "clean_stream",
    "read_posts",
    "read_bodies",
    "validate_records",
    "split_valid",
    "clean_legacy",
    "clean_unified",
    "clean_batch",
    "post_columns",
    "TEXT_FIELDS",
]
