"""Payload text and strict JSON decoding, built from Spark's JSON functions.

A payload is accepted as a record only when its UTF-8 text is exactly one RFC 8259 JSON
object. Spark's JSON reader is strict about the text of a value once the lenient options
are off, but it stops after the first value and ignores whatever follows it. Two cheap
wrappings close that gap:

* ``{"v":[`` text ``]}`` must parse without a corrupt record into exactly one element, an
  object; trailing text fails the parse or adds elements, unless it starts with ``]``;
* ``{"v":`` text ``}`` must parse as an object, which fails when trailing text starts
  with ``]``.

Names are case-sensitive, a repeated name keeps its last value, and a non-string value
is kept as its compact JSON text (``7`` gives ``'7'``, ``true`` gives ``'true'``).
"""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taskstream.schema import EMPTY_PAYLOAD, MALFORMED_JSON, MISSING_KEY, OK, RECORD_FIELDS

# Options that switch off every extension of Spark's JSON reader beyond RFC 8259.
STRICT_JSON_OPTIONS: dict[str, str] = {
    "mode": "PERMISSIVE",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowSingleQuotes": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Also takes single-quoted strings.
LENIENT_JSON_OPTIONS = STRICT_JSON_OPTIONS | {"allowSingleQuotes": "true"}

# Java regex for a text that is empty or holds only white space.
_BLANK = r"(?U)\A[\s\x1c-\x1f]*\z"


def payload_text(value: Column) -> Column:
    """Binary payload as UTF-8 text; each invalid byte sequence becomes U+FFFD."""
    return F.call_function("make_valid_utf8", value.cast("string"))


def is_blank(text: Column) -> Column:
    """True for a null text or one holding only white space."""
    return text.isNull() | text.rlike(_BLANK)


def _wrapped_type(fields: Iterable[str]) -> T.StructType:
    record = T.StructType([T.StructField(f, T.StringType(), True) for f in fields])
    return T.StructType([T.StructField("v", T.ArrayType(record)), T.StructField("corrupt", T.StringType())])


def parse_wrapped(text: Column, fields: Iterable[str] = RECORD_FIELDS) -> Column:
    """Parse ``{"v":[text]}`` with the given string fields, noting whether any part of it is invalid."""
    wrapped = F.concat(F.lit('{"v":['), text, F.lit("]}"))
    return F.from_json(wrapped, _wrapped_type(fields), STRICT_JSON_OPTIONS)


def _closes_as_one_value(text: Column) -> Column:
    return F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` is exactly one JSON object; ``parsed`` is ``parse_wrapped(text)``."""
    return (
        parsed.isNotNull()
        & parsed.getField("corrupt").isNull()
        & F.coalesce(F.size(parsed.getField("v")) == 1, F.lit(False))
        & F.get(parsed.getField("v"), 0).isNotNull()
        & _closes_as_one_value(text)
    )


def parse_first(text: Column, fields: Iterable[str] = RECORD_FIELDS) -> Column:
    """Parse the object that ``text`` starts with; what follows it is ignored."""
    record = T.StructType([T.StructField(f, T.StringType()) for f in (*fields, "corrupt")])
    return F.from_json(text, record, LENIENT_JSON_OPTIONS)


def status_of(text: Column, is_object: Column, record_key: Column) -> Column:
    """Decoding status of a payload text."""
    return (
        F.when(is_blank(text), F.lit(EMPTY_PAYLOAD))
        .when(~is_object, F.lit(MALFORMED_JSON))
        .when(record_key.isNull() | (record_key == ""), F.lit(MISSING_KEY))
        .otherwise(F.lit(OK))
    )


def decode_json(df, text_col: str, fields: Iterable[str] = RECORD_FIELDS, key: str = "task_id",
                keep: Iterable[str] = (), keep_text: bool = False, lenient: bool = False):
    """Decode a text column into ``status`` and one string column per field.

    Fields are null unless the status is ``ok`` or ``missing_key``. The JSON text is
    parsed once per row: the parse sits inside a generator, which keeps the optimizer
    from copying it into filters placed on the status later. ``lenient`` also takes
    single-quoted strings and ignores text after the object.
    """
    fields = tuple(fields)
    if key not in fields:
        fields = (key,) + fields
    keep = tuple(keep)
    parsed = df.select(
        *keep,
        F.inline(F.array(F.struct(
            F.col(text_col).alias("_text"),
            (parse_first if lenient else parse_wrapped)(F.col(text_col), fields).alias("_parsed"),
        ))),
    )
    if lenient:
        record = F.col("_parsed")
        is_object = record.isNotNull() & F.col("_parsed.corrupt").isNull()
    else:
        record = F.get(F.col("_parsed.v"), 0)
        is_object = is_json_object(F.col("_text"), F.col("_parsed"))
    status = status_of(F.col("_text"), is_object, record.getField(key))
    decoded = parsed.select(*keep, *(["_text"] if keep_text else []), status.alias("status"),
                            record.alias("_record"))
    has_record = F.col("status").isin(OK, MISSING_KEY)
    return decoded.select(
        *keep,
        *([F.col("_text").alias(text_col)] if keep_text else []),
        "status",
        *[F.when(has_record, F.col("_record").getField(f)).alias(f) for f in fields],
    )


def object_keys(text: Column) -> Column:
    """Top-level names of a JSON object text, each once, in first-seen order."""
    return F.array_distinct(F.json_object_keys(text))


@contextmanager
def _duplicate_keys_allowed(spark: SparkSession):
    conf = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(conf, None)
    spark.conf.set(conf, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(conf)
        else:
            spark.conf.set(conf, before)


def json_field_types(df, text_col: str, fields: Iterable[str], keep: Iterable[str] = ()):
    """One column per field holding the JSON type of its value in an object text.

    Types are ``string``, ``number``, ``boolean``, ``array``, ``object`` or ``null``; an
    absent name gives a null type. A repeated name is judged by its last value. The
    text is parsed once into a variant; the session's duplicate-key setting is raised
    only while the expression is built, which is when Spark reads it.
    """
    spark = df.sparkSession
    fields = tuple(fields)
    with _duplicate_keys_allowed(spark):
        with_variant = df.select(*keep, F.try_parse_json(F.col(text_col)).alias("_v"))
    def json_type(field: str) -> Column:
        t = F.schema_of_variant(F.variant_get(F.col("_v"), f"$.{field}", "variant"))
        return (
            F.when(t.isNull(), F.lit(None).cast("string"))
            .when(t == "STRING", F.lit("string"))
            .when(t == "VOID", F.lit("null"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t.startswith("ARRAY"), F.lit("array"))
            .when(t.startswith("OBJECT"), F.lit("object"))
            .otherwise(F.lit("number"))
        )
    return with_variant.select(*keep, *[json_type(f).alias(f) for f in fields])


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
