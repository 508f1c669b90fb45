"""Column expressions that read schemaless JSON record bodies.

A record body is JSON text that nobody validated.  Every job in this package
looks at a body the same way:

* ``body_kind`` says whether the text is SQL NULL (``'null'``), not strict JSON
  (``'malformed'``), a JSON object (``'object'``) or some other JSON value
  (``'other'``).
* ``fields`` lists the top-level fields of an object in order of first
  appearance, as ``struct<name, kind, text, json>``.  A name that repeats is
  kept once, at its first position, with its last value.  ``kind`` is one of
  ``string, integer, decimal, boolean, null, object, array``; ``text`` is the
  reading used for keys, comparisons and export (a string is itself, numbers
  use Java's number text, JSON null is ``'null'``, nested values are ``''``);
  ``json`` is the value as compact JSON.

Everything is built from Spark's own JSON reader and higher-order functions,
so parsing stays inside the JVM and scales with the number of partitions.
Two readings of each body are combined: ``map<string,string>`` keeps field
order, repeated names and Java number text, and ``map<string,variant>`` tells
the JSON type of every value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reader options that make Spark's JSON reader strict: no single quotes,
# no NaN/Infinity literals, no comments, no leading zeros, no unquoted names
# or control characters.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

FIELDS_TYPE = "array<struct<name:string,kind:string,text:string,json:string>>"

# Characters that JSON output must escape inside a string.
_NEEDS_ESCAPE = r'["\\\x00-\x1f]'
_INTEGER_TEXT = r"^-?[0-9]+$"
_LONG_MAX = 9223372036854775807
_LONG_MIN = -9223372036854775808


def complete_json(value: Column) -> Column:
    """True when ``value`` is exactly one JSON value with nothing after it.

    Spark's JSON readers stop after the first value, so ``{"a":1} junk`` would
    read as an object.  Counting the elements of ``[value]`` rejects trailing
    content; counting ``[value,0]`` as well rejects text that closes the
    wrapping array early (``1] [2``).
    """
    one = F.json_array_length(F.concat(F.lit("["), value, F.lit("]")))
    two = F.json_array_length(F.concat(F.lit("["), value, F.lit(",0]")))
    closes_early = F.when(F.instr(value, "]") == 0, F.lit(True)).otherwise(two == 2)
    return F.coalesce((one == 1) & closes_early, F.lit(False))


# An escaped surrogate pair: a character outside the Basic Multilingual Plane.
_PAIR = r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
# The same, when it is an escape and not text after an escaped backslash: the
# backslashes right before it then come in pairs.
_SURROGATE_PAIR = rf"(?={_PAIR})(?<=(?<!\\)(?:\\\\){{0,500}}){_PAIR}"


def unescape_surrogates(json: Column) -> Column:
    """JSON text with escaped surrogate pairs written as the characters themselves.

    Spark's JSON writer escapes characters outside the Basic Multilingual
    Plane (emoji, rare CJK) as ``\\uD83D\\uDE00``; JSON written by the service
    keeps every non-ASCII character as it is.  Only texts holding such a pair
    are rewritten: the text is cut before each pair and each pair decoded.
    """
    pieces = F.split(json, "(?=" + _SURROGATE_PAIR + ")")
    decoded = F.transform(pieces, lambda p: F.when(
        p.rlike("^" + _PAIR),
        F.concat(F.decode(F.unhex(F.concat(F.substring(p, 3, 4), F.substring(p, 9, 4))),
                          "UTF-16BE"),
                 F.substring(p, F.lit(13), F.length(p)))).otherwise(p))
    return F.when(json.rlike(_SURROGATE_PAIR), F.array_join(decoded, "")).otherwise(json)


def valid_json(value: Column) -> Column:
    """True when ``value``, already known to hold one complete value, is strict JSON.

    The value is wrapped as ``{"v":value}`` and read by the strict text reader,
    which checks every token (including control characters in strings) and,
    unlike the variant reader, accepts objects that repeat a name.
    """
    wrapped = F.concat(F.lit('{"v":'), value, F.lit("}"))
    return F.from_json(wrapped, "map<string,string>", STRICT_JSON_OPTIONS).isNotNull()


def json_string(text: Column) -> Column:
    """``text`` as a quoted JSON string, escaped the way Spark writes JSON."""
    escaped = F.regexp_extract(F.to_json(F.array(text)), r"(?s)^\[(.*)\]$", 1)
    return F.when(text.rlike(_NEEDS_ESCAPE), unescape_surrogates(escaped)).otherwise(
        F.concat(F.lit('"'), text, F.lit('"'))
    )


def _kind_of(text: Column, shape: Column) -> Column:
    """JSON kind of one top-level value.

    ``text`` is the value read as ``string`` (SQL NULL for JSON null) and
    ``shape`` the first letters of the value's variant type.  The variant
    decides strings, booleans and nested values; the text decides integer
    against decimal, because Spark writes a JSON integer as plain digits and
    any other number in Java's double notation.  When the variant reading
    failed (a nested object repeats a name), the text alone decides.
    """
    number = F.when(text.rlike(_INTEGER_TEXT), "integer").otherwise("decimal")
    from_text = (
        F.when(text.isin("true", "false"), "boolean")
        .when(text.rlike(_INTEGER_TEXT), "integer")
        .when(text.rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$"), "decimal")
        .when(text.startswith("{") & text.endswith("}"), "object")
        .when(text.startswith("[") & text.endswith("]"), "array")
        .otherwise("string")
    )
    return (
        F.when(text.isNull(), "null")
        .when(shape.isNull(), from_text)
        .when(shape == "STR", "string")
        .when(shape == "BOO", "boolean")
        .when(shape == "OBJ", "object")
        .when(shape == "ARR", "array")
        .otherwise(number)
    )


def _typed_field(p: Column) -> Column:
    """Turn ``struct<n, s, kind>`` (name, text reading, kind) into a field struct."""
    kind, raw = p["kind"], p["s"]
    text = (
        F.when(kind.isin("object", "array"), F.lit(""))
        .when(kind == "null", F.lit("null"))
        .otherwise(raw)
    )
    json = (
        F.when(kind == "null", F.lit("null"))
        .when(kind == "string", json_string(raw))
        .when(kind.isin("object", "array"), unescape_surrogates(raw))
        .otherwise(raw)
    )
    return F.struct(p["n"].alias("name"), kind.alias("kind"), text.alias("text"),
                    json.alias("json"))


def collapse_repeats(fields: Column) -> Column:
    """Keep each name once, at its first position, with its last value."""
    names = F.transform(fields, lambda f: f["name"])
    collapsed = F.filter(
        F.transform(
            fields,
            lambda f, i: F.when(
                F.array_position(names, f["name"]) == i + 1,
                F.element_at(F.filter(fields, lambda g: g["name"] == f["name"]), -1),
            ),
        ),
        lambda f: f.isNotNull(),
    )
    return F.when(F.size(F.array_distinct(names)) == F.size(fields), fields).otherwise(
        collapsed
    )


def raw_fields(text_map: Column, typed_map: Column) -> Column:
    """Field list, repeats included, from the two readings of one object body.

    The kind of each value is computed once, in an inner ``transform``, and
    read by the outer one.
    """
    typed = F.coalesce(F.map_values(typed_map), F.array().cast("array<variant>"))
    pairs = F.zip_with(
        F.map_entries(text_map),
        typed,
        lambda e, x: F.struct(e["key"].alias("n"), e["value"].alias("s"),
                              F.substring(F.schema_of_variant(x), 1, 3).alias("shape")),
    )
    pairs = F.transform(pairs, lambda p: F.struct(p["n"].alias("n"), p["s"].alias("s"),
                                                  _kind_of(p["s"], p["shape"]).alias("kind")))
    return F.transform(pairs, _typed_field)


def parse_body(df: DataFrame, value: str = "msg_value", kind_col: str = "body_kind",
               fields_col: str = "fields", repeats_col: str | None = None) -> DataFrame:
    """Add ``body_kind`` and ``fields`` for the JSON text in column ``value``.

    Works on batch and streaming DataFrames alike and never fails on a bad
    record.  ``fields`` is NULL unless ``body_kind`` is ``'object'``.  The
    text reading is computed once and shared by both columns; the typed
    reading runs only for objects.  With ``repeats_col``, also add whether an
    object body repeats a top-level name.
    """
    v = F.col(value)
    staged = df.withColumn("_tl_text", F.from_json(v, "map<string,string>", STRICT_JSON_OPTIONS))
    kind = (
        F.when(v.isNull(), "null")
        .when(~complete_json(v), "malformed")
        .when(F.col("_tl_text").isNotNull(), "object")
        .when(valid_json(v), "other")
        .otherwise("malformed")
    )
    staged = staged.withColumn(kind_col, kind).withColumn(
        "_tl_typed",
        F.when(F.col(kind_col) == "object",
               F.from_json(v, "map<string,variant>", STRICT_JSON_OPTIONS)),
    )
    staged = staged.withColumn(
        "_tl_raw",
        F.when(F.col(kind_col) == "object", raw_fields(F.col("_tl_text"), F.col("_tl_typed"))),
    )
    staged = staged.withColumn(fields_col, collapse_repeats(F.col("_tl_raw")))
    if repeats_col:
        keys = F.map_keys("_tl_text")
        staged = staged.withColumn(repeats_col, F.size(F.array_distinct(keys)) < F.size(keys))
    return staged.drop("_tl_text", "_tl_typed", "_tl_raw")


def literal_field(name: str, json_text: str | None) -> Column:
    """A field called ``name`` holding the JSON value ``json_text``.

    The value keeps its JSON type; ``None`` stands for JSON null.  The value
    is a parameter, not data: it is read once, by the same rules as record
    bodies, and enters plans as a literal.
    """
    if json_text is None:
        return null_field(name)
    spark = SparkSession.active()
    one = spark.createDataFrame([('{"v":' + json_text + "}",)], "msg_value string")
    parsed = parse_body(one).select("body_kind", F.get("fields", 0).alias("f")).first()
    if parsed.body_kind != "object":
        raise ValueError(f"not a JSON value: {json_text!r}")
    return make_field(name, F.lit(parsed.f.kind), F.lit(parsed.f.text), F.lit(parsed.f.json))


# ---------------------------------------------------------------------------
# Reading one field


def field_of(fields: Column, name: str | Column) -> Column:
    """The field struct called exactly ``name``, or NULL when absent."""
    target = F.lit(name) if isinstance(name, str) else name
    return F.get(F.filter(fields, lambda f: f["name"] == target), 0)


def has_field(fields: Column, name: str | Column) -> Column:
    target = F.lit(name) if isinstance(name, str) else name
    return F.coalesce(F.exists(fields, lambda f: f["name"] == target), F.lit(False))


def text_as_double(text: Column) -> Column:
    """Text read as a finite double, else NULL.

    Surrounding whitespace and exponents are accepted; ``NaN``, infinities,
    empty and other text are not.
    """
    d = text.try_cast("double")
    return F.when(d.isNotNull() & ~F.isnan(d) & (F.abs(d) < float("inf")), d)


def _saturating_long(d: Column) -> Column:
    return (
        F.when(d.isNull(), F.lit(None).cast("bigint"))
        .when(F.isnan(d), F.lit(0).cast("bigint"))
        .when(d >= float(_LONG_MAX), F.lit(_LONG_MAX).cast("bigint"))
        .when(d <= float(_LONG_MIN), F.lit(_LONG_MIN).cast("bigint"))
        .otherwise(d.cast("bigint"))
    )


def field_as_long(field: Column) -> Column:
    """A field read as a long, the way a JSON tree reads ``asLong``.

    Integers are taken as they are, decimals are truncated toward zero,
    ``true`` is 1, numeric text is parsed (digits exactly, anything else as a
    double, truncated), and JSON null, other text and nested values are 0.
    NULL when the field itself is absent.
    """
    kind, text = field["kind"], field["text"]
    trimmed = F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    digits = trimmed.rlike(r"^[+-]?[0-9]+$")
    from_text = (
        F.when(digits, F.coalesce(trimmed.try_cast("bigint"), F.lit(0).cast("bigint")))
        .when(F.lower(trimmed).isin("inf", "+inf", "-inf", "infinity", "+infinity", "-infinity"), F.lit(0).cast("bigint"))
        .otherwise(F.coalesce(_saturating_long(trimmed.try_cast("double")),
                              F.lit(0).cast("bigint")))
    )
    return (
        F.when(field.isNull(), F.lit(None).cast("bigint"))
        .when(kind == "integer",
              F.coalesce(text.try_cast("bigint"), _saturating_long(text.try_cast("double"))))
        .when(kind == "decimal", _saturating_long(text.try_cast("double")))
        .when(kind == "boolean", F.when(text == "true", 1).otherwise(0).cast("bigint"))
        .when(kind == "string", from_text)
        .otherwise(F.lit(0).cast("bigint"))
    )


# ---------------------------------------------------------------------------
# Changing and rendering objects


def json_name(name: Column) -> Column:
    return json_string(name)


def compact_json(value: Column) -> Column:
    """Compact JSON text of any complete JSON value, rendered like a field of an object."""
    wrapped = F.concat(F.lit('{"v":'), value, F.lit("}"))
    text = F.from_json(wrapped, "map<string,string>", STRICT_JSON_OPTIONS)
    typed = F.from_json(wrapped, "map<string,variant>", STRICT_JSON_OPTIONS)
    return F.get(raw_fields(text, typed), 0)["json"]


def render_object(fields: Column) -> Column:
    """Compact JSON text of an object given as a field list, in list order."""
    members = F.transform(
        fields, lambda f: F.concat(json_name(f["name"]), F.lit(":"), f["json"])
    )
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))


def without_field(fields: Column, name: str) -> Column:
    return F.filter(fields, lambda f: f["name"] != F.lit(name))


def make_field(name: str, kind: Column, text: Column, json: Column) -> Column:
    return F.struct(
        F.lit(name).alias("name"), kind.alias("kind"), text.alias("text"), json.alias("json")
    )


def with_field(fields: Column, new: Column) -> Column:
    """Set one field: in place when the name exists, else appended last.

    ``fields`` must already hold each name once (as ``parse_body`` returns).
    """
    name = new["name"]
    replaced = F.transform(fields, lambda f: F.when(f["name"] == name, new).otherwise(f))
    return F.when(F.exists(fields, lambda f: f["name"] == name), replaced).otherwise(
        F.array_append(fields, new)
    )


def null_field(name: str) -> Column:
    return make_field(name, F.lit("null"), F.lit("null"), F.lit("null"))


# ---------------------------------------------------------------------------
# Reading a few named fields without listing all of them

_CORRUPT = "_tl_corrupt"
_OPENS_OBJECT = r"^[ \t\n\r]*\{"


def read_named_fields(df: DataFrame, columns: dict[str, str], value: str = "msg_value",
                      kind_col: str = "body_kind") -> DataFrame:
    """Add ``body_kind`` and one field struct per requested name, NULL when absent.

    ``columns`` maps a top-level field name to the column that receives its
    ``struct<name, kind, text, json>``.  Each body is read twice with a
    schema of just those names, once as text and once as variants; Spark's
    reader skips every other field, and a corrupt-record column flags bodies
    that are not strict JSON.  The results equal those of ``parse_body``
    followed by ``field_of``; jobs that need one or two fields use this.
    """
    v = F.col(value)
    names = list(columns)
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names]
                               + [T.StructField(_CORRUPT, T.StringType())])
    typed_schema = T.StructType([T.StructField(n, T.VariantType()) for n in names])
    options = dict(STRICT_JSON_OPTIONS, columnNameOfCorruptRecord=_CORRUPT)
    # Names may differ only by case, which Spark would not tell apart when
    # resolving struct fields: a cast renames them by position.
    slots = [f"n{i}" for i in range(len(names))]
    text_slots = T.StructType([T.StructField(n, T.StringType()) for n in slots]
                              + [T.StructField(_CORRUPT, T.StringType())])
    typed_slots = T.StructType([T.StructField(n, T.VariantType()) for n in slots])
    staged = df.withColumn("_tl_named_text",
                           F.from_json(v, text_schema, options).cast(text_slots))
    opens = v.rlike(_OPENS_OBJECT)
    kind = (
        F.when(v.isNull(), "null")
        .when(~complete_json(v), "malformed")
        .when(opens & F.col(f"_tl_named_text.{_CORRUPT}").isNull(), "object")
        .when(opens, "malformed")
        .when(valid_json(v), "other")
        .otherwise("malformed")
    )
    staged = staged.withColumn(kind_col, kind).withColumn(
        "_tl_named_typed",
        F.when(F.col(kind_col) == "object",
               F.from_json(v, typed_schema, STRICT_JSON_OPTIONS).cast(typed_slots)))
    for i, (name, out) in enumerate(columns.items()):
        text = F.col("_tl_named_text").getField(slots[i])
        typed = F.col("_tl_named_typed").getField(slots[i])
        # A value with text but no variant is one whose nested object repeats
        # a name; its kind then comes from the text, as in ``parse_body``.
        present = typed.isNotNull() | text.isNotNull()
        shape = F.substring(F.schema_of_variant(typed), 1, 3)
        raw = F.struct(F.lit(name).alias("n"), text.alias("s"),
                       _kind_of(text, shape).alias("kind"))
        staged = staged.withColumn(f"_tl_named_{i}", F.when(
            (F.col(kind_col) == "object") & present, raw))
        staged = staged.withColumn(out, F.when(
            F.col(f"_tl_named_{i}").isNotNull(), _typed_field(F.col(f"_tl_named_{i}"))))
    return staged.drop("_tl_named_text", "_tl_named_typed",
                       *[f"_tl_named_{i}" for i in range(len(columns))])
