"""Strict JSON tests built from Spark's own JSON functions.

Spark's ``from_json`` is lenient in ways a strict parser is not: it stops after
the first value and ignores the rest of the text, and by default it accepts
single quotes. Two wrappings make it strict without leaving the JVM:

* ``[`` + text + ``]`` parsed as an array must hold exactly one element, which
  rejects empty text, two values side by side and truncated text;
* ``{"d":`` + text + ``}`` must parse without a syntax error, which rejects text
  that closes the array wrapper early (a stray ``]`` followed by more values).

A text passes both only if it is exactly one JSON value with optional white
space around it. NaN, Infinity and -Infinity are accepted as numbers; the parser's
other spellings (INF, +INF, -INF, +Infinity) are not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Options shared by every strict parse: double quotes only, non-numeric numbers allowed.
STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}

_BAD = "_malformed"

#: How Spark writes a number without digits when a field is read as text; strings have no quotes there.
NON_NUMERIC_AS_TEXT = ('"NaN"', '"Infinity"', '"-Infinity"')
_STRINGS = r'"(?:[^"\\]++|\\.)*+"'


def _opts(**extra: str) -> dict:
    return {**STRICT_OPTIONS, **extra}


def _array_wrapped(text: Column, element_type: str) -> Column:
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{element_type}>", _opts())


def _usual_numbers(text: Column) -> Column:
    """False when INF or +Infinity stands outside a string; only texts that hold such letters are searched."""
    outside = F.regexp_replace(text, _STRINGS, '""')
    return F.when(text.rlike(r"INF|\+Infinity"), ~outside.rlike(r"INF|\+Infinity")).otherwise(F.lit(True))


def syntax_ok(text: Column) -> Column:
    """True when ``text`` does not run past the end of its first JSON value with more values."""
    options = _opts(columnNameOfCorruptRecord=_BAD)
    wrapped = F.from_json(F.concat(F.lit('{"d":'), text, F.lit("}")), f"struct<{_BAD}: string>", options)
    return wrapped[_BAD].isNull() & _usual_numbers(text)


def is_one_json_value(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value (of any type), white space around allowed."""
    values = _array_wrapped(text, "string")
    return F.coalesce(values.isNotNull() & (F.size(values) == 1) & syntax_ok(text), F.lit(False))


def object_entries_array(text: Column) -> Column:
    """``[`` + text + ``]`` parsed as ``array<map<string,string>>``: one element per
    top-level object, null when the text is not a sequence of JSON objects."""
    return _array_wrapped(text, "map<string,string>")


def single_element(objects: Column) -> Column:
    """The only element of an array, or null when it does not have exactly one."""
    return F.when(F.size(objects) == 1, objects[0])


def object_entries_raw(text: Column) -> Column:
    """Top-level entries of a text that is one JSON object, else null.

    Returns ``map<string,string>``: each value as text (a string's content, or the
    JSON text of any other value; JSON null stays null). Repeated keys are kept in
    document order, so callers decide which occurrence counts. Must be combined
    with :func:`syntax_ok` for a fully strict test.
    """
    objects = _array_wrapped(text, "map<string,string>")
    return F.when(F.size(objects) == 1, objects[0])


def last_value(entries_map: Column, key: str) -> Column:
    """The value of the last occurrence of ``key`` in a map that may repeat keys."""
    matches = F.filter(F.map_entries(entries_map), lambda e: e["key"] == F.lit(key))
    return F.try_element_at(matches, F.lit(-1))["value"]


def has_key(entries_map: Column, key: str) -> Column:
    """True when ``key`` occurs in the map."""
    return F.array_contains(F.map_keys(entries_map), F.lit(key))


def _last_occurrences(m: Column) -> Column:
    """Entries of ``m`` whose key does not occur again later (quadratic; for maps with repeats)."""
    return F.filter(
        F.map_entries(m),
        lambda e, i: ~F.exists(
            F.slice(F.map_keys(m), i + 2, F.greatest(F.size(m) - i - 1, F.lit(0))),
            lambda k: k == e["key"],
        ),
    )


def has_repeated_keys(m: Column) -> Column:
    """True when a parsed map repeats a key."""
    return F.size(F.array_distinct(F.map_keys(m))) < F.size(m)


def dedupe_map(m: Column) -> Column:
    """The map with each repeated key resolved to its last value.

    Maps without repeats pass through untouched; only maps that repeat a key
    pay for the quadratic filter and the rebuild.
    """
    return F.when(has_repeated_keys(m), F.map_from_entries(_last_occurrences(m))).otherwise(m)


def distinct_key_count(m: Column) -> Column:
    """Number of distinct keys of a map that may repeat keys."""
    return F.size(F.array_distinct(F.map_keys(m)))


def parse_typed(text: Column, schema: str) -> Column:
    """``from_json`` with the strict options; a field whose value does not convert is null.

    Spark also reads the strings "NaN" and "Infinity" as doubles.
    """
    return F.from_json(text, schema, _opts())


def scalar_text(text: Column, entries_map: Column, field: str) -> Column:
    """A top-level field's value as text, with NaN and Infinity written without quotes."""
    raw = last_value(entries_map, field)
    is_number = raw.isin(*NON_NUMERIC_AS_TEXT) & parse_typed(text, f"struct<`{field}`: double>")[field].isNotNull()
    return F.when(is_number, F.btrim(raw, F.lit('"'))).otherwise(raw)


_NON_STRING_START = r'^(-?[0-9]|true$|false$|\{|\[|"-?(NaN|Infinity)"$)'


def string_field(text: Column, field: str) -> Column:
    """A top-level field's value when ``text`` is one JSON object and the field is a JSON string.

    Raw entry text cannot tell the string ``"123"`` from the number ``123``; only
    when the text could be a number, boolean, object or array is a typed parse
    of that kind tried, and a success means the value was not a string.
    """
    top = object_entries_raw(text)
    raw = last_value(top, field)
    quoted = f"`{field}`"
    as_number = parse_typed(text, f"struct<{quoted}: double>")[field]
    as_bool = parse_typed(text, f"struct<{quoted}: boolean>")[field]
    as_object = parse_typed(text, f"struct<{quoted}: map<string,string>>")[field]
    as_array = parse_typed(text, f"struct<{quoted}: array<string>>")[field]
    not_string = (
        F.when(~raw.rlike(_NON_STRING_START), F.lit(False))
        .when(raw.rlike(r"^(-?[0-9]|\")"), as_number.isNotNull())
        .when(raw.isin("true", "false"), as_bool.isNotNull())
        .when(raw.startswith("{"), as_object.isNotNull())
        .otherwise(as_array.isNotNull())
    )
    return F.when(top.isNotNull() & syntax_ok(text) & raw.isNotNull() & ~not_string, raw)


def nested_string(text: Column, parent: str, field: str) -> Column:
    """``field`` of the object ``parent`` at the top level of a JSON object, when it is a JSON string.

    A parent that is no object, such as a text holding JSON, has no fields. The last
    value of a repeated key counts, for both.
    """
    kind = F.schema_of_variant(last_value(parse_typed(text, "map<string, variant>"), parent))
    # Values are not told apart that way where an object inside them repeats a key.
    as_fields = parse_typed(text, f"struct<`{parent}`: map<string, string>>")[parent]
    is_object = F.coalesce(kind.startswith("OBJECT"), as_fields.isNotNull())
    value = last_value(parse_typed(last_value(object_entries_raw(text), parent), "map<string, variant>"), field)
    return F.when(is_object & (F.schema_of_variant(value) == "STRING"), F.try_variant_get(value, "$", "string"))
