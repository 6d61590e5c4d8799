"""JSON payloads that pages embed in their scripts as ``var NAME = JSON.parse('TEXT')``."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_position,
    array_remove,
    concat,
    concat_ws,
    exists,
    flatten,
    from_json,
    lit,
    ltrim,
    map_entries,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from touchline.functions.columns import ColumnOrName, column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LENIENT_STRING_OPTIONS = {
    "allowUnquotedControlChars": "true",
    "maxStringLen": str(2**31 - 1),
}
_UNKNOWN_ESCAPE_PATTERN = r"\\(?!x\p{XDigit}{2}|u\p{XDigit}{4}|')"
_JSON_BACKSLASH = r"\u005C"

# Match up to the closing quote. Escapes are only scanned if a backslash precedes the next quote.
_JS_STRING_PATTERN = r"(?:[^']*+(?<!\\)|(?:[^'\\]++|\\.)*+)"

# Two Unicode noncharacters, which are reserved for internal use by applications.
_SENTINEL = "\ufdd0\ufdd1"
_JSON_SCALAR_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+)'


def unescape_js_string(text: ColumnOrName) -> Column:
    r"""Unescape only ``\xNN``, ``\uNNNN``, ``\'`` and ``\\``, once and from left to right.

    The text is rewritten as a JSON string and then decoded by Spark's JSON parser.
    """
    text = replace(text, lit("\\\\"), lit(_JSON_BACKSLASH))
    text = regexp_replace(text, _UNKNOWN_ESCAPE_PATTERN, "\\" + _JSON_BACKSLASH)
    for old, new in ((r"\'", "'"), ('"', r"\""), (r"\x", r"\u00")):
        text = replace(text, lit(old), lit(new))
    document = concat(lit('["'), text, lit('"]'))
    return from_json(document, "array<string>", _LENIENT_STRING_OPTIONS)[0]


def script_payloads(html: ColumnOrName, variable: str) -> Column:
    """Return an array holding the variable's first payload, decoded, or an empty array if absent.

    Exploding the array decodes each page only once, however often the text is used downstream.
    """
    assignment = rf"var(?<![\w$]var)\s+{re.escape(variable)}\s*=\s*"
    pattern = rf"(?s){assignment}JSON\.parse\(('{_JS_STRING_PATTERN})'"
    # Capture the opening quote to distinguish an empty payload from a missing one.
    matches = array_remove(array(regexp_extract(html, pattern, 1)), "")
    return transform(
        array_compact(matches), lambda text: unescape_js_string(ltrim(text, lit("'")))
    )


def is_valid_json(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one complete JSON value.

    Spark ignores trailing content after a value, so the text is wrapped in an array followed by
    its own hash as an end marker. The parser reaches the marker only if the text is well-formed.
    """
    end_marker = xxhash64(text).cast("string")
    document = concat(lit("["), text, lit(","), end_marker, lit("]"))
    items = from_json(document, "array<string>", _STRICT_JSON_OPTIONS)
    return F.slice(items, 2, 2).eqNullSafe(array(end_marker))


def starts_with_bracket(text: ColumnOrName, bracket: str) -> Column:
    """Check whether JSON text starts with ``bracket``: ``{`` for an object, ``[`` for an array."""
    return column(text).rlike(r"^\s*" + re.escape(bracket))


def json_members(text: ColumnOrName) -> Column:
    """Parse a JSON object into a map of strings, so one bad value does not affect the others."""
    return from_json(text, "map<string, string>")


def parse_json_array(text: ColumnOrName) -> Column:
    """Parse a JSON array into an array of strings."""
    return from_json(text, "array<string>")


def flatten_json_objects(text: ColumnOrName) -> Column:
    """Flatten each object in a JSON array into an array of ``(field, field_value)`` structs.

    Non-object elements become null. Nested keys are joined with "_", and duplicate keys keep their
    first value. Strings are unquoted, and other values are compact JSON with their original
    number formatting.
    """
    # Wrap scalars in sentinel-tagged strings to preserve number formatting and to prevent strings
    # from being mistaken for objects.
    tagged = regexp_replace(text, _JSON_SCALAR_PATTERN, f'"{_SENTINEL}$1{_SENTINEL}$2"')

    def flatten_object(item: Column) -> Column:
        levels = sequence(lit(1), regexp_count(item, lit(r"\{")))
        root = array(_field_struct(lit(None).cast("string"), item))
        return when(
            item.startswith("{"),
            aggregate(levels, root, _expand_nested_fields, _strip_sentinels),
        )

    return transform(parse_json_array(tagged), flatten_object)


def _field_struct(name: Column, value: Column) -> Column:
    return struct(name.alias("field"), value.alias("field_value"))


def _expand_nested_fields(fields: Column, _level: Column) -> Column:
    """Flatten one level of nesting by replacing each object-valued field with its members."""

    def is_object(field: Column) -> Column:
        return field["field_value"].startswith("{")

    def expand_field(field: Column) -> Column:
        def prefix_key(entry: Column) -> Column:
            return _field_struct(
                concat_ws("_", field["field"], entry["key"]), entry["value"]
            )

        children = transform(
            map_entries(json_members(field["field_value"])), prefix_key
        )
        return when(is_object(field), children).otherwise(array(field))

    expanded = flatten(transform(fields, expand_field))
    return when(exists(fields, is_object), expanded).otherwise(fields)


def _strip_sentinels(fields: Column) -> Column:
    def strip_field(field: Column) -> Column:
        value = field["field_value"]
        with_unquoted_numbers = regexp_replace(
            value, f'"{_SENTINEL}{_SENTINEL}([^"]+)"', "$1"
        )
        value = when(value.startswith("["), with_unquoted_numbers).otherwise(value)
        return _field_struct(
            *(replace(part, lit(_SENTINEL)) for part in (field["field"], value))
        )

    def deduplicate_by_name(items: Column) -> Column:
        names = items["field"]
        deduplicated = F.filter(
            items, lambda item, index: array_position(names, item["field"]) == index + 1
        )
        return when(size(array_distinct(names)) < size(items), deduplicated).otherwise(
            items
        )

    return transform(array(transform(fields, strip_field)), deduplicate_by_name)[0]
