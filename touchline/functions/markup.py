"""Extract elements and text from HTML that may not be well-formed XML.

The patterns use possessive quantifiers to avoid backtracking and stack overflows on long pages.
"""

import re
from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    concat,
    concat_ws,
    conv,
    decode,
    expr,
    get,
    length,
    lit,
    lpad,
    nullifzero,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    rtrim,
    split,
    substr,
    substring_index,
    transform,
    unhex,
    when,
)

from touchline.functions.columns import ColumnOrName

_ATTRIBUTES_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^=>]++|=)*+"""
_PRECEDING_ATTRIBUTES_PATTERN = r"""(?:"[^"]*+"|'[^']*+'|[^'">\s]++|\s)*?"""
_ANY_TAG_PATTERN = rf"</?[A-Za-z!]{_ATTRIBUTES_PATTERN}(?:>|\z)"
_NON_RENDERED_PATTERN = (
    r"(?s)<(?:!--.*?(?:-->|\z)"
    r"|(?i:(script|style)(?=[\s/>])(?:[^<]++|<(?!/\1))*+(?:</\1[^>]*+>)?))"
)
_TRIM_PATTERN = r"(?U)^\s++|(?<!\s)\s++\z"

# Fold over HTML split at tags of one name, appending parts until the nesting depth returns to 0.
_ELEMENT_INITIAL_STATE_SQL = "struct(0 AS depth, string(NULL) AS html)"
_ELEMENT_MERGE_SQL = """(taken, part) -> CASE
    WHEN taken.html IS NULL THEN struct(1 AS depth, part AS html)
    WHEN taken.depth = 0 THEN taken
    WHEN part NOT LIKE '</%' THEN struct(taken.depth + 1 AS depth, taken.html || part AS html)
    ELSE struct(taken.depth - 1 AS depth, taken.html || if(taken.depth > 1, part, '') AS html)
END"""

# Lookup string of named HTML entities, shortest first. Each entry is "&name;", its value, a space.
_NAMED_ENTITIES = "".join(
    f"&{name}{html5[name]} " for name in sorted(html5, key=len) if ";" in name
)
# Legacy entities match without a trailing semicolon, even as the prefix of a longer word.
_LEGACY_ENTITY_PATTERN = (
    "^&(?:" + "|".join(sorted((n for n in html5 if ";" not in n), reverse=True)) + ")"
)
# HTML decodes numeric entities 128 to 159 as Windows-1252.
_WINDOWS_1252 = "".join(
    bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160)
)


def strip_non_rendered(html: ColumnOrName) -> Column:
    """Remove comments, scripts and styles, whose content could be mistaken for markup."""
    return regexp_replace(html, _NON_RENDERED_PATTERN, "")


def split_sections(
    html: ColumnOrName, tag: str, css_class: str | None = None
) -> Column:
    """Return an array of sections from each matching start tag to the next, in document order."""
    return _split_at_tag(html, _start_tag_pattern(tag, css_class))


def element(html: ColumnOrName, tag: str, css_class: str | None = None) -> Column:
    """Extract the first matching element, excluding its end tag, or null if there is none.

    Elements of the same name may nest to any depth. An unclosed one runs to the end of the input.
    """
    tag_pattern = f"</?{_tag_name_pattern(tag)}"
    # The match stops at the next tag of the same name, unless that tag opens a nested element.
    pattern = rf"(?s){_start_tag_pattern(tag, css_class)}{_until_tag_pattern(tag_pattern)}(?:<(?!/).*)?"
    parts = _split_at_tag(regexp_extract(html, pattern, 0), tag_pattern)
    return call_function(
        "aggregate", parts, expr(_ELEMENT_INITIAL_STATE_SQL), expr(_ELEMENT_MERGE_SQL)
    ).html


def after_end_tag(html: ColumnOrName, tag: str) -> Column:
    """Return the HTML after the first matching end tag."""
    return regexp_extract(html, rf"(?s)</{_tag_name_pattern(tag)}[^>]*+>(.*)", 1)


def extract_attribute(html: ColumnOrName, name: str) -> Column:
    """Extract an attribute value from the leading start tag, or an empty string if absent."""
    value_pattern = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    pattern = rf"^<{_PRECEDING_ATTRIBUTES_PATTERN}\s(?i:{re.escape(name)})\s*=\s*{value_pattern}"
    return regexp_extract(html, pattern, 1)


def html_to_text(html: ColumnOrName) -> Column:
    """Strip tags, decode HTML5 entities and trim surrounding whitespace."""

    def decode_entities(raw_text: Column) -> Column:
        decoded = concat_ws(
            "", transform(split(raw_text, "(?=&)"), _decode_leading_entity)
        )
        return when(raw_text.contains("&"), decoded).otherwise(raw_text)

    text = _evaluate_once(regexp_replace(html, _ANY_TAG_PATTERN, ""), decode_entities)
    return regexp_replace(text, _TRIM_PATTERN, "")


def _decode_leading_entity(piece: Column) -> Column:
    """Decode the HTML entity at the start of ``piece``, if any, and keep the rest unchanged."""

    def text_after(entity: Column) -> Column:
        return substr(piece, length(entity) + 1)

    def decode_named(entity: Column) -> Column:
        key = concat(rtrim(entity, lit(";")), lit(";"))

        def lookup(table: Column) -> Column:
            return substr(table, nullifzero(position(key, table)) + length(key), lit(2))

        # Bind the large literal to a lambda variable so it appears only once in the query plan.
        value = substring_index(_evaluate_once(lit(_NAMED_ENTITIES), lookup), " ", 1)
        return concat(value, text_after(entity))

    numeric_entity = regexp_substr(piece, lit(r"^&#(?:\d+|[xX]\p{XDigit}+);?"))
    decimal = regexp_extract(piece, r"^&#0*(\d{1,7})(?!\d)", 1)
    hexadecimal = regexp_extract(piece, r"^&#[xX]0*(\p{XDigit}{1,6})(?!\p{XDigit})", 1)
    code = coalesce(decimal.try_cast("int"), conv(hexadecimal, 16, 10).try_cast("int"))
    decoded_numeric = concat(
        _evaluate_once(code, _decode_code_point), text_after(numeric_entity)
    )
    candidates = (
        regexp_substr(piece, lit(pattern))
        for pattern in (r"^&\p{Alnum}+;", _LEGACY_ENTITY_PATTERN)
    )
    decoded_candidates = array_compact(transform(array(*candidates), decode_named))
    return coalesce(decoded_numeric, get(decoded_candidates, 0), piece)


def _decode_code_point(code: Column) -> Column:
    is_valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    return (
        when(code.between(128, 159), substr(lit(_WINDOWS_1252), code - 127, lit(1)))
        .when(is_valid, decode(unhex(lpad(F.hex(code), 8, "0")), "UTF-32"))
        .otherwise("\N{REPLACEMENT CHARACTER}")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    return transform(array(value), func)[0]


def _tag_name_pattern(tag: str) -> str:
    return rf"(?i:{re.escape(tag)})(?=[\s/>])"


def _start_tag_pattern(tag: str, css_class: str | None) -> str:
    if css_class is None:
        return f"<{_tag_name_pattern(tag)}"
    class_name = re.escape(css_class)
    value_pattern = rf"""(?:"(?:[^"]*\s)?{class_name}[\s"]|'(?:[^']*\s)?{class_name}[\s']|{class_name}[\s>])"""
    return rf"<{_tag_name_pattern(tag)}(?={_PRECEDING_ATTRIBUTES_PATTERN}\s(?i:class)\s*=\s*{value_pattern})"


def _until_tag_pattern(tag_pattern: str) -> str:
    return rf"(?:[^<]++|(?!{tag_pattern})<)*+"


def _split_at_tag(html: ColumnOrName, tag_pattern: str) -> Column:
    return regexp_extract_all(
        html, lit(tag_pattern + _until_tag_pattern(tag_pattern)), 0
    )
