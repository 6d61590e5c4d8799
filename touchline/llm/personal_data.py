"""Column expressions for detecting personally identifiable information (PII) in text.

A *mention* is a match as it appears in the text. Its *entity* is its PII type plus a canonical
value shared by all formatting variants. Numbers and addresses are detected by regex, while person
names are those that the ``names`` module has found in the same text.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    repeat,
    replace,
    right,
    when,
)

from touchline.llm.name_words import AMBIGUOUS_GIVEN_NAMES, GIVEN_NAMES
from touchline.llm.names import normalize_name

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_EMAIL_LOCAL_PART = r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]{1,63}+"
_IPV6_GROUP = r"(?::\p{XDigit}{1,4})"

# Regex for each PII type, in matching order. Card numbers are not validated against their check
# digit, because a mistyped number still leaks the real one.
PII_PATTERNS = {
    "email": rf"{_EMAIL_LOCAL_PART}@(?:{_DOMAIN_LABEL}\.){{1,8}}\p{{L}}{{2,24}}",
    "ip": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ipv6": rf"(?<!:)(?=[\p{{XDigit}}:]*\d)(?:\p{{XDigit}}{{1,4}}{_IPV6_GROUP}{{7}}"
    rf"|\p{{XDigit}}{{4}}{_IPV6_GROUP}{{0,5}}:{_IPV6_GROUP}{{1,6}})(?!:\p{{XDigit}})",
    "card": r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
    r"|[2-9]\d\d [2-9]\d\d \d{4}|0[1-9]\d{1,3}[ -]\d{3,4}[ -]\d{4}"
    r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,12}(?!\.\d)",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?",
}
GIVEN_NAME, NAME = "given_name", "name"

_ALL_GIVEN_NAMES = " ".join(
    [*GIVEN_NAMES.values(), *AMBIGUOUS_GIVEN_NAMES.values()]
).split()
_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_NUMERIC_PII_ALTERNATIVES = "|".join(
    pattern for pii_type, pattern in PII_PATTERNS.items() if pii_type != "email"
)

# The lookahead rejects most words before the long alternation is tried.
_NUMERIC_PII_PATTERN = (
    rf"(?=[\d+(]|[A-Z]{{2}}|\p{{XDigit}}{{1,4}}+:)(?:{_NUMERIC_PII_ALTERNATIVES})"
)
STRUCTURED_PII_PATTERN = (
    f"{_START}(?:{PII_PATTERNS['email']}|{_NUMERIC_PII_PATTERN}){_END}"
)


def build_name_pattern(words: Column) -> Column:
    """Build a regex that matches any of the given capitalised words."""
    return concat(
        lit(rf"(?=\p{{Lu}}){_START}(?:"), concat_ws("|", words), lit(f"){_END}")
    )


def classify_mention(mention: Column) -> Column:
    type_expr = when(normalize_name(mention).isin(_ALL_GIVEN_NAMES), GIVEN_NAME)
    for pii_type, pattern in PII_PATTERNS.items():
        type_expr = type_expr.when(mention.rlike(f"^(?:{pattern})$"), pii_type)
    return type_expr.otherwise(NAME)


def canonicalize_mention(pii_type: Column, mention: Column) -> Column:
    """Strip number separators and phone country codes, and lowercase all other mentions."""
    national_number = regexp_replace(mention, r"^\+\d{1,3}(?=\D)|\D", "")
    zero_groups = repeat(lit("0:"), 8 - regexp_count(mention, lit(r"\w+")))
    expanded_ipv6 = replace(lower(mention), lit("::"), concat(lit(":"), zero_groups))
    return (
        when(pii_type == "phone", right(national_number, lit(10)))
        .when(pii_type.isin("card", "ssn", "iban"), regexp_replace(mention, "[ -]", ""))
        .when(pii_type == "email", lower(mention))
        .when(pii_type == "ipv6", regexp_replace(expanded_ipv6, r"\b0+(?=\w)", ""))
        .otherwise(normalize_name(mention))
    )
