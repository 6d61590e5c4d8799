"""Fetch outcome classification and payload extraction shared by league and match pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode_outer,
    isnotnull,
    isnull,
    regexp_extract,
    when,
)

from touchline.functions.payloads import (
    is_valid_json,
    starts_with_bracket,
    script_payloads,
)
from touchline.operators.skew import repartition_by_key

FETCH_OUTCOMES = ("ok", "not_ok", "error")

FETCH_ATTEMPT_SCHEMA = {
    "fetch_id": "bigint",
    "url": "string",
    "fetched_at": "timestamp_ntz",
    "status": "int",
}
REJECTED_FETCH_SCHEMA = {**FETCH_ATTEMPT_SCHEMA, "reason": "string"}


def is_fetched() -> Column:
    """Return whether the HTTP status is 200, or null if the connection failed."""
    return col("status") == 200


def fetch_outcome() -> Column:
    """Classify a fetch as ``ok`` (200), ``not_ok`` (other status) or ``error`` (no connection)."""
    return when(is_fetched(), "ok").when(isnull("status"), "error").otherwise("not_ok")


def extract_url_group(pattern: str, group: int = 1) -> Column:
    """Extract a regex group from the end of ``url``, or an empty string if there is no match."""
    return regexp_extract("url", pattern + r"\z", group)


def with_payload(
    pages: DataFrame, has_valid_url: Column, variable: str, bracket: str
) -> DataFrame:
    """Add an ``is_usable`` flag and, for usable fetch attempts, the decoded ``payload``.

    An attempt is usable if it returned HTTP 200, ``has_valid_url`` is true, and the script variable
    holds a valid JSON object (``{``) or array (``[``), as specified by ``bracket``.
    """
    decoded = script_payloads(when(is_fetched() & has_valid_url, col("html")), variable)
    valid_payloads = F.filter(
        decoded, lambda text: starts_with_bracket(text, bracket) & is_valid_json(text)
    )
    parsed = repartition_by_key(pages, "fetch_id").withColumn(
        "payload", explode_outer(valid_payloads)
    )
    return parsed.withColumn("is_usable", isnotnull("payload"))


def rejected_fetches(parsed: DataFrame) -> DataFrame:
    """Return attempts without a usable payload, with a ``reason``: error, not_ok or unusable."""
    reason = when(is_fetched(), "unusable").otherwise(fetch_outcome())
    return parsed.filter("NOT is_usable").select(
        *FETCH_ATTEMPT_SCHEMA, reason.alias("reason")
    )
