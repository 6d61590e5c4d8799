"""Import of a raw folder's team files into the stored results, with an audit record per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    isnull,
    lit,
    nullif,
    when,
    zeroifnull,
)

from touchline.functions.columns import alias_columns
from touchline.operators.frames import get_high_water_mark, latest
from touchline.plans.files.imports import unpack_team_files
from touchline.plans.refresh.stores import open_store
from touchline.plans.refresh.team_matches import assign_load_ids
from touchline.schemas import MATCH_KEY, TEAM_ROW_SCHEMA
from touchline.sources.raw_folder import LINE_ORDER, read_team_lines
from touchline.sources.scratch import materialize, resolve_output_folder
from touchline.sources.stored_table import StoredTable
from touchline.sources.tables import save_parquet

_LINE_KEY = ["file_path", "line_no"]
_AUDIT_COLUMNS = [*_LINE_KEY, "league", *MATCH_KEY, "outcome", "unreadable"]


def import_lines(store: StoredTable, lines: DataFrame, flagged_dir: str) -> DataFrame:
    """Append new matches from ``read_team_lines`` output, and return every line's ``outcome``.

    Outcomes, in order of precedence, are no_kickoff, superseded (by a later line of the same
    match), already_stored and imported. An unparseable number does not reject the line; it is
    stored as null and its column is listed in ``unreadable``. Lines with such values or without a
    kickoff are saved verbatim to the table at ``flagged_dir``. Stored rows are never updated, so
    the import is idempotent.
    """
    # Use a null-safe join key so that ids too large to parse still match.
    # Plain columns sort faster than a struct.
    join_key = {
        "id": zeroifnull("team_id"),
        "at": col("kickoff"),
        "no_id": isnull("team_id"),
    }
    lines = materialize(lines, "team-lines")
    stored = store.read()
    stored_keys = stored.select(
        *alias_columns(join_key), lit("already_stored").alias("outcome")
    ).distinct()
    latest_lines = latest(lines.filter("kickoff IS NOT NULL"), MATCH_KEY, LINE_ORDER)
    joined = latest_lines.select(*_LINE_KEY, *alias_columns(join_key)).join(
        stored_keys, list(join_key), "left"
    )
    outcomes = joined.fillna({"outcome": "imported"}).drop(*join_key)

    skip_reason = when(isnull("kickoff"), "no_kickoff").otherwise("superseded")
    audit_exprs = {
        "outcome": coalesce("outcome", skip_reason),
        "unreadable": nullif(array_join("unreadable", ","), lit("")),
    }
    audit = materialize(
        lines.join(outcomes, _LINE_KEY, "left").withColumns(audit_exprs), "account"
    )
    flagged = audit.filter("kickoff IS NULL OR unreadable IS NOT NULL")
    save_parquet(flagged.select(*_AUDIT_COLUMNS, "line"), flagged_dir)

    imported = audit.filter("outcome = 'imported'").select(*TEAM_ROW_SCHEMA)
    store.append(
        assign_load_ids(imported, MATCH_KEY, get_high_water_mark(stored, "row_id"))
    )
    return audit.select(*_AUDIT_COLUMNS)


def flagged_lines_path(store_dir: str) -> str:
    return f"{store_dir}/doubtful_team_lines"


def import_folder(
    spark: SparkSession, raw_dir: str, store_dir: str, seed_dir: str | None = None
) -> DataFrame:
    """Add a raw folder's team files to the stored results, and return an audit record per line.

    If ``store_dir`` has no results yet, they are seeded from the data folder ``seed_dir``.
    """
    store = open_store(spark, store_dir, "team_matches", seed_dir or store_dir)
    return import_lines(
        store, read_team_lines(spark, raw_dir), flagged_lines_path(store_dir)
    )


def import_team_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack the archived raw folder and import its team files into the stored results."""
    raw_dir = unpack_team_files(spark, data_dir)
    return import_folder(
        spark, raw_dir, resolve_output_folder(spark, output_dir), data_dir
    )
