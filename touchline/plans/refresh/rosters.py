"""Incremental roster load from match pages, using ``match_id`` as the high-water mark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from touchline.operators.frames import get_high_water_mark
from touchline.operators.skew import repartition_by_key
from touchline.plans.refresh.stores import open_store
from touchline.sources.match_pages import (
    get_latest_pages,
    roster_pages,
    roster_rows,
    with_match_id,
)
from touchline.sources.pages import rejected_fetches
from touchline.sources.scratch import materialize, resolve_output_folder
from touchline.sources.stored_table import StoredTable
from touchline.sources.tables import read_table, save_parquet


def append_new_rosters(store: StoredTable, pages: DataFrame, skipped_dir: str) -> int:
    """Append rosters for matches above the high-water mark, and return the pre-append mark.

    Pages at or below the mark are not parsed. Any other fetch that yields no rows is recorded
    with its status under ``skipped_dir``, in one partition per mark.
    """
    high_water_mark = get_high_water_mark(store.read(), "match_id")
    new_pages = with_match_id(pages).filter(
        isnull("match_id") | (col("match_id") > high_water_mark)
    )
    parsed = materialize(roster_pages(new_pages), "roster-pages")
    save_parquet(rejected_fetches(parsed), f"{skipped_dir}/mark={high_water_mark}")
    store.append(roster_rows(repartition_by_key(get_latest_pages(parsed), "match_id")))
    return high_water_mark


def skipped_fetches_path(store_dir: str) -> str:
    return f"{store_dir}/skipped_match_fetches"


def refresh_rosters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append rosters from match pages above the high-water mark, and return the new rows."""
    store_dir = resolve_output_folder(spark, output_dir)
    store = open_store(spark, store_dir, "rosters", data_dir)
    pages = read_table(spark, data_dir, "match_pages")
    high_water_mark = append_new_rosters(store, pages, skipped_fetches_path(store_dir))
    return store.read().filter(col("match_id") > high_water_mark)
