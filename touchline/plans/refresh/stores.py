"""The three stored tables loaded from fetched pages.

A store folder has the same layout as a data folder, so every other job can read it.
"""

from dataclasses import replace

from pyspark.sql import SparkSession

from touchline.schemas import TABLE_SCHEMAS
from touchline.sources.filesystem import Location
from touchline.sources.stored_table import StoredTable
from touchline.sources.tables import read_table, table_path

# On-disk partition columns for each table.
_PARTITION_COLUMNS = {
    "team_matches": ("league",),
    "player_seasons": ("league", "season"),
    "rosters": (),
}


def open_store(
    spark: SparkSession, store_dir: str, table_name: str, seed_dir: str
) -> StoredTable:
    """Open a stored table, completing any interrupted write.

    A missing table is seeded from the table of the same name in the data folder ``seed_dir``, or
    starts empty if there is none.
    """
    store = StoredTable(
        spark,
        table_path(store_dir, table_name),
        TABLE_SCHEMAS[table_name],
        _PARTITION_COLUMNS[table_name],
    )
    store.recover()
    if store.exists() or not Location(spark, table_path(seed_dir, table_name)).exists():
        return store
    return replace(store, initial=read_table(spark, seed_dir, table_name))
