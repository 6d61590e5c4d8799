"""Daily pipeline: optionally refresh the stored tables, then rebuild the processed table."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from touchline.plans.features.table import match_features, processed_path
from touchline.plans.refresh.players import update_snapshots
from touchline.plans.refresh.rosters import append_new_rosters, skipped_fetches_path
from touchline.plans.refresh.stores import open_store
from touchline.plans.refresh.team_matches import append_new_matches
from touchline.sources.scratch import resolve_output_folder
from touchline.sources.tables import read_table, save_parquet


def update_then_process(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    update: bool = True,
) -> DataFrame:
    """Refresh results, player snapshots and rosters from the pages, then rebuild the features.

    The tables are stored in ``output_dir`` and seeded from those in ``data_dir``. If ``update``
    is false, the refresh is skipped. An interrupted run is safe to restart.
    """
    store_dir = resolve_output_folder(spark, output_dir)

    def load_team_matches() -> DataFrame:
        store = open_store(spark, store_dir, "team_matches", data_dir)
        if update:
            append_new_matches(store, read_table(spark, data_dir, "league_pages"))
        return store.read()

    def load_rosters() -> DataFrame:
        store = open_store(spark, store_dir, "rosters", data_dir)
        if update:
            pages = read_table(spark, data_dir, "match_pages")
            append_new_rosters(store, pages, skipped_fetches_path(store_dir))
        return store.read()

    def update_player_seasons() -> None:
        if update:
            store = open_store(spark, store_dir, "player_seasons", data_dir)
            update_snapshots(store, read_table(spark, data_dir, "league_pages"))

    # The tables are independent, so their Spark jobs can run concurrently.
    with ThreadPoolExecutor() as pool:
        matches_future, rosters_future, snapshots_future = (
            pool.submit(inheritable_thread_target(spark)(step))
            for step in (load_team_matches, load_rosters, update_player_seasons)
        )
        features = match_features(matches_future.result(), rosters_future.result())
        processed = save_parquet(features, processed_path(store_dir))
        snapshots_future.result()
    return processed
