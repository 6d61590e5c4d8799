"""Work lists for the page fetcher: failed, missing and pending pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    isnull,
    lit,
    max_by,
    zeroifnull,
)

from touchline.operators.frames import get_high_water_mark, union_by_name
from touchline.operators.running import (
    RunningMax,
    FollowingRowCount,
    PrecedingRowCount,
    RunningSum,
    apply_running_aggregates,
    with_running_aggregates,
)
from touchline.plans.pages.extraction import read_all_pages
from touchline.sources.match_pages import with_match_id
from touchline.sources.pages import fetch_outcome, is_fetched
from touchline.sources.scratch import resolve_output_folder
from touchline.sources.tables import read_table, save_parquet

BASE_URL = "https://stats.example"
SEASONS = range(2014, 2022)
CHUNK_SIZE = 999


def classify_fetches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify fetch attempts, flagging the last one for retry if its URL never succeeded.

    Refused and failed attempts are also written to the ``fetch_rejects`` table.
    """
    attempts = (
        read_all_pages(spark, data_dir)
        .drop("html")
        .withColumn("outcome", fetch_outcome())
    )
    rejects_path = f"{resolve_output_folder(spark, output_dir)}/fetch_rejects"
    save_parquet(attempts.filter("outcome != 'ok'"), rejects_path)

    aggregates = {
        "earlier": PrecedingRowCount(),
        "later": FollowingRowCount(),
        "successes": RunningSum(is_fetched().cast("int"), inclusive=True),
    }
    return with_running_aggregates(
        attempts, ["source", "url"], ["fetch_id"], aggregates
    ).select(
        "source",
        "fetch_id",
        "url",
        "status",
        "outcome",
        (col("earlier") + 1).cast("int").alias("attempt_no"),
        ((col("later") == 0) & (col("successes") == 0)).alias("needs_retry"),
    )


def league_page_manifest(
    spark: SparkSession,
    data_dir: str,
    seasons: Sequence[int] = SEASONS,
    base_url: str = BASE_URL,
) -> DataFrame:
    """List the page URL and fetch status for every stored league in each of ``seasons``."""
    expected_pages = (
        read_table(spark, data_dir, "team_matches")
        .select("league")
        .distinct()
        .withColumn("season", explode(lit(list(seasons))))
        .withColumn(
            "url", concat_ws("/", lit(f"{base_url}/league"), "league", "season")
        )
    )
    fetches = (
        read_table(spark, data_dir, "league_pages")
        .groupBy("url")
        .agg(
            count("*").alias("attempts"),
            max_by("status", "fetch_id").alias("last_status"),
            bool_or(is_fetched()).alias("fetched"),
        )
    )
    pages = expected_pages.join(fetches, "url", "left").fillna(
        {"attempts": 0, "fetched": False}
    )
    return pages.select("league", "season", *fetches.columns)


def pending_match_ids(
    spark: SparkSession,
    data_dir: str,
    chunk_size: int = CHUNK_SIZE,
    base_url: str = BASE_URL,
) -> DataFrame:
    """List match pages in chunks, from above the high-water mark to the highest announced id."""
    high_water_mark = get_high_water_mark(
        read_table(spark, data_dir, "rosters"), "match_id"
    )
    max_announced_id = (
        read_table(spark, data_dir, "fixtures").agg(F.max("match_id")).first()[0]
    )
    offsets = spark.range(
        0 if max_announced_id is None else max(max_announced_id - high_water_mark, 0)
    )
    return offsets.withColumn("match_id", col("id") + 1 + high_water_mark).select(
        "match_id",
        lit(high_water_mark).cast("bigint").alias("mark"),
        floor(col("id") / chunk_size).alias("chunk_no"),
        concat_ws("/", lit(f"{base_url}/match"), "match_id").alias("url"),
    )


def missing_match_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps below the highest stored match id and count the ids in each with a fetched page.

    Gaps are derived from adjacent stored ids, so the cost does not depend on their size.
    """
    stored = read_table(spark, data_dir, "rosters").selectExpr(
        "match_id", "match_id AS stored_id"
    )
    pages = with_match_id(
        read_table(spark, data_dir, "match_pages").filter(is_fetched())
    )
    combined = union_by_name(stored, pages.select("match_id")).filter("match_id >= 1")
    ids = combined.groupBy("match_id").agg(F.max("stored_id").alias("stored_id"))

    # All ids share one partition key, so always treat it as a hot key and process it in slices.
    aggregates = {"stored_below": RunningMax("stored_id")}
    with_previous_id = apply_running_aggregates(
        ids.withColumn("all", lit(0)), ["all"], ["match_id"], aggregates, hot=True
    )
    gaps = with_previous_id.groupBy(
        (zeroifnull("stored_below") + 1).alias("first_id")
    ).agg(
        (F.max("stored_id") - 1).alias("last_id"),
        count_if(isnull("stored_id")).alias("fetched_ids"),
    )
    n_ids = (col("last_id") - col("first_id") + 1).alias("n_ids")
    return gaps.filter("first_id <= last_id").select(
        "first_id", "last_id", n_ids, "fetched_ids"
    )
