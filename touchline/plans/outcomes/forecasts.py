"""Outcome forecasts for announced fixtures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    isnull,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    zeroifnull,
)

from touchline.functions.dates import season_start_year
from touchline.functions.match_terms import SIDE_FLAGS
from touchline.models.network import Network
from touchline.models.weights import load_network
from touchline.operators.frames import create_empty_df, latest, union_by_name
from touchline.operators.running import RunningMax, with_running_aggregates
from touchline.operators.sampling import DEFAULT_SEED, SplitResult
from touchline.operators.skew import semi_join, materialize_if_large
from touchline.plans.features.history import (
    HISTORY_FEATURES,
    TEAM_SEASON_KEY,
    build_season_history,
)
from touchline.plans.outcomes.classifier import fit_classifiers, save_classifier
from touchline.plans.outcomes.examples import read_examples
from touchline.plans.outcomes.presets import RECENT_FORM
from touchline.plans.outcomes.scoring import with_logits, with_probabilities
from touchline.plans.results.cleaning import read_loads
from touchline.schemas import FIXTURES_SCHEMA
from touchline.sources.scratch import materialize, resolve_output_folder
from touchline.sources.tables import read_parquet, save_parquet, table_path

FORECAST_SCHEMA = {
    "match_id": "bigint",
    "kickoff": "timestamp_ntz",
    "home_team_id": "bigint",
    "away_team_id": "bigint",
    "home_form": "double",
    "away_form": "double",
    "p_away_win": "double",
    "p_draw": "double",
    "p_home_win": "double",
    "predicted": "int",
}

_FIXTURE_COLUMNS = ["match_id", "kickoff", "home_team_id", "away_team_id"]


def get_latest_announcements(announcements: DataFrame) -> DataFrame:
    """Return the latest announcement for each match."""
    return latest(announcements, ["match_id"], ["announced_at"])


def with_team_features(
    fixtures: DataFrame, loads: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add ``home`` and ``away`` structs with each team's pre-match features to each fixture.

    Features are as of the team's last match strictly before kickoff in the same season, or null
    if there is none. The as-of lookup unions and sorts fixtures and results to avoid a range join.
    """
    teams = posexplode(array("home_team_id", "away_team_id")).alias("side", "team_id")
    team_fixtures = fixtures.select(
        *_FIXTURE_COLUMNS, season_start_year("kickoff").alias("season"), teams
    )
    history = build_season_history(
        semi_join(loads, team_fixtures, TEAM_SEASON_KEY), features, inclusive=True
    )
    played = history.select(
        *TEAM_SEASON_KEY, "kickoff", struct("kickoff", *features).alias("after")
    )

    events = union_by_name(team_fixtures, played).withColumn(
        "is_played", isnull("side")
    )
    order_by = ["kickoff", "is_played", "match_id", "side"]
    aggregates = {"before": RunningMax("after")}
    enriched = with_running_aggregates(
        materialize_if_large(events, "timeline"), TEAM_SEASON_KEY, order_by, aggregates
    )
    return (
        enriched.filter("NOT is_played")
        .groupBy(*_FIXTURE_COLUMNS)
        .agg(
            min_by("before", "side").alias("home"),
            max_by("before", "side").alias("away"),
        )
    )


def forecast_fixtures(
    announcements: DataFrame, loads: DataFrame, network: Network
) -> DataFrame:
    """Forecast every match whose latest announcement has a kickoff and both teams.

    Matches are scored from the home team's perspective. The network's inputs may be the side
    indicators and any history feature computed from the dated ``loads``, either for the team or,
    with the ``_adv`` suffix, for its opponent.
    """
    required_features = {
        name.removesuffix("_adv") for name in network.inputs if name not in SIDE_FLAGS
    }
    if unknown := required_features - HISTORY_FEATURES.keys():
        raise ValueError(f"not known before a match: {', '.join(sorted(unknown))}")
    features = sorted(required_features | {"avgn_points"})

    scheduled = get_latest_announcements(announcements).dropna(subset=_FIXTURE_COLUMNS)
    inputs = {"h_a_h": lit(1), "h_a_a": lit(0)}
    for name in features:
        inputs |= {
            name: zeroifnull(f"home.{name}"),
            f"{name}_adv": zeroifnull(f"away.{name}"),
        }
    form_columns = {
        "home_form": inputs["avgn_points"],
        "away_form": inputs["avgn_points_adv"],
    }
    fixtures = with_team_features(scheduled, loads, features).withColumns(form_columns)
    scored = with_logits(fixtures, network, inputs=inputs)
    return with_probabilities(scored, ("p_away_win", "p_draw", "p_home_win")).select(
        *FORECAST_SCHEMA
    )


def predict_fixtures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fixtures_path: str | None = None,
    model_path: str | None = None,
    model: str = RECENT_FORM.model,
) -> DataFrame:
    """Forecast the fixtures with a saved model and write them to the final table.

    ``fixtures_path`` and ``model_path`` default to the corresponding tables in ``data_dir``.
    """
    network = load_network(
        spark, model_path or table_path(data_dir, "model_weights"), model
    )
    fixtures = read_parquet(
        spark, fixtures_path or table_path(data_dir, "fixtures"), FIXTURES_SCHEMA
    )
    forecasts = forecast_fixtures(fixtures, read_loads(spark, data_dir), network)
    return save_parquet(forecasts, f"{resolve_output_folder(spark, output_dir)}/final")


def retrain_and_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train the form network on all played matches, save it and forecast the fixtures with it."""
    output_folder = resolve_output_folder(spark, output_dir)
    examples = materialize(
        read_examples(spark, data_dir, RECENT_FORM.features), "examples"
    )
    train_split = SplitResult(
        examples.withColumn("split", lit("train")), {"train": examples.count()}
    )
    if not train_split.sizes["train"]:
        return create_empty_df(spark, FORECAST_SCHEMA)
    (classifier,) = fit_classifiers(train_split, [RECENT_FORM], seed)
    return predict_fixtures(
        spark,
        data_dir,
        output_folder,
        model_path=save_classifier(spark, classifier, output_folder),
    )
