"""Table schemas, defined as mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# Key columns and chronological sort order for team-match rows (one per team per match).
MATCH_KEY = ["team_id", "kickoff"]
CHRONOLOGICAL_ORDER = ["kickoff", "team_id"]

# Per-team match statistics published by the source. "missed" means goals conceded.
MATCH_STATS_SCHEMA = {
    "h_a": "string",
    "xg": "double",
    "xga": "double",
    "npxg": "double",
    "npxga": "double",
    "deep": "double",
    "deep_allowed": "double",
    "scored": "int",
    "missed": "int",
    "xpts": "double",
    "result": "string",
    "wins": "int",
    "draws": "int",
    "loses": "int",
    "pts": "int",
    "npxgd": "double",
    "ppda_att": "double",
    "ppda_def": "double",
    "ppda_allowed_att": "double",
    "ppda_allowed_def": "double",
}

TEAM_ROW_SCHEMA = {
    "team_id": "bigint",
    "kickoff": "timestamp_ntz",
    "league": "string",
    "team": "string",
    **MATCH_STATS_SCHEMA,
}

CALENDAR_SCHEMA = {"match_date": "date", "season": "int", "is_home": "int"}

TEAM_MATCHES_SCHEMA = {
    "row_id": "bigint",
    **TEAM_ROW_SCHEMA,
    "loaded_at": "timestamp_ntz",
}

ROSTERS_SCHEMA = {
    "roster_id": "bigint",
    "match_id": "bigint",
    "team_id": "bigint",
    "player_id": "bigint",
    "player": "string",
    "h_a": "string",
    "position": "string",
    "position_order": "int",
    "minutes": "int",
    "goals": "int",
    "own_goals": "int",
    "shots": "int",
    "key_passes": "int",
    "assists": "int",
    "yellow_card": "int",
    "red_card": "int",
    "xg": "double",
    "xa": "double",
    "xg_chain": "double",
    "xg_buildup": "double",
    "roster_in": "bigint",
    "roster_out": "bigint",
    "date_text": "string",
    "home_score": "int",
    "away_score": "int",
}

PLAYER_RECORD_SCHEMA = {
    "league": "string",
    "season": "int",
    "player_id": "bigint",
    "player_name": "string",
    "team_title": "string",
    "position": "string",
    "games": "int",
    "minutes": "int",
    "goals": "int",
    "assists": "int",
    "cards_yellow": "int",
    "cards_red": "int",
    "xg": "double",
    "xa": "double",
}

PLAYER_SEASONS_SCHEMA = {**PLAYER_RECORD_SCHEMA, "saved_at": "timestamp_ntz"}

TEAM_FILES_SCHEMA = {"file_path": "string", "body": "string"}

PAGES = {
    "fetch_id": "bigint",
    "url": "string",
    "fetched_at": "timestamp_ntz",
    "status": "int",
    "html": "string",
}

FIXTURES_SCHEMA = {
    "match_id": "bigint",
    "league": "string",
    "kickoff": "timestamp_ntz",
    "home_team_id": "bigint",
    "away_team_id": "bigint",
    "announced_at": "timestamp_ntz",
}

BATCH_LOG_SCHEMA = {
    "run_id": "bigint",
    "preset": "string",
    "epoch": "int",
    "phase": "string",
    "batch_no": "int",
    "n_rows": "int",
    "mean_loss": "double",
    "hits": "int",
    "logged_at": "timestamp_ntz",
}

POSITION_CODES_SCHEMA = {"abbreviation": "string", "macro_position": "string"}

MODEL_WEIGHTS_SCHEMA = {
    "model": "string",
    "layer": "int",
    "out_unit": "int",
    "in_unit": "int",
    "input_name": "string",
    "weight": "double",
}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "team_matches": TEAM_MATCHES_SCHEMA,
    "rosters": ROSTERS_SCHEMA,
    "player_seasons": PLAYER_SEASONS_SCHEMA,
    "team_files": TEAM_FILES_SCHEMA,
    "league_pages": PAGES,
    "match_pages": PAGES,
    "fixtures": FIXTURES_SCHEMA,
    "batch_log": BATCH_LOG_SCHEMA,
    "position_codes": POSITION_CODES_SCHEMA,
    "model_weights": MODEL_WEIGHTS_SCHEMA,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers and ``from_json``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
