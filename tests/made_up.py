"""Synthetic leagues, players, pages and files for the tests, many deliberately corrupted."""

import json
import math
import random
from datetime import datetime, timedelta
from itertools import count, pairwise, permutations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from touchline.schemas import TABLE_SCHEMAS

BASE_URL = "https://stats.example"
LEAGUES = ("Open Regional League", "Liga Nörd 100%")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype]) for column, dtype in TABLE_SCHEMAS[name].items()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table as Parquet and return the data directory. Omitted columns are null."""
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def write_files(root: Path, files: dict[str, str]) -> str:
    for name, body in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(body.encode(errors="surrogateescape"))
    return str(root)


def week_kickoff(week: float, season: int = 2020) -> datetime:
    """Return the kickoff time ``week`` weeks after the start of the season."""
    return datetime(season, 8, 8, 15) + timedelta(weeks=week)


def load(
    row_id: int, team_id: int, kickoff: datetime | None, scored=1, missed=0, **other
) -> dict:
    """Build a valid ``team_matches`` row, then apply any column overrides in ``other``."""
    result = "w" if scored > missed else "d" if scored == missed else "l"
    return {
        "row_id": row_id,
        "team_id": team_id,
        "kickoff": kickoff,
        "league": "North",
        "team": f"Team {team_id}",
        "h_a": "h",
        "scored": scored,
        "missed": missed,
        "result": result,
        "pts": {"w": 3, "d": 1, "l": 0}[result],
        "wins": int(result == "w"),
        "draws": int(result == "d"),
        "loses": int(result == "l"),
        "loaded_at": datetime(2021, 6, 1),
    } | other


def make_appearance(
    roster_id: int, match_id: int, team_id: int | None, day: datetime, **other
) -> dict:
    date_text = day.strftime("%b %d %Y")
    keys = {"roster_id": roster_id, "match_id": match_id, "team_id": team_id}
    return keys | {"date_text": date_text} | other


def make_fixture(
    match_id: int, kickoff: datetime | None, home, away, announced_week: int = 0
) -> dict:
    teams = {"home_team_id": home, "away_team_id": away}
    return {
        "match_id": match_id,
        "kickoff": kickoff,
        "announced_at": week_kickoff(announced_week),
    } | teams


def make_payload_script(variable: str, payload: object) -> str:
    """Embed a payload (a value or JSON text) in a script tag, hex-escaped as on the source site."""
    text = payload if isinstance(payload, str) else json.dumps(payload)
    escaped = "".join(
        c if c.isalnum() or c in ",:.-_" else f"\\x{ord(c):02X}" for c in text
    )
    return f"<script>var {variable} = JSON.parse('{escaped}');</script>"


def make_fetch(
    fetch_id: int, path: str, page: str | None, status: int | None = 200
) -> dict:
    fetched_at = datetime(2022, 3, 27, 1) + timedelta(minutes=25 * fetch_id)
    metadata = {
        "fetch_id": fetch_id,
        "url": f"{BASE_URL}/{path}",
        "fetched_at": fetched_at,
    }
    return metadata | {"status": status, "html": page}


def entry(kickoff: datetime | str, **fields) -> dict:
    """Build one match entry for a team's history on a league page."""
    return {"date": str(kickoff), "h_a": "h", "pts": 3} | fields


def make_league_page(
    fetch_id: int,
    histories: dict | None = None,
    players=None,
    path="league/North/2020",
    **fetch_kwargs,
) -> dict:
    history_items = (histories or {}).items()
    teams = {
        key: {"title": f"Team {key}", "history": rows} for key, rows in history_items
    }
    scripts = "" if histories is None else make_payload_script("teamsData", teams)
    scripts += "" if players is None else make_payload_script("playersData", players)
    return make_fetch(
        fetch_id, path, f"<html><body>{scripts}</body></html>", **fetch_kwargs
    )


def make_match_page(
    fetch_id: int,
    match_id: object,
    home=(),
    away=(),
    day="Aug 08 2020",
    score="10 - 2",
    **fetch_kwargs,
) -> dict:
    """Build a fetched match page in the site's standard markup with the given roster records."""
    sides = {"h": dict(enumerate(home)) or [], "a": dict(enumerate(away)) or []}
    title = f'<a href="#">1860 A &amp; O&#x27;B</a> {score} <a href="#">Süd-Ost 04</a>'
    page = f"""<html><body>
        <ul class="breadcrumb"><li><a href="/">Home</a></li><li>{day}</li></ul>
        <div class="header-wrapper"><span>{title}</span></div>
        {make_payload_script("rostersData", sides)}</body></html>"""
    return make_fetch(fetch_id, f"match/{match_id}", page, **fetch_kwargs)


def model_weights() -> list[dict]:
    """Generate random weights for small networks with the saved models' names and inputs."""
    rng = random.Random(5)
    metrics = ["deep", "ppda_att", "ppda_def", "npxg"]
    form = ["avgn_points", "avgn_scored_goals", "avgn_missed_goals"]
    totals = ["season_points", "scored_goals_season", "missed_goals_season"]
    architectures = {
        "form_net": ([*form, *(f"{name}_adv" for name in form)], [3, 3]),
        "totals_net": ([*totals, *(f"{name}_adv" for name in totals)], [3, 3]),
        "goal_net": (metrics, [20, 10, 1]),
        "win_net": (metrics, [7, 1]),
        "win_start": (metrics, [7, 1]),
    }
    rows = []
    for model, (features, layer_sizes) in architectures.items():
        inputs = [*features, "h_a_a", "h_a_h"]
        for layer, (fan_in, fan_out) in enumerate(
            pairwise([len(inputs), *layer_sizes]), start=1
        ):
            rows += (
                {
                    "model": model,
                    "layer": layer,
                    "out_unit": out_unit,
                    "in_unit": in_unit,
                    "input_name": (
                        inputs[in_unit] if layer == 1 and in_unit >= 0 else None
                    ),
                    "weight": rng.gauss(0.02, 0.25),
                }
                for out_unit in range(fan_out)
                for in_unit in range(-1, fan_in)
            )
    return rng.sample(rows, len(rows))


class _DirtyDataGenerator:
    """Simulates a few short seasons with duplicate, missing and malformed (but schema-valid) data."""

    def __init__(self):
        self.draw = random.Random(11)
        self.ids = count(1)
        self.tables: dict[str, list[dict]] = {name: [] for name in TABLE_SCHEMAS}

    def sometimes(self, probability: float) -> bool:
        return self.draw.random() < probability

    def spoiled(self, row: dict, *protected_cols: str) -> dict:
        def corrupt_value(value):
            if isinstance(value, float):
                return self.draw.choice([None, math.nan, math.inf, -math.inf])
            if isinstance(value, str):
                return self.draw.choice([None, "", f" {value} ", value.upper()])
            return None

        cols_to_corrupt = [
            name for name in row if name not in protected_cols and self.sometimes(0.06)
        ]
        return row | {name: corrupt_value(row[name]) for name in cols_to_corrupt}

    def figures(self) -> dict[str, float]:
        metric_cols = [
            name
            for name, dtype in TABLE_SCHEMAS["team_matches"].items()
            if dtype == "double"
        ]
        metrics = {name: self.draw.randrange(40) / 8 for name in metric_cols}
        return metrics | {
            "npxgd": metrics["npxg"]
            - metrics["npxga"]
            + self.draw.choice([0, 0, 0, 0.5])
        }

    def play(self, league: str, teams: tuple[int, int], kickoff: datetime) -> None:
        goals = [self.draw.randrange(4), self.draw.randrange(3)]
        for team, side, (scored, missed) in zip(teams, "ha", (goals, goals[::-1])):
            for _ in range(self.draw.choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 3])):
                recorded_kickoff = kickoff + timedelta(hours=3 * self.sometimes(0.04))
                row = load(
                    next(self.ids),
                    team,
                    recorded_kickoff,
                    scored,
                    missed,
                    h_a=side,
                    **self.figures(),
                )
                row["league"] = (
                    self.draw.choice(LEAGUES) if self.sometimes(0.1) else league
                )
                row["loaded_at"] = kickoff + timedelta(days=3000 * self.sometimes(0.15))
                row["pts"] = -3 if self.sometimes(0.03) else row["pts"]
                protected_cols = ("row_id", "team_id", "league", "team", "loaded_at")
                self.tables["team_matches"].append(self.spoiled(row, *protected_cols))
        for _ in range(self.draw.choice([0, 1, 1, 1, 1, 1, 1, 1, 1, 2])):
            extra_teams = [teams[0] + 1] if self.sometimes(0.08) else []
            self.line_up(next(self.ids), [*teams, *extra_teams], kickoff, goals)

    def line_up(
        self, match_id: int, teams: list[int], kickoff: datetime, goals: list[int]
    ) -> None:
        roster_ids = [
            2**32 + 10 * match_id + offset for offset in range(3 * len(teams))
        ]
        for roster_id, team in zip(roster_ids, teams * 3):
            day = kickoff + timedelta(days=self.draw.choices([0, 1, -1], [90, 8, 2])[0])
            row = make_appearance(roster_id, match_id, team, day) | {
                "player_id": self.draw.choice([1, *range(100 * team, 100 * team + 4)]),
                "player": self.draw.choice(
                    ['Ø "Bo", Jr', "two\nlines", "back\\slash", "#9"]
                ),
                "h_a": self.draw.choice("ha"),
                "position": self.draw.choice(
                    ["GK", "DR", "AML", "DLR", "L", "dr", "Sub"]
                ),
                "minutes": self.draw.randrange(91),
                "goals": self.draw.choice([0, 0, 1, 2]),
                "own_goals": int(self.sometimes(0.1)),
                "assists": self.draw.choice([0, 0, 1]),
                "xg": self.draw.randrange(16) / 16,
                "xa": self.draw.randrange(16) / 16,
                "roster_in": self.draw.choice(
                    [0] * 9 + [roster_ids[0] - 10, *roster_ids]
                ),
                "home_score": goals[0],
                "away_score": goals[1],
            }
            if self.sometimes(0.3):
                row["date_text"] = self.draw.choice(
                    [str(day.date()), "TBD", "Feb 30 2021"]
                )
            num_copies = self.draw.choice([1, 1, 1, 3])
            self.tables["rosters"] += [
                self.spoiled(row, "roster_id", "match_id")
            ] * num_copies

    def published(self, fields: dict) -> dict:
        """Mimic an unreliable source by randomly retyping, corrupting or dropping numeric fields."""

        def perturb_number(number):
            return self.draw.choice(
                [number] * 6 + [str(number), float(number), 1.5, "n/a", None]
            )

        return {
            name: perturb_number(value)
            for name, value in fields.items()
            if not self.sometimes(0.05)
        }

    def history(self, season: int) -> list[dict]:
        entries = []
        for week in self.draw.choices(range(0, 45, 3), k=self.draw.choice([0, 5, 8])):
            fields = {
                "xG": self.draw.randrange(40) / 8,
                "scored": self.draw.randrange(3),
                "pts": 1,
            }
            nested_fields = {
                "ppda": self.published({"att": 200, "def": 20}),
                "coach": ["A"],
            }
            kickoff = "postponed" if self.sometimes(0.1) else week_kickoff(week, season)
            entries.append(entry(kickoff, **self.published(fields), **nested_fields))
        return entries

    def fetch_pages(self, last_match_id: int) -> None:
        def random_status():
            return self.draw.choice([200] * 7 + [404, 503, None])

        for _ in range(14):
            league_index, season = self.draw.randrange(2), self.draw.choice(
                [2015, 2019, 2020, 2021]
            )
            teams = (10 * league_index + 1, 10 * league_index + 2, "x")
            histories = {team: self.history(season) for team in teams}
            players = [
                self.published({"id": 100 + n, "time": 90, "goals": n, "xG": 0.5})
                | {
                    "player_name": "Zoë",
                    "cards": {"yellow": n, "red": {}},
                    "tags": ["a", 1],
                }
                for n in range(self.draw.randrange(4))
            ]
            path = f"league/{LEAGUES[league_index]}/{season}"
            page = make_league_page(
                next(self.ids), histories, [7, *players], path, status=random_status()
            )
            self.tables["league_pages"].append(page)
        match_ids = [2, 3, "latest", *range(last_match_id, last_match_id + 8)]
        for match_id in self.draw.choices(match_ids, k=30):
            home, away = (
                [
                    self.published(
                        {"id": 2**33 + n, "team_id": team, "time": 90, "xGChain": 0.25}
                    )
                    | {"player": 'O\'Ré "X"', "h_a": side}
                    for n in range(self.draw.randrange(4))
                ]
                for team, side in ((1, "h"), (2, "a"))
            )
            day = week_kickoff(self.draw.choice([36, 39, 42])).strftime("%b %d %Y")
            score = self.draw.choice(["10 - 12", "0 - 0", "vs"])
            page = make_match_page(
                next(self.ids), match_id, home, away, day, score, status=random_status()
            )
            self.tables["match_pages"].append(page)
        for pages in (self.tables["league_pages"], self.tables["match_pages"]):
            pages[0]["html"] = None
            pages[1]["html"] = pages[1]["html"][:-40]
            pages[2]["html"] = pages[2]["html"].replace("\\x7D');", "');")

    def archive_files(self) -> None:
        day = week_kickoff(0)
        later_date = week_kickoff(3).date()
        files = {
            "La Liga/1-St. A-B+C & D% Ü.csv": (
                f",h_a,xG,pts,date,ppda.att\n0,h,1.5,3,{day},20\n1,h,0.5,1.0,{day},\n\n"
                f'2,"a ""x"", y",NaN,1.5,{later_date},n/a,surplus\n3,a\n4,h,1,0,postponed,1'
            ),
            "La Liga/2-Second.csv": f",DATE,pts,coach,h_a\r\n0,{day},0,Bo,a\r\n  \r\n",
            "La Liga/2-Zed.csv": f",date,pts,h_a\n,{day},1,a\n",
            "La Liga/3-Empty.csv": "",
            "La Liga/4-Header.csv": ",h_a,xG\n",
            "La Liga/5-Upper.CSV": f",date\n0,{day}\n",
            "La Liga/PLAYERS/6-Nested.csv": f",date\n0,{day}\n",
            "La Liga/notes.csv": "not,a,team\n",
            "7-Loose.csv": f",date\n0,{day}\n",
        }
        for path, body in files.items():
            self.tables["team_files"].append({"file_path": path, "body": body})

    def keep_records(self, last_match_id: int) -> None:
        rng = self.draw
        for i in range(40):
            kickoff = week_kickoff(rng.randrange(40), rng.choice([2020, 2021, 2022]))
            row = make_fixture(last_match_id + i // 2, kickoff, rng.randint(1, 5), 2, i)
            row = self.spoiled(row, "match_id", "announced_at")
            league = [*LEAGUES, *LEAGUES, None][i % 5]
            self.tables["fixtures"] += [row | {"league": league}] * rng.randint(1, 2)
        for _ in range(40):
            snapshot = {
                "league": rng.choice(LEAGUES),
                "season": rng.choice([2015, 2020]),
            }
            row = {
                "player_id": rng.randrange(100, 104),
                "goals": rng.randrange(3),
                "xg": 0.5,
            }
            row = (
                self.spoiled(row | {"player_name": "Zoë, Jr"})
                | snapshot
                | {"saved_at": week_kickoff(0)}
            )
            self.tables["player_seasons"] += [row] * rng.randint(1, 2)
        for i in range(60):
            num_rows = rng.choice([0, 7, 100, 100])
            batch = {"run_id": i % 7, "epoch": i % 3, "batch_no": i, "n_rows": num_rows}
            batch |= {"phase": rng.choice(["train", "train", "test", "test", "Train"])}
            batch |= {
                "hits": rng.randint(0, num_rows + 9),
                "preset": "form",
                "logged_at": week_kickoff(0),
            }
            batch["mean_loss"] = rng.choice([1.25, 0.75, 0.5, None, math.nan])
            self.tables["batch_log"] += [batch] * rng.randint(1, 2)


def make_dirty_tables() -> dict[str, list[dict]]:
    generator = _DirtyDataGenerator()
    for league_index, league in enumerate(LEAGUES):
        for season in (2013, 2015, 2020, 2021):
            pairings = permutations(
                range(10 * league_index + 1, 10 * league_index + 5), 2
            )
            for match_index, teams in enumerate(pairings):
                generator.play(league, teams, week_kickoff(3 * match_index, season))
    last_match_id = max(row["match_id"] for row in generator.tables["rosters"])
    generator.fetch_pages(last_match_id)
    generator.archive_files()
    generator.keep_records(last_match_id)

    groups = {
        "D": "Defence",
        "DL": "Left",
        "AM": "Midfield",
        "GK": "Goal",
        "Default": "Other",
    }
    codes = [
        {"abbreviation": code, "macro_position": group}
        for code, group in groups.items()
    ]
    shuffled = {
        name: generator.draw.sample(rows, len(rows))
        for name, rows in generator.tables.items()
    }
    return shuffled | {"position_codes": codes, "model_weights": model_weights()}
