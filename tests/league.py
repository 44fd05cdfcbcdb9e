"""Synthetic league data for tests: players, stats and API responses.

Points depend on a fixed per-player skill level, so a model can learn them. The tables also include edge cases:
nulls, NaN, duplicates, shared IDs, malformed text, and a hot key that accounts for a third of the rows.
"""

from __future__ import annotations

import json
import random
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yardline.sources.schemas import RAW_TABLE_SCHEMAS

PLAYERS = 300
SEASONS = range(2017, 2026)
UNKNOWN_PLAYER_ID = "P-unknown"

_MEASURES = """targets receptions receiving_yards receiving_tds carries rushing_yards rushing_tds
    passing_yards passing_tds interceptions""".split()
_RATES = "target_share air_yards_share wopr_x wopr_y racr receiving_epa rushing_epa passing_epa".split()
_EDGE_CASE_STATS = ("7d", "1,204", "NaN", " -5 ", "1e2", None)
_STAT_TYPES = {
    "receiving": "YDS TD REC LONG",
    "rushing": "YDS TD CAR",
    "passing": "YDS TD INT ATT COMPLETIONS",
}


def write_raw_table(
    path: Path, table: str, rows: list[dict], without: tuple[str, ...] = ()
) -> None:
    """Write a raw table to a single Parquet file, filling missing fields with null."""
    full_schema = to_arrow_schema(StructType.fromDDL(RAW_TABLE_SCHEMAS[table]))
    schema = pa.schema(field for field in full_schema if field.name not in without)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_league(folder: Path, num_players: int = PLAYERS) -> str:
    """Write all raw tables to ``folder`` and return its path."""
    tables = _LeagueGenerator(num_players).tables
    for table in RAW_TABLE_SCHEMAS:
        excluded_cols = ("wopr", "position") if table == "seasonal_stats" else ()
        write_raw_table(
            folder / f"{table}.parquet", table, tables[table], excluded_cols
        )
    return str(folder)


class _LeagueGenerator:
    def __init__(self, num_players: int):
        self.chance = random.Random(7)
        self.tables: dict[str, list[dict]] = defaultdict(list)
        for player_idx in range(num_players):
            name = " ".join(
                "".join(self.chance.choices("aeioubdklmnrst", k=6)).title()
                for _ in range(2)
            )
            position = ("QB", "RB", "WR", "TE")[player_idx % 4]
            draft_year = self.chance.randint(2014, 2025)
            self._add_biography(player_idx, name, position, draft_year)
            self._add_platform_responses(player_idx, name, position)
            self._add_college_responses(player_idx, name, draft_year)
            mean_points = self.chance.uniform(20, 300)
            for season in SEASONS:
                if season >= draft_year and self.chance.random() < 0.93:
                    self._add_season(player_idx, season, mean_points)

    def _mostly(self, value, *edge_cases):
        return self.chance.choice(edge_cases) if self.chance.random() < 0.06 else value

    def _number(self, mean: float, stddev: float, digits: int = 2):
        return self._mostly(
            round(self.chance.gauss(mean, stddev), digits), None, float("nan")
        )

    def _add(self, table: str, **row) -> None:
        for _ in range(1 if table == "seasonal_stats" else self._mostly(1, 2)):
            row_id = len(self.tables[table]) + 1
            fetched_at = datetime(2026, 5, self.chance.randint(1, 3))
            self.tables[table].append(
                {
                    "row_id": row_id,
                    "payload_id": row_id,
                    "fetched_at": fetched_at,
                    **row,
                }
            )

    def _add_response(self, table: str, body, **request_params) -> None:
        text = json.dumps(body)
        invalid_payloads = [
            None,
            "",
            "null",
            text[:-9],
            text[:-1],
            f"{text} and more",
            "<html>",
            "[1]",
            "[]",
            "{}",
        ]
        payload = self._mostly(text, *invalid_payloads)
        self._add(
            table,
            payload=payload,
            http_status=self._mostly(200, 500, None),
            **request_params,
        )

    def _add_biography(
        self, player_idx: int, name: str, position: str, draft_year: int
    ) -> None:
        birthdate = f"{draft_year - 22}-{self.chance.randint(1, 12):02}-{self.chance.randint(1, 28):02}"
        for _ in range(self._mostly(1, 0, 2, 3)):
            self._add(
                "player_ids",
                gsis_id=self._mostly(f"P{player_idx}", None),
                pfr_id=(
                    "shared"
                    if player_idx % 3 == 0
                    else self._mostly(f"pfr{player_idx}", None, f"pfr{player_idx - 1}")
                ),
                sleeper_id=self._mostly(
                    1000.0 + player_idx, None, float("nan"), 1001.0 + player_idx
                ),
                name=self._mostly(
                    name, None, "", f"{name} Jr.", name.upper(), f"{name}é\t"
                ),
                position=self._mostly(position, "wr", None),
                birthdate=self._mostly(
                    birthdate, "1999-02-30", "1999-2-3", f" {birthdate}", None
                ),
                height=self._number(74, 2, 0),
            )
        for _ in range(self._mostly(1, 0, 2)):
            self._add(
                "draft_picks",
                gsis_id=self._mostly(f"P{player_idx}", None),
                season=self._mostly(draft_year, draft_year + 2),
                pick=self._mostly(self.chance.randint(1, 260), None),
                round=self.chance.randint(1, 8),
                age=self._number(22, 1, 0),
                cfb_player_id=self._mostly(f"slug-{player_idx}", None),
            )
            # Bench press is always null, so that feature has no training values.
            self._add(
                "combine_results",
                pfr_id=self._mostly(f"pfr{player_idx}", None, "shared"),
                season=draft_year,
                forty=self._number(4.6, 0.3),
                wt=self._number(215, 20, 0),
                vertical=self._number(34, 4, 1),
                ht=self._mostly(
                    f"6-{player_idx % 7}", "75", " 6 - 3 ", "6-3.5", "3-Jun", None
                ),
            )

    def _add_platform_responses(
        self, player_idx: int, name: str, position: str
    ) -> None:
        page = {
            str(1000 + entry_idx): {
                "full_name": self._mostly(name, None, "Zoë Hillside"),
                "fantasy_positions": self._mostly(
                    [position], None, ["K"], [None, "TE", "WR"]
                ),
                "search_rank": self._mostly(self.chance.randint(1, 200), None, 9999999),
                "status": self.chance.choice(["Active", "Inactive", None]),
                "unheard_of": {"nested": [1]},
            }
            for entry_idx in (player_idx, player_idx + 1)
        }
        self._add_response("player_payloads", page)
        stats = {
            "gp": 12,
            "rec": self._mostly(3.5, "41", "4 1", True, None, {"home": 1}, [2]),
        }
        self._add_response(
            "stats_payloads", stats, player_id=str(1000 + player_idx), season=2023
        )

    def _add_college_responses(
        self, player_idx: int, name: str, draft_year: int
    ) -> None:
        name_variant = self.chance.choice(
            [name] * 6 + [name[1:], f"{name[:3]}xy{name[3:]}", f"xyz{name}"]
        )
        for year in range(draft_year - self.chance.randint(1, 5), draft_year):
            team = self._mostly(
                "Big State" if player_idx % 3 == 0 else f"Team {player_idx % 11}", None
            )
            for category in self.chance.sample(
                sorted(_STAT_TYPES), self.chance.randint(1, 3)
            ):
                records = [
                    {
                        "playerId": self._mostly(f"7{player_idx:04}", None, "70000"),
                        "player": self._mostly(name_variant, None),
                        "team": team,
                        "statType": stat_type,
                        "stat": self._mostly(
                            str(self.chance.randint(0, 900)), *_EDGE_CASE_STATS
                        ),
                    }
                    for stat_type in _STAT_TYPES[category].split()
                ]
                self._add_response(
                    "college_payloads", records, college_season=year, category=category
                )

    def _add_season(self, player_idx: int, season: int, mean_points: float) -> None:
        for season_type in self._mostly(["REG"], ["REG", "POST"], ["reg"]):
            self._add(
                "seasonal_stats",
                player_id=f"P{player_idx}",
                season=season,
                season_type=season_type,
                games=self._mostly(self.chance.randint(10, 17), None, 0, 3, 4),
                fantasy_points_ppr=self._number(mean_points, 15),
                **{measure: self._number(40, 10, 0) for measure in _MEASURES},
                **{rate: self._number(0.2, 0.3) for rate in _RATES},
            )
        for week in self.chance.choices(range(1, 6), k=4):
            is_hot_key = self.chance.random() < 1 / 3
            player_id = (
                UNKNOWN_PLAYER_ID
                if is_hot_key
                else self._mostly(f"P{player_idx}", None)
            )
            game_type = self._mostly("REG", "POST", None)
            loaded_at = datetime(season, 9, 1) + timedelta(
                weeks=week, days=self._mostly(0, 3, 200)
            )
            game = {
                "season": season,
                "week": week,
                "season_type": game_type,
                "game_type": game_type,
                "loaded_at": loaded_at,
            }
            points = self._number(mean_points / 15, 4)
            snap_share = self._number(0.6, 0.2)
            self._add(
                "weekly_stats",
                player_id=player_id,
                fantasy_points_ppr=points,
                snap_pct=snap_share,
                **game,
            )
            pfr_id = (
                "shared"
                if is_hot_key
                else self._mostly(f"pfr{player_idx}", None, "unmapped")
            )
            self._add(
                "snap_reports", pfr_player_id=pfr_id, offense_pct=snap_share, **game
            )
            status = self.chance.choice(
                ["Out", "Out", "Doubtful", "Questionable", "out", None]
            )
            modified_at = self._mostly(loaded_at, None)
            self._add(
                "injury_reports",
                gsis_id=player_id,
                report_status=status,
                date_modified=modified_at,
                **game,
            )
