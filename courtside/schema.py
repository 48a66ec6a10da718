"""Schemas and constraints for the six league tables, and schemas for their raw source tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

CONFERENCES = ("East", "West")
AVAILABLE = "Available"
# Injury statuses, from least to most severe.
STATUSES = (AVAILABLE, "Questionable", "Doubtful", "Out")
UNKNOWN = "Unknown"

COUNTING_STATS = (
    "points",
    "rebounds",
    "assists",
    "steals",
    "blocks",
    "turnovers",
    "field_goals_made",
    "field_goals_attempted",
    "three_points_made",
    "three_points_attempted",
    "free_throws_made",
    "free_throws_attempted",
)
METRICS = (
    "usage_rate",
    "true_shooting_pct",
    "player_efficiency_rating",
    "offensive_rating",
    "defensive_rating",
)
# The stat line columns that the statistical reports summarize.
MEASURES = ("minutes_played", "points", "rebounds", "assists", "turnovers")

# Source column names for each counting stat and metric in the newer (V3) and older (V2) box-score schemas.
FEED_COLUMN_NAMES = {
    "points": ("points", "pts"),
    "rebounds": ("rebounds_total", "reb"),
    "assists": ("assists", "ast"),
    "steals": ("steals", "stl"),
    "blocks": ("blocks", "blk"),
    "turnovers": ("turnovers", "tov"),
    "field_goals_made": ("field_goals_made", "fgm"),
    "field_goals_attempted": ("field_goals_attempted", "fga"),
    "three_points_made": ("three_pointers_made", "fg3m"),
    "three_points_attempted": ("three_pointers_attempted", "fg3a"),
    "free_throws_made": ("free_throws_made", "ftm"),
    "free_throws_attempted": ("free_throws_attempted", "fta"),
    "usage_rate": ("usage_percentage", "usg_pct"),
    "true_shooting_pct": ("true_shooting_percentage", "ts_pct"),
    "player_efficiency_rating": ("pie", "pie"),
    "offensive_rating": ("offensive_rating", "off_rating"),
    "defensive_rating": ("defensive_rating", "def_rating"),
}
V3_COLUMN_NAMES = {stat: v3 for stat, (v3, _) in FEED_COLUMN_NAMES.items()}
V2_COLUMN_NAMES = {stat: v2 for stat, (_, v2) in FEED_COLUMN_NAMES.items()}


@dataclass(frozen=True, eq=False)
class Table:
    """A table name and an ordered mapping of its columns to SQL types."""

    name: str
    types: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.types.items()
        )


@dataclass(frozen=True, eq=False)
class LeagueTable(Table):
    """A table with constraints. The first column is the primary key; the rest are required unless in `optional`."""

    optional: tuple[str, ...] = ()
    unique_key: tuple[str, ...] = ()
    allowed_values: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    opponents: tuple[str, str] | None = None
    foreign_keys: Mapping[str, "LeagueTable"] = field(default_factory=dict)

    @property
    def primary_key(self) -> str:
        return self.columns[0]

    @property
    def required(self) -> list[str]:
        return [column for column in self.columns[1:] if column not in self.optional]


TEAMS = LeagueTable(
    "teams",
    {
        "team_id": "bigint",
        "abbreviation": "string",
        "team_name": "string",
        "conference": "string",
        "division": "string",
    },
    unique_key=("abbreviation",),
    allowed_values={"conference": CONFERENCES},
)
PLAYERS = LeagueTable(
    "players",
    {
        "player_id": "bigint",
        "team_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "position": "string",
        "height_inches": "bigint",
        "weight_lbs": "bigint",
    },
    optional=("height_inches", "weight_lbs"),
    foreign_keys={"team_id": TEAMS},
)
GAMES = LeagueTable(
    "games",
    {
        "game_id": "bigint",
        "game_date": "date",
        "season": "string",
        "home_team_id": "bigint",
        "away_team_id": "bigint",
        "home_score": "bigint",
        "away_score": "bigint",
    },
    opponents=("home_team_id", "away_team_id"),
    foreign_keys={"home_team_id": TEAMS, "away_team_id": TEAMS},
)
# A "line" (stat line) is one player's box score in one game.
LINES = LeagueTable(
    "player_game_stats",
    {
        "stat_id": "bigint",
        "game_id": "bigint",
        "player_id": "bigint",
        "minutes_played": "double",
        **dict.fromkeys(COUNTING_STATS, "bigint"),
    },
    unique_key=("game_id", "player_id"),
    foreign_keys={"game_id": GAMES, "player_id": PLAYERS},
)
INJURIES = LeagueTable(
    "injuries",
    {
        "injury_id": "bigint",
        "player_id": "bigint",
        "report_date": "date",
        "status": "string",
        "description": "string",
        "expected_return_date": "date",
    },
    optional=("expected_return_date",),
    allowed_values={"status": STATUSES},
    foreign_keys={"player_id": PLAYERS},
)
SEASON_METRICS = LeagueTable(
    "advanced_player_metrics",
    {
        "metric_id": "bigint",
        "player_id": "bigint",
        "season": "string",
        **dict.fromkeys(METRICS, "double"),
    },
    unique_key=("player_id", "season"),
    foreign_keys={"player_id": PLAYERS},
)

# Foreign keys only reference earlier levels, so tables in the same level can be loaded concurrently.
DEPENDENCY_LEVELS = ((TEAMS,), (PLAYERS, GAMES), (LINES, INJURIES, SEASON_METRICS))
LEAGUE_TABLES = tuple(table for level in DEPENDENCY_LEVELS for table in level)

CSV_RECORDS = Table(
    "csv_records",
    {
        "delivery_id": "bigint",
        "file_name": "string",
        "record_no": "bigint",
        "record_text": "string",
        "landed_at": "timestamp_ntz",
    },
)
FEED_RESPONSES = Table(
    "feed_responses",
    {
        "response_id": "bigint",
        "endpoint": "string",
        "league_id": "string",
        "season": "string",
        "season_type": "string",
        "api_game_id": "string",
        "body": "string",
    },
)
TEAM_DIRECTORY = Table(
    "team_directory", {"id": "bigint", "abbreviation": "string", "full_name": "string"}
)
GAME_LOG = Table(
    "game_log",
    {
        "api_game_id": "string",
        "game_date": "string",
        "matchup": "string",
        "team_id": "bigint",
        "pts": "double",
        "league_id": "string",
        "season": "string",
        "season_type": "string",
        "landed_at": "timestamp_ntz",
    },
)
BOX_V3 = Table(
    "box_v3",
    {
        "api_game_id": "string",
        "feed": "string",
        "row_ordinal": "bigint",
        "person_id": "bigint",
        "team_id": "bigint",
        "first_name": "string",
        "family_name": "string",
        "position": "string",
        "minutes_text": "string",
        **dict.fromkeys(V3_COLUMN_NAMES.values(), "double"),
        "landed_at": "timestamp_ntz",
    },
)
BOX_V2 = Table(
    "box_v2",
    {
        "api_game_id": "string",
        "feed": "string",
        "row_ordinal": "bigint",
        "player_id": "bigint",
        "team_id": "bigint",
        "player_name": "string",
        "min_text": "string",
        **dict.fromkeys(V2_COLUMN_NAMES.values(), "double"),
        "landed_at": "timestamp_ntz",
    },
)
PLAYER_PROFILES = Table(
    "player_profiles",
    {
        "player_id": "bigint",
        "row_ordinal": "bigint",
        "position": "string",
        "height": "string",
        "weight": "string",
    },
)
