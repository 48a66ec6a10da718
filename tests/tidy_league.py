"""A small synthetic league that passes every validation rule, available as tables, CSV records and feeds."""

from datetime import date, datetime
from pathlib import Path

from courtside import schema
from courtside.schema import COUNTING_STATS, V3_COLUMN_NAMES, Table
from tests.awkward_league import format_csv_record

LANDED_AT = datetime(2024, 1, 5, 22)


def line(
    stat_id: int, game_id: int, player_id: int, points: int, **stats: float
) -> dict:
    keys = {"stat_id": stat_id, "game_id": game_id, "player_id": player_id}
    return (
        keys
        | {"minutes_played": 30.0}
        | dict.fromkeys(COUNTING_STATS, 0)
        | {"points": points}
        | stats
    )


def league() -> dict[Table, list[dict]]:
    rows = {
        schema.TEAMS: [
            (1, "OWL", "Oakport Owls", "East", "Coast"),
            (2, "ELK", "Elmford Elks", "West", "Hills"),
        ],
        schema.PLAYERS: [
            (10, 1, "Ira", "Vance", "G", 74, 190),
            (11, 1, "Jo", "Abara", "C", None, None),
            (20, 2, "Kit", "Moss", "F", 79, 220),
        ],
        schema.GAMES: [
            (100, date(2024, 1, 4), "2023-24", 1, 2, 90, 80),
            (101, date(2024, 1, 2), "2023-24", 2, 1, 85, 85),
        ],
        schema.INJURIES: [
            (1, 20, date(2024, 1, 2), "Out", 'Ankle, "mild"\nrest', date(2024, 1, 9)),
            (2, 20, date(2024, 1, 8), "Available", "Cleared", None),
            (3, 11, date(2024, 1, 5), "Doubtful", "Flu", None),
        ],
        schema.SEASON_METRICS: [
            (1, 10, "2023-24", 25.0, 0.6, 20.0, 111.0, 108.0),
            (2, 20, "2023-24", 21.0, 0.5, 16.0, 119.0, 112.0),
        ],
    }
    tables = {
        table: [dict(zip(table.columns, row, strict=True)) for row in rows[table]]
        for table in rows
    }
    tables[schema.LINES] = [
        line(1, 100, 10, 31),
        line(2, 100, 20, 18),
        line(3, 101, 11, 31),
        line(4, 101, 10, 9),
    ]
    return tables


def to_csv_lines(table: Table, rows: list[dict]) -> list[str]:
    """Return the CSV header and records, with the columns in reverse order."""
    header = table.columns[::-1]
    return [
        format_csv_record(fields)
        for fields in [header, *([row[column] for column in header] for row in rows)]
    ]


def write_csv_folder(folder: Path, tables: dict[Table, list[dict]]) -> str:
    folder.mkdir(parents=True)
    for table, rows in tables.items():
        (folder / f"{table.name}.csv").write_bytes(
            "\r\n".join(to_csv_lines(table, rows)).encode()
        )
    return str(folder)


def make_delivery_records(
    delivery_id: int, tables: dict[Table, list[dict]]
) -> list[dict]:
    return [
        dict(
            zip(
                schema.CSV_RECORDS.columns,
                [delivery_id, f"{table.name}.csv", record_no, text, LANDED_AT],
            )
        )
        for table, rows in tables.items()
        for record_no, text in enumerate(to_csv_lines(table, rows))
    ]


def make_game_log_row(
    api_game_id: str, side: str, team_id: int, pts: float, **others: object
) -> dict:
    request = {
        "league_id": "00",
        "season": "2023-24",
        "season_type": "Regular Season",
        "landed_at": LANDED_AT,
    }
    matchup = {"home": "A vs. B", "away": "B @ A"}[side]
    game = {
        "api_game_id": api_game_id,
        "game_date": "2024-01-04",
        "matchup": matchup,
        "team_id": team_id,
        "pts": pts,
    }
    return request | game | others


def box_row(
    api_game_id: str, feed: str, row_ordinal: int, person_id: int, **others: object
) -> dict:
    keys = {
        "api_game_id": api_game_id,
        "feed": feed,
        "row_ordinal": row_ordinal,
        "person_id": person_id,
    }
    player = {
        "team_id": person_id // 10,
        "first_name": "No.",
        "family_name": str(person_id),
        "position": "G",
    }
    stats = {"minutes_text": "30:00", **dict.fromkeys(V3_COLUMN_NAMES.values(), 1.0)}
    return keys | player | stats | {"landed_at": LANDED_AT} | others


def feeds() -> dict[Table, list[dict]]:
    tables = league()
    return {
        schema.TEAMS: tables[schema.TEAMS],
        schema.INJURIES: tables[schema.INJURIES],
        schema.TEAM_DIRECTORY: [
            {
                "id": team["team_id"],
                "abbreviation": team["abbreviation"],
                "full_name": team["team_name"],
            }
            for team in tables[schema.TEAMS]
        ],
        schema.GAME_LOG: [
            make_game_log_row(
                f"00{game['game_id']}",
                side,
                game[f"{side}_team_id"],
                80.0,
                game_date=str(game["game_date"]),
            )
            for game in tables[schema.GAMES]
            for side in ("home", "away")
        ],
        schema.BOX_V3: [
            box_row(
                f"00{row['game_id']}",
                feed,
                row["stat_id"],
                row["player_id"],
                points=float(row["points"]),
            )
            for row in tables[schema.LINES]
            for feed in ("traditional", "advanced")
        ],
        schema.PLAYER_PROFILES: [
            dict(zip(schema.PLAYER_PROFILES.columns, [10, 1, "Guard", "6-2", "190"]))
        ],
    }
