"""Generator for a small league dataset full of edge cases. All data, including the corrupted text, is synthetic.

Values have low cardinality, so ties, duplicate keys and orphaned rows are common. Only the guarantees of real inputs
hold: some IDs are non-null and unique, and rows with the same `stat_id` or `row_ordinal` are exact duplicates.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

from courtside import schema
from courtside.schema import (
    COUNTING_STATS,
    METRICS,
    STATUSES,
    V2_COLUMN_NAMES,
    V3_COLUMN_NAMES,
    Table,
)

NAN = float("nan")
TEAM_IDS = [2**33 + i for i in range(7)]
PLAYER_IDS = [2**34 + i for i in range(24)]
GAME_IDS = [2**35 + i for i in range(90)]
SEASONS = ["2020-21", "2021-22", "2021-22", "", "é/=1"]
TEXTS = [
    "Sore knee",
    "",
    " ",
    " padded ",
    'said "no", twice',
    "a\r\nb\nc\r",
    "back\\slash\\",
    "ñ→𝄞",
    'x"' * 3000,
]
MINUTES = [
    *("31:07", "8:15", "PT34M20.00S", "12.3456") * 4,
    *(
        "",
        "0",
        " 0:00\t",
        "PT00M00.00S",
        "00:00",
        "DNP",
        "PT34M",
        "PT45S",
        "PT1H05M00S",
        " PT34M20.00S",
        "PT3MS",
    ),
    *(
        "23.0:24",
        "1:02:03",
        " 7 : 30 ",
        "-1:30",
        ":",
        "5.",
        ".5",
        "1e3",
        "NaN",
        "PT5M.5S",
    ),
]
MALFORMED_FIELDS = [
    "",
    " 12 ",
    "12.0",
    "7.5",
    "n/a",
    "9223372036854775808",
    "2023-02-30",
    "2023-1-5",
    "1e3",
    " ",
    "-.0",
]


class RandomDataGenerator(random.Random):
    def maybe(self, values, missing: float = 0.04):
        return None if self.random() < missing else self.choice(values)

    def day(self, missing: float = 0.04) -> date | None:
        return self.maybe(
            [date(2021, 5, 20) + timedelta(days) for days in range(0, 80, 3)], missing
        )

    def landing(self) -> datetime:
        """Return an arrival time near a DST transition, in 12-hour steps with up to one microsecond of jitter."""
        delay = timedelta(
            hours=12 * self.randrange(7), microseconds=self.choice([0, 0, 1])
        )
        return datetime(2024, 3, 9, 2, 30) + delay

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 12)
        return self.sample(rows, len(rows))


def generate_edge_case_tables(seed: int) -> dict[Table, list[dict]]:
    rng = RandomDataGenerator(seed)
    return {
        **_generate_league(rng),
        schema.CSV_RECORDS: [
            record
            for delivery_id in range(12)
            for record in _generate_delivery(rng, delivery_id)
        ],
        schema.TEAM_DIRECTORY: [
            {"id": team_id, "abbreviation": abbreviation, "full_name": "Club"}
            for team_id, abbreviation in zip(
                [*TEAM_IDS, 1], ["A", "B", "C", "D", "E", "a", "F", "F"]
            )
        ],
        schema.GAME_LOG: rng.with_copies(
            [row for game in range(40) for row in _generate_log_rows(rng, game)]
        ),
        schema.BOX_V3: rng.with_copies(
            [
                row
                for game in range(42)
                for row in _generate_box_rows(rng, game, V3_COLUMN_NAMES)
            ]
        ),
        schema.BOX_V2: rng.with_copies(
            [
                row
                for game in range(42)
                for row in _generate_box_rows(rng, game, V2_COLUMN_NAMES)
            ]
        ),
        schema.PLAYER_PROFILES: rng.with_copies(
            [
                _generate_profile(rng, player_id, ordinal)
                for player_id in PLAYER_IDS[3:]
                for ordinal in (5, 2)
            ]
        ),
    }


def _generate_league(rng: RandomDataGenerator) -> dict[Table, list[dict]]:
    teams = [*TEAM_IDS, TEAM_IDS[0], 9]
    players = [*PLAYER_IDS, *PLAYER_IDS[:1] * 10, 9]
    games = [*GAME_IDS, 9]
    team_attrs = [
        ("A", "Club", "East", "North"),
        ("B", "Club", "East", "North"),
        ("C", None, "West", "North"),
        ("D", "Club", "West", "Guests"),
        ("E", "Club", "west", None),
        ("F", "Club", "East", ""),
        (None, "Club", None, None),
        ("A", "Folded", None, None),
        (None, None, None, None),
    ]
    rows = {
        schema.TEAMS: [
            [team_id, *attrs]
            for team_id, attrs in zip([*TEAM_IDS, 2**40, 2**41], team_attrs)
        ],
        schema.PLAYERS: [
            [
                player_id,
                rng.maybe(teams, 0.1),
                rng.maybe(["Ána", "ána ", "Bo", "\tBO", ""]),
                rng.maybe(["de la Cruz", "De  La\nCruz", ""]),
                rng.maybe(["G", "G", "C", "F/C", "Unknown", ""], 0.15),
                rng.maybe([70, 70, 84], 0.3),
                rng.maybe([200], 0.3),
            ]
            for player_id in PLAYER_IDS
        ],
        schema.GAMES: [
            [
                game_id,
                rng.day(),
                *map(
                    rng.maybe, [SEASONS, teams, teams, range(98, 103), range(98, 103)]
                ),
            ]
            for game_id in GAME_IDS
        ],
        schema.LINES: [
            [
                stat_id,
                *map(
                    rng.maybe,
                    [
                        games,
                        players,
                        [-1.5, 0.0, 5.99, 6.0, 20.25, 31.5, 47.9, 48.0, 60.5],
                    ],
                ),
                rng.maybe([*range(-1, 14)] * 4 + [60]),
                *(rng.maybe(range(13)) for _ in COUNTING_STATS[1:]),
            ]
            for stat_id in range(700)
        ],
        schema.INJURIES: [
            [
                *map(rng.maybe, [range(400), players]),
                rng.day(),
                *map(rng.maybe, [[*STATUSES * 3, "available", "Out ", ""], TEXTS]),
                rng.day(missing=0.4),
            ]
            for _ in range(150)
        ],
        schema.SEASON_METRICS: [
            [
                metric_id,
                *map(rng.maybe, [players, SEASONS]),
                *(rng.maybe([0.25, 99.5, 110.1]) for _ in METRICS),
            ]
            for metric_id in range(110)
        ],
    }
    tables = {
        table: [dict(zip(table.columns, row, strict=True)) for row in rows[table]]
        for table in rows
    }
    return tables | {
        table: rng.with_copies(tables[table])
        for table in (schema.LINES, schema.INJURIES)
    }


def _generate_delivery(rng: RandomDataGenerator, delivery_id: int) -> list[dict]:
    """Generate records for six consistent CSV files, then inject errors into two out of every three deliveries."""
    teams = rng.sample([*TEAM_IDS[:3], 9], 3)
    players = rng.sample(PLAYER_IDS[:7], 5)
    games = rng.sample([*GAME_IDS[:2], 1, 2, 3, 4], 3)
    rows_by_table = {
        schema.TEAMS: [
            [team, f"T{team}", "Club, The", "East", "North"] for team in teams
        ],
        schema.PLAYERS: [
            [player, rng.choice(teams), "Bo", " Ek", rng.choice("GGC"), "", 200]
            for player in players
        ],
        schema.GAMES: [
            [game, "2023-01-05", "2022-23", *rng.sample(teams, 2), 99, "98.0"]
            for game in games
        ],
        schema.LINES: [
            [
                5 * game_no + player_no,
                game,
                player,
                "+20.50",
                *(rng.randrange(3) for _ in COUNTING_STATS),
            ]
            for game_no, game in enumerate(games)
            for player_no, player in enumerate(players)
        ],
        schema.INJURIES: [
            [
                injury_id,
                rng.choice(players),
                rng.day(0),
                rng.choice(STATUSES),
                rng.choice(TEXTS) or "-",
                rng.day(0.5),
            ]
            for injury_id in range(rng.randrange(6))
        ],
        schema.SEASON_METRICS: [
            [
                5 * season + player_no,
                player,
                season,
                *(rng.choice([".5", "110."]) for _ in METRICS),
            ]
            for season in range(3)
            for player_no, player in enumerate(players)
        ],
    }
    records_by_file = {"notes.txt": ["team_id", "x"]}
    for table, rows in rows_by_table.items():
        if delivery_id % 3 and rows:
            rows += [list(rng.choice(rows)), [77, *rng.choice(rows)[1:]]][
                : rng.randrange(3)
            ]
            for _ in range(rng.randrange(3)):
                rng.choice(rows)[rng.randrange(len(table.columns))] = rng.choice(
                    MALFORMED_FIELDS
                )
            rng.shuffle(rows)
        header = rng.sample([*table.columns, "remark"], len(table.columns) + 1)
        records = [
            [dict(zip(table.columns, row)).get(column) for column in header]
            for row in rows
        ]
        if delivery_id == 4:
            records = [
                [*record, "surplus"] if i % 2 else record[:-1]
                for i, record in enumerate(records)
            ]
        if (delivery_id, table) != (5, schema.GAMES):
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            records_by_file[f"{table.name}.csv"] = [
                format_csv_record(fields, quoting) for fields in [header, *records]
            ]
    return [
        dict(
            zip(
                schema.CSV_RECORDS.columns,
                [delivery_id, file_name, record_no, text, rng.landing()],
            )
        )
        for file_name, file_records in records_by_file.items()
        for record_no, text in enumerate(file_records)
    ]


def format_csv_record(fields, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _api_game_id(game: int) -> str:
    """Return a zero-padded game ID. Games 0-2 get a placeholder, an overlong ID and game 5's unpadded ID instead."""
    return {0: "TMP1", 1: "1" * 19, 2: "5"}.get(game, f"{game:05}")


def _get_game_team_ids(game: int) -> list[int]:
    return [TEAM_IDS[game % 3], TEAM_IDS[game % 7]]


def _generate_log_rows(rng: RandomDataGenerator, game: int) -> list[dict]:
    request_params = {
        "league_id": rng.choice(["00"] * 9 + ["0"]),
        "season": rng.choice(["2023-24"] * 6 + ["2024-25"]),
        "season_type": rng.choice(["Regular Season"] * 9 + ["Playoffs"]),
    }
    return [
        {
            **request_params,
            "api_game_id": rng.maybe([_api_game_id(game)], 0.02),
            "game_date": rng.maybe(
                ["2024-03-09", "2024-03-10", "2024-03-11"] * 6
                + ["2024-02-30", "03/09/2024"]
            ),
            "matchup": rng.maybe([matchup] * 25 + ["A vs. B @ C", "A VS. B"], 0.02),
            "team_id": rng.maybe([team_id], 0.02),
            "pts": rng.maybe([8.0, 9.9, 10.0] * 9 + [NAN], 0.02),
            "landed_at": rng.landing(),
        }
        for matchup, team_id in zip(["A vs. B", "B @ A"], _get_game_team_ids(game))
        for _ in range(rng.choice([1] * 12 + [0, 2]))
    ]


def _generate_box_rows(
    rng: RandomDataGenerator, game: int, column_names: dict[str, str]
) -> list[dict]:
    """Generate a game's box-score rows with both V2 and V3 column names; each table keeps those in its schema."""
    rows = []
    feeds = rng.choice(
        [["traditional", "advanced"]] * 4
        + [["traditional", "hustle"], ["advanced"], []]
    )
    for feed in ["hustle"] if game == 41 else feeds:
        for ordinal in range(16):
            player_id = rng.maybe(PLAYER_IDS[: 8 + game % 16])
            minutes = rng.maybe(MINUTES)
            rows.append(
                {
                    "api_game_id": _api_game_id(game),
                    "feed": feed,
                    "row_ordinal": ordinal,
                    **dict.fromkeys(["player_id", "person_id"], player_id),
                    **dict.fromkeys(["minutes_text", "min_text"], minutes),
                    "team_id": rng.maybe(_get_game_team_ids(game) * 9 + [9]),
                    "first_name": rng.maybe(["Ána", ""]),
                    "family_name": rng.maybe([" Ek"]),
                    "player_name": rng.maybe(
                        ["Ana de la Cruz", "Solo", " Bo  Ek　II\t", " "]
                    ),
                    "position": rng.maybe(["G", ""]),
                    **{
                        column_names[stat]: rng.maybe([0.0, 1.0, 2.0, 2.9, -1.5, NAN])
                        for stat in COUNTING_STATS
                    },
                    **{
                        column_names[metric]: rng.maybe(
                            [0.125, 0.126, 110.1, 110.2, -0.0015, NAN]
                        )
                        for metric in METRICS
                    },
                    "landed_at": rng.landing(),
                }
            )
    return rows


def _generate_profile(rng: RandomDataGenerator, player_id: int, ordinal: int) -> dict:
    return {
        "player_id": player_id,
        "row_ordinal": ordinal,
        "position": rng.maybe(["Guard", "", " "], 0.2),
        "height": rng.maybe(["6-8", " 7 - 0 ", "6", "6-", "6-8-1", "-6-8", "6--2"]),
        "weight": rng.maybe(["210", " +210 ", "210.5", "210 lbs", "", "1234567890"]),
    }
