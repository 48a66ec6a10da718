"""Tests for parsing and importing raw API responses, using synthetic data."""

import json

from courtside.plans import queries
from courtside.plans.loading import VIOLATIONS
from courtside.plans.season_import import build_season, load_feeds
from courtside.plans.unpacking import MALFORMED_RESPONSES
from courtside.reports.queries import top_scoring
from courtside.schema import COUNTING_STATS, FEED_RESPONSES, LINES, METRICS, TEAMS
from courtside.sources.store import Store
from tests.support import assert_same_rows, collect_rows, write_tables
from tests.tidy_league import league

REQUEST = {"league_id": "00", "season": "2023-24", "season_type": "Regular Season"}
HEADERS = {
    "teams": "id abbreviation full_name",
    "game_log": "GAME_ID GAME_DATE MATCHUP TEAM_ID PTS",
    "traditional_v3": """personId teamId firstName familyName position minutes points reboundsTotal assists steals
        blocks turnovers fieldGoalsMade fieldGoalsAttempted threePointersMade threePointersAttempted freeThrowsMade
        freeThrowsAttempted""",
    "advanced_v3": "personId teamId usagePercentage trueShootingPercentage PIE offensiveRating defensiveRating",
    "traditional_v2": "PLAYER_ID TEAM_ID PLAYER_NAME MIN PTS REB AST STL BLK TO FGM FGA FG3M FG3A FTM FTA",
    "advanced_v2": "PLAYER_ID TEAM_ID USG_PCT TS_PCT PIE OFF_RATING DEF_RATING",
}


def make_response(endpoint, *rows, **request):
    """Build a response with an unexpected leading field, followed by the expected fields in reverse order."""
    body = {
        "rowSet": [[{}, *row[::-1]] for row in rows],
        "headers": ["extra", *HEADERS[endpoint].split()[::-1]],
    }
    return {"endpoint": endpoint, "body": json.dumps(body)} | request


def season():
    """Return responses for a two-game season: game 01 in the V3 schema and the newer game 02 in V2."""
    game_log_rows = [
        (f"0{game}", f"2024-01-0{game}", matchup, team_id, 80)
        for game in (1, 2)
        for team_id, matchup in ((1, "A vs. B"), (2, "B @ A"))
    ]
    return [
        make_response("teams", (1, "OWL", "Owls"), (2, "ELK", "Elks")),
        make_response("game_log", *game_log_rows, **REQUEST),
        make_response(
            "traditional_v3",
            (10, 1, "Ira", "Vancé", "G", "30:00", *range(31, 43)),
            api_game_id="01",
        ),
        make_response(
            "advanced_v3", (10, 1, 0.1, 0.2, 0.3, 104, 105), api_game_id="01"
        ),
        make_response(
            "traditional_v2",
            (20, 2, " Kit  Moss", "20:00", *range(11, 23)),
            api_game_id="02",
        ),
        make_response(
            "advanced_v2", (20, 2, 0.4, 0.5, 0.6, 114.5, None), api_game_id="02"
        ),
    ]


def write_response_tables(path, responses):
    responses_with_ids = [
        response | {"response_id": i} for i, response in enumerate(responses)
    ]
    return write_tables(
        path, {FEED_RESPONSES: responses_with_ids, TEAMS: league()[TEAMS]}
    )


def test_fields_are_mapped_by_api_header_and_output_is_importable(spark, tmp_path):
    rows = queries.ingest_feed_responses(
        spark, write_response_tables(tmp_path / "raw", season()), tmp_path / "feeds"
    ).toArrow()
    text_columns = ("first_name", "last_name", "player_name", "minutes_text")
    assert sorted(
        collect_rows(
            rows,
            "response_id",
            "row_ordinal",
            "api_game_id",
            "team_id",
            "player_id",
            *text_columns,
        )
    )[5:] == [
        (1, 4, "02", 2, None, None, None, None, None),
        (2, 1, "01", 1, 10, "Ira", "Vancé", None, "30:00"),
        (3, 1, "01", 1, 10, None, None, None, None),
        (4, 1, "02", 2, 20, None, None, " Kit  Moss", "20:00"),
        (5, 1, "02", 2, 20, None, None, None, None),
    ]
    stats = {
        row[0]: [value for value in row[1:] if value]
        for row in collect_rows(rows, "response_id", *COUNTING_STATS, *METRICS)
    }
    assert stats == {
        0: [],
        1: [80],
        2: list(range(31, 43)),
        3: [0.1, 0.2, 0.3, 104, 105],
        4: list(range(11, 23)),
        5: [0.4, 0.5, 0.6, 114.5],
    }
    imported = build_season(
        load_feeds(spark, str(tmp_path / "feeds"), injuries=False, profiles=False),
        "2023-24",
    )
    assert sorted(collect_rows(imported.league[LINES.name], "stat_id", "points")) == [
        (1, 11),
        (2, 31),
    ]


def test_malformed_responses_are_quarantined_and_latest_valid_response_is_used(
    spark, tmp_path
):
    def make_advanced(
        rows, headers='"PLAYER_ID","TEAM_ID","PIE"', game_id="7", suffix=""
    ):
        body = f'{{"headers":[{headers}],"rowSet":{rows}}}{suffix}'
        return {"endpoint": "advanced_v2", "api_game_id": game_id, "body": body}

    valid_responses = [
        make_advanced("[[1,1,1]]"),
        make_advanced("[[12.0,1e3,1E-2],[null,-9223372036854775808,null]]"),
        make_advanced("[[5,6]]", headers='"TEAM_ID","PLAYER_ID"', game_id="07"),
        make_advanced("[[1,1,1]]", game_id="8"),
        make_advanced("[]", game_id="8"),
    ]
    invalid_by_reason = {
        "unknown_endpoint": [make_advanced("[]") | {"endpoint": "Teams"}],
        "incomplete_request": [
            make_advanced("[]", game_id=None),
            make_response("game_log", **REQUEST | {"season": None}),
        ],
        "malformed_body": [
            *(
                make_advanced("[]") | {"body": body}
                for body in (None, "", "<html>", "[]", '{"message":"later"}')
            ),
            *map(
                make_advanced,
                ["[[1,1,1]", "null", "{}", "[1]", "[null]", '"[]"', "[[1,1,NaN]]"],
            ),
            *(make_advanced("[]", suffix=suffix) for suffix in ("x", "]", ",1")),
            *(
                make_advanced("[]", headers=f'"PLAYER_ID","TEAM_ID",{header}')
                for header in ('"TEAM_ID"', "3", "null")
            ),
        ],
        "absent_field": [make_advanced("[]", headers='"player_id","TEAM_ID"')],
        "row_length": [make_advanced("[[1,1,1],[1,1]]"), make_advanced("[[1,1,1,1]]")],
        "type": [
            *(
                make_advanced(f"[[1,1,{value}]]")
                for value in ('"3l"', '"3"', "true", "[1]")
            ),
            *(
                make_advanced(f"[[{player_id},1,1]]")
                for player_id in ("1.5", '"1"', "9223372036854775808", "1e-30", "1e30")
            ),
            make_response("teams", (1, 7, "Sevens")),
        ],
    }
    invalid_cases = [
        (reason, response)
        for reason, responses in invalid_by_reason.items()
        for response in responses
    ]
    source = write_response_tables(
        tmp_path / "raw", valid_responses + [response for _, response in invalid_cases]
    )
    result_df = queries.ingest_feed_responses(spark, source, tmp_path / "feeds")

    assert_same_rows(
        collect_rows(
            result_df,
            "response_id",
            "row_ordinal",
            "outcome",
            "player_id",
            "team_id",
            "player_efficiency_rating",
        ),
        [
            (0, 0, "superseded", None, None, None),
            (1, 1, "unpacked", 12, 1000, 0.01),
            (1, 2, "unpacked", None, -(2**63), None),
            (2, 1, "unpacked", 6, 5, None),
            (3, 0, "superseded", None, None, None),
            (4, 0, "empty", None, None, None),
            *(
                (len(valid_responses) + i, 0, "broken", None, None, None)
                for i in range(len(invalid_cases))
            ),
        ],
    )
    quarantine_df = (
        Store(spark, tmp_path / "feeds")
        .read(MALFORMED_RESPONSES)
        .orderBy("response_id")
    )
    assert collect_rows(quarantine_df, "reason", "body") == [
        (reason, response["body"]) for reason, response in invalid_cases
    ]


def test_partial_and_full_imports_publish_and_missing_box_score_rejects_import(
    spark, tmp_path
):
    destination = tmp_path / "store"
    reports_df = queries.import_newest_games(
        spark,
        write_response_tables(tmp_path / "raw", season()),
        destination,
        max_games=1,
    )
    metrics_df = reports_df.selectExpr(
        "run",
        "report",
        "row_no",
        "coalesce(rows_loaded, points, offensive_rating) AS figure",
    )
    expected = {
        ("newest", "rows_loaded"): [2, 1, 1, 1, 0, 1],
        ("newest", "top_scoring"): [11],
        ("newest", "offensive_leaders"): [114.5],
        ("all", "rows_loaded"): [2, 2, 2, 2, 0, 2],
        ("all", "top_scoring"): [31, 11],
        ("all", "offensive_leaders"): [114.5, 104],
    }
    assert sorted(collect_rows(metrics_df)) == sorted(
        (*key, *row) for key in expected for row in enumerate(expected[key], 1)
    )

    rejected_df = queries.import_responses(
        spark, write_response_tables(tmp_path / "cut", season()[:-1]), destination
    )
    assert (
        collect_rows(rejected_df, "report", "bad_rows", "rows_loaded")
        == [("rows_loaded", 0, 0)] * 6
    )
    assert collect_rows(
        Store(spark, destination).read(VIOLATIONS), "rule", "row_id"
    ) == [("no_box_score", 2)]
    assert collect_rows(top_scoring(spark, destination), "player") == [
        ("Ira Vancé",),
        ("Kit Moss",),
    ]
