"""Build the teams table from the team directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.frames import create_small_dataframe
from courtside.operators.joins import lookup_join
from courtside.operators.ranking import get_earliest_records
from courtside.schema import UNKNOWN

# The 30 teams of the North American major league, by conference and division.
MAJOR_LEAGUE_DIVISIONS = {
    ("East", "Atlantic"): ("BKN", "BOS", "NYK", "PHI", "TOR"),
    ("East", "Central"): ("CHI", "CLE", "DET", "IND", "MIL"),
    ("East", "Southeast"): ("ATL", "CHA", "MIA", "ORL", "WAS"),
    ("West", "Northwest"): ("DEN", "MIN", "OKC", "POR", "UTA"),
    ("West", "Pacific"): ("GSW", "LAC", "LAL", "PHX", "SAC"),
    ("West", "Southwest"): ("DAL", "HOU", "MEM", "NOP", "SAS"),
}


def build_major_league_alignment(spark: SparkSession) -> DataFrame:
    """Build the conference and division lookup for an initial import, when no teams table exists yet."""
    team_rows = [
        (None, abbreviation, *placement)
        for placement, abbreviations in MAJOR_LEAGUE_DIVISIONS.items()
        for abbreviation in abbreviations
    ]
    return create_small_dataframe(
        spark,
        team_rows,
        "team_id bigint, abbreviation string, conference string, division string",
    )


def build_teams(directory: DataFrame, alignment: DataFrame) -> DataFrame:
    """Build one team per directory entry, joining conference and division from `alignment` on abbreviation.

    Duplicate abbreviations in `alignment` resolve to the lowest `team_id`. Unmatched teams default to
    "Unknown", which deliberately fails validation until they are added to the lookup.
    """
    placement = F.struct("conference", "division").alias("placement")
    placement_lookup = get_earliest_records(
        alignment.select("abbreviation", "team_id", placement),
        ["abbreviation"],
        "team_id",
    )
    default_placement = F.struct(
        F.lit(UNKNOWN).alias("conference"), F.lit(UNKNOWN).alias("division")
    )
    return (
        lookup_join(
            directory, placement_lookup.drop("team_id"), ["abbreviation"], "left"
        )
        .withColumn("placement", F.coalesce("placement", default_placement))
        .select(
            F.col("id").alias("team_id"),
            "abbreviation",
            F.col("full_name").alias("team_name"),
            "placement.*",
        )
    )
