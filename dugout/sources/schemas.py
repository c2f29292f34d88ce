"""Declared schemas of the input tables and of the exported profile.

Every reader binds columns by name against these schemas, so extra or reordered
columns in the files never shift values between columns.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(spec: str) -> StructType:
    """Build a StructType from 'name type, name type, ...' with nullable fields."""
    kinds = {"string": StringType(), "long": LongType(), "double": DoubleType(),
             "boolean": BooleanType(), "array<string>": ArrayType(StringType())}
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


PEOPLE = _schema(
    "playerID string, birthYear long, birthCountry string, birthState string, birthCity string, "
    "nameFirst string, nameLast string, bats string, throws string, line_no long"
)
BATTING = _schema(
    "playerID string, yearID long, stint long, teamID string, lgID string, G long, AB long, R long, "
    "H long, doubles long, triples long, HR long, RBI long, SB long, CS long, BB long, SO long, "
    "IBB long, HBP long, SH long, SF long, GIDP long"
)
PITCHING = _schema(
    "playerID string, yearID long, stint long, teamID string, lgID string, W long, L long, G long, "
    "GS long, CG long, SV long, IPouts long, H long, ER long, HR long, BB long, SO long, ERA double"
)
FIELDING = _schema(
    "playerID string, yearID long, stint long, teamID string, lgID string, POS string, G long, "
    "GS long, InnOuts long, PO long, A long, E long"
)
WAR = _schema(
    "player_ID string, name_common string, age long, mlb_ID long, year_ID long, team_ID string, "
    "stint_ID long, lg_ID string, G long, WAR double, line_no long"
)
TEAMS = _schema("teamID string, yearID long, lgID string, name string, W long, L long, line_no long")
AWARDS_PLAYERS = _schema(
    "playerID string, awardID string, yearID long, lgID string, tie string, notes string"
)
ALLSTAR_FULL = _schema(
    "playerID string, yearID long, gameNum long, teamID string, lgID string, GP long, startingPos long"
)
HALL_OF_FAME = _schema(
    "playerID string, yearid long, votedBy string, ballots long, needed long, votes long, "
    "inducted string, category string"
)
DEBUTS = _schema("playerID string, debut string, finalGame string")
COUNTRY_CODES = _schema("country string, code string")
FLAGGED_TEAMS = _schema("teamID string")

TABLES = {
    "people": PEOPLE,
    "batting": BATTING,
    "pitching": PITCHING,
    "fielding": FIELDING,
    "war_bat": WAR,
    "war_pit": WAR,
    "teams": TEAMS,
    "awards_players": AWARDS_PLAYERS,
    "allstar_full": ALLSTAR_FULL,
    "hall_of_fame": HALL_OF_FAME,
    "debuts": DEBUTS,
    "country_codes": COUNTRY_CODES,
    "flagged_teams": FLAGGED_TEAMS,
}

# The 44 exported profile fields, in the order they are written.
PROFILE = _schema(
    "id string, name string, birthYear long, birthCountry string, birthCity string, "
    "birthState string, handedness string, role string, primaryPos string, "
    "positionsPlayed array<string>, primaryTeam string, isNegroLeague boolean, mlbID long, "
    "WAR double, firstYear long, lastYear long, G long, PA long, AB long, R long, H long, D long, "
    "T long, HR long, RBI long, BB long, SO long, SB long, BA double, SLG double, W long, L long, "
    "SV long, IP double, GS_pit long, GR long, SO_pit long, BB_pit long, ERA double, "
    "allStars long, mvp long, cy long, roy long, hof boolean"
)
PROFILE_COLUMNS = [f.name for f in PROFILE.fields]
