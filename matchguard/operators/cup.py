"""Cup scoreboard documents flattened to one row per completed event.

The per-event parsing is column expressions over a declared nested schema:
``filter``/``get`` pick sides and statistics, ``size(filter(...))`` counts
cards and first-half goals, ``transform`` + ``array_join`` list goal
minutes.  No Python runs per row and the only shuffle is the event dedupe.
Leaf fields are declared as strings so one odd value (``'--'``, a number
where text is expected) never voids a whole document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchguard.functions.columns import blank_to_null, number_or_null
from matchguard.operators.cleaning import keep_first
from matchguard.session import materialize

_ADDRESS = "struct<city: string, country: string>"
_VENUE = f"struct<fullName: string, address: {_ADDRESS}>"
_STAT = "struct<name: string, displayValue: string, value: string>"
_COMPETITOR = (f"struct<id: string, homeAway: string, score: string, form: string, "
               f"team: struct<displayName: string>, statistics: array<{_STAT}>>")
_DETAIL = ("struct<type: struct<text: string>, team: struct<id: string>, scoringPlay: string, "
           "clock: struct<value: string, displayValue: string>, athletesInvolved: array<struct<displayName: string>>>")
_COMPETITION = (f"struct<attendance: string, status: struct<type: struct<completed: string>>, "
                f"venue: {_VENUE}, series: struct<title: string>, "
                f"leg: struct<displayValue: string>, competitors: array<{_COMPETITOR}>, "
                f"details: array<{_DETAIL}>>")
EVENT_SCHEMA = (f"struct<id: string, date: string, name: string, "
                f"season: struct<displayName: string>, venue: {_VENUE}, "
                f"competitions: array<{_COMPETITION}>>")
PAYLOAD_SCHEMA = f"struct<events: array<{EVENT_SCHEMA}>>"

KICKOFF_FORMAT = "yyyy-MM-dd'T'HH:mmX"

CUP_EVENT_COLUMNS = (
    "doc_id", "match_id_espn", "date", "home_team", "away_team", "home_goals", "away_goals",
    "result", "ht_home_goals", "ht_away_goals", "home_yellow_cards", "away_yellow_cards",
    "home_red_cards", "away_red_cards", "goal_minutes_home", "goal_minutes_away",
    "home_fouls", "away_fouls", "home_corners", "away_corners", "home_possession", "stadium",
    "city", "attendance", "round", "leg",
)


def readable(payload: str = "payload") -> Column:
    """True when the payload is valid JSON (cut-short text and HTML pages are not).

    A repeated key is valid; ``from_json`` reads such documents.
    """
    checked = F.from_json(payload, "leagues string, broken string", {"columnNameOfCorruptRecord": "broken"})
    return checked.isNotNull() & checked["broken"].isNull()


def events(docs: DataFrame) -> DataFrame:
    """One row per (document, event) of readable documents, with feed position."""
    ok = docs.where(readable())
    parsed = ok.select("doc_id", "day", "season", "fetched_at",
                       F.from_json("payload", PAYLOAD_SCHEMA).alias("j"))
    return parsed.select("doc_id", "day", "season", "fetched_at",
                         F.posexplode_outer("j.events").alias("pos", "ev")).where(
        F.col("ev").isNotNull())


def _stat(competitor: Column, name: str) -> Column:
    first = F.get(F.filter(competitor["statistics"], lambda s: s["name"] == name), 0)
    text = F.when(first["displayValue"].isNotNull(), first["displayValue"]).otherwise(first["value"])
    return number_or_null(text)


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def flatten_events(evs: DataFrame, strict_cards: bool = False) -> DataFrame:
    """Completed events with 2+ competitors as flat match rows."""
    comp = F.get(F.col("ev.competitions"), 0)
    df = evs.select("doc_id", "day", "season", "fetched_at", "pos", "ev", comp.alias("comp"))
    cs = F.col("comp.competitors")
    df = df.where((F.coalesce(F.size(cs), F.lit(0)) >= 2)
                  & (F.lower(F.col("comp.status.type.completed")) == "true"))
    home = F.coalesce(F.get(F.filter(cs, lambda c: c["homeAway"] == "home"), 0), F.get(cs, 0))
    away = F.coalesce(F.get(F.filter(cs, lambda c: c["homeAway"] == "away"), 0), F.get(cs, 1))
    df = df.withColumns({"h": home, "a": away})
    hid = F.col("h.id")

    def is_home(d: Column) -> Column:
        return F.coalesce(d["team"]["id"] == hid, F.lit(False))

    def text_of(d: Column) -> Column:
        return F.coalesce(F.lower(d["type"]["text"]), F.lit(""))

    def is_yellow(d: Column) -> Column:
        t = text_of(d)
        if strict_cards:
            return t.rlike(r"\byellow\b") & ~t.rlike(r"\bred\b|\bsecond yellow\b")
        return t.contains("yellow") & ~t.contains("red")

    def is_red(d: Column) -> Column:
        t = text_of(d)
        if strict_cards:
            return t.rlike(r"\bred\b|\bsecond yellow\b")
        return t.contains("red")

    def scoring(d: Column) -> Column:
        return F.lower(d["scoringPlay"]) == "true"

    def clock(d: Column) -> Column:
        return F.coalesce(d["clock"]["value"].try_cast("double"), F.lit(0.0))

    def goal(d: Column) -> Column:
        return F.struct(F.when(is_home(d), home_team).otherwise(away_team).alias("team"),
                        blank_to_null(F.get(d["athletesInvolved"], 0)["displayName"]).alias("player"),
                        text_of(d).contains("penalty").alias("penalty"))

    home_team, away_team = _text(F.col("h.team.displayName")), _text(F.col("a.team.displayName"))
    details = F.coalesce(F.col("comp.details"), F.array())
    venue = F.coalesce(F.col("comp.venue"), F.col("ev.venue"))
    hs = F.coalesce(F.col("h.score").try_cast("int"), F.lit(0))
    as_ = F.coalesce(F.col("a.score").try_cast("int"), F.lit(0))
    return df.select(
        "doc_id", "day", "season", "fetched_at", "pos",
        F.col("ev.id").alias("match_id_espn"),
        F.try_to_timestamp(F.col("ev.date"), F.lit(KICKOFF_FORMAT)).alias("date"),
        home_team.alias("home_team"), away_team.alias("away_team"),
        hs.alias("home_goals"), as_.alias("away_goals"),
        F.when(hs > as_, "H").when(hs < as_, "A").otherwise("D").alias("result"),
        F.size(F.filter(details, lambda d: scoring(d) & is_home(d) & (clock(d) <= 2700)))
        .alias("ht_home_goals"),
        F.size(F.filter(details, lambda d: scoring(d) & ~is_home(d) & (clock(d) <= 2700)))
        .alias("ht_away_goals"),
        F.size(F.filter(details, lambda d: is_yellow(d) & is_home(d))).alias("home_yellow_cards"),
        F.size(F.filter(details, lambda d: is_yellow(d) & ~is_home(d))).alias("away_yellow_cards"),
        F.size(F.filter(details, lambda d: is_red(d) & is_home(d))).alias("home_red_cards"),
        F.size(F.filter(details, lambda d: is_red(d) & ~is_home(d))).alias("away_red_cards"),
        F.array_join(F.transform(F.filter(details, lambda d: scoring(d) & is_home(d)),
                                 lambda d: F.coalesce(d["clock"]["displayValue"], F.lit(""))), ",").alias("goal_minutes_home"),
        F.array_join(F.transform(F.filter(details, lambda d: scoring(d) & ~is_home(d)),
                                 lambda d: F.coalesce(d["clock"]["displayValue"], F.lit(""))), ",").alias("goal_minutes_away"),
        _stat(F.col("h"), "foulsCommitted").alias("home_fouls"),
        _stat(F.col("a"), "foulsCommitted").alias("away_fouls"),
        _stat(F.col("h"), "wonCorners").alias("home_corners"),
        _stat(F.col("a"), "wonCorners").alias("away_corners"),
        _stat(F.col("h"), "shotsOnTarget").alias("home_shots_on_target"),
        _stat(F.col("a"), "shotsOnTarget").alias("away_shots_on_target"),
        _stat(F.col("h"), "possessionPct").alias("home_possession"),
        _stat(F.col("a"), "possessionPct").alias("away_possession"),
        _text(venue["fullName"]).alias("stadium"),
        _text(venue["address"]["city"]).alias("city"),
        _text(venue["address"]["country"]).alias("country"),
        F.col("comp.attendance").try_cast("double").try_cast("int").alias("attendance"),
        _text(F.col("comp.series.title")).alias("round"),
        _text(F.col("comp.leg.displayValue")).alias("leg"),
        _text(F.col("ev.season.displayName")).alias("season_name"),
        _text(F.col("h.form")).alias("home_form"),
        _text(F.col("a.form")).alias("away_form"),
        F.transform(F.filter(details, lambda d: scoring(d) & ~text_of(d).contains("own goal")), goal).alias("goals"),
    )


def cup_event_fields(docs: DataFrame, strict_cards: bool = False) -> DataFrame:
    """Flat rows, one per (document, event id); the first feed position wins."""
    flat = flatten_events(events(docs), strict_cards)
    return keep_first(flat, ["doc_id", "match_id_espn"], ["pos"], unique=["doc_id", "pos"])


def with_cup_features(df: DataFrame) -> DataFrame:
    """Cup match features; a missing foul, corner or card count counts as 0."""
    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    ht = (F.when(F.col("ht_home_goals") > F.col("ht_away_goals"), "H")
          .when(F.col("ht_home_goals") < F.col("ht_away_goals"), "A").otherwise("D"))
    return df.withColumns({
        "total_goals": F.col("home_goals") + F.col("away_goals"),
        "goal_difference": F.col("home_goals") - F.col("away_goals"),
        "ht_total_goals": F.col("ht_home_goals") + F.col("ht_away_goals"),
        "ht_result": ht,
    }).withColumns({
        "ht_result_changed": F.coalesce(F.col("ht_result") != F.col("result"), F.lit(False)).cast("int"),
        "total_fouls": (z("home_fouls") + z("away_fouls")).cast("double"),
        "total_corners": (z("home_corners") + z("away_corners")).cast("double"),
        "total_cards": (z("home_yellow_cards") + z("away_yellow_cards") + z("home_red_cards")
                        + z("away_red_cards")).cast("int"),
    })


def kept_events(docs: DataFrame, strict_cards: bool = False) -> DataFrame:
    """One row per event id: the copy from the earliest day, fetch and document.

    Unfinished copies are dropped before the dedupe, so a postponed event is
    kept through its later finished copy.
    """
    rows = cup_event_fields(docs, strict_cards)
    return keep_first(rows, ["match_id_espn"], ["day", "fetched_at", "doc_id", "pos"],
                      unique=["doc_id", "pos"])


def ingest_cup(docs: DataFrame, tournament: str = "Continental Cup",
               strict_cards: bool = False) -> DataFrame:
    """The cup match table: kept events with match features."""
    return with_cup_features(kept_events(docs, strict_cards).drop("goals")).withColumn("tournament", F.lit(tournament))


def goalscorers(docs: DataFrame) -> DataFrame:
    """Goals, penalties and matches with a goal of each player per season and team, ranked by goals.

    Own goals and goals without a named scorer are left out.  Players with equally many
    goals share a rank.
    """
    scored = kept_events(docs).select("season", "match_id_espn", F.inline("goals")).where("player is not null")
    per_match = scored.groupBy("season", "team", "player", "match_id_espn").agg(
        F.count("*").alias("goals"), F.count_if("penalty").alias("penalties"))
    players = materialize(per_match.groupBy("season", "team", "player").agg(
        F.sum("goals").alias("goals"), F.sum("penalties").alias("penalties"), F.count("*").alias("matches")))
    more = Window.partitionBy("season").orderBy(F.desc("goals")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = players.groupBy("season", "goals").agg(F.count("*").alias("equal")).select(
        "season", "goals", (1 + F.coalesce(F.sum("equal").over(more), F.lit(0))).cast("int").alias("rank"))
    # One row per season and number of goals, at most the goals one player can score.
    return players.join(F.broadcast(ranks), ["season", "goals"]).select(
        "season", "team", "player", "goals", "penalties", "matches", "rank")


INGEST_CUP_COLUMNS = ("match_id_espn", "date", "season", "home_team", "away_team", "home_goals",
                      "away_goals", "result", "ht_result", "total_goals", "goal_difference",
                      "ht_total_goals", "ht_result_changed", "total_fouls", "total_corners",
                      "total_cards")
