"""DuckDB statements of the cup feed over the raw ``cup_days`` documents.

They parse the same documents with DuckDB's JSON functions and list lambdas
and serve as independent checks of :mod:`matchguard.plans.cup`.
"""

from __future__ import annotations

import json

from matchguard.operators.form import TEAM_FORM_TEMPLATE

_S = "VARCHAR"
_VENUE = {"fullName": _S, "address": {"city": _S, "country": _S}}
_STRUCTURE = {"events": [{
    "id": _S, "date": _S, "name": _S, "season": {"displayName": _S}, "venue": _VENUE,
    "competitions": [{
        "attendance": _S, "status": {"type": {"completed": _S}}, "venue": _VENUE,
        "series": {"title": _S}, "leg": {"displayValue": _S},
        "competitors": [{"id": _S, "homeAway": _S, "score": _S, "form": _S,
                         "team": {"displayName": _S},
                         "statistics": [{"name": _S, "displayValue": _S, "value": _S}]}],
        "details": [{"type": {"text": _S}, "team": {"id": _S}, "scoringPlay": _S,
                     "clock": {"value": _S, "displayValue": _S}, "athletesInvolved": [{"displayName": _S}]}],
    }],
}]}


def _stat(side: str, name: str) -> str:
    first = f"list_filter({side}.statistics, lambda s: s.name = '{name}')[1]"
    text = f"CASE WHEN {first}.displayValue IS NOT NULL THEN {first}.displayValue ELSE {first}.value END"
    return f"TRY_CAST(trim({text}) AS DOUBLE)"


def _count(cond: str) -> str:
    return f"len(list_filter(coalesce(comp.details, []), lambda d: {cond}))"


_SCORING = "coalesce(lower(d.scoringPlay) = 'true', false)"
_HOME = "coalesce(d.team.id = h.id, false)"
_CLOCK = "coalesce(TRY_CAST(d.clock.value AS DOUBLE), 0) <= 2700"
_TXT = "coalesce(lower(d.type.text), '')"
_YELLOW = f"(contains({_TXT}, 'yellow') AND NOT contains({_TXT}, 'red'))"
_RED = f"contains({_TXT}, 'red')"


def _minutes(home: bool) -> str:
    side = _HOME if home else f"NOT {_HOME}"
    return (f"coalesce(list_aggr(list_transform(list_filter(coalesce(comp.details, []), "
            f"lambda d: {_SCORING} AND {side}), lambda d: coalesce(d.clock.displayValue, '')), 'string_agg', ','), '')")


CUP_EVENT_ROWS_SQL = f"""
WITH docs AS (
  SELECT doc_id, day, season, fetched_at,
         json_transform(payload, '{json.dumps(_STRUCTURE)}') AS j
  FROM cup_days WHERE json_valid(payload)
), ev AS (
  SELECT doc_id, day, season, fetched_at, unnest(j.events) AS ev,
         generate_subscripts(j.events, 1) AS pos
  FROM docs
), c AS (
  SELECT *, ev.competitions[1] AS comp FROM ev
), k AS (
  SELECT *,
    coalesce(list_filter(comp.competitors, lambda x: x.homeAway = 'home')[1], comp.competitors[1]) AS h,
    coalesce(list_filter(comp.competitors, lambda x: x.homeAway = 'away')[1], comp.competitors[2]) AS a,
    coalesce(comp.venue, ev.venue) AS v
  FROM c
  WHERE coalesce(len(comp.competitors), 0) >= 2 AND lower(comp.status.type.completed) = 'true'
), r AS (
  SELECT *, coalesce(TRY_CAST(h.score AS INTEGER), 0) AS hs, coalesce(TRY_CAST(a.score AS INTEGER), 0) AS ascore
  FROM k
)
SELECT doc_id, day, season, fetched_at, pos, ev.id AS match_id_espn,
  try_strptime(ev.date, '%Y-%m-%dT%H:%MZ') AS date,
  coalesce(h.team.displayName, '') AS home_team, coalesce(a.team.displayName, '') AS away_team,
  hs AS home_goals, ascore AS away_goals,
  CASE WHEN hs > ascore THEN 'H' WHEN hs < ascore THEN 'A' ELSE 'D' END AS result,
  {_count(f"{_SCORING} AND {_HOME} AND {_CLOCK}")}::INTEGER AS ht_home_goals,
  {_count(f"{_SCORING} AND NOT {_HOME} AND {_CLOCK}")}::INTEGER AS ht_away_goals,
  {_count(f"{_YELLOW} AND {_HOME}")}::INTEGER AS home_yellow_cards,
  {_count(f"{_YELLOW} AND NOT {_HOME}")}::INTEGER AS away_yellow_cards,
  {_count(f"{_RED} AND {_HOME}")}::INTEGER AS home_red_cards,
  {_count(f"{_RED} AND NOT {_HOME}")}::INTEGER AS away_red_cards,
  {_minutes(True)} AS goal_minutes_home, {_minutes(False)} AS goal_minutes_away,
  {_stat('h', 'foulsCommitted')} AS home_fouls, {_stat('a', 'foulsCommitted')} AS away_fouls,
  {_stat('h', 'wonCorners')} AS home_corners, {_stat('a', 'wonCorners')} AS away_corners,
  {_stat('h', 'possessionPct')} AS home_possession,
  coalesce(v.fullName, '') AS stadium, coalesce(v.address.city, '') AS city,
  coalesce(v.address.country, '') AS country,
  TRY_CAST(trunc(TRY_CAST(comp.attendance AS DOUBLE)) AS INTEGER) AS attendance,
  coalesce(comp.series.title, '') AS round, coalesce(comp.leg.displayValue, '') AS leg,
  comp.details AS details, h.id AS home_id
FROM r
"""

CUP_EVENT_FIELDS_SQL = f"""
SELECT doc_id, match_id_espn, date, home_team, away_team, home_goals, away_goals, result,
  ht_home_goals, ht_away_goals, home_yellow_cards, away_yellow_cards, home_red_cards,
  away_red_cards, goal_minutes_home, goal_minutes_away, home_fouls, away_fouls, home_corners,
  away_corners, home_possession, stadium, city, attendance, round, leg
FROM (SELECT *, row_number() OVER (PARTITION BY doc_id, match_id_espn ORDER BY pos) AS rn
      FROM ({CUP_EVENT_ROWS_SQL})) WHERE rn = 1
"""

_CUP_MATCHES = f"""
SELECT *, home_goals + away_goals AS total_goals, home_goals - away_goals AS goal_difference,
  ht_home_goals + ht_away_goals AS ht_total_goals, ht_result,
  CASE WHEN ht_result <> result THEN 1 ELSE 0 END AS ht_result_changed,
  (coalesce(home_fouls, 0) + coalesce(away_fouls, 0))::DOUBLE AS total_fouls,
  (coalesce(home_corners, 0) + coalesce(away_corners, 0))::DOUBLE AS total_corners,
  (home_yellow_cards + away_yellow_cards + home_red_cards + away_red_cards)::INTEGER AS total_cards
FROM (
  SELECT *, CASE WHEN ht_home_goals > ht_away_goals THEN 'H' WHEN ht_home_goals < ht_away_goals
                 THEN 'A' ELSE 'D' END AS ht_result,
    row_number() OVER (PARTITION BY match_id_espn ORDER BY day, fetched_at, doc_id, pos) AS rk
  FROM ({CUP_EVENT_ROWS_SQL})
) WHERE rk = 1
"""

INGEST_CUP_SQL = f"""
SELECT match_id_espn, date, season, home_team, away_team, home_goals, away_goals, result,
  ht_result, total_goals, goal_difference, ht_total_goals, ht_result_changed, total_fouls,
  total_corners, total_cards
FROM ({_CUP_MATCHES})
"""

_STRIP = r"'^[\s\p{Z}]+|[\s\p{Z}]+$'"

PROCESSED_CUP_SQL = f"""
WITH m AS ({_CUP_MATCHES}),
s AS (
  SELECT * REPLACE (regexp_replace(home_team, {_STRIP}, '', 'g') AS home_team,
                    regexp_replace(away_team, {_STRIP}, '', 'g') AS away_team),
         match_id_espn AS match_id
  FROM m
), k AS (
  SELECT * FROM s WHERE home_team <> '' AND away_team <> ''
), clean AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date, home_team, away_team ORDER BY match_id) AS rn1
                 FROM k) WHERE rn1 = 1
), tf AS (SELECT * FROM ({TEAM_FORM_TEMPLATE.format(clean='clean')})),
w AS (SELECT clean.*, tf.* EXCLUDE (match_id) FROM clean LEFT JOIN tf USING (match_id)),
cs AS (SELECT avg(total_cards) AS cm, stddev_samp(total_cards) AS csd FROM w),
f AS (
  SELECT w.*,
    CASE WHEN coalesce(home_win_streak >= 5 AND result = 'A', false) THEN 1 ELSE 0 END AS flag_streak_break,
    CASE WHEN coalesce(home_goals > 4 * home_avg_goals_scored, false) THEN 1 ELSE 0 END AS flag_goals_anomaly_home,
    CASE WHEN coalesce(away_goals > 4 * away_avg_goals_scored, false) THEN 1 ELSE 0 END AS flag_goals_anomaly_away,
    CASE WHEN coalesce(ht_result_changed = 1, false) THEN 1 ELSE 0 END AS flag_ht_result_changed,
    CASE WHEN cs.csd > 0 AND coalesce((total_cards - cs.cm) / cs.csd > 2, false) THEN 1 ELSE 0 END AS flag_cards_anomaly
  FROM w CROSS JOIN cs
)
SELECT *, (flag_streak_break + flag_goals_anomaly_home + flag_goals_anomaly_away
  + flag_ht_result_changed + flag_cards_anomaly)::INTEGER AS total_flags
FROM f
"""

PROCESS_CUP_SQL = f"""
SELECT match_id, date, home_team, away_team, home_goals, away_goals, result, home_form_last5,
  home_win_streak, away_loss_streak, home_avg_goals_scored, flag_streak_break,
  flag_goals_anomaly_home, flag_goals_anomaly_away, flag_ht_result_changed, flag_cards_anomaly,
  total_flags
FROM ({PROCESSED_CUP_SQL})
"""

CUP_GOALSCORERS_SQL = f"""
WITH d AS (SELECT season, home_team, away_team, match_id_espn, home_id, unnest(details) AS d FROM ({_CUP_MATCHES})),
g AS (
  SELECT season, match_id_espn, CASE WHEN {_HOME.replace("h.id", "home_id")} THEN home_team ELSE away_team END AS team,
    regexp_replace(d.athletesInvolved[1].displayName, {_STRIP}, '', 'g') AS player, contains({_TXT}, 'penalty') AS penalty
  FROM d WHERE {_SCORING} AND NOT contains({_TXT}, 'own goal')
)
SELECT season, team, player, count(*) AS goals, count(*) FILTER (penalty) AS penalties,
  count(DISTINCT match_id_espn) AS matches, rank() OVER (PARTITION BY season ORDER BY count(*) DESC) AS rank
FROM g WHERE player <> '' GROUP BY season, team, player
"""
