"""DuckDB statements of the reports, over the raw tables.

Each restates a report from the processed-feed statements of
:mod:`matchguard.plans.league_sql` and :mod:`matchguard.plans.cup_sql` and
serves as an independent check of :mod:`matchguard.plans.reports`.
"""

from __future__ import annotations

from matchguard.config import FLAG_COLUMNS
from matchguard.plans.cup_sql import PROCESSED_CUP_SQL
from matchguard.plans.league_sql import PROCESSED_LEAGUE_SQL
from matchguard.plans.scores import BLEND_SCORES_SQL

_P = f"p AS ({PROCESSED_LEAGUE_SQL})"
_C = f"c AS ({PROCESSED_CUP_SQL})"
_ONE = f"bs AS ({BLEND_SCORES_SQL}), one AS (SELECT * FROM bs WHERE run_id = (SELECT max(run_id) FROM bs))"

FLAG_SUMMARY_SQL = f"""
WITH {_P}, n AS (SELECT count(*) AS n FROM p)
""" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS flag, count(*) FILTER (WHERE {f} = 1) AS matches, "
    f"count(*) FILTER (WHERE {f} = 1) * 100.0 / (SELECT n FROM n) AS pct FROM p"
    for f in FLAG_COLUMNS) + """
UNION ALL
SELECT 'any_flag', count(*) FILTER (WHERE total_flags >= 1), count(*) FILTER (WHERE total_flags >= 1) * 100.0 / (SELECT n FROM n) FROM p
"""

FLAG_COUNT_DISTRIBUTION_SQL = f"""
WITH {_P}, n AS (SELECT count(*) AS n, count(*) FILTER (WHERE total_flags >= 3) AS n3 FROM p),
c AS (SELECT total_flags, count(*) AS m FROM p GROUP BY total_flags),
k AS (SELECT range::INTEGER AS total_flags FROM range(0, 6) UNION SELECT total_flags FROM c)
SELECT k.total_flags, coalesce(c.m, 0)::BIGINT AS matches, coalesce(c.m, 0) * 100.0 / n.n AS pct,
  n.n3 * 100.0 / n.n AS pct_3_or_more
FROM k LEFT JOIN c USING (total_flags) CROSS JOIN n
"""

FLAGS_BY_LEAGUE_SQL = f"""
WITH {_P}, g AS (SELECT league_code, count(*) AS matches, avg(total_flags) AS mean_flags
                 FROM p WHERE league_code IS NOT NULL GROUP BY league_code)
SELECT league_code, matches, mean_flags,
  (row_number() OVER (ORDER BY mean_flags DESC, league_code))::INTEGER AS rank FROM g
"""

ODDS_SUMMARY_SQL = f"""
WITH {_P}
""" + "\nUNION ALL\n".join(
    f"SELECT 'avg_odds_{o}' AS price, count(avg_odds_{o}) AS priced, avg(avg_odds_{o}) AS mean, "
    f"quantile_cont(avg_odds_{o}, 0.5) AS median FROM p" for o in ("home", "draw", "away"))

MOVEMENT_PROFILE_SQL = f"""
WITH {_P}, v AS (SELECT odds_movement_abs_max AS x FROM p WHERE odds_movement_abs_max IS NOT NULL)
SELECT count(*) AS n, avg(x) AS mean, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.95) AS p95,
  quantile_cont(x, 0.99) AS p99, max(x) AS max,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE abs(x) > 0.15) END AS above_015,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE abs(x) > 0.15) * 100.0 / count(*) END AS pct_above_015
FROM v
"""

CONTINGENCY_TABLE_SQL = f"""
WITH {_P}
SELECT result, count(*) FILTER (WHERE coalesce(ht_result_changed, 0) = 0) AS unchanged,
  count(*) FILTER (WHERE coalesce(ht_result_changed, 0) = 1) AS changed
FROM p WHERE result IS NOT NULL GROUP BY result
"""

_PAIRS = [(a, b) for a in FLAG_COLUMNS for b in FLAG_COLUMNS]
FLAG_CORRELATION_SQL = f"""
WITH {_P}
""" + "\nUNION ALL\n".join(
    (f"SELECT '{a}' AS flag_a, '{b}' AS flag_b, CASE WHEN stddev_samp({a}) > 0 THEN 1.0 END AS corr FROM p"
     if a == b else
     f"SELECT '{a}', '{b}', CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 THEN "
     f"covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) END FROM p")
    for a, b in _PAIRS)

_MEASURES = ("total_goals", "total_cards", "odds_movement_abs_max", "total_fouls")
_LONG = " UNION ALL ".join(
    f"SELECT '{m}' AS measure, {m}::DOUBLE AS x FROM p WHERE {m} IS NOT NULL" for m in _MEASURES)

IQR_OUTLIERS_SQL = f"""
WITH {_P}, l AS ({_LONG}),
q AS (SELECT measure, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
      FROM l GROUP BY measure HAVING count(*) >= 10),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f.measure, f.n, f.q1, f.q3, f.lower, f.upper,
  count(*) FILTER (WHERE l.x < f.lower OR l.x > f.upper) AS outliers,
  count(*) FILTER (WHERE l.x < f.lower OR l.x > f.upper) * 100.0 / f.n AS pct
FROM f JOIN l USING (measure) GROUP BY f.measure, f.n, f.q1, f.q3, f.lower, f.upper
"""

ZSCORE_OUTLIERS_SQL = f"""
WITH {_P}, l AS ({_LONG}),
s AS (SELECT measure, count(*) AS n, avg(x) AS mean, stddev_pop(x) AS sd FROM l GROUP BY measure
      HAVING count(*) >= 10)
SELECT s.measure, s.n, s.mean, s.sd,
  count(*) FILTER (WHERE s.sd > 0 AND abs((l.x - s.mean) / s.sd) > 2) AS outliers,
  count(*) FILTER (WHERE s.sd > 0 AND abs((l.x - s.mean) / s.sd) > 2) * 100.0 / s.n AS pct
FROM s JOIN l USING (measure) GROUP BY s.measure, s.n, s.mean, s.sd
"""

ALERT_REASONS_SQL = f"""
WITH {_P}, r AS (
  SELECT match_id, list_filter([{', '.join(f"CASE WHEN {f} = 1 THEN '{f}' END" for f in FLAG_COLUMNS)}],
                               lambda x: x IS NOT NULL) AS reasons
  FROM p)
SELECT match_id, reasons,
  '[' || coalesce(array_to_string(list_transform(reasons, lambda x: '"' || x || '"'), ','), '') || ']' AS reasons_json
FROM r
"""

_FEEDS = f"{_P}, {_C}"

DATASET_SUMMARY_SQL = f"""
WITH {_FEEDS}
SELECT 'league' AS feed, count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
  count(DISTINCT season) AS seasons, count(DISTINCT league_code) AS leagues,
  NULL::BIGINT AS stadiums, NULL::BIGINT AS countries,
  (SELECT count(DISTINCT t) FROM (SELECT home_team AS t FROM p UNION ALL SELECT away_team FROM p)) AS teams
FROM p
UNION ALL
SELECT 'cup', count(*), min(date::DATE), max(date::DATE), count(DISTINCT season), NULL,
  count(DISTINCT nullif(stadium, '')), count(DISTINCT nullif(country, '')),
  (SELECT count(DISTINCT t) FROM (SELECT home_team AS t FROM c UNION ALL SELECT away_team FROM c))
FROM c
"""

GOAL_SUMMARY_SQL = f"""
WITH {_FEEDS}
SELECT 'league' AS feed, avg(total_goals) AS mean_total_goals, avg(home_goals) AS mean_home_goals,
  avg(away_goals) AS mean_away_goals, max(total_goals)::INTEGER AS max_total_goals FROM p
UNION ALL
SELECT 'cup', avg(total_goals), avg(home_goals), avg(away_goals), max(total_goals)::INTEGER FROM c
"""

OUTCOME_DISTRIBUTION_SQL = f"""
WITH {_FEEDS},
l AS (
  SELECT 'league' AS feed, 'result' AS measure, result AS value FROM p
  UNION ALL SELECT 'league', 'ht_result_changed', ht_result_changed::VARCHAR FROM p
  UNION ALL SELECT 'cup', 'result', result FROM c
  UNION ALL SELECT 'cup', 'ht_result_changed', ht_result_changed::VARCHAR FROM c
), n AS (SELECT 'league' AS feed, count(*) AS n FROM p UNION ALL SELECT 'cup', count(*) FROM c)
SELECT feed, measure, value, count(*) AS matches, count(*) * 100.0 / any_value(n.n) AS pct
FROM l JOIN n USING (feed) WHERE value IS NOT NULL GROUP BY feed, measure, value
"""

TEAM_UNIVERSE_SQL = f"""
WITH {_FEEDS}
SELECT DISTINCT 'league' AS feed, t AS team FROM (SELECT home_team AS t FROM p UNION ALL SELECT away_team FROM p) WHERE t IS NOT NULL
UNION ALL
SELECT DISTINCT 'cup', t FROM (SELECT home_team AS t FROM c UNION ALL SELECT away_team FROM c) WHERE t IS NOT NULL
"""

ATTENDANCE_SUMMARY_SQL = f"""
WITH {_C}
SELECT count(attendance) AS known, avg(attendance) AS mean_attendance,
  quantile_cont(attendance, 0.5) AS median_attendance, max(attendance)::INTEGER AS max_attendance
FROM c WHERE attendance IS NOT NULL
"""

TOP_HOME_TEAMS_SQL = f"""
WITH {_C}, g AS (SELECT home_team, count(*) AS home_matches FROM c WHERE home_team IS NOT NULL GROUP BY home_team)
SELECT (row_number() OVER (ORDER BY home_matches DESC, home_team))::INTEGER AS rank, home_team, home_matches
FROM g ORDER BY home_matches DESC, home_team LIMIT 15
"""

SELECT_RECENT_SEASONS_SQL = """
WITH y AS (SELECT range::INTEGER AS y FROM range(greatest(2014, 2025 - 4), 2026)),
s AS (SELECT (y - (SELECT min(y) FROM y) + 1)::INTEGER AS position, y::VARCHAR || '-' || (y + 1)::VARCHAR AS season,
             right(y::VARCHAR, 2) || right((y + 1)::VARCHAR, 2) AS season_code FROM y)
SELECT position, season, season_code,
  (SELECT count(*) FROM league_matches m WHERE m.season = s.season) AS rows FROM s
"""

DETAIL_HIGHLIGHTS_SQL = f"""
WITH {_P}, {_ONE}
SELECT one.match_id,
  coalesce(total_goals >= 5, false) AS hi_goals, coalesce(odds_movement_abs_max > 0.15, false) AS hi_movement,
  coalesce(result_surprise = 1, false) AS hi_surprise, coalesce(ht_result_changed = 1, false) AS hi_ht_change,
  coalesce(total_cards >= 7, false) AS hi_cards, coalesce(home_win_streak >= 5, false) AS hi_streak,
  coalesce(total_flags >= 2, false) AS hi_flags,
""" + ",\n".join(
    f"  CASE WHEN {s} IS NULL THEN NULL WHEN {s} >= 70 THEN 'high' WHEN {s} >= 50 THEN 'elevated' "
    f"WHEN {s} >= 30 THEN 'watch' ELSE 'low' END AS {s.split('_')[0]}_band"
    for s in ("iso_score", "rf_score", "lr_score")) + """
FROM one JOIN p ON p.match_id = one.match_id
"""

TEAM_SEASON_FORM_SQL = f"""
WITH {_P}, h AS (
  SELECT match_id, date, season, home_team AS team, 0 AS side_ord,
         CASE result WHEN 'H' THEN 'W' WHEN 'A' THEN 'L' ELSE 'D' END AS o,
         coalesce(home_goals, 0) AS gf, coalesce(away_goals, 0) AS ga FROM p
  UNION ALL
  SELECT match_id, date, season, away_team, 1,
         CASE result WHEN 'A' THEN 'W' WHEN 'H' THEN 'L' ELSE 'D' END,
         coalesce(away_goals, 0), coalesce(home_goals, 0) FROM p
), r AS (
  SELECT *, row_number() OVER (PARTITION BY team, season ORDER BY date ASC NULLS LAST, match_id, side_ord) AS rn,
         count(*) OVER (PARTITION BY team, season) AS cnt
  FROM h WHERE team IS NOT NULL AND season IS NOT NULL
), g AS (
  SELECT team, season, count(*)::INTEGER AS matches_played,
    count(*) FILTER (WHERE o = 'W')::INTEGER AS wins, count(*) FILTER (WHERE o = 'D')::INTEGER AS draws,
    count(*) FILTER (WHERE o = 'L')::INTEGER AS losses,
    sum(gf)::INTEGER AS goals_scored, sum(ga)::INTEGER AS goals_conceded,
    (count(*) - coalesce(max(rn) FILTER (WHERE o <> 'W'), 0))::INTEGER AS current_win_streak,
    (count(*) - coalesce(max(rn) FILTER (WHERE o <> 'L'), 0))::INTEGER AS current_loss_streak,
    (count(*) - coalesce(max(rn) FILTER (WHERE o = 'L'), 0))::INTEGER AS current_unbeaten_streak,
    string_agg(o, '' ORDER BY rn) FILTER (WHERE rn > cnt - 5) AS last5_results
  FROM r GROUP BY team, season
)
SELECT *, goals_scored / matches_played AS avg_goals_scored,
  goals_conceded / matches_played AS avg_goals_conceded FROM g
"""

ROC_AUC_SQL = f"""
WITH {_P},
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, row_id ORDER BY score_id) AS rn
                     FROM score_batches) WHERE rn = 1),
cnt AS (SELECT count(odds_movement_abs_max) AS n FROM p),
q AS (SELECT quantile_cont(odds_movement_abs_max, 0.95) AS p95, avg(total_goals) AS gm,
             stddev_samp(total_goals) AS gs FROM p),
lab AS (
  SELECT match_id, CASE WHEN coalesce(total_flags >= 3, false)
      OR coalesce(odds_movement_abs_max > q.p95, false)
      OR coalesce(q.gs > 0 AND abs((total_goals - q.gm) / q.gs) > 2.5, false) THEN 1 ELSE 0 END AS label
  FROM p CROSS JOIN q),
s AS (
  SELECT run_id, 'rf' AS model, rf_proba AS proba, label FROM k JOIN lab ON lab.match_id = k.row_id WHERE rf_proba IS NOT NULL
  UNION ALL
  SELECT run_id, 'lr', lr_proba, label FROM k JOIN lab ON lab.match_id = k.row_id WHERE lr_proba IS NOT NULL
),
rk AS (SELECT *, rank() OVER (PARTITION BY run_id, model ORDER BY proba)
                 + (count(*) OVER (PARTITION BY run_id, model, proba) - 1) / 2.0 AS r FROM s)
SELECT run_id, model, count(*) AS rows, sum(label)::BIGINT AS positives,
  CASE WHEN sum(label) > 0 AND sum(1 - label) > 0 THEN
    (sum(r) FILTER (WHERE label = 1) - sum(label) * (sum(label) + 1) / 2.0) / (sum(label) * sum(1 - label))
  ELSE 0.0 END AS auc
FROM rk GROUP BY run_id, model
"""

_LABELED = ROC_AUC_SQL[:ROC_AUC_SQL.index("rk AS (")].rstrip().rstrip(",")

CLASSIFICATION_METRICS_SQL = f"""
{_LABELED},
c AS (
  SELECT run_id, model,
    count(*) FILTER (WHERE proba > 0.5 AND label = 1) AS tp,
    count(*) FILTER (WHERE proba > 0.5 AND label = 0) AS fp,
    count(*) FILTER (WHERE proba <= 0.5 AND label = 1) AS fn,
    count(*) FILTER (WHERE proba <= 0.5 AND label = 0) AS tn
  FROM s GROUP BY run_id, model
), m AS (
  SELECT *,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
    CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
    CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0
  FROM c
), f AS (
  SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
            CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0
  FROM m
)
SELECT run_id, model, tp, fp, fn, tn, p1 AS precision, r1 AS recall, f1,
  (tp + tn) / (tp + fp + fn + tn) AS accuracy, (f1 + f0) / 2 AS macro_f1,
  (f1 * (tp + fn) + f0 * (tn + fp)) / (tp + fp + fn + tn) AS weighted_f1
FROM f
"""


def _equal_width_sql(values: str, n: int, measure: str) -> str:
    """Equal-width bins over ``values`` (a relation with column ``x``), empty bins included."""
    return f"""
    SELECT '{measure}' AS measure, b.bin::INTEGER AS bin,
      r.lo + (b.bin - 1) * ((r.hi - r.lo) / {n}) AS lower,
      CASE WHEN b.bin = {n} THEN r.hi ELSE r.lo + b.bin * ((r.hi - r.lo) / {n}) END AS upper,
      count(v.x)::BIGINT AS matches
    FROM (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
                 CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi,
                 count(*) AS n FROM {values}) r
    CROSS JOIN (SELECT range AS bin FROM range(1, {n} + 1)) b
    LEFT JOIN {values} v
      ON least(floor((v.x - r.lo) / (r.hi - r.lo) * {n}) + 1, {n}) = b.bin
    WHERE r.n > 0
    GROUP BY b.bin, r.lo, r.hi"""


def _fixed_edges_sql(values: str, top: int, measure: str) -> str:
    """Unit bins on edges 0..top; values outside are dropped; the last bin is closed."""
    return f"""
    SELECT '{measure}' AS measure, b.bin::INTEGER AS bin, (b.bin - 1)::DOUBLE AS lower,
      b.bin::DOUBLE AS upper, count(v.x)::BIGINT AS matches
    FROM (SELECT range AS bin FROM range(1, {top} + 1)) b
    CROSS JOIN (SELECT count(*) AS n FROM {values} WHERE x BETWEEN 0 AND {top}) r
    LEFT JOIN {values} v ON v.x BETWEEN 0 AND {top}
      AND least((SELECT count(*) FROM range(0, {top} + 1) e WHERE e.range <= v.x), {top}) = b.bin
    WHERE r.n > 0
    GROUP BY b.bin"""


WINSORIZED_HISTOGRAM_SQL = f"""
WITH {_P},
raw AS (SELECT odds_movement_abs_max AS x FROM p WHERE odds_movement_abs_max IS NOT NULL),
cap AS (SELECT quantile_cont(x, 0.99) AS c FROM raw),
capped AS (SELECT least(x, (SELECT c FROM cap)) AS x FROM raw),
h AS ({_equal_width_sql("capped", 50, "m")})
SELECT bin, lower, upper, matches, (SELECT c FROM cap) AS cap FROM h
"""

HISTOGRAM_SQL = f"""
WITH {_P}, {_C},
goals AS (SELECT total_goals::DOUBLE AS x FROM c WHERE total_goals IS NOT NULL),
cards AS (SELECT total_cards::DOUBLE AS x FROM c WHERE total_cards IS NOT NULL),
poss AS (SELECT home_possession::DOUBLE AS x FROM c WHERE home_possession IS NOT NULL),
price AS (SELECT avg_odds_home AS x FROM p WHERE avg_odds_home IS NOT NULL)
{_fixed_edges_sql("goals", 11, "cup_total_goals")}
UNION ALL {_fixed_edges_sql("cards", 14, "cup_total_cards")}
UNION ALL {_equal_width_sql("poss", 20, "cup_home_possession")}
UNION ALL {_equal_width_sql("price", 50, "league_avg_odds_home")}
"""


GROUPED_HISTOGRAM_SQL = f"""
WITH {_P}, {_ONE},
v AS (SELECT result_surprise::VARCHAR AS grp, avg_odds_home AS x FROM p
      WHERE result_surprise IS NOT NULL AND avg_odds_home IS NOT NULL),
r AS (SELECT grp, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v GROUP BY grp),
odds AS (
  SELECT 'odds_by_surprise' AS chart, r.grp, b.bin::INTEGER AS bin,
    r.lo + (b.bin - 1) * ((r.hi - r.lo) / 40) AS lower,
    CASE WHEN b.bin = 40 THEN r.hi ELSE r.lo + b.bin * ((r.hi - r.lo) / 40) END AS upper,
    count(v.x)::BIGINT AS matches
  FROM r CROSS JOIN (SELECT range AS bin FROM range(1, 41)) b
  LEFT JOIN v ON v.grp = r.grp AND least(floor((v.x - r.lo) / (r.hi - r.lo) * 40) + 1, 40) = b.bin
  GROUP BY r.grp, b.bin, r.lo, r.hi
),
sv AS (SELECT alert_level AS grp, integrity_score AS x FROM one
       WHERE integrity_score IS NOT NULL AND alert_level IS NOT NULL AND integrity_score BETWEEN 0 AND 100),
score AS (
  SELECT 'score_by_level' AS chart, g.grp, b.bin::INTEGER AS bin, (b.bin - 1) * 5.0 AS lower,
    b.bin * 5.0 AS upper, count(sv.x)::BIGINT AS matches
  FROM (SELECT DISTINCT grp FROM sv) g CROSS JOIN (SELECT range AS bin FROM range(1, 21)) b
  LEFT JOIN sv ON sv.grp = g.grp AND least(floor(sv.x / 5) + 1, 20) = b.bin
  GROUP BY g.grp, b.bin
)
SELECT * FROM odds UNION ALL SELECT * FROM score
"""

SOURCE_COVERAGE_SQL = r"""
WITH ls AS (SELECT range AS y FROM range(2021, 2026)),
cs AS (SELECT range AS y FROM range(2021, 2026)),
expected AS (
  SELECT y::VARCHAR || '-' || (y + 1)::VARCHAR AS season,
         right(y::VARCHAR, 2) || right((y + 1)::VARCHAR, 2) AS code, c AS league_code
  FROM ls CROSS JOIN (SELECT unnest(['SP1', 'D1', 'I1', 'F1', 'N1', 'B1', 'P1', 'T1', 'G1', 'E0']) AS c)
),
stage AS (SELECT DISTINCT season, league_code FROM league_matches),
landed AS (
  SELECT DISTINCT regexp_extract(path, '(\d{4})/[^/]+\.csv$', 1) AS code,
         regexp_extract(path, '\d{4}/([^/]+)\.csv$', 1) AS league_code
  FROM league_lines WHERE line_no >= 1 AND regexp_matches(path, '\d{4}/[^/]+\.csv$')
),
league_gaps AS (
  SELECT 'league' AS feed, e.season, e.league_code, NULL::DATE AS day FROM expected e
  WHERE NOT EXISTS (SELECT 1 FROM stage s WHERE s.season = e.season AND s.league_code = e.league_code)
    AND NOT EXISTS (SELECT 1 FROM landed l WHERE l.code = e.code AND l.league_code = e.league_code)
),
days AS (
  SELECT y::VARCHAR || '-' || (y + 1)::VARCHAR AS season,
         unnest(generate_series(make_date(y, 9, 1), least(make_date(y + 1, 6, 1), DATE '2026-01-04'),
                                INTERVAL 1 DAY))::DATE AS day
  FROM cs WHERE make_date(y, 9, 1) <= least(make_date(y + 1, 6, 1), DATE '2026-01-04')
),
covered AS (SELECT DISTINCT day FROM cup_days WHERE json_valid(payload))
SELECT * FROM league_gaps
UNION ALL
SELECT 'cup', d.season, NULL, d.day FROM days d
WHERE isodow(d.day) <= 4 AND d.day NOT IN (SELECT day FROM covered)
"""


MATCH_DETAIL_SQL = f"""
WITH {_P}, {_ONE},
picks AS (SELECT DISTINCT date, home_team, away_team FROM one),
ss AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date, home_team, away_team
                                                   ORDER BY match_id) AS rk FROM one) WHERE rk = 1),
fs AS (
  SELECT * FROM (
    SELECT p.match_id, p.date, p.home_team, p.away_team, m.ht_result, p.odds_movement_abs_max,
      p.total_goals, p.total_cards, p.result_surprise, p.ht_result_changed, p.total_flags,
      m.home_shots, m.away_shots, m.home_corners, m.away_corners, m.home_yellow_cards,
      m.away_yellow_cards, m.home_red_cards, m.away_red_cards, p.home_win_streak, p.away_loss_streak,
      row_number() OVER (PARTITION BY p.date, p.home_team, p.away_team ORDER BY p.match_id) AS rk
    FROM p JOIN league_matches m ON m.row_id = p.match_id) WHERE rk = 1)
SELECT k.date, k.home_team, k.away_team, ss.iso_score, ss.rf_score, ss.lr_score, ss.result,
  ss.home_goals, ss.away_goals, fs.ht_result, fs.odds_movement_abs_max, fs.total_goals,
  fs.total_cards, fs.result_surprise, fs.ht_result_changed, fs.total_flags, fs.home_shots,
  fs.away_shots, fs.home_corners, fs.away_corners, fs.home_yellow_cards, fs.away_yellow_cards,
  fs.home_red_cards, fs.away_red_cards, fs.home_win_streak, fs.away_loss_streak
FROM picks k
LEFT JOIN ss ON ss.date = k.date AND ss.home_team = k.home_team AND ss.away_team = k.away_team
LEFT JOIN fs ON fs.date = k.date AND fs.home_team = k.home_team AND fs.away_team = k.away_team
"""


# One row per kept match and bookmaker with an opening price (prices floored at 0).
RELATIONAL_TABLES_SQL = rf"""
WITH {_P}
SELECT p.match_id, 'b365' AS bookmaker, CASE WHEN m.b365_home < 0 THEN 0 ELSE m.b365_home END AS home_win_odds, CASE WHEN m.b365_draw < 0 THEN 0 ELSE m.b365_draw END AS draw_odds, CASE WHEN m.b365_away < 0 THEN 0 ELSE m.b365_away END AS away_win_odds, TRY_CAST(regexp_replace(m.b365_over25, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g') AS DOUBLE) AS over25_odds, TRY_CAST(regexp_replace(m.b365_under25, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g') AS DOUBLE) AS under25_odds, NULL::DOUBLE AS home_win_close, NULL::DOUBLE AS draw_close, NULL::DOUBLE AS away_win_close, NULL::DOUBLE AS odds_movement_home, NULL::DOUBLE AS odds_movement_draw, NULL::DOUBLE AS odds_movement_away FROM p JOIN league_matches m ON m.row_id = p.match_id WHERE m.b365_home IS NOT NULL OR m.b365_draw IS NOT NULL OR m.b365_away IS NOT NULL
UNION ALL
SELECT p.match_id, 'bw' AS bookmaker, CASE WHEN m.bw_home < 0 THEN 0 ELSE m.bw_home END AS home_win_odds, CASE WHEN m.bw_draw < 0 THEN 0 ELSE m.bw_draw END AS draw_odds, CASE WHEN m.bw_away < 0 THEN 0 ELSE m.bw_away END AS away_win_odds, NULL::DOUBLE AS over25_odds, NULL::DOUBLE AS under25_odds, NULL::DOUBLE AS home_win_close, NULL::DOUBLE AS draw_close, NULL::DOUBLE AS away_win_close, NULL::DOUBLE AS odds_movement_home, NULL::DOUBLE AS odds_movement_draw, NULL::DOUBLE AS odds_movement_away FROM p JOIN league_matches m ON m.row_id = p.match_id WHERE m.bw_home IS NOT NULL OR m.bw_draw IS NOT NULL OR m.bw_away IS NOT NULL
UNION ALL
SELECT p.match_id, 'iw' AS bookmaker, CASE WHEN m.iw_home < 0 THEN 0 ELSE m.iw_home END AS home_win_odds, CASE WHEN m.iw_draw < 0 THEN 0 ELSE m.iw_draw END AS draw_odds, CASE WHEN m.iw_away < 0 THEN 0 ELSE m.iw_away END AS away_win_odds, NULL::DOUBLE AS over25_odds, NULL::DOUBLE AS under25_odds, NULL::DOUBLE AS home_win_close, NULL::DOUBLE AS draw_close, NULL::DOUBLE AS away_win_close, NULL::DOUBLE AS odds_movement_home, NULL::DOUBLE AS odds_movement_draw, NULL::DOUBLE AS odds_movement_away FROM p JOIN league_matches m ON m.row_id = p.match_id WHERE m.iw_home IS NOT NULL OR m.iw_draw IS NOT NULL OR m.iw_away IS NOT NULL
UNION ALL
SELECT p.match_id, 'ps' AS bookmaker, CASE WHEN m.ps_home < 0 THEN 0 ELSE m.ps_home END AS home_win_odds, CASE WHEN m.ps_draw < 0 THEN 0 ELSE m.ps_draw END AS draw_odds, CASE WHEN m.ps_away < 0 THEN 0 ELSE m.ps_away END AS away_win_odds, NULL::DOUBLE AS over25_odds, NULL::DOUBLE AS under25_odds, CASE WHEN m.ps_close_home < 0 THEN 0 ELSE m.ps_close_home END AS home_win_close, CASE WHEN m.ps_close_draw < 0 THEN 0 ELSE m.ps_close_draw END AS draw_close, CASE WHEN m.ps_close_away < 0 THEN 0 ELSE m.ps_close_away END AS away_win_close, p.odds_movement_home AS odds_movement_home, p.odds_movement_draw AS odds_movement_draw, p.odds_movement_away AS odds_movement_away FROM p JOIN league_matches m ON m.row_id = p.match_id WHERE m.ps_home IS NOT NULL OR m.ps_draw IS NOT NULL OR m.ps_away IS NOT NULL
UNION ALL
SELECT p.match_id, 'wh' AS bookmaker, CASE WHEN m.wh_home < 0 THEN 0 ELSE m.wh_home END AS home_win_odds, CASE WHEN m.wh_draw < 0 THEN 0 ELSE m.wh_draw END AS draw_odds, CASE WHEN m.wh_away < 0 THEN 0 ELSE m.wh_away END AS away_win_odds, NULL::DOUBLE AS over25_odds, NULL::DOUBLE AS under25_odds, NULL::DOUBLE AS home_win_close, NULL::DOUBLE AS draw_close, NULL::DOUBLE AS away_win_close, NULL::DOUBLE AS odds_movement_home, NULL::DOUBLE AS odds_movement_draw, NULL::DOUBLE AS odds_movement_away FROM p JOIN league_matches m ON m.row_id = p.match_id WHERE m.wh_home IS NOT NULL OR m.wh_draw IS NOT NULL OR m.wh_away IS NOT NULL
UNION ALL
SELECT p.match_id, 'vc' AS bookmaker, CASE WHEN m.vc_home < 0 THEN 0 ELSE m.vc_home END AS home_win_odds, CASE WHEN m.vc_draw < 0 THEN 0 ELSE m.vc_draw END AS draw_odds, CASE WHEN m.vc_away < 0 THEN 0 ELSE m.vc_away END AS away_win_odds, NULL::DOUBLE AS over25_odds, NULL::DOUBLE AS under25_odds, NULL::DOUBLE AS home_win_close, NULL::DOUBLE AS draw_close, NULL::DOUBLE AS away_win_close, NULL::DOUBLE AS odds_movement_home, NULL::DOUBLE AS odds_movement_draw, NULL::DOUBLE AS odds_movement_away FROM p JOIN league_matches m ON m.row_id = p.match_id WHERE m.vc_home IS NOT NULL OR m.vc_draw IS NOT NULL OR m.vc_away IS NOT NULL
"""
