"""DuckDB statements of the league chain, over the landed ``league_matches``.

They restate each step with plain per-team windows and serve as independent
checks of the Spark plans in :mod:`matchguard.plans.league`.
"""

from __future__ import annotations

from matchguard.config import LEAGUE_NAMES
from matchguard.operators.cleaning import CLEAN_MATCHES_TEMPLATE
from matchguard.operators.flags import FLAGS_TEMPLATE
from matchguard.operators.form import TEAM_FORM_TEMPLATE
from matchguard.operators.match import MATCH_FEATURES_SQL
from matchguard.operators.odds import ODDS_FEATURES_SQL

LEAGUE_NAME_SQL = "CASE league_code " + " ".join(
    f"WHEN '{k}' THEN '{v}'" for k, v in LEAGUE_NAMES.items()) + " ELSE league_code END"

_CLEAN_EXTRA = CLEAN_MATCHES_TEMPLATE.format(source="league_matches", extra="")

# Processed league rows: clean rows joined to pre-clean features, with form and flags.
PROCESSED_LEAGUE_SQL = f"""
WITH clean AS ({_CLEAN_EXTRA}),
odds AS ({ODDS_FEATURES_SQL}),
mf AS ({MATCH_FEATURES_SQL}),
tf AS (SELECT * FROM ({TEAM_FORM_TEMPLATE.format(clean='clean')})),
wide AS (
  SELECT c.*, {LEAGUE_NAME_SQL} AS league_name,
    CASE WHEN o.odds_movement_home < 0 THEN 0 ELSE o.odds_movement_home END AS odds_movement_home,
    CASE WHEN o.odds_movement_draw < 0 THEN 0 ELSE o.odds_movement_draw END AS odds_movement_draw,
    CASE WHEN o.odds_movement_away < 0 THEN 0 ELSE o.odds_movement_away END AS odds_movement_away,
    CASE WHEN o.avg_odds_home < 0 THEN 0 ELSE o.avg_odds_home END AS avg_odds_home,
    CASE WHEN o.avg_odds_draw < 0 THEN 0 ELSE o.avg_odds_draw END AS avg_odds_draw,
    CASE WHEN o.avg_odds_away < 0 THEN 0 ELSE o.avg_odds_away END AS avg_odds_away,
    o.odds_movement_abs_max, o.result_surprise, o.expected_result,
    m.total_goals, m.goal_difference, m.ht_total_goals, m.ht_result_changed, m.total_cards,
    m.total_fouls, m.total_corners, m.total_shots,
    tf.home_form_last5, tf.away_form_last5, tf.home_win_streak, tf.away_loss_streak,
    tf.home_avg_goals_scored, tf.home_avg_goals_conceded,
    tf.away_avg_goals_scored, tf.away_avg_goals_conceded
  FROM clean c JOIN odds o ON o.row_id = c.match_id JOIN mf m ON m.row_id = c.match_id
  LEFT JOIN tf ON tf.match_id = c.match_id
)
SELECT * FROM ({FLAGS_TEMPLATE.format(src='wide')})
"""

TEAM_FORM_SQL = f"""
WITH clean AS ({_CLEAN_EXTRA})
SELECT * FROM ({TEAM_FORM_TEMPLATE.format(clean='clean')})
"""

INTEGRITY_FLAGS_SQL = f"""
SELECT match_id, flag_odds_movement, flag_result_surprise, flag_streak_break,
  flag_goals_anomaly_home, flag_goals_anomaly_away, flag_ht_result_changed,
  flag_cards_anomaly, total_flags
FROM ({PROCESSED_LEAGUE_SQL})
"""

PROCESS_MATCHES_SQL = f"""
SELECT match_id, date, season, league_code, league_name, home_team, away_team, home_goals,
  away_goals, result, odds_movement_home, odds_movement_abs_max, result_surprise, total_goals,
  total_cards, home_form_last5, home_win_streak, home_avg_goals_scored, flag_cards_anomaly,
  total_flags
FROM ({PROCESSED_LEAGUE_SQL})
"""

TOP_FLAGGED_MATCHES_SQL = f"""
WITH p AS ({PROCESSED_LEAGUE_SQL}),
f AS (SELECT * FROM p WHERE total_flags >= 2),
n AS (SELECT count(*) AS n_flagged FROM f)
SELECT (row_number() OVER (ORDER BY total_flags DESC, date DESC NULLS LAST, match_id))::INTEGER AS rank,
  match_id, date, home_team, away_team, home_goals, away_goals, result, season, total_flags, n.n_flagged
FROM f CROSS JOIN n
ORDER BY total_flags DESC, date DESC NULLS LAST, match_id
LIMIT 15
"""
