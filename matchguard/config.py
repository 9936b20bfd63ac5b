"""Constants and tunable thresholds of the match-integrity screen.

Thresholds are parameters with the screen's published defaults; the value
lists below must stay exactly as written because outputs depend on them.
"""

from __future__ import annotations

from dataclasses import dataclass

# Display names of the ten leagues the screen covers, by data-provider code.
# Any other code is shown under its own code.
LEAGUE_NAMES = {
    "SP1": "La Liga (España)",
    "D1": "Bundesliga (Alemania)",
    "I1": "Serie A (Italia)",
    "F1": "Ligue 1 (Francia)",
    "N1": "Eredivisie (Países Bajos)",
    "B1": "Jupiler League (Bélgica)",
    "P1": "Liga Portugal",
    "T1": "Süper Lig (Turquía)",
    "G1": "Super League (Grecia)",
    "E0": "Premier League (Inglaterra)",
}

# Raw CSV header -> canonical column name.  Headers not listed are
# lower-cased with ' ' -> '_', '>' -> 'over', '<' -> 'under'.
HEADER_MAP = {
    "Div": "division",
    "Date": "date",
    "Time": "time",
    "HomeTeam": "home_team",
    "AwayTeam": "away_team",
    "Home": "home_team",
    "Away": "away_team",
    "HG": "home_goals",
    "AG": "away_goals",
    "FTHG": "home_goals",
    "FTAG": "away_goals",
    "FTR": "result",
    "Res": "result",
    "HTHG": "ht_home_goals",
    "HTAG": "ht_away_goals",
    "HTR": "ht_result",
    "Referee": "referee",
    "HS": "home_shots",
    "AS": "away_shots",
    "HST": "home_shots_on_target",
    "AST": "away_shots_on_target",
    "HC": "home_corners",
    "AC": "away_corners",
    "HF": "home_fouls",
    "AF": "away_fouls",
    "HY": "home_yellow_cards",
    "AY": "away_yellow_cards",
    "HR": "home_red_cards",
    "AR": "away_red_cards",
    "B365H": "b365_home",
    "B365D": "b365_draw",
    "B365A": "b365_away",
    "BWH": "bw_home",
    "BWD": "bw_draw",
    "BWA": "bw_away",
    "IWH": "iw_home",
    "IWD": "iw_draw",
    "IWA": "iw_away",
    "PSH": "ps_home",
    "PSD": "ps_draw",
    "PSA": "ps_away",
    "WHH": "wh_home",
    "WHD": "wh_draw",
    "WHA": "wh_away",
    "VCH": "vc_home",
    "VCD": "vc_draw",
    "VCA": "vc_away",
    "PSCH": "ps_close_home",
    "PSCD": "ps_close_draw",
    "PSCA": "ps_close_away",
    "MaxH": "max_home",
    "MaxD": "max_draw",
    "MaxA": "max_away",
    "AvgH": "avg_home",
    "AvgD": "avg_draw",
    "AvgA": "avg_away",
    "Max>2.5": "max_over25",
    "Max<2.5": "max_under25",
    "Avg>2.5": "avg_over25",
    "Avg<2.5": "avg_under25",
    "BbMxH": "bb_max_home",
    "BbMxD": "bb_max_draw",
    "BbMxA": "bb_max_away",
    "BbAvH": "bb_avg_home",
    "BbAvD": "bb_avg_draw",
    "BbAvA": "bb_avg_away",
    "BbMx>2.5": "bb_max_over25",
    "BbMx<2.5": "bb_max_under25",
    "BbAv>2.5": "bb_avg_over25",
    "BbAv<2.5": "bb_avg_under25",
    "BbOU": "bb_num_ou_bookmakers",
    "Bb1X2": "bb_num_1x2_bookmakers",
    "B365>2.5": "b365_over25",
    "B365<2.5": "b365_under25",
}

# Bookmakers with opening 1X2 prices, in the order the odds table lists them.
BOOKMAKERS = ("b365", "bw", "iw", "ps", "wh", "vc")

# Rule flags of a league match, in their fixed reporting order.
FLAG_COLUMNS = (
    "flag_odds_movement",
    "flag_result_surprise",
    "flag_streak_break",
    "flag_goals_anomaly_home",
    "flag_goals_anomaly_away",
    "flag_ht_result_changed",
    "flag_cards_anomaly",
)

# The cup feed has no prices, so it lacks the two odds flags.
CUP_FLAG_COLUMNS = FLAG_COLUMNS[2:]

# Scorer input for league matches, in model column order.
LEAGUE_FEATURES = (
    "odds_movement_abs_max",
    "result_surprise",
    "ht_result_changed",
    "total_goals",
    "total_cards",
) + FLAG_COLUMNS

# Scorer input for cup matches, in model column order.
CUP_FEATURES = (
    "total_goals",
    "goal_difference",
    "ht_result_changed",
    "total_cards",
    "total_fouls",
    "total_corners",
    "home_possession",
    "away_possession",
    "home_shots_on_target",
    "away_shots_on_target",
)

# Alert levels, lowest first.
ALERT_LEVELS = ("normal", "monitor", "suspicious", "high_alert")

# Leagues expected every season by the coverage report.
EXPECTED_LEAGUES = ("SP1", "D1", "I1", "F1", "N1", "B1", "P1", "T1", "G1", "E0")


@dataclass(frozen=True)
class Thresholds:
    """Rule and scoring thresholds; defaults are the screen's own."""

    odds_movement: float = 0.15
    goals_deviation: float = 2.0
    streak_break: int = 5
    goals_anomaly_factor: float = 4.0
    cards_z: float = 2.0
    label_min_flags: int = 3
    label_movement_quantile: float = 0.95
    label_goals_z: float = 2.5
    weight_iso: float = 0.35
    weight_rf: float = 0.40
    weight_lr: float = 0.25
    band_normal: float = 30.0
    band_monitor: float = 60.0
    band_suspicious: float = 80.0


DEFAULT_THRESHOLDS = Thresholds()
