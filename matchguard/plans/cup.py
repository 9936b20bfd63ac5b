"""Cup feed jobs: scoreboard documents to the cup match and processed tables.

The cup is processed on its own: cleaning, team form over cup matches only
(never mixed with leagues), and the five flags that need no prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchguard.config import CUP_FLAG_COLUMNS, DEFAULT_THRESHOLDS, Thresholds
from matchguard.operators import cleaning, cup, flags, form
from matchguard.session import output_root, write_table
from matchguard.sources import tables


def process_cup_rows(cup_matches: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Cup matches to processed rows: clean, cup-only form, five flags."""
    df = cup_matches.withColumn("match_id", F.col("match_id_espn"))
    df = cleaning.drop_incomplete(df)
    df = cleaning.normalize_teams_results(df)
    df = cleaning.keep_first(df.withColumn("kickoff_day", F.to_date("date")),
                             ["kickoff_day", "home_team", "away_team"], ["date", "match_id"]).drop("kickoff_day")
    formed = form.with_team_form(df, "date")
    return flags.with_flags(formed, thresholds, CUP_FLAG_COLUMNS, stats_source=df)


def cup_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return cup.ingest_cup(tables.cup_days(spark, data_dir))


def processed_cup(spark: SparkSession, data_dir: str) -> DataFrame:
    return process_cup_rows(cup_matches(spark, data_dir))


def cup_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per completed event of each readable scoreboard document."""
    return cup.cup_event_fields(tables.cup_days(spark, data_dir)).select(*cup.CUP_EVENT_COLUMNS)


def ingest_cup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cup match table: flatten, one row per event, cup features; written.

    Unreadable payloads are skipped and counted in the table ``cup_ingest_report``.
    """
    return take_in_cup(tables.cup_days(spark, data_dir), output_root(spark)).select(*cup.INGEST_CUP_COLUMNS)


def take_in_cup(docs: DataFrame, root: str) -> DataFrame:
    """Write the cup match table and the counts of its documents; returns the table."""
    written = write_table(cup.ingest_cup(docs), root, "cup_matches")
    write_table(document_counts(docs, written), root, "cup_ingest_report")
    return written


def document_counts(docs: DataFrame, matches: DataFrame) -> DataFrame:
    counts = docs.agg(F.count(F.lit(1)).alias("documents"),
                      F.count_if(~cup.readable()).alias("unreadable"))
    return counts.withColumn("events", matches.agg(F.count(F.lit(1))).scalar())


def cup_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents read, unreadable payloads skipped, and events kept."""
    docs = tables.cup_days(spark, data_dir)
    return document_counts(docs, cup.ingest_cup(docs))


def cup_goalscorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goalscorers of the cup per season, with their rank by goals."""
    return cup.goalscorers(tables.cup_days(spark, data_dir))


PROCESS_CUP_COLUMNS = ("match_id", "date", "home_team", "away_team", "home_goals", "away_goals",
                       "result", "home_form_last5", "home_win_streak", "away_loss_streak",
                       "home_avg_goals_scored", *CUP_FLAG_COLUMNS, "total_flags")


def process_cup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cup processing job; writes the processed cup table."""
    return write_table(processed_cup(spark, data_dir), output_root(spark), "processed_cup").select(
        *PROCESS_CUP_COLUMNS)
