"""Declared schemas of the raw tables and a typed Parquet reader.

Reading with a declared schema keeps types stable across files, lets a
missing optional column load as NULL, and lets Catalyst prune columns and
push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SIDES = ("home", "away")
_STATS = ("shots", "shots_on_target", "fouls", "corners", "yellow_cards", "red_cards")
_OUTCOMES = ("home", "draw", "away")

LEAGUE_PRICE_COLUMNS = (
    [f"{b}_{o}" for b in ("b365", "bw", "iw", "ps", "wh", "vc") for o in _OUTCOMES]
    + [f"ps_close_{o}" for o in _OUTCOMES]
    + [f"{m}_{o}" for m in ("max", "avg") for o in _OUTCOMES + ("over25", "under25")]
    + [f"{m}_{o}" for m in ("bb_max", "bb_avg") for o in _OUTCOMES + ("over25", "under25")]
)

LEAGUE_STRING_COLUMNS = (
    "season", "league_code", "division", "time", "home_team", "away_team",
    "home_goals", "away_goals", "result", "ht_home_goals", "ht_away_goals",
    "ht_result", "referee",
)

LEAGUE_INT_COLUMNS = tuple(f"{s}_{k}" for s in _SIDES for k in _STATS) + (
    "bb_num_ou_bookmakers", "bb_num_1x2_bookmakers")

# Canonical league match row as landed (values not yet cleaned).
LEAGUE_ROW_FIELDS = (
    [T.StructField("season", T.StringType()), T.StructField("league_code", T.StringType()),
     T.StructField("division", T.StringType()), T.StructField("date", T.DateType()),
     T.StructField("time", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in (
        "home_team", "away_team", "home_goals", "away_goals", "result",
        "ht_home_goals", "ht_away_goals", "ht_result", "referee")]
    + [T.StructField(c, T.IntegerType()) for c in LEAGUE_INT_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in LEAGUE_PRICE_COLUMNS]
    + [T.StructField("b365_over25", T.StringType()), T.StructField("b365_under25", T.StringType())]
)

LEAGUE_STAGE_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType()), T.StructField("source_file", T.StringType()),
     T.StructField("line_no", T.IntegerType()), T.StructField("landed_at", T.TimestampType())]
    + LEAGUE_ROW_FIELDS
)

LEAGUE_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("landed_at", T.TimestampType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

CUP_DAYS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("season", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

SCORE_BATCHES_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()), T.StructField("run_id", T.LongType()),
    T.StructField("row_id", T.LongType()), T.StructField("scored_at", T.TimestampType()),
    T.StructField("model_version", T.StringType()), T.StructField("iso_decision", T.DoubleType()),
    T.StructField("rf_proba", T.DoubleType()), T.StructField("lr_proba", T.DoubleType()),
])

SCHEMAS = {
    "league_matches": LEAGUE_STAGE_SCHEMA,
    "league_lines": LEAGUE_LINES_SCHEMA,
    "cup_days": CUP_DAYS_SCHEMA,
    "score_batches": SCORE_BATCHES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def league_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "league_matches")


def league_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "league_lines")


def cup_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cup_days")


def score_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_batches")


def content_mark(spark: SparkSession, data_dir: str, name: str) -> str:
    """A mark that changes with the files of a raw table: their paths, sizes and times.

    Only the file listing is read, and Spark reduces it to one row.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, name))
    content = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)"))
    count, total = files.agg(F.count("*"), content).first()
    return f"{count} files {total}"
