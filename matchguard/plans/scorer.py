"""The integrity scorer: fit on processed matches, save, load, score.

Fitting is a series of Spark jobs over one materialized feature table:
scaler statistics (one aggregate), labels (one exact quantile and moments),
the seeded split, the isolation forest (bounded sample, parallel trees) and
the two MLlib classifiers.  Scoring is a narrow projection plus one min/max
aggregate for the per-batch anomaly normalization.

A saved scorer is a folder with the ordered feature list and parameters
(``metadata``), scaler statistics (``scaler``), the isolation trees
(``isolation``, a Parquet table) and the two MLlib models.  Scorers, score tables
and run metrics are published under the output root; the league and the cup have
their own.
"""

from __future__ import annotations

import time

from pyspark import keyword_only
from pyspark.errors import AnalysisException
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegressionModel, RandomForestClassificationModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter,
                             MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchguard.config import CUP_FEATURES, DEFAULT_THRESHOLDS, LEAGUE_FEATURES, Thresholds
from matchguard.operators import labels, models, scoring
from matchguard.plans.cup import processed_cup
from matchguard.plans.ingest import league_feed
from matchguard.plans.league import processed_league
from matchguard.plans.reports import auc_table, confusion_metrics
from matchguard.plans.scores import log_run_metrics, run_metrics_rows
from matchguard.session import current_path, fresh_path, output_root, publish, store, write_table

# What the score table shows of a match, where the feed has it.
DISPLAY_COLUMNS = ("match_id", "date", "home_team", "away_team", "home_goals", "away_goals", "result",
                   "season", "league_code", "league_name")
LABEL_INPUTS = ("total_flags", "odds_movement_abs_max", "total_goals")
SCORES = ("integrity_score", "alert_level", "iso_score", "rf_score", "lr_score")


class IntegrityScorer(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the integrity scorer on processed matches, alone or as a stage of an ML pipeline.

    The input has ``match_id``, the feature columns and what the synthetic labels are made of.
    """

    featureCols = Param(Params._dummy(), "featureCols", "feature columns, of which present ones are used", TypeConverters.toListString)
    trees = Param(Params._dummy(), "trees", "trees of each forest", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of the split and the forests", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, featureCols=list(LEAGUE_FEATURES), trees=200, seed=42):
        super().__init__()
        self._setDefault(featureCols=list(LEAGUE_FEATURES), trees=200, seed=42)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> FittedScorer:
        return fit_scorer(dataset, *(self.getOrDefault(p) for p in (self.featureCols, self.trees, self.seed)))[0]


class _ScorerWriter(MLWriter):
    def __init__(self, scorer: FittedScorer):
        super().__init__()
        self.scorer = scorer

    def saveImpl(self, path: str) -> None:
        s, spark = self.scorer, self.sparkSession
        fit = {"features": s.features, "psi": s.iso["psi"], "iso_offset": s.iso_offset,
               "scaler": s.scaler_row, "metrics": s.metrics, "only_label": s.only_label}
        DefaultParamsWriter.saveMetadata(s, path, spark, extraMetadata={"fit": fit})
        scaler = spark.createDataFrame([tuple(float(s.scaler_row[k]) for k in sorted(s.scaler_row))],
                                       ", ".join(f"`{k}` double" for k in sorted(s.scaler_row)))
        scaler.write.parquet(f"{path}/scaler")
        spark.createDataFrame(s.iso["trees"]).write.parquet(f"{path}/isolation")
        if s.only_label is None:
            s.rf.save(f"{path}/random_forest")
            s.lr.save(f"{path}/logistic_regression")


class _ScorerReader(MLReader):
    def load(self, path: str) -> FittedScorer:
        spark = self.sparkSession
        try:
            metadata = DefaultParamsReader.loadMetadata(path, spark)
        except (AnalysisException, TypeError) as exc:
            raise FileNotFoundError(f"no saved scorer at {path}") from exc
        fit = metadata["fit"]
        trees = spark.read.parquet(f"{path}/isolation").toPandas()
        iso = {"trees": trees, "psi": fit["psi"], "features": fit["features"]}
        rf = lr = None
        if fit["only_label"] is None:
            rf = RandomForestClassificationModel.load(f"{path}/random_forest")
            lr = LogisticRegressionModel.load(f"{path}/logistic_regression")
        fitted = FittedScorer(fit["features"], fit["scaler"], iso, fit["iso_offset"], rf, lr, fit["metrics"], fit["only_label"])
        return fitted._resetUid(metadata["uid"])


class FittedScorer(Model, MLWritable, MLReadable):
    """Scaler statistics, the three fitted models and the ordered feature list.

    ``transform`` adds the scores to all columns of its input; ``score`` gives the score table.
    ``save`` writes into a new folder and fails if it already holds a scorer.

    Where all training rows had one label there are no classifiers to fit: ``rf`` and
    ``lr`` are None and every match gets ``only_label`` as its probability.
    """

    def __init__(self, features, scaler_row: dict, iso: dict, iso_offset: float, rf, lr,
                 metrics: dict | None = None, only_label: int | None = None):
        super().__init__()
        self.features = list(features)
        self.scaler_row = scaler_row
        self.iso = iso
        self.iso_offset = iso_offset
        self.rf = rf
        self.lr = lr
        self.metrics = metrics or {}
        self.only_label = only_label

    # -- feature preparation -------------------------------------------------

    def standardized(self, processed: DataFrame, keep=("match_id",)) -> DataFrame:
        missing = [c for c in self.features if c not in processed.columns]
        if missing:
            raise ValueError(f"saved scorer feature columns missing from input: {missing}")
        x = labels.prepare_features(processed, self.features, keep)
        return x.select(*keep, *[
            ((F.col(c) - F.lit(self.scaler_row[f"{c}__mean"])) / F.lit(self.scaler_row[f"{c}__sd"]))
            .alias(c) for c in self.features])

    # -- scoring ---------------------------------------------------------------

    def component_scores(self, processed: DataFrame, keep=("match_id",)) -> DataFrame:
        """``iso_decision``, ``rf_proba`` and ``lr_proba`` per row."""
        x = self.standardized(processed, keep)
        x = models.isolation_scores(x, self.iso)
        x, _ = models.isolation_decision(x, offset=self.iso_offset)
        return self.with_probabilities(x)

    def with_probabilities(self, standardized: DataFrame) -> DataFrame:
        """Both classifiers' probability of the suspicious class, from standardized features."""
        if self.only_label is not None:
            only = F.lit(float(self.only_label))
            return standardized.withColumns({"rf_proba": only, "lr_proba": only})
        x = models.assemble(standardized, self.features)
        x = models.positive_probability(self.rf, x, "rf_proba")
        x = models.positive_probability(self.lr, x, "lr_proba")
        return x.drop("features")

    def score(self, processed: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
        """Score table of a batch; the anomaly is normalized over this batch."""
        keep = [c for c in DISPLAY_COLUMNS if c in processed.columns]
        # Kept, as the normalization needs the whole batch's range before the first score.
        parts = store(self.component_scores(processed, keep))
        return scoring.blend(parts, [], thresholds)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rest = [c for c in dataset.columns if c not in SCORES]
        packed = dataset.select(F.struct(*rest).alias("row"), *[c for c in self.features if c in dataset.columns])
        scores = scoring.blend(self.component_scores(packed, ["row"]), [])
        return scores.select(*(F.col("row")[c].alias(c) for c in rest), *SCORES)

    # -- persistence -----------------------------------------------------------

    def write(self) -> MLWriter:
        return _ScorerWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ScorerReader()


def training_frame(processed: DataFrame, features=LEAGUE_FEATURES, seed: int = 42,
                   test_share: float = 0.2, thresholds: Thresholds = DEFAULT_THRESHOLDS):
    """Materialized ``(standardized features + label + is_test + weight, scaler row, cols)``."""
    cols = labels.present_features(processed, features)
    inputs = dict.fromkeys([*cols, *LABEL_INPUTS])
    base = store(processed.select("match_id", *[c for c in inputs if c in processed.columns]))
    raw = labels.prepare_features(base, cols)
    stats = labels.scaler_statistics(raw, cols)
    scaler_row = stats.first().asDict()
    z = raw.select("match_id", *[((F.col(c) - F.lit(scaler_row[f"{c}__mean"]))
                                  / F.lit(scaler_row[f"{c}__sd"])).alias(c) for c in cols])
    lab = labels.synthetic_labels(base, thresholds)
    split = labels.stratified_split(lab, test_share, seed)
    weights = labels.balanced_class_weights(split)
    # One weight row per label (two rows): broadcast.
    frame = (z.join(split, "match_id").join(F.broadcast(weights.select("label", "weight")),
                                             "label", "left"))
    return store(frame), scaler_row, cols


def fit_scorer(processed: DataFrame, features=LEAGUE_FEATURES, trees: int = 200, seed: int = 42,
               thresholds: Thresholds = DEFAULT_THRESHOLDS) -> tuple[FittedScorer, DataFrame]:
    """Fit all three models; returns the scorer and its training frame.

    ``metrics`` of the scorer holds row counts, the shares of suspicious labels and
    anomalies, and the hold-out figures of both classifiers.
    """
    frame, scaler_row, cols = training_frame(processed, features, seed, thresholds=thresholds)
    iso = models.fit_isolation_forest(frame, cols, trees=trees, seed=seed)
    iso_scored = store(models.isolation_scores(frame.select("match_id", *cols), iso).select("iso_s"))
    decided, offset = models.isolation_decision(iso_scored)
    anomalies = decided.agg(F.avg(F.col("is_outlier").cast("double"))).first()[0]
    train = frame.where(~F.col("is_test"))
    rows = frame.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("is_test")).alias("train"),
        F.avg("label").alias("suspicious"), F.sum(F.when(~F.col("is_test"), F.col("weight"))).alias("weight"),
        F.min(F.when(~F.col("is_test"), F.col("label"))).alias("low"),
        F.max(F.when(~F.col("is_test"), F.col("label"))).alias("high")).first()
    rf = lr = only_label = None
    if rows["low"] == rows["high"]:
        only_label = rows["low"]
    else:
        rf = models.fit_random_forest(train, cols, trees=trees, seed=seed)
        lr = models.fit_logistic_regression(models.assemble(train, cols), rows["weight"])
    fitted = FittedScorer(cols, scaler_row, iso, offset, rf, lr, only_label=only_label)
    fitted.metrics = {"total_matches": rows["n"], "train_samples": rows["train"],
                      "test_samples": rows["n"] - rows["train"], "suspicious_pct": 100.0 * rows["suspicious"],
                      "iso_anomalies_pct": 100.0 * anomalies, **holdout_metrics(fitted, frame)}
    return fitted, frame


HOLDOUT_METRICS = ("auc", "precision", "recall", "f1")


def holdout_metrics(fitted: FittedScorer, frame: DataFrame) -> dict[str, float]:
    """ROC area, precision, recall and F-score of both classifiers on the hold-out rows."""
    test = store(fitted.with_probabilities(frame.where("is_test")).select("label", F.inline(F.array(
        F.struct(F.lit("rf").alias("model"), F.col("rf_proba").alias("proba")),
        F.struct(F.lit("lr").alias("model"), F.col("lr_proba").alias("proba"))))))
    out = {f"{model}_{name}": 0.0 for model in ("rf", "lr") for name in HOLDOUT_METRICS}
    # Two rows, one per classifier.
    for row in auc_table(test, ["model"]).join(confusion_metrics(test, ["model"]), "model").collect():
        out |= {f"{row['model']}_{name}": float(row[name]) for name in HOLDOUT_METRICS}
    return out


def _processed(spark: SparkSession, data_dir: str, features=LEAGUE_FEATURES) -> DataFrame:
    """Processed league matches with what labels, features and the score table are made of."""
    return processed_league(spark, data_dir, *DISPLAY_COLUMNS, *features, *LABEL_INPUTS)


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed league matches with what labels and features are made of."""
    return processed_league(spark, data_dir, "match_id", *LEAGUE_FEATURES, *LABEL_INPUTS)


# ---------------------------------------------------------------------------
# Registered queries
# ---------------------------------------------------------------------------


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric scorer features of processed league matches, NULL as 0."""
    return labels.prepare_features(_processed(spark, data_dir))


def synthetic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-made suspicious/normal labels for the classifiers."""
    return labels.synthetic_labels(_processed(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features scaled to zero mean and unit population deviation."""
    x = labels.prepare_features(_processed(spark, data_dir))
    cols = [c for c in x.columns if c != "match_id"]
    x = store(x)
    return labels.standardize(x, labels.scaler_statistics(x, cols), cols)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Seeded 80/20 split keeping each label's share."""
    lab = store(labels.synthetic_labels(_processed(spark, data_dir)))
    return labels.stratified_split(lab, 0.2, seed)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-label weights balancing the classes on the training rows."""
    lab = store(labels.synthetic_labels(_processed(spark, data_dir)))
    return labels.balanced_class_weights(labels.stratified_split(lab))


def isolation_forest(spark: SparkSession, data_dir: str, trees: int = 200, seed: int = 42) -> DataFrame:
    """Anomaly decision per match from a forest fitted on all matches."""
    x = labels.prepare_features(_processed(spark, data_dir))
    cols = [c for c in x.columns if c != "match_id"]
    x = store(x)
    z = store(labels.standardize(x, labels.scaler_statistics(x, cols), cols))
    model = models.fit_isolation_forest(z, cols, trees=trees, seed=seed)
    scored = store(models.isolation_scores(z, model).select("match_id", "iso_s"))
    out, _ = models.isolation_decision(scored)
    return out.select("match_id", "iso_decision", "is_outlier")


def random_forest(spark: SparkSession, data_dir: str, trees: int = 200, seed: int = 42) -> DataFrame:
    """Forest probability of the suspicious class for every match."""
    frame, _, cols = training_frame(_training_rows(spark, data_dir), seed=seed)
    rf = models.fit_random_forest(frame.where(~F.col("is_test")), cols, trees=trees, seed=seed)
    return models.positive_probability(rf, models.assemble(frame, cols), "rf_proba").select(
        "match_id", "is_test", "rf_proba")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted ridge logistic probability of the suspicious class for every match."""
    frame, _, cols = training_frame(_training_rows(spark, data_dir))
    assembled = models.assemble(frame, cols)
    train = assembled.where(~F.col("is_test"))
    lr = models.fit_logistic_regression(train, train.agg(F.sum("weight")).first()[0])
    return models.positive_probability(lr, assembled, "lr_proba").select(
        "match_id", "is_test", "lr_proba")


def feature_importance(spark: SparkSession, data_dir: str, trees: int = 200, seed: int = 42) -> DataFrame:
    """Impurity importance of each league feature in the fitted forest."""
    frame, _, cols = training_frame(_training_rows(spark, data_dir), seed=seed)
    rf = models.fit_random_forest(frame.where(~F.col("is_test")), cols, trees=trees, seed=seed)
    imp = rf.featureImportances.toArray().tolist()
    present = dict(zip(cols, imp))
    rows = [(f, float(present.get(f, 0.0))) for f in LEAGUE_FEATURES]
    rows.sort(key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(rows)],
                                 "rank int, feature string, importance double")


SCORE_COLUMNS = ("match_id", "date", "home_team", "away_team", "integrity_score", "alert_level",
                 "iso_score", "rf_score", "lr_score", "season", "league_name")
CUP_SCORE_COLUMNS = ("match_id", "date", "season", "home_team", "away_team", "home_goals", "away_goals", "result",
                     "integrity_score", "alert_level", "iso_score", "rf_score", "lr_score")


def _log_run(spark: SparkSession, scores: DataFrame, fitted: FittedScorer | None = None, **parameters) -> None:
    """Log a run in ``run_metrics`` under a new id, the microseconds since 1970.

    A run that fitted the scorer also logs its fit metrics and feature importances, and
    its parameters in ``run_parameters``.
    """
    run_id = time.time_ns() // 1000
    metrics = run_metrics_rows(scores.withColumn("run_id", F.lit(run_id).cast("long")))
    if fitted:
        more = {k: v for k, v in fitted.metrics.items() if k != "total_matches"}
        if fitted.rf is not None:
            more |= {f"importance_{f}": v for f, v in zip(fitted.features, fitted.rf.featureImportances.toArray())}
        metrics = metrics.unionByName(spark.createDataFrame(
            [(run_id, k, float(v)) for k, v in more.items()], "run_id long, name string, value double"))
        parameters["features"] = ",".join(fitted.features)
        spark.createDataFrame([(run_id, k, str(v)) for k, v in parameters.items()],
                              "run_id long, name string, value string").write.mode("append").parquet(
            f"{output_root(spark)}/run_parameters")
    log_run_metrics(metrics, output_root(spark))


def fit_and_score(spark: SparkSession, processed: DataFrame, feed: str, features=LEAGUE_FEATURES, trees: int = 200,
                  seed: int = 42, model_path: str | None = None) -> tuple[FittedScorer, DataFrame]:
    """Fit and publish the scorer of a feed, score every match and log the run.

    Returns the scorer and the score table as written (``<feed>_scores``).
    """
    fitted, _ = fit_scorer(processed, features, trees, seed)
    path = model_path or fresh_path(spark, f"{feed}_scorer")
    fitted.save(path)
    publish(spark, output_root(spark), f"{feed}_scorer", path)
    scores = write_table(fitted.score(processed), output_root(spark), f"{feed}_scores")
    _log_run(spark, scores, fitted, feed=feed, trees=trees, seed=seed)
    return fitted, scores


def _scorer_input(processed: DataFrame, features) -> DataFrame:
    """The columns that fitting and scoring need."""
    wanted = dict.fromkeys([*DISPLAY_COLUMNS, *features, "total_flags", "total_goals"])
    return processed.select(*[c for c in wanted if c in processed.columns])


def train_and_score(spark: SparkSession, data_dir: str, trees: int = 200, seed: int = 42,
                    model_path: str | None = None) -> DataFrame:
    """Fit the league scorer, save it, score every match and write the score table."""
    processed = _processed(spark, data_dir)
    _, scores = fit_and_score(spark, processed, "league", trees=trees, seed=seed, model_path=model_path)
    return scores.select(*SCORE_COLUMNS)


def cup_scorer(spark: SparkSession, data_dir: str, trees: int = 200, seed: int = 42) -> DataFrame:
    """Fit a scorer on the cup's own features, save it apart and score every cup match."""
    processed = store(_scorer_input(processed_cup(spark, data_dir), CUP_FEATURES))
    _, scores = fit_and_score(spark, processed, "cup", CUP_FEATURES, trees, seed)
    return scores.select(*CUP_SCORE_COLUMNS)


def monthly_retrain(spark: SparkSession, data_dir: str, trees: int = 200, seed: int = 42) -> DataFrame:
    """Take in landed league files, reprocess, refit and rescore; returns the fit metrics.

    One row: matches, training and hold-out rows, the percentages of suspicious labels
    and anomalies, and each classifier's hold-out ROC area, precision, recall and F-score.
    """
    processed = league_feed(spark, data_dir, output_root(spark))
    fitted, _ = fit_and_score(spark, processed, "league", trees=trees, seed=seed)
    counts = ("total_matches", "train_samples", "test_samples")
    return spark.createDataFrame([tuple(fitted.metrics.values())], ", ".join(
        f"{name} {'long' if name in counts else 'double'}" for name in fitted.metrics))


def score_only(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score with a saved scorer (no refit); write the score table and run metrics.

    Takes the published league scorer unless ``model_path`` names another.  Fails with
    ``FileNotFoundError`` if there is none.
    """
    root = output_root(spark)
    fitted = FittedScorer.load(model_path or current_path(spark, root, "league_scorer"))
    scores = write_table(fitted.score(_processed(spark, data_dir, fitted.features)), root, "league_scores")
    _log_run(spark, scores)
    return scores.select(*SCORE_COLUMNS[:9])


def model_round_trip(spark: SparkSession, data_dir: str, trees: int = 200, seed: int = 42) -> DataFrame:
    """Fit, score, save, reload in a fresh session and score again."""
    rows_path = fresh_path(spark, "processed_league")
    _scorer_input(_processed(spark, data_dir), LEAGUE_FEATURES).write.parquet(rows_path)
    processed = spark.read.parquet(rows_path)
    scorer, _ = fit_scorer(processed, trees=trees, seed=seed)
    before = store(scorer.score(processed).select(
        "match_id", F.col("integrity_score").alias("integrity_score_before"),
        F.col("alert_level").alias("alert_level_before")))
    path = fresh_path(spark, "scorer")
    scorer.save(path)
    fresh = spark.newSession()
    reloaded = FittedScorer.read().session(fresh).load(path)
    after = reloaded.score(fresh.read.parquet(rows_path)).select(
        "match_id", F.col("integrity_score").alias("integrity_score_after"),
        F.col("alert_level").alias("alert_level_after"))
    return before.join(after, "match_id").select(
        "match_id", "integrity_score_before", "integrity_score_after",
        "alert_level_before", "alert_level_after")
