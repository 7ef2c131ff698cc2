"""Relief-model jobs: label, cap, split, fit, evaluate, explain, persist and score.

Two splits appear here. The training job uses the exact stratified 80/20
split of the capped model rows. The single-step queries use a fixed holdout
(complaint numbers divisible by five are test rows), so each learned state
and metric can be checked on its own.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from redress.functions.numbers import round_ratio
from redress.operators import features, metrics, sampling
from redress.operators.model import ReliefModel, fit_relief_model, fit_stored_rows, top_features
from redress.plans.cleaning import eligible_complaints
from redress.schema import CLOSED_RESPONSES, DEFAULT_MODEL_ROWS, FEATURES, LABEL, RANDOM_STATE
from redress.session import fresh_dir, stored
from redress.sources import exports
from redress.sources.store import write_version

MODEL_DESCRIPTION = "one-hot encoded categorical features + class-weighted logistic regression"
MODEL_PURPOSE = "forecast whether a closed complaint receives monetary or non-monetary relief"
POSITIVE_CLASS = "closed with monetary or non-monetary relief"
OPEN_RESPONSE = "In progress"
RELIEF_RESPONSES = [response for response, relief in CLOSED_RESPONSES.items() if relief]
#: Metrics need less exact coefficients than a model that is kept.
BACKTEST_TOLERANCE = 1e-8
#: So many quarters are backtested at a time; each holds its encoded training rows in memory or on disk.
BACKTESTS_AT_ONCE = 4


def _model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.label_relief(eligible_complaints(spark, data_dir))


def _holdout(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = features.holdout_by_id(_model_rows(spark, data_dir))
    return rows.filter(F.col("split") == "train").drop("split"), rows.filter(F.col("split") == "test").drop("split")


def company_share_scores(train: DataFrame, test: DataFrame) -> DataFrame:
    """Stand-in scores: each test row gets its company's training relief share.

    Companies without training rows get the overall training share; the
    prediction is 1 when the score is at least the overall share.
    """
    overall = train.select(F.avg(LABEL)).scalar()
    shares = train.filter(F.col("company").isNotNull()).groupBy("company").agg(F.avg(LABEL).alias("_share"))
    scored = test.join(shares, on="company", how="left").withColumn("score", F.coalesce(F.col("_share"), overall))
    return scored.withColumn("prediction", (F.col("score") >= overall).cast("int")).drop("_share")


def label_relief(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_rows(spark, data_dir)


def cap_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    capped = sampling.cap_rows(_model_rows(spark, data_dir), DEFAULT_MODEL_ROWS, RANDOM_STATE)
    return capped.select("complaint_id", LABEL)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.class_balance(_model_rows(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    capped = sampling.cap_rows(_model_rows(spark, data_dir), DEFAULT_MODEL_ROWS, RANDOM_STATE).checkpoint()
    return sampling.stratified_split(capped.select("complaint_id", LABEL), 0.2, RANDOM_STATE).select(
        "complaint_id", LABEL, "split"
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = _holdout(spark, data_dir)
    return features.fit_fill_values(train)


def encode_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = _holdout(spark, data_dir)
    fills = {r.feature: r.fill_value for r in features.fit_fill_values(train).collect()}
    used = [f for f in FEATURES if fills.get(f) is not None]
    return features.fit_vocabulary(features.fill_missing(train, fills), used).select(
        "feature", "value", "train_rows", "indicator"
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = _holdout(spark, data_dir)
    return features.class_weights(train)


def fit_relief_model_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the model fitted on the fixed holdout's training rows."""
    train, _ = _holdout(spark, data_dir)
    return fit_relief_model(train).coefficients()


def score_relief(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _holdout(spark, data_dir)
    return fit_relief_model(train).score(test).select("complaint_id", LABEL, "probability", "prediction")


def relief_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted model, reload it in a new session and score the test rows.

    The model rows are stored once for both sessions, so the cleaning behind them runs once.
    """
    root = fresh_dir(spark, "relief-model")
    rows = write_version(features.holdout_by_id(_model_rows(spark, data_dir)), f"{root}/rows")
    fit_relief_model(spark.read.parquet(rows).filter("split = 'train'")).save(f"{root}/model")
    other = spark.newSession()
    reloaded = ReliefModel.load(other, f"{root}/model")
    test = other.read.parquet(rows).filter("split = 'test'")
    return reloaded.score(test).select("complaint_id", "probability", "prediction")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _holdout(spark, data_dir)
    return metrics.binary_metrics(metrics.confusion(company_share_scores(train, test)))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _holdout(spark, data_dir)
    return metrics.roc_auc(company_share_scores(train, test), "score")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _holdout(spark, data_dir)
    return metrics.classification_report(metrics.confusion(company_share_scores(train, test)))


def top_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = _holdout(spark, data_dir)
    return top_features(fit_relief_model(train).coefficients())


def train_model(e: DataFrame, model_dir: str, output_dir: str, max_rows: int | None = DEFAULT_MODEL_ROWS,
                seed: int = RANDOM_STATE) -> DataFrame:
    """Whole training job over an analysis table; returns the one-row metrics record.

    Writes the model folder, the metrics record (JSON), the classification
    report (CSV) and the 30 top features (CSV). The model rows, the capped
    rows, the split and the test scores are each checkpointed once, so the
    cleaning behind them runs a single time.
    """
    spark = e.sparkSession
    rows = features.label_relief(e).checkpoint()
    features.require_two_classes(rows)
    capped = sampling.cap_rows(rows, max_rows, seed).checkpoint()
    split = sampling.stratified_split(capped, 0.2, seed).checkpoint()
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").drop("split")
    model = fit_relief_model(train)
    model.save(model_dir)
    scored = model.score(test).checkpoint()
    counts = metrics.confusion(scored)
    summary = metrics.binary_metrics(counts).select(
        F.lit(MODEL_DESCRIPTION).alias("model"),
        F.lit(MODEL_PURPOSE).alias("purpose"),
        train.select(F.count(F.lit(1))).scalar().alias("training_rows"),
        test.select(F.count(F.lit(1))).scalar().alias("test_rows"),
        F.lit(2).alias("classes"),
        F.lit(POSITIVE_CLASS).alias("positive_class"),
        features.class_balance(capped).select("positive_rate").scalar().alias("positive_rate"),
        "accuracy",
        "precision",
        "recall",
        "f1",
        metrics.roc_auc(scored, "probability").select("roc_auc").scalar().alias("roc_auc"),
        F.lit(seed).alias("random_state"),
    )
    exports.write_summary_json(summary, f"{output_dir}/model_metrics")
    report = metrics.classification_report(counts)
    write_version(report.coalesce(1), f"{output_dir}/classification_report", "csv", options=exports.CSV_OPTIONS)
    top = top_features(model.coefficients())
    exports.write_report_csv(top, f"{output_dir}/top_model_features", [F.col("direction").desc(), "rank"])
    return summary


def train_relief_model(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "training")
    return train_model(eligible_complaints(spark, data_dir), f"{root}/model", f"{root}/outputs")


def score_open(e: DataFrame, model: ReliefModel) -> DataFrame:
    """Probability of relief for complaints still in progress."""
    open_rows = e.filter(F.col("company_response") == OPEN_RESPONSE)
    prepared = features.label_relief(
        open_rows.withColumn("company_response", F.lit("Closed with explanation"))
    ).drop(LABEL)
    return model.score(prepared).select("complaint_id", "probability", "prediction")


def score_open_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the relief model, then score the open complaints and store the scores."""
    root = fresh_dir(spark, "open-scores")
    e = eligible_complaints(spark, data_dir)
    train_model(e, f"{root}/model", f"{root}/outputs")
    return spark.read.parquet(write_version(score_open(e, ReliefModel.load(spark, f"{root}/model")), f"{root}/scores"))


def relief_workload_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each company's open complaints are likely to end in relief, beside its past relief rate.

    The class weights that balance the training also raise the probability of
    relief, so the training rows' real odds are put back first.
    """
    e = eligible_complaints(spark, data_dir)
    train = features.holdout_by_id(features.label_relief(e)).filter(F.col("split") == "train").drop("split").checkpoint()
    sizes = {r[LABEL]: r["count"] for r in train.groupBy(LABEL).count().collect()}
    filed = F.col("company").alias("filed_company")
    scored = fit_relief_model(train).score(features.intake_features(e.filter(F.col("company_response") == OPEN_RESPONSE), filed))
    likely, unlikely = F.col("probability") * sizes[1], (1 - F.col("probability")) * sizes[0]
    forecast = scored.groupBy(F.col("filed_company").alias("company")).agg(
        F.count(F.lit(1)).alias("open_complaints"), F.sum(likely / (likely + unlikely)).alias("expected_relief")
    )
    closed = e.filter(F.col("company_response").isin(list(CLOSED_RESPONSES)))
    past = closed.groupBy("company").agg(F.avg(F.col("company_response").isin(RELIEF_RESPONSES).cast("int")).alias("past_relief_rate"))
    return forecast.join(past, "company", "left")


def backtest_quarters(rows: DataFrame) -> DataFrame:
    """Train on the model rows before each calendar quarter, test on those of the quarter; one row of metrics each.

    ``rows`` has the intake features, ``received_relief`` and ``date_received``.
    Quarters whose past holds one outcome only are left out. Each quarter needs
    a model of its own. Training is many short jobs one after the other, so
    several quarters are trained side by side.
    """
    rows = stored(rows.withColumn("quarter", F.trunc("date_received", "quarter")).drop("date_received"), "backtest-rows")
    sizes = rows.groupBy("quarter").agg(F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("relieved")).orderBy("quarter").collect()
    tested, n, relieved = [], 0, 0
    for size in sizes:
        if 0 < relieved < n:
            tested.append((size, n))
        n, relieved = n + size.n, relieved + size.relieved

    def backtest(quarter: tuple[Row, int]) -> tuple:
        size, training_rows = quarter
        model = fit_stored_rows(rows.filter(F.col("quarter") < F.lit(size.quarter)).drop("quarter"), tol=BACKTEST_TOLERANCE)
        scored = model.score(rows.filter(F.col("quarter") == F.lit(size.quarter)))
        scored = stored(scored.select(LABEL, "prediction", F.round("probability", 3).alias("probability")), "backtest")
        figures = metrics.binary_metrics(metrics.confusion(scored)).first()
        return size.quarter, training_rows, size.n, size.relieved, *figures, *metrics.roc_auc(scored, "probability").first()

    with ThreadPool(BACKTESTS_AT_ONCE) as pool:
        # The largest trainings start first, so that none is left alone at the end.
        found = pool.map(inheritable_thread_target(rows.sparkSession)(backtest), tested[::-1], chunksize=1)
    schema = "quarter date, training_rows long, test_rows long, relieved long, accuracy double, precision double, recall double, f1 double, roc_auc double"
    rate = round_ratio(F.col("relieved"), F.col("test_rows"), 4).alias("positive_rate")
    return rows.sparkSession.createDataFrame(found, schema).select(
        "quarter", "training_rows", "test_rows", rate, "accuracy", "precision", "recall", "f1", "roc_auc"
    )


def backtest_relief_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the relief model would have done in every past quarter, had it known only what came before."""
    e = eligible_complaints(spark, data_dir)
    return backtest_quarters(features.label_relief(e, "date_received"))
