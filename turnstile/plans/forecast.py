"""Jobs that assemble the model table, export it, and train, validate and
compare the daily ticket-sales forecaster.

The model table is small next to the raw inputs (one row per series, edition and day), so the
learning jobs compute it once. All folds or settings of a job grow their trees together.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.operators import forecast as fc
from turnstile.operators import model_table as mt
from turnstile.operators import social as so
from turnstile.operators.boosting import BoostedTrees, BoostingSettings, Fit, boost
from turnstile.operators.calendar import combine_daily_files, kept_lines, rejected_files
from turnstile.operators.common import CheckFailed, materialize
from turnstile.operators.tickets import DAY_KEYS, clean_transactions, padded_ticket_calendar, untyped_calendar
from turnstile.plans.reference_sql import MODEL, NAIVE_FOLDS, naive_metrics_sql
from turnstile.session import scratch_path
from turnstile.sources.sinks import read_delimited, stored, write_delimited
from turnstile.sources.tables import Tables

TRAIN_EDITIONS = [2022, 2023, 2024]
STOP_EDITION = 2025
VALIDATION_EDITIONS = [2022, 2023, 2024, 2025]
TEST_EDITION = 2026
# The feature that every candidate subset keeps.
SEARCH_BASE_FEATURES = ["days_since_sales_open"]


def _padded(t: Tables) -> DataFrame:
    return padded_ticket_calendar(clean_transactions(t.ticket_txns, t.event_editions), t.event_editions)


def _marketing(t: Tables) -> DataFrame:
    return mt.daily_marketing_local(so.clean_instagram_posts(t.ig_posts), so.clean_facebook_posts(t.fb_posts))


def _model_table(t: Tables) -> DataFrame:
    return mt.model_feature_table(_padded(t), _marketing(t), t.event_editions)


def model_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Target and every baseline and final model feature per padded ticket calendar day.

    Writes the table partitioned by edition, and beside it how many days lack posts and so have marketing features of 0.
    """
    t = Tables(spark, folder)
    padded, marketing = materialize(_padded(t)), materialize(_marketing(t))
    stored(mt.zero_filled_report(padded, marketing), "model-features-zero-filled")
    return stored(mt.model_feature_table(padded, marketing, t.event_editions), "model-features", ["festival_year"])


def export_model_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the model table, computed once, as delimited text into a new folder and return the rows read back."""
    table = materialize(_model_table(Tables(spark, folder)))
    out = table.withColumn("sale_date", F.date_format("sale_date", "yyyy-MM-dd"))
    out = out.select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) if c not in DAY_KEYS else F.col(c) for c in out.columns])
    path = scratch_path(spark, "model-table-export") + "/csv"
    write_delimited(out, path, mt.EXPORT_HEADER_NAMES)
    schema = T.StructType([T.StructField(mt.EXPORT_HEADER_NAMES.get(f.name, f.name), f.dataType, True)
                           for f in out.schema.fields])
    back = read_delimited(spark, path, schema, sep=",")
    back = back.select(*[F.col(mt.EXPORT_HEADER_NAMES.get(c, c)).alias(c) for c in out.columns])
    written, read = out.count(), back.count()
    if written != read:
        raise CheckFailed(f"model table export wrote {written} rows but read back {read}")
    return back


def _naive_scored(t: Tables) -> DataFrame:
    m = _model_table(t)
    return m.select("festival_year", F.col("tickets_sold").alias("actual"), F.col("sales_lag_1").alias("prediction"))


def naive_forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """MAE, RMSE and R² of the previous-day forecast on the training and test editions."""
    scored = _naive_scored(Tables(spark, folder)).withColumn(
        "split", fc.split_label(F.col("festival_year"), fc.TRAIN_EDITIONS, fc.TEST_EDITION)).where(F.col("split").isNotNull())
    return fc.regression_metrics(scored, ["split"]).select("split", "rows", "mae", "rmse", "r2")


def _naive_folds(t: Tables) -> DataFrame:
    scored = _naive_scored(t).where(F.col("festival_year").isin(*VALIDATION_EDITIONS))
    return fc.regression_metrics(scored, [F.col("festival_year").alias("held_out_edition")]).select(
        "held_out_edition", "rows", "mae", "rmse", "r2")


def naive_edition_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Previous-day forecast metrics on each validation edition separately."""
    return _naive_folds(Tables(spark, folder))


def cv_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population deviation of the per-edition previous-day forecast metrics."""
    return fc.cv_summary(_naive_folds(Tables(spark, folder)))


# ------------------------------------------------------------------ learning

SETTINGS = BoostingSettings()
STOPPED = Fit("forecaster", tuple(TRAIN_EDITIONS), tuple(mt.FINAL_FEATURES), stop=STOP_EDITION)


def _learning_rows(t: Tables) -> DataFrame:
    """The model table, computed once."""
    return materialize(_model_table(t))


def _edition(rows: DataFrame, *years: int) -> DataFrame:
    return rows.where(F.col("festival_year").isin(*years))


def _predicted(model: BoostedTrees, rows: DataFrame) -> DataFrame:
    """Actual and predicted tickets per key row; predictions are not clipped."""
    return model.predict(rows).select(*DAY_KEYS, F.col("tickets_sold").cast("double").alias("actual"), "prediction")


def _save_model(spark: SparkSession, model: BoostedTrees, name: str) -> str:
    """Save a model, with its features and trees, in a new folder and return the folder."""
    path = f"{scratch_path(spark, name)}/model"
    model.save(spark, path)
    return path


def train_forecaster(spark: SparkSession, folder: str) -> DataFrame:
    """Train on editions 2022-2024 with early stopping on 2025; return the 2025 predictions. The model is saved."""
    rows = _learning_rows(Tables(spark, folder))
    model = boost(rows, [STOPPED], SETTINGS)["forecaster"]
    _save_model(spark, model, "forecaster")
    return _predicted(model, _edition(rows, STOP_EDITION)).withColumn("best_iteration", F.lit(len(model.trees)).cast("int"))


def _fold_models(rows: DataFrame) -> dict[int, BoostedTrees]:
    """One model per validation edition, trained on the others and stopped on it; all grow together."""
    present = {r[0] for r in rows.select("festival_year").distinct().collect()}
    folds = [e for e in VALIDATION_EDITIONS if e in present]
    if len(folds) < 2:
        raise CheckFailed(f"leave-one-edition-out needs at least two validation editions, found {folds}")
    return boost(rows, [Fit(e, tuple(o for o in folds if o != e), tuple(mt.FINAL_FEATURES), stop=e) for e in folds], SETTINGS)


def leave_one_edition_out(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out each validation edition in turn, train on all others, stop and score on it.

    Every fold's daily predictions with their errors, and the mean and deviation of each metric, are written as tables.
    """
    rows = _learning_rows(Tables(spark, folder))
    scored = None
    for held_out, model in _fold_models(rows).items():
        fold = _predicted(model, _edition(rows, held_out)).withColumn("best_iteration", F.lit(len(model.trees)).cast("int"))
        scored = fold if scored is None else scored.unionByName(fold)
    error = F.col("actual") - F.col("prediction")
    scored = stored(scored.withColumns({"error": error, "abs_error": F.abs(error)}), "fold-predictions")
    metrics = fc.regression_metrics(scored, [F.col("festival_year").alias("held_out_edition"), "best_iteration"]).select(
        "held_out_edition", "rows", "mae", "rmse", "r2", "best_iteration")
    stored(fc.cv_summary(metrics), "fold-summary")
    return metrics


def _refitted(rows: DataFrame) -> BoostedTrees:
    """The model of all validation editions with the cross-validated tree count, saved and loaded again."""
    folds = _fold_models(rows)
    trees = max(1, round(sum(len(m.trees) for m in folds.values()) / len(folds)))
    model = boost(rows, [Fit("refit", tuple(folds), tuple(mt.FINAL_FEATURES), trees=trees)], SETTINGS)["refit"]
    spark = rows.sparkSession
    return BoostedTrees.load(spark, _save_model(spark, model, "forecaster-refit"))


def refit_and_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Refit on all validation editions with the cross-validated tree count; forecast the test edition. The model is saved."""
    rows = _learning_rows(Tables(spark, folder))
    return _predicted(_refitted(rows), _edition(rows, TEST_EDITION))


def forecast_partner_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast every day of the partner shops' sales files with the saved forecaster. Rejected files are written as a report."""
    t = Tables(spark, folder)
    stored(rejected_files(t.partner_daily_sales), "partner-sales-rejected-files")
    days = untyped_calendar(kept_lines(combine_daily_files(t.partner_daily_sales)), t.event_editions)
    table = mt.model_feature_table(days, _marketing(t), t.event_editions)
    return _predicted(_refitted(_learning_rows(t)), table).withColumn("error", F.col("actual") - F.col("prediction"))


def forecast_until_event(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the test editions' last thirty days at once from the sales before them, with the total to be expected."""
    t = Tables(spark, folder)
    padded = materialize(_padded(t))
    rows = materialize(mt.model_feature_table(padded, _marketing(t), t.event_editions))
    model = _refitted(rows)
    days = _edition(rows, TEST_EDITION).join(padded.select(*DAY_KEYS, "full_weekend", "days_to_event"), DAY_KEYS)
    return fc.forecast_ahead(days, model.features, model)


def _compared(rows: DataFrame, fits: list[Fit], name: str) -> DataFrame:
    """Scores of several fits on the test edition, one row per fit."""
    scored = None
    for fit, model in boost(rows, fits, SETTINGS).items():
        own = _predicted(model, _edition(rows, TEST_EDITION)).withColumns(
            {name: F.lit(fit), "features": F.lit(len(model.features)), "best_iteration": F.lit(len(model.trees))})
        scored = own if scored is None else scored.unionByName(own)
    return fc.regression_metrics(scored, [name, "features", "best_iteration"]).withColumnRenamed("rows", "test_rows")


def compare_feature_sets(spark: SparkSession, folder: str) -> DataFrame:
    """The eight-feature sales-history baseline against the twelve-feature final model on the test edition."""
    fits = [replace(STOPPED, name=name, features=tuple(features)) for name, features in (("baseline", mt.BASELINE_FEATURES), ("final", mt.FINAL_FEATURES))]
    return _compared(_learning_rows(Tables(spark, folder)), fits, "feature_set").select(
        "feature_set", "features", "test_rows", "mae", "rmse", "r2", "best_iteration")


def forecaster_validation_curve(spark: SparkSession, folder: str) -> DataFrame:
    """The stopping edition's mean absolute error after each tree of the forecaster, and the chosen tree count."""
    model = boost(_learning_rows(Tables(spark, folder)), [STOPPED], SETTINGS)["forecaster"]
    return spark.createDataFrame([(n, e, n == len(model.trees)) for n, e in enumerate(model.errors, 1)], "trees int, mae double, is_best boolean")


def compare_target_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasters trained on tickets and on the logarithm of tickets, both scored in tickets on the test edition."""
    fits = [replace(STOPPED, name=name, log_target=name == "log") for name in ("normal", "log")]
    return _compared(_learning_rows(Tables(spark, folder)), fits, "target_mode").select(
        "target_mode", "test_rows", "mae", "rmse", "r2", "best_iteration")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Final features ranked by mean importance over the cross-validation fold models."""
    folds = _fold_models(_learning_rows(Tables(spark, folder)))
    rows = [(held_out, f, v) for held_out, model in folds.items() for f, v in zip(model.features, model.feature_importances)]
    per_fold = spark.createDataFrame(rows, "held_out_edition int, feature string, importance double")
    agg = per_fold.groupBy("feature").agg(F.avg("importance").alias("mean_importance"),
                                          F.stddev_pop("importance").alias("std_importance"))
    ranked = agg.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("mean_importance").desc(), "feature")))
    return ranked.select("feature", "mean_importance", "std_importance", F.col("rank").cast("int"))


def feature_subset_search(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate the base feature plus every subset of the other final features, by least squares.

    One row per subset with its mean scores over the held-out editions; the lowest mean MAE
    wins, the smaller subset on ties. Two passes over the rows serve all subsets.
    """
    table = materialize(_model_table(Tables(spark, folder)))
    return fc.subset_scores(table, SEARCH_BASE_FEATURES, [f for f in mt.FINAL_FEATURES if f not in SEARCH_BASE_FEATURES], "tickets_sold",
                            VALIDATION_EDITIONS)


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables (registered as views under their own
# names), written from what each job above returns; tests compare every job
# with its statement.

MODEL_FEATURE_TABLE_SQL = f"WITH {MODEL} SELECT * FROM model"

EXPORT_MODEL_TABLE_SQL = f"WITH {MODEL} SELECT * REPLACE (strftime(sale_date, '%Y-%m-%d') AS sale_date) FROM model"

NAIVE_FORECAST_METRICS_SQL = f"""WITH {MODEL}, s AS (SELECT *, CASE WHEN festival_year IN (2022, 2023, 2024, 2025) THEN 'train'
  WHEN festival_year = 2026 THEN 'test' END AS split FROM model),
model2 AS (SELECT * FROM s WHERE split IS NOT NULL)
{naive_metrics_sql('split', 'split', 'true').replace('FROM model WHERE', 'FROM model2 WHERE')}"""

NAIVE_EDITION_CV_SQL = f"WITH {NAIVE_FOLDS} SELECT * FROM folds"

CV_SUMMARY_SQL = f"""WITH {NAIVE_FOLDS}
SELECT metric, count(*) AS folds, avg(v) AS mean, stddev_pop(v) AS std FROM (
  SELECT 'mae' AS metric, mae AS v FROM folds UNION ALL SELECT 'rmse', rmse FROM folds UNION ALL SELECT 'r2', r2 FROM folds)
GROUP BY metric"""
