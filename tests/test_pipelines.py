"""The chained tables: one row per key, exactly the days of the calendar each
is built on, and the calendar's ticket totals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from turnstile.plans import calendar, forecast, pipelines, tickets
from turnstile.sources.tables import Tables

KEYS = ["series_id", "festival_year", "sale_date"]


def _same_days_and_tickets(table, base):
    assert table.count() == table.select(*KEYS).distinct().count() == base.count() > 0
    assert table.select(*KEYS).exceptAll(base.select(*KEYS)).count() == 0
    assert table.agg(F.sum("tickets_sold")).first()[0] == pytest.approx(base.agg(F.sum("tickets_sold")).first()[0])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_prediction_table_covers_the_padded_calendar(spark, request, which):
    folder = request.getfixturevalue(which)
    _same_days_and_tickets(pipelines.build_prediction_table(spark, folder), tickets.standardize_tickets(spark, folder))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_training_table_covers_the_continuous_calendar(spark, request, which):
    folder = request.getfixturevalue(which)
    steps = pipelines.training_steps(Tables(spark, folder))
    _same_days_and_tickets(steps.table, steps.calendar)
    own = calendar.continuous_calendar(spark, folder)
    assert own.select(*KEYS).exceptAll(steps.table.select(*KEYS)).count() == 0
    report = pipelines.preservation_report(steps).collect()
    assert len(report) == 4 and all(r.passed for r in report)


def test_summary_names_features_without_data(spark, small):
    table = pipelines.build_prediction_table(spark, small)
    model = {tuple(r[k] for k in KEYS): r for r in forecast.model_feature_table(spark, small).collect()}
    rows = table.select(*KEYS, *pipelines.SUMMARY_FEATURES).collect()
    for row in rows:
        same = model[tuple(row[k] for k in KEYS)]
        assert [float(row[c]) for c in pipelines.SUMMARY_FEATURES] == pytest.approx([float(same[c]) for c in pipelines.SUMMARY_FEATURES])
    for r in pipelines.prediction_summary(table).collect():
        edition = [x for x in rows if (x.series_id, x.festival_year) == (r.series_id, r.festival_year)]
        assert (r.rows, r.active_days + r.inactive_days) == (len(edition), len(edition))
        assert r.absent_model_features == [c for c in pipelines.SUMMARY_FEATURES if all(x[c] == 0 for x in edition)]
    assert table.agg(F.sum("marketing_link_clicks_known")).first()[0] > 0


def test_column_report_counts_null_as_a_value(spark):
    table = spark.createDataFrame([(1, 0.1), (1, 0.10000000001), (2, None)], "a int, b double")
    got = {tuple(r) for r in pipelines.column_report(table, ["a", "b"]).collect()}
    assert got == {("a", 0, 2, "INT"), ("b", 1, 2, "DOUBLE")}
