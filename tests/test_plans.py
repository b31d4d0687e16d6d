"""Plan shape: scans are pruned, deduplication limits rows per key before the
shuffle, and no Python function runs outside the fuzzy genre fallback."""

from __future__ import annotations

from turnstile.plans import captions, forecast, marketing, tickets


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, small):
    text = plan(tickets.daily_ticket_sales(spark, small))
    assert "ReadSchema: struct<txn_id:bigint,series_id:bigint,festival_year:int,created:string" in text
    assert "order_ref" not in text
    text = plan(tickets.parse_ticket_quantities(spark, small))
    assert "ReadSchema: struct<quantity:string>" in text


def test_no_python_functions_in_main_jobs(spark, small):
    for df in [tickets.standardize_tickets(spark, small), marketing.unified_marketing_daily(spark, small),
               captions.score_posts_by_phrase(spark, small), forecast.model_feature_table(spark, small)]:
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_sales_lift_is_an_equi_join(spark, small):
    text = plan(captions.post_sales_lift(spark, small))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
