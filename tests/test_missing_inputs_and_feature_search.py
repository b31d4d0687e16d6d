"""Editions and files that lack something, and the feature search against direct fits."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from turnstile.operators import calendar
from turnstile.operators.common import CheckFailed
from turnstile.plans import forecast as forecast_jobs
from turnstile.plans import tickets


def test_an_edition_without_a_date_has_no_countdown(spark):
    days = spark.createDataFrame([(1, 2022, dt.date(2022, 5, 1)), (2, 2022, dt.date(2022, 5, 1))], "series_id long, festival_year int, sale_date date")
    editions = spark.createDataFrame([(1, 2022, dt.date(2022, 5, 3), [dt.date(2022, 5, 3)])],
                                     "series_id long, festival_year int, festival_date date, event_days array<date>")
    got = {r.series_id: (r.days_to_event, r.is_event_day) for r in calendar.event_countdown(days, editions).collect()}
    assert got == {1: (2, 0), 2: (None, 0)}


def test_transactions_without_purchase_times_stop_the_job(spark, small, tmp_path):
    spark.read.parquet(f"{small}/ticket_txns.parquet").drop("created").limit(5).write.parquet(f"{tmp_path}/ticket_txns.parquet")
    with pytest.raises(CheckFailed, match="created"):
        tickets.standardize_tickets(spark, str(tmp_path))


def test_the_search_tries_every_subset(spark, small):
    board = forecast_jobs.feature_subset_search(spark, small)
    assert board.count() == 2048 and board.where("selected").count() == 1
