"""Jobs over vendor daily sales files: validation, stacking, the continuous
calendar and the checks and features computed on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.operators import calendar as cal
from turnstile.operators import features as feat
from turnstile.operators.common import enforce, materialize
from turnstile.operators.tickets import DAY_KEYS, EDITION_KEYS
from turnstile.plans.reference_sql import CALENDAR, COMBINED, lag0, roll0
from turnstile.sources.sinks import stored
from turnstile.sources.tables import Tables


def _combined(t: Tables) -> DataFrame:
    return cal.combine_daily_files(t.daily_sales_exports)


def _calendar(t: Tables) -> DataFrame:
    return cal.continuous_calendar(_combined(t), t.event_editions)


def edition_label_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per daily sales file: its edition labels and whether they match the edition in its name."""
    return cal.edition_label_report(Tables(spark, folder).daily_sales_exports)


def combine_ticket_years(spark: SparkSession, folder: str) -> DataFrame:
    """The stacked daily sales table of all accepted files.

    Writes the table, and beside it the rejected files and the unparseable dates per file.
    """
    t = Tables(spark, folder)
    stored(cal.rejected_files(t.daily_sales_exports), "daily-sales-rejected-files")
    stored(cal.unparseable_sale_dates(t.daily_sales_exports), "daily-sales-unparseable-dates")
    return stored(_combined(t), "daily-sales")


def continuous_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The gap-free daily sales calendar with event countdown and gap-fill flags.

    Writes it partitioned by edition. Fails when an edition's rows do not match its day span or an original line is lost.
    """
    t = Tables(spark, folder)
    combined = _combined(t)
    calendar = stored(cal.continuous_calendar(combined, t.event_editions), "sales-calendar", ["festival_year"])
    enforce(cal.continuity_report(calendar), what="calendar continuity")
    lost = cal.kept_lines(combined).join(calendar.where("was_original_ticket_row = 1"), DAY_KEYS, "left_anti")
    enforce(lost.select(*DAY_KEYS, F.lit(False).alias("passed")), what="original sales lines in the calendar")
    return calendar


def infer_event_start(spark: SparkSession, folder: str) -> DataFrame:
    """Each edition's event start as implied by its daily sales files."""
    return cal.infer_event_start(_combined(Tables(spark, folder)))


def edition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per edition of the continuous calendar: range, rows, tickets and event days."""
    return cal.edition_summary(_calendar(Tables(spark, folder)))


def missing_sale_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Dates inside each edition's sales range that no daily sales line carries."""
    return cal.missing_dates(_combined(Tables(spark, folder)))


def calendar_continuity(spark: SparkSession, folder: str) -> DataFrame:
    """Per edition: whether the continuous calendar has exactly one row per day; fails otherwise."""
    return enforce(materialize(cal.continuity_report(_calendar(Tables(spark, folder)))), what="calendar continuity")


def feature_stability(spark: SparkSession, folder: str) -> DataFrame:
    """How many values the edition-level calendar columns take within one edition (advisory)."""
    return cal.stability_report(_calendar(Tables(spark, folder)))


def sales_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket lags, prior sums and 3-vs-7 momentum on the continuous calendar."""
    return feat.sales_momentum(_calendar(Tables(spark, folder)))


def first_days_per_edition(spark: SparkSession, folder: str) -> DataFrame:
    """The first three days of every edition with their ticket history features."""
    m = feat.sales_momentum(_calendar(Tables(spark, folder)))
    w = Window.partitionBy(*EDITION_KEYS).orderBy("sale_date")
    return (m.withColumn("_n", F.row_number().over(w)).where("_n <= 3")
            .select(*EDITION_KEYS, "sale_date", "tickets_sold", "tickets_sold_lag_1",
                    "tickets_sold_roll_3_prior", "tickets_sold_roll_7_prior"))


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables (registered as views under their own
# names), written from what each job above returns; tests compare every job
# with its statement.

EDITION_LABEL_CHECK_SQL = """
SELECT source_ticket_file, try_cast(regexp_extract(source_ticket_file, '(\\d{4})\\.csv$', 1) AS INTEGER) AS expected_year,
       count(DISTINCT festival_year) AS labels, min(festival_year) AS min_year, max(festival_year) AS max_year,
       count(*) FILTER (WHERE festival_year IS NULL) AS null_labels,
       coalesce(count(DISTINCT festival_year) = 1 AND min(festival_year) = try_cast(regexp_extract(source_ticket_file, '(\\d{4})\\.csv$', 1) AS INTEGER), false) AS passed
FROM daily_sales_exports GROUP BY source_ticket_file"""

COMBINE_TICKET_YEARS_SQL = f"WITH {COMBINED} SELECT * FROM combined"

CONTINUOUS_CALENDAR_SQL = f"WITH {CALENDAR} SELECT * FROM cal"

INFER_EVENT_START_SQL = f"""
WITH {COMBINED},
flag AS (SELECT series_id, festival_year, min(CASE WHEN is_event_day = 1 THEN sale_date END) AS flagged FROM combined GROUP BY ALL),
implied AS (SELECT series_id, festival_year, CAST(sale_date + days_to_event AS DATE) AS d, count(*) AS n
            FROM combined WHERE days_to_event IS NOT NULL GROUP BY ALL),
best AS (SELECT series_id, festival_year, d FROM implied
         QUALIFY row_number() OVER (PARTITION BY series_id, festival_year ORDER BY n DESC, d) = 1)
SELECT f.series_id, f.festival_year, coalesce(f.flagged, b.d) AS event_start
FROM flag f LEFT JOIN best b USING (series_id, festival_year)"""

EDITION_SUMMARY_SQL = f"""
WITH {CALENDAR}
SELECT series_id, festival_year, min(sale_date) AS first_date, max(sale_date) AS last_date, count(*) AS total_rows,
       sum(was_original_ticket_row) AS original_rows, sum(is_added_calendar_day) AS added_rows,
       sum(tickets_sold) AS total_tickets, count(*) FILTER (WHERE is_event_day = 1) AS event_day_rows,
       CAST(festival_year = 2022 AS INTEGER) AS covid_cycle_flag
FROM cal GROUP BY series_id, festival_year"""

MISSING_SALE_DATES_SQL = f"""
WITH {COMBINED},
b AS (SELECT series_id, festival_year, min(sale_date) AS lo, max(sale_date) AS hi FROM combined GROUP BY ALL),
s AS (SELECT series_id, festival_year, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM b)
SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM combined c WHERE c.series_id = s.series_id
  AND c.festival_year = s.festival_year AND c.sale_date = s.missing_date)"""

CALENDAR_CONTINUITY_SQL = f"""
WITH {CALENDAR}
SELECT series_id, festival_year, count(*) AS row_count, count(DISTINCT sale_date) AS distinct_dates,
       CAST(max(sale_date) - min(sale_date) + 1 AS BIGINT) AS expected_rows,
       count(*) = count(DISTINCT sale_date) AND count(*) = max(sale_date) - min(sale_date) + 1 AS passed
FROM cal GROUP BY series_id, festival_year"""

FEATURE_STABILITY_SQL = f"""
WITH {CALENDAR},
per AS (SELECT series_id, festival_year,
          count(DISTINCT source_ticket_file) + max(CAST(source_ticket_file IS NULL AS INTEGER)) AS source_ticket_file,
          count(DISTINCT covid_cycle_flag) + max(CAST(covid_cycle_flag IS NULL AS INTEGER)) AS covid_cycle_flag
        FROM cal GROUP BY ALL),
long AS (UNPIVOT per ON source_ticket_file, covid_cycle_flag INTO NAME column_name VALUE n)
SELECT column_name, max(n) AS max_distinct, count(*) AS editions, count(*) FILTER (WHERE n > 1) AS unstable_editions
FROM long GROUP BY column_name"""

SALES_MOMENTUM_SQL = f"""
WITH {CALENDAR},
h AS (SELECT series_id, festival_year, sale_date, tickets_sold,
        {lag0('tickets_sold', 1)} AS tickets_sold_lag_1, {lag0('tickets_sold', 3)} AS tickets_sold_lag_3,
        {lag0('tickets_sold', 7)} AS tickets_sold_lag_7, {roll0('tickets_sold', 3)} AS tickets_sold_roll_3_prior,
        {roll0('tickets_sold', 7)} AS tickets_sold_roll_7_prior FROM cal)
SELECT *, CASE WHEN tickets_sold_roll_7_prior > 0 THEN tickets_sold_roll_3_prior / tickets_sold_roll_7_prior ELSE 0.0 END
          AS tickets_sold_momentum_3_vs_7 FROM h"""

FIRST_DAYS_PER_EDITION_SQL = f"""
WITH {CALENDAR},
h AS (SELECT series_id, festival_year, sale_date, tickets_sold, {lag0('tickets_sold', 1)} AS tickets_sold_lag_1,
        {roll0('tickets_sold', 3)} AS tickets_sold_roll_3_prior, {roll0('tickets_sold', 7)} AS tickets_sold_roll_7_prior FROM cal)
SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY series_id, festival_year ORDER BY sale_date) <= 3"""
