"""Jobs over ticket transactions: the clean ticket table, its quarantine,
daily sales, the padded ticket calendar and the features computed on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions.parsing import local_date, parse_instant, parse_locale_number, utc_date
from turnstile.functions.rules import ticket_type
from turnstile.operators import calendar as cal
from turnstile.operators import features as feat
from turnstile.operators import tickets as tk
from turnstile.operators.common import enforce, fill_gaps, history_columns, materialize
from turnstile.plans.reference_sql import (
    CHOSEN_TXNS, CLEAN_TXNS, count_sql, DAILY, EDITIONS, HISTORY_COLUMNS, instant_sql, lag0, local_date_sql,
    PADDED, PIVOT, roll0, SALES_HISTORY, TICKET_TYPE_NAMES, ticket_type_sql)
from turnstile.sources.sinks import stored
from turnstile.sources.tables import Tables

DAY_KEYS = tk.DAY_KEYS
EDITION_KEYS = tk.EDITION_KEYS


def _clean(t: Tables) -> DataFrame:
    return tk.clean_transactions(t.ticket_txns, t.event_editions)


def ingest_ticket_txns(spark: SparkSession, folder: str) -> DataFrame:
    """The clean ticket table: one row per readable transaction, with local sale date, count and type. It is written by edition."""
    return stored(_clean(Tables(spark, folder)), "tickets", ["festival_year"])


def ticket_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions kept out of the clean table because their purchase time is missing or unreadable."""
    return tk.quarantined_transactions(Tables(spark, folder).ticket_txns)


def parse_ticket_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw quantity text with the count it is read as."""
    q = Tables(spark, folder).ticket_txns.select("quantity").distinct()
    return q.select("quantity", parse_locale_number("quantity").alias("ticket_count"))


def derive_sale_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw purchase-time text with its instant, Amsterdam date and UTC date."""
    c = Tables(spark, folder).ticket_txns.select("created").where(F.col("created").isNotNull()).distinct()
    parsed = c.withColumn("created_at", parse_instant("created"))
    return parsed.select("created", "created_at", local_date("created_at", tk.DEFAULT_TZ).alias("local_date"),
                         utc_date("created_at").alias("utc_date"))


def classify_ticket_types(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct product name with its ticket type."""
    names = Tables(spark, folder).ticket_txns.select("product_name").distinct()
    return names.select("product_name", ticket_type("product_name").alias("ticket_type"))


def daily_ticket_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets sold per series, edition and local sale day."""
    return tk.daily_sales(_clean(Tables(spark, folder)))


def ticket_type_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets per series, edition and local day, in total and per ticket type."""
    return tk.ticket_type_pivot(_clean(Tables(spark, folder)))


def daily_sales_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """For every day between an edition's first and last sale: tickets sold,
    the day before, and over the previous seven days."""
    daily = tk.daily_sales(_clean(Tables(spark, folder)))
    dense = fill_gaps(daily, EDITION_KEYS, "sale_date", ["tickets_sold"])
    specs = [("tickets_prev_day", "lag", "tickets_sold", 1), ("tickets_prev_7_days", "roll", "tickets_sold", 7)]
    return dense.select(*DAY_KEYS, "tickets_sold", *history_columns(EDITION_KEYS, "sale_date", specs))


def _padded(t: Tables) -> DataFrame:
    return tk.padded_ticket_calendar(_clean(t), t.event_editions)


def standardize_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free daily ticket calendar per edition ending on the event start, with counts per type.

    Fails when the transactions' files lack the purchase time or the count column.
    """
    t = Tables(spark, folder)
    t.require("ticket_txns", ["created", "quantity"])
    return _padded(t)


def sales_pace_vs_previous_edition(spark: SparkSession, folder: str) -> DataFrame:
    """Each edition's cumulative sales against the previous edition's at the same number of days before the event."""
    return feat.sales_pace(materialize(_padded(Tables(spark, folder))))


def date_gap_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How often each gap between consecutive sale days of an edition occurs."""
    return cal.date_gap_histogram(tk.daily_sales(_clean(Tables(spark, folder))))


def event_countdown(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales with days to the event and an event-day flag."""
    t = Tables(spark, folder)
    return cal.event_countdown(tk.daily_sales(_clean(t)), t.event_editions)


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Month, weekday, ISO week and weekend flag of each padded calendar day."""
    return feat.calendar_features(_padded(Tables(spark, folder)))


def offer_expiry_countdown(spark: SparkSession, folder: str) -> DataFrame:
    """Days until each edition's ambassador offer expires, on the padded calendar."""
    t = Tables(spark, folder)
    return feat.offer_expiry_countdown(_padded(t), t.event_editions)


def days_since_sales_open(spark: SparkSession, folder: str) -> DataFrame:
    """Sales opening date and days since it, on the padded calendar."""
    return feat.days_since_sales_open(_padded(Tables(spark, folder)))


def sales_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Lagged, rolling and cumulative prior ticket sales on the padded calendar."""
    return feat.sales_history(_padded(Tables(spark, folder)))


def sales_history_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """What was known of the prior sales when each day began, and how many tickets were not reported yet."""
    t = Tables(spark, folder)
    loads = materialize(feat.sales_by_load_day(_clean(t), t.event_editions))
    return feat.sales_history_as_known(tk.padded_ticket_calendar(loads, t.event_editions), loads)


def ticket_type_history(spark: SparkSession, folder: str) -> DataFrame:
    """Previous-day and prior 3- and 7-day sums per ticket type on the padded calendar."""
    return feat.ticket_type_history(_padded(Tables(spark, folder)))


def leakage_report(history: DataFrame, feature_columns) -> DataFrame:
    """Per edition: the history columns that are not 0 on its first day."""
    w_first = F.min("sale_date").over(Window.partitionBy(*EDITION_KEYS))
    first = history.withColumn("first_date", w_first).where(F.col("sale_date") == F.col("first_date"))
    leaked = F.filter(F.array(*[F.when(F.col(c) != 0, F.lit(c)) for c in feature_columns]), lambda x: x.isNotNull())
    return first.select(*EDITION_KEYS, "first_date", leaked.alias("leaked_columns")).withColumn(
        "passed", F.size("leaked_columns") == 0)


def leakage_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that no history feature carries a value on the first day of an edition; fail if one does."""
    hist = feat.sales_history(_padded(Tables(spark, folder)))
    cols = [name for name, *_ in feat.sales_history_specs()]
    return enforce(materialize(leakage_report(hist, cols)), what="leakage check")


def reconcile_ticket_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket totals per edition across clean transactions, daily sales and the padded calendar."""
    t = Tables(spark, folder)
    clean = _clean(t)
    ed = tk.editions_table(t.event_editions).select(*EDITION_KEYS, "festival_date")
    txn = (clean.join(ed, EDITION_KEYS, "left")
           .groupBy(*EDITION_KEYS)
           .agg(F.sum("ticket_count").alias("txn_tickets"),
                F.coalesce(F.sum(F.when(F.col("sale_date") > F.col("festival_date"), F.col("ticket_count"))),
                           F.lit(0.0)).alias("after_event_tickets")))
    daily = tk.daily_sales(clean).groupBy(*EDITION_KEYS).agg(F.sum("tickets_sold").alias("daily_tickets"))
    padded = (tk.padded_ticket_calendar(clean, t.event_editions)
              .groupBy(*EDITION_KEYS).agg(F.sum("tickets_sold").alias("calendar_tickets")))
    out = (txn.join(daily, EDITION_KEYS, "left").join(padded, EDITION_KEYS, "left")
           .select(*EDITION_KEYS, "txn_tickets", F.coalesce("daily_tickets", F.lit(0.0)).alias("daily_tickets"),
                   F.coalesce("calendar_tickets", F.lit(0.0)).alias("calendar_tickets"), "after_event_tickets"))
    out = out.withColumn("passed", (F.abs(F.col("txn_tickets") - F.col("daily_tickets")) <= 1e-4)
                         & (F.abs(F.col("daily_tickets") - F.col("calendar_tickets")
                                  - F.col("after_event_tickets")) <= 1e-4))
    return enforce(materialize(out), what="ticket reconciliation")


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables (registered as views under their own
# names), written from what each job above returns; tests compare every job
# with its statement.

PARSE_TICKET_QUANTITIES_SQL = f"""
SELECT quantity, {count_sql('quantity')} AS ticket_count FROM (SELECT DISTINCT quantity FROM ticket_txns)"""

DERIVE_SALE_DATES_SQL = f"""
WITH p AS (SELECT created, {instant_sql('created')} AS created_at
           FROM (SELECT DISTINCT created FROM ticket_txns WHERE created IS NOT NULL))
SELECT created, created_at, {local_date_sql('created_at', "'Europe/Amsterdam'")} AS local_date,
       CAST(created_at AS DATE) AS utc_date FROM p"""

CLASSIFY_TICKET_TYPES_SQL = f"""
SELECT product_name, {ticket_type_sql('product_name')} AS ticket_type FROM (SELECT DISTINCT product_name FROM ticket_txns)"""

INGEST_TICKET_TXNS_SQL = f"WITH {CLEAN_TXNS} SELECT * FROM clean"

TICKET_QUARANTINE_SQL = f"""
WITH {CHOSEN_TXNS}
SELECT txn_id, series_id, festival_year, created, quantity, product_name, source_file,
       CASE WHEN created IS NULL THEN 'missing' ELSE 'unparseable' END AS reason
FROM chosen WHERE created_at IS NULL"""

DAILY_TICKET_SALES_SQL = f"WITH {DAILY} SELECT * FROM daily"

TICKET_TYPE_PIVOT_SQL = f"WITH {PIVOT} SELECT * FROM ticket_pivot"

DAILY_SALES_SNAPSHOT_SQL = f"""
WITH {DAILY},
b AS (SELECT series_id, festival_year, min(sale_date) AS lo, max(sale_date) AS hi FROM daily GROUP BY ALL),
s AS (SELECT series_id, festival_year, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS sale_date FROM b),
d AS (SELECT s.*, coalesce(daily.tickets_sold, 0.0) AS tickets_sold FROM s LEFT JOIN daily USING (series_id, festival_year, sale_date))
SELECT series_id, festival_year, sale_date, tickets_sold,
       {lag0('tickets_sold', 1)} AS tickets_prev_day, {roll0('tickets_sold', 7)} AS tickets_prev_7_days FROM d"""

STANDARDIZE_TICKETS_SQL = f"WITH {PADDED} SELECT * FROM padded"

SALES_PACE_VS_PREVIOUS_EDITION_SQL = f"""
WITH {PADDED},
c AS (SELECT *, sum(tickets_sold) OVER (PARTITION BY series_id, festival_year ORDER BY sale_date) AS total FROM padded),
j AS (SELECT c.*, (SELECT max(o.festival_year) FROM padded o WHERE o.series_id = c.series_id AND o.festival_year < c.festival_year) AS prev FROM c),
k AS (SELECT j.*, CASE WHEN prev IS NOT NULL THEN coalesce(b.total, 0.0) END AS prev_total
      FROM j LEFT JOIN c b ON b.series_id = j.series_id AND b.festival_year = j.prev AND b.days_to_event = j.days_to_event)
SELECT series_id, festival_year, sale_date, days_to_event, total AS cumulative_tickets, prev AS previous_edition,
       prev_total AS previous_cumulative, CASE WHEN prev_total > 0 THEN total / prev_total END AS pace_ratio FROM k"""

EVENT_COUNTDOWN_SQL = f"""
WITH {DAILY}, {EDITIONS}
SELECT d.series_id, d.festival_year, d.sale_date, d.tickets_sold,
       CASE WHEN e.festival_date IS NOT NULL THEN greatest(CAST(e.festival_date - d.sale_date AS INTEGER), 0) END AS days_to_event,
       CAST(coalesce(list_contains(e.event_days, d.sale_date), false) AS INTEGER) AS is_event_day
FROM daily d LEFT JOIN editions e USING (series_id, festival_year)"""

CALENDAR_FEATURES_SQL = f"""
WITH {PADDED}
SELECT series_id, festival_year, sale_date, CAST(month(sale_date) AS INTEGER) AS month,
       CAST(isodow(sale_date) - 1 AS INTEGER) AS weekday, CAST(weekofyear(sale_date) AS INTEGER) AS weekofyear,
       CAST(isodow(sale_date) >= 6 AS INTEGER) AS is_weekend FROM padded"""

OFFER_EXPIRY_COUNTDOWN_SQL = f"""
WITH {PADDED},
firsts AS (SELECT series_id, festival_year, min(CASE WHEN ambassador > 0 THEN sale_date END) AS first_amb FROM padded GROUP BY ALL),
x AS (SELECT p.series_id, p.festival_year, p.sale_date,
             coalesce(e.ambassador_expires, CAST(f.first_amb + INTERVAL 30 DAY AS DATE)) AS expiry
      FROM padded p JOIN firsts f USING (series_id, festival_year) LEFT JOIN editions e USING (series_id, festival_year))
SELECT series_id, festival_year, sale_date,
       CASE WHEN expiry IS NULL THEN 0 ELSE greatest(CAST(expiry - sale_date AS INTEGER), 0) END AS days_until_ambassador_expires,
       CASE WHEN expiry IS NULL OR expiry - sale_date <= 0 THEN 1 ELSE 0 END AS is_ambassador_expired
FROM x"""

DAYS_SINCE_SALES_OPEN_SQL = f"""
WITH {PADDED}
SELECT series_id, festival_year, sale_date, min(sale_date) OVER (PARTITION BY series_id, festival_year) AS sales_open_date,
       CAST(sale_date - min(sale_date) OVER (PARTITION BY series_id, festival_year) AS INTEGER) AS days_since_sales_open
FROM padded"""

SALES_HISTORY_FEATURES_SQL = f"WITH {SALES_HISTORY} SELECT * FROM history"

TICKET_TYPE_HISTORY_SQL = f"WITH {PADDED} SELECT series_id, festival_year, sale_date, " + ", ".join(
    f"{lag0(t, 1)} AS {t}_lag_1d, {roll0(t, 3)} AS {t}_roll_3d, {roll0(t, 7)} AS {t}_roll_7d" for t in TICKET_TYPE_NAMES) + " FROM padded"

DATE_GAP_HISTOGRAM_SQL = f"""
WITH {DAILY},
g AS (SELECT CAST(sale_date - lag(sale_date) OVER (PARTITION BY series_id, festival_year ORDER BY sale_date) AS INTEGER) AS gap_days FROM daily)
SELECT gap_days, count(*) AS occurrences FROM g WHERE gap_days IS NOT NULL GROUP BY gap_days"""

LEAKAGE_CHECK_SQL = f"""
WITH {SALES_HISTORY},
f AS (SELECT * FROM history QUALIFY sale_date = min(sale_date) OVER (PARTITION BY series_id, festival_year)),
l AS (SELECT series_id, festival_year, sale_date AS first_date,
        list_filter([{", ".join(f"CASE WHEN {c} <> 0 THEN '{c}' END" for c in HISTORY_COLUMNS)}], lambda x: x IS NOT NULL) AS leaked_columns
      FROM f)
SELECT series_id, festival_year, first_date, leaked_columns, len(leaked_columns) = 0 AS passed FROM l"""

RECONCILE_TICKET_TOTALS_SQL = f"""
WITH {PADDED},
t AS (SELECT c.series_id, c.festival_year, sum(c.ticket_count) AS txn_tickets,
             coalesce(sum(CASE WHEN c.sale_date > e.festival_date THEN c.ticket_count END), 0.0) AS after_event_tickets
      FROM clean c LEFT JOIN editions e USING (series_id, festival_year) GROUP BY ALL),
d AS (SELECT series_id, festival_year, sum(tickets_sold) AS daily_tickets FROM ticket_pivot GROUP BY ALL),
p AS (SELECT series_id, festival_year, sum(tickets_sold) AS calendar_tickets FROM padded GROUP BY ALL),
r AS (SELECT t.series_id, t.festival_year, t.txn_tickets, coalesce(d.daily_tickets, 0.0) AS daily_tickets,
             coalesce(p.calendar_tickets, 0.0) AS calendar_tickets, t.after_event_tickets
      FROM t LEFT JOIN d USING (series_id, festival_year) LEFT JOIN p USING (series_id, festival_year))
SELECT *, abs(txn_tickets - daily_tickets) <= 1e-4 AND abs(daily_tickets - calendar_tickets - after_event_tickets) <= 1e-4 AS passed FROM r"""

SALES_HISTORY_AS_KNOWN_SQL = f"""
WITH {SALES_HISTORY},
loads AS (SELECT c.series_id, c.festival_year, c.sale_date, {local_date_sql('c.ingested_at', "coalesce(z.tz, 'Europe/Amsterdam')")} AS load_day,
                 sum(c.ticket_count) AS n FROM clean c LEFT JOIN zones z USING (series_id) GROUP BY ALL),
known AS (SELECT h.series_id, h.festival_year, h.sale_date, any_value(h.cumulative_sales_prior) AS sold,
    coalesce(sum(n) FILTER (l.sale_date = h.sale_date - 1), 0.0) AS sales_lag_1_known,
    coalesce(sum(n) FILTER (l.sale_date >= h.sale_date - 7), 0.0) AS sales_roll_7_prior_known,
    coalesce(sum(n), 0.0) AS cumulative_sales_prior_known
  FROM history h LEFT JOIN loads l ON l.series_id = h.series_id AND l.festival_year = h.festival_year
    AND l.sale_date < h.sale_date AND l.load_day < h.sale_date GROUP BY ALL)
SELECT * EXCLUDE (sold), sold - cumulative_sales_prior_known AS unreported_tickets FROM known"""
