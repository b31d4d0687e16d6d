"""Day-level features on a gap-free calendar: calendar parts, countdowns and
ticket history windows.

All history windows are partitioned by series and edition and ordered by
day, so history never crosses an edition or a series. A partition holds at
most the days of one sales cycle, whatever the size of the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.parsing import local_date
from turnstile.functions.rules import TICKET_TYPE_COLUMNS
from turnstile.operators.common import history_columns, ratio_or_zero
from turnstile.operators.tickets import DAY_KEYS, DEFAULT_TZ, EDITION_KEYS, editions_table, series_timezones

SALES_LAGS = (1, 7, 14)
SALES_ROLLS = (3, 7, 14, 30)
AMBASSADOR_DEFAULT_DAYS = 30


def calendar_parts() -> list[Column]:
    """Month, weekday (Monday 0), ISO week and weekend flag of ``sale_date``."""
    wd = F.weekday("sale_date")
    return [F.month("sale_date").alias("month"), wd.alias("weekday"), F.weekofyear("sale_date").alias("weekofyear"),
            (wd >= 5).cast("int").alias("is_weekend")]


def calendar_features(df: DataFrame) -> DataFrame:
    """The calendar parts of every day."""
    return df.select(*DAY_KEYS, *calendar_parts())


def days_since_sales_open(df: DataFrame) -> DataFrame:
    """Each edition's first day and the days elapsed since it."""
    opened = F.min("sale_date").over(Window.partitionBy(*EDITION_KEYS))
    return (df.select(*DAY_KEYS, opened.alias("sales_open_date"))
            .withColumn("days_since_sales_open", F.datediff("sale_date", "sales_open_date")))


def offer_expiry_countdown(df: DataFrame, editions: DataFrame,
                           default_days: int = AMBASSADOR_DEFAULT_DAYS) -> DataFrame:
    """Days until the ambassador offer expires, floored at 0, and the expired flag.

    The expiry is the announced date, else ``default_days`` after the first
    day with an ambassador sale; with neither the countdown is 0.
    """
    ed = editions_table(editions).select(*EDITION_KEYS, "ambassador_expires")
    first_amb = F.min(F.when(F.col("ambassador") > 0, F.col("sale_date"))).over(Window.partitionBy(*EDITION_KEYS))
    expiry = F.coalesce(F.col("ambassador_expires"), F.date_add(F.col("_first_amb"), default_days))
    days = F.coalesce(F.greatest(F.datediff(expiry, F.col("sale_date")), F.lit(0)), F.lit(0))
    return (df.select(*DAY_KEYS, "ambassador", first_amb.alias("_first_amb"))
            .join(ed, EDITION_KEYS, "left")
            .select(*DAY_KEYS, days.alias("days_until_ambassador_expires"))
            .withColumn("is_ambassador_expired", (F.col("days_until_ambassador_expires") == 0).cast("int")))


def sales_pace(calendar: DataFrame) -> DataFrame:
    """Cumulative sales beside those of the series' previous edition, equally many days before the event.

    The previous edition counts as 0 before its sales opened; without one, its columns are null.
    """
    so_far = Window.partitionBy(*EDITION_KEYS).orderBy("sale_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = calendar.select(*DAY_KEYS, "days_to_event", F.sum("tickets_sold").over(so_far).alias("cumulative_tickets"))
    editions = calendar.select(*EDITION_KEYS).distinct().withColumn(
        "previous_edition", F.lag("festival_year").over(Window.partitionBy("series_id").orderBy("festival_year")))
    before = days.select("series_id", F.col("festival_year").alias("previous_edition"), "days_to_event",
                         F.col("cumulative_tickets").alias("_before"))
    joined = days.join(editions, EDITION_KEYS).join(before, ["series_id", "previous_edition", "days_to_event"], "left")
    previous = F.when(F.col("previous_edition").isNotNull(), F.coalesce("_before", F.lit(0.0)))
    return joined.select(
        *DAY_KEYS, "days_to_event", "cumulative_tickets", "previous_edition", previous.alias("previous_cumulative"),
        F.when(previous > 0, F.col("cumulative_tickets") / previous).alias("pace_ratio"))


def sales_history_specs(src: str = "tickets_sold", prefix: str = "sales") -> list[tuple[str, str, str, int]]:
    return ([(f"{prefix}_lag_{k}", "lag", src, k) for k in SALES_LAGS]
            + [(f"{prefix}_roll_{n}_prior", "roll", src, n) for n in SALES_ROLLS]
            + [(f"cumulative_{prefix}_prior", "cum", src, 0)])


def sales_history(df: DataFrame) -> DataFrame:
    """Lagged, prior rolling and cumulative prior ticket sales."""
    return df.select(*DAY_KEYS, *history_columns(EDITION_KEYS, "sale_date", sales_history_specs()))


def sales_by_load_day(clean: DataFrame, editions: DataFrame, default_tz: str = DEFAULT_TZ) -> DataFrame:
    """Tickets per sale day, type and local day of loading: all that calendars and histories need of the transactions."""
    zoned = clean.join(series_timezones(editions), "series_id", "left")
    loaded = local_date("ingested_at", F.coalesce(F.col("timezone"), F.lit(default_tz)))
    return zoned.groupBy(*DAY_KEYS, "ticket_type", loaded.alias("load_day")).agg(F.sum("ticket_count").alias("ticket_count"))


def sales_history_as_known(calendar: DataFrame, loads: DataFrame) -> DataFrame:
    """Each day's prior sales from only the transactions loaded before that day began.

    A sale enters the history on the day after it, or on the day after its load if that is later.
    """
    known = F.date_add(F.greatest("load_day", "sale_date"), 1)
    sums = loads.groupBy(*DAY_KEYS, known.alias("_known")).agg(F.sum("ticket_count").alias("_n"))
    # The days of the week after the sale on which it was known already, and the day from which it counts for good.
    week = F.filter(F.sequence(F.lit(1), F.lit(7)), lambda k: F.date_add("sale_date", k) >= F.col("_known"))
    recent = F.transform(week, lambda k: F.struct(F.date_add("sale_date", k).alias("day"), F.when(k == 1, F.col("_n")).alias("lag"),
                                                  F.col("_n").alias("roll"), F.lit(None).cast("double").alias("new")))
    lasting = F.struct(F.col("_known").alias("day"), F.lit(None).cast("double").alias("lag"), F.lit(None).cast("double").alias("roll"),
                       F.col("_n").alias("new"))
    days = sums.select(*EDITION_KEYS, F.explode(F.concat(recent, F.array(lasting))).alias("_e")).groupBy(
        *EDITION_KEYS, F.col("_e.day").alias("sale_date")).agg(*[F.sum(f"_e.{c}").alias(c) for c in ("lag", "roll", "new")])
    edition = Window.partitionBy(*EDITION_KEYS).orderBy("sale_date")
    total = F.coalesce(F.sum("new").over(edition.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0.0))
    (sold,) = history_columns(EDITION_KEYS, "sale_date", [("_sold", "cum", "tickets_sold", 0)])
    return calendar.select(*DAY_KEYS, "tickets_sold").join(days, DAY_KEYS, "left").select(
        *DAY_KEYS, F.coalesce("lag", F.lit(0.0)).alias("sales_lag_1_known"), F.coalesce("roll", F.lit(0.0)).alias("sales_roll_7_prior_known"),
        total.alias("cumulative_sales_prior_known"), sold).withColumn(
        "unreported_tickets", F.col("_sold") - F.col("cumulative_sales_prior_known")).drop("_sold")


def ticket_type_history_specs() -> list[tuple[str, str, str, int]]:
    specs = []
    for _, t in TICKET_TYPE_COLUMNS:
        specs += [(f"{t}_lag_1d", "lag", t, 1), (f"{t}_roll_3d", "roll", t, 3), (f"{t}_roll_7d", "roll", t, 7)]
    return specs


def ticket_type_history(df: DataFrame) -> DataFrame:
    """Each ticket type's previous-day count and prior 3- and 7-day sums."""
    return df.select(*DAY_KEYS, *history_columns(EDITION_KEYS, "sale_date", ticket_type_history_specs()))


def momentum_specs(columns, lags=(1, 3, 7), rolls=(3, 7)) -> list[tuple[str, str, str, int]]:
    return ([(f"{c}_lag_{k}", "lag", c, k) for c in columns for k in lags]
            + [(f"{c}_roll_{n}_prior", "roll", c, n) for c in columns for n in rolls])


def add_momentum(df: DataFrame, columns, short: int = 3, long: int = 7) -> DataFrame:
    """``{c}_momentum_{short}_vs_{long}``: prior short sum over prior long sum, 0 unless the latter is above 0."""
    return df.withColumns({
        f"{c}_momentum_{short}_vs_{long}": ratio_or_zero(f"{c}_roll_{short}_prior", f"{c}_roll_{long}_prior")
        for c in columns})


def sales_momentum(calendar: DataFrame) -> DataFrame:
    """Ticket lags 1, 3, 7, prior 3- and 7-day sums and 3-vs-7 momentum."""
    hist = calendar.select(*DAY_KEYS, "tickets_sold",
                           *history_columns(EDITION_KEYS, "sale_date", momentum_specs(["tickets_sold"])))
    return add_momentum(hist, ["tickets_sold"])
