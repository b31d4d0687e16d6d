"""Generic operators shared by the jobs: first row per key, date spines,
history windows, bounded broadcasts and checks that stop a job.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row of every key under ``order``.

    Written as ``row_number() == 1`` so that Spark plans a partial
    ``WindowGroupLimit`` before the shuffle: each map task forwards at most one
    row per key, so even a key holding a third of all rows (for example all
    null keys) reaches its reducer as one row per input partition.
    ``order`` must end in columns that make the order total.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first_rank", F.row_number().over(w)).where("_first_rank = 1").drop("_first_rank")


def smallest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the row of every key that is smallest by the columns ``order``, nulls first, then by its other columns.

    For large tables where most keys have one row: a minimum of whole rows sorts each task's rows by their key only,
    and still sends at most one row per key and task. All columns must be of types that can be ordered.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    row = F.struct(*[F.col(c) for c in (*order, *rest)])
    return df.groupBy(*keys).agg(F.min(row).alias("_row")).select(*[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in df.columns])


def date_spine(bounds: DataFrame, keys: Sequence[str], lo: str, hi: str, out: str = "sale_date") -> DataFrame:
    """One row per key and day from ``lo`` to ``hi`` inclusive; empty when ``lo > hi`` or null."""
    return (bounds.where(F.col(lo) <= F.col(hi))
            .select(*keys, F.explode(F.sequence(F.col(lo), F.col(hi))).alias(out)))


def fill_gaps(df: DataFrame, keys: Sequence[str], date_col: str, values: Sequence[str],
              end: Column | None = None, first: Sequence[str] = (), flag: str | None = None) -> DataFrame:
    """Make each group's days consecutive in one pass, without a date spine or join.

    Rows are ordered by ``date_col`` within ``keys``; every row expands into
    itself and the missing days before the next row (or through ``end`` for
    the last row). Added days hold 0 in ``values``, the group's first-day value
    in ``first`` columns, and the original row's value elsewhere. ``flag``
    names an optional 0/1 column marking the original rows. A window partition
    is one group's days, so the work is the output size, whatever the skew.
    """
    w = Window.partitionBy(*keys).orderBy(date_col)
    last = F.coalesce(F.date_sub(F.lead(date_col).over(w), 1), end if end is not None else F.col(date_col))
    firsts = {c: F.first(c).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) for c in first}
    bounded = df.select("*", *[v.alias(f"_first_{c}") for c, v in firsts.items()], last.alias("_last"))
    spread = bounded.select("*", F.posexplode(F.sequence(F.col(date_col), F.greatest(F.col("_last"), F.col(date_col))))
                            .alias("_i", "_day"))
    original = F.col("_i") == 0
    out = []
    for c in df.columns:
        if c == date_col:
            out.append(F.col("_day").alias(c))
        elif c in values:
            out.append(F.when(original, F.col(c)).otherwise(F.lit(0)).cast(df.schema[c].dataType).alias(c))
        elif c in firsts:
            out.append(F.when(original, F.col(c)).otherwise(F.col(f"_first_{c}")).alias(c))
        else:
            out.append(F.col(c))
    if flag:
        out.append(original.cast("int").alias(flag))
    return spread.select(*out)


def history_columns(keys: Sequence[str], order: str, specs: Iterable[tuple[str, str, str, int]]) -> list[Column]:
    """History features over rows ordered by ``order`` within ``keys``.

    ``specs`` holds (output, kind, source column, n) with kind ``lag`` (the value
    n rows earlier), ``roll`` (sum of up to n previous rows, excluding the
    current one) or ``cum`` (sum of all previous rows). Missing history is 0.
    All columns share one window, so Spark sorts each partition once.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    cols = []
    for name, kind, src, n in specs:
        c = F.col(src).cast("double")
        if kind == "lag":
            e = F.lag(c, n).over(w)
        elif kind == "roll":
            e = F.sum(c).over(w.rowsBetween(-n, -1))
        elif kind == "cum":
            e = F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, -1))
        else:
            raise ValueError(f"unknown history kind {kind!r}")
        cols.append(F.coalesce(e, F.lit(0.0)).alias(name))
    return cols


def ratio_or_zero(num, den) -> Column:
    """``num / den`` when ``den`` is above 0, else 0."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where a job both checks a result and returns it, or feeds one
    intermediate into several branches, so the work behind it runs once
    (branches that prune different columns would otherwise each recompute
    it); the checkpoint survives the loss of executors.
    """
    from turnstile.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class CheckFailed(RuntimeError):
    """Raised when a fatal data-quality check finds failing rows."""


def enforce(report: DataFrame, passed: str | Column = "passed", what: str = "check", sample: int = 20) -> DataFrame:
    """Fail when any report row has ``passed`` false; return the report otherwise.

    Only the failing rows, at most ``sample`` of them, reach the driver.
    """
    cond = F.col(passed) if isinstance(passed, str) else passed
    bad = report.where(~F.coalesce(cond, F.lit(False))).limit(sample).collect()
    if bad:
        raise CheckFailed(f"{what} failed for {len(bad)}{'+' if len(bad) == sample else ''} rows: "
                          + "; ".join(str(r.asDict()) for r in bad[:5]))
    return report


def require_columns(df: DataFrame, required: Sequence[str], what: str = "input") -> None:
    """Fail, naming them, when required columns are missing. Reads only the schema."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise CheckFailed(f"{what} lacks required columns: {missing}")
