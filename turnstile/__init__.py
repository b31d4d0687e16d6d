"""Ticket demand analytics on Spark.

Turns raw ticket-shop exports, daily sales files, social-media post exports
and artist lineups into clean tables, gap-free daily calendars, history and
marketing features, data-quality reports and gradient-boosted forecasts, for
any number of independent festival sales series at once.

Every job is a ``DataFrame -> DataFrame`` composition of built-in Spark
operators. ``turnstile.plans`` holds the named jobs that read a folder of
tables; ``turnstile.operators`` holds the reusable building blocks.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
