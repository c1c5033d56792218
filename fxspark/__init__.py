"""fxspark: exchange-rate warehouse jobs and analytics on Apache Spark.

Landed JSON quote payloads from many rate boards are parsed into exact-decimal
quotes, malformed elements are quarantined, a two-table star schema (currency
dimension and rate facts, both keyed by board) is merged idempotently, and a
serving view with day-over-day change feeds the dashboard analytics.

Layout:

* ``functions``  column expressions (exact decimal rounding, text, JSON kinds)
* ``sources``    declared-schema readers of stored tables and the serving export
* ``operators``  DataFrame -> DataFrame transforms (parsing, dedup, view, analytics, checks)
* ``plans``      jobs that write: warehouse merges, daily load, backfill, snapshot
* ``streaming``  Structured Streaming forms of the load and a latest-rate state
"""

__version__ = "0.1.0"
