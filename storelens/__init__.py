"""storelens: customer, product and sales analytics for a digital media store, on Spark.

The package turns the store's source tables (customers, staff, invoices, invoice lines and a
catalog of tracks, albums, artists, genres, media types and playlists) into analyst-ready
snapshots, trend reports, data-quality checks and audits. Every operator is a pure function
from DataFrames to a DataFrame built from Spark's built-in operators, so Catalyst plans it
and the work spreads over the cluster. Reading, writing and the clock stay at the edges
(`storelens.sources`, `storelens.plans`).

Layout:

* ``sources``   declared schemas, table loading and validation, snapshot and log sinks
* ``functions`` column expressions and join helpers shared by the operators
* ``operators`` the analytics: summaries, reports, checks, audits, sketches, graphs, models
* ``plans``     runnable jobs that read a table folder, run an operator and write results
* ``streaming`` Structured Streaming versions of the jobs that must keep up with arrivals

Start with ``storelens.plans.jobs`` (one function per result, ``job(spark, folder, ...)``)
and ``storelens.plans.refresh`` (the daily batch: log the checks, rebuild the snapshots).
"""

__all__ = ["DEFAULT_AS_OF"]

#: The date used in place of "today" when a caller gives none.
DEFAULT_AS_OF = "2024-12-31"
