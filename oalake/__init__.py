"""Spark jobs for a database of scholarly works and their open-access status.

The package turns JSON work records into typed nested tables, keeps live and
history copies current, publishes snapshots and change feeds, reconciles the
journal directory and PubMed Central id registries, loads request logs and
computes journal, publisher, licence, queue and scrape metrics.

Layout:

* ``functions``  - column-level helpers (JSON record typing, publisher rules,
  time literals).
* ``sources``    - readers and writers: Parquet tables, database dumps, CSV,
  hourly request logs, gzip JSON Lines feeds.
* ``operators``  - DataFrame-to-DataFrame building blocks (merges, joins,
  rollups, metrics).
* ``plans``      - the jobs: each reads the named tables under a root folder,
  runs operators and returns the result; with a ``warehouse`` it also
  publishes the result the way the production job does.
* ``streaming``  - Structured Streaming forms of the polling jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
