"""touchline: football match data on Spark.

Landed feed documents (matches, players, teams, archived API responses) are
turned into a star schema -- a ``goals`` fact table with ``matches``,
``time``, ``teams`` and ``players`` dimensions -- and queried for scouting
analytics.  Everything is built from DataFrame and Spark SQL operations so the
same code runs on a laptop and on a large cluster.

Layout:

* ``touchline.sources``   -- readers for landed documents, feeds, and sinks.
* ``touchline.functions`` -- column expressions (clock parsing, calendars...).
* ``touchline.operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``touchline.plans``     -- batch jobs: star loads, merges, checks, and the
  named queries taking ``(spark, data_dir)``.
* ``touchline.streaming`` -- restartable Structured Streaming ingestion.
"""

__version__ = "0.1.0"
