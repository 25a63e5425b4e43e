"""pollstar: a Spark-native pipeline for opinion-poll data.

Landed poll entries (one row per entry of each snapshot section) are turned into a
typed star schema -- five dimensions and one fact of poll results -- joined without
losing unmatched rows, and published as per-parliament curated extracts and a
relational serving table. Every step is a DataFrame operation that runs on executors.

Sub-packages:

* ``functions`` -- column expressions for strict parsing of the landed text.
* ``sources`` -- readers and writers of the zones (entry tables, landing, trusted,
  curated, serving) and the snapshot fetch.
* ``operators`` -- DataFrame -> DataFrame building blocks: latest landing,
  validation, unnesting, dimensions, the star join and the analytics on top.
* ``plans`` -- named queries over a folder of entry tables, and the batch jobs.
* ``streaming`` -- Structured Streaming versions of the load and serving refresh.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
