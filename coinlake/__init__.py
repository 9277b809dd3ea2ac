"""coinlake: a Spark-native lake, warehouse and mart engine for periodic crypto market snapshots.

Market snapshots arrive as pages of JSON from a ranked market API. coinlake parses them into a
raw zone, standardizes them into a processed zone, loads a two-table star schema (coin dimension
and price facts) with repeatable upserts, maintains a day-partitioned analytical store, checks
every load with data-quality rules and publishes daily per-coin and market-wide marts.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst plans it and the work spreads over a cluster. I/O sits at the edges in ``sources`` and
the table stores in ``plans``. ``coinlake.catalog`` binds each named job to the input tables.
"""

__version__ = "0.1.0"
