"""postlake: turn raw, repeated JSON captures of short stock-market posts into
clean relational tables with Spark.

Layers:

* ``postlake.functions`` -- Column expressions: JSON access, strict
  conversions (ids, flags, counts, timestamps), tag folding, stamps.
* ``postlake.operators`` -- DataFrame -> DataFrame building blocks:
  flattening, deduplication, unnesting, insert-if-absent anti-joins,
  integrity checks, watchlist search and page handling.
* ``postlake.sources`` -- reading the input tables and the Parquet store
  (append-only tables, processed stamps, layout), plus JDBC output.
* ``postlake.plans`` -- whole jobs over a folder of tables, each taking
  ``(spark, tables_dir)`` and returning a DataFrame.
* ``postlake.streaming`` -- the same loads under Structured Streaming.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
