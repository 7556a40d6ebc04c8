"""starweave: dimensional ETL and OLAP on Spark.

The library reads raw event, catalogue and sales tables, shapes them into star
schemas and keyed lookup tables, loads them by append, reload, upsert or
incremental refresh, checks their quality, and answers slice, dice, roll-up,
drill-down, grouping-set and cube queries.  Everything is a function from
DataFrames to DataFrames; Catalyst plans the work.

Packages:

* ``sources``   readers for JSON, CSV, gzip text and Parquet; writers and layouts
* ``functions`` column expressions (dates, text, keys, safe casts)
* ``operators`` relational helpers, OLAP groupings, load modes, quality checks
* ``plans``     the star schemas, keyed tables and named queries built from them
* ``streaming`` incremental loads driven by Structured Streaming
"""

from starweave.session import build_session, ensure_utc, run_dir, work_root

__all__ = ["build_session", "ensure_utc", "run_dir", "work_root"]
