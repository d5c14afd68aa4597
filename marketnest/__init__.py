"""marketnest: nested, analysis-ready tables for a recruiting marketplace, built on Spark.

The package turns the marketplace's flat relational tables (users, profiles, jobs,
offers, activity events, ...) into nested "concept" tables and candidate search
documents. Every join, aggregate and derivation is a Spark DataFrame plan:

- ``marketnest.sources``   declared source schemas, table readers, JDBC and JSON ingest
- ``marketnest.operators`` domain-free filter, embed, attach and nest operators
- ``marketnest.functions`` Column -> Column helpers (JSON fields, range text, search fields)
- ``marketnest.plans``     the concept jobs, search documents and marketplace reports
- ``marketnest.sinks``     Parquet snapshots, JSON-lines and bulk-load exports
- ``marketnest.streaming`` incremental versions of the activity jobs
"""

__all__ = ["operators", "sources", "functions", "plans", "sinks", "streaming"]
