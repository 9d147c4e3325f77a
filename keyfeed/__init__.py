"""keyfeed: ingest and analyse keyed JSON feeds on Apache Spark.

Landed API pages are parsed once into VARIANT, split into accepted and
rejected records, flattened schema-on-read into string columns, and upserted
by key into a table whose schema widens as new fields appear. Reports,
search, profiling and sketches run on the synced table; syncs run as batch
jobs or as checkpointed Structured Streaming jobs.

Layout:
  functions/  Column expressions (dates, text, JSON text)
  sources/    Table readers and the paged JSON API data source
  operators/  DataFrame -> DataFrame building blocks
  plans/      Named jobs of (spark, root) over the feed tables
  streaming/  Structured Streaming syncs and maintained reports
  jobs.py     Every named job by name, and a command-line runner
"""

__version__ = "0.1.0"
