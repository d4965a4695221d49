"""trialscope: Spark analytics for clinical-trial registries and pharmaceutical penalty records.

The package is organised by role:

* ``functions`` -- column expressions (month lookup, condition tokens, name
  normalisation, quote-aware splitting of delimited lines).
* ``operators`` -- reusable DataFrame operators (frequency tables, top-k,
  exclusion joins, latest-version selection, pointer jumping over ownership links).
* ``sources`` -- readers and writers: tables, delimited text, landed lines,
  ZIP archives, the session catalog.
* ``plans`` -- the analyses themselves, each a function from DataFrames to a
  DataFrame, plus ``plans.jobs`` with runnable jobs over a folder of tables.
* ``streaming`` -- Structured Streaming versions of the ingest and count jobs.

Every analysis is lazy: it builds a plan and triggers no action unless it has
to write (ingest, staging, catalog publishing, merges, streams).
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
