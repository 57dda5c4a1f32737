"""cityflow: ride, word and score analytics on Spark DataFrames and Structured Streaming.

The library is organised by layer:

* ``cityflow.functions``  -- Column builders (region test, grid cells, tokens, text rendering).
* ``cityflow.sources``    -- fixed schemas, table readers, the ride CSV and JSON payload codecs,
                             topic and file connectors.
* ``cityflow.operators``  -- DataFrame -> DataFrame operators (cleansing, window counts,
                             running totals, de-duplication, lateness).
* ``cityflow.plans``      -- the batch jobs, each a function of ``(spark, data_dir)``.
* ``cityflow.streaming``  -- the same jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
