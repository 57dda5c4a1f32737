"""Batch jobs. Each ``name(spark, data_dir)`` reads the raw tables under ``data_dir`` with
their fixed schemas and returns the job's result as a lazy DataFrame; ``write_*``
functions store a result in an output folder. ``*_SQL`` constants state the same result
in plain SQL over tables named after the raw tables, as an independent check."""
