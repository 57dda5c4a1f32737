"""Preparation of language-model training data: URL filters, web archives, language
identification, de-duplication, decontamination, quality rules, licences and mixing.

Every operator takes DataFrames and returns DataFrames; the functions of
``(spark, data_dir)`` beside them run an operator over a folder of Parquet tables.
"""
