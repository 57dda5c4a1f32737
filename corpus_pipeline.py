"""Clean a corpus and put it in training order.

``run`` takes the table ``documents`` through ``STAGES``. Each stage is a function of
``(spark, docs, data_dir)``; its result is written as Parquet to the shared folder and read
again, so a lost executor costs no earlier stage. All stages but the last return the
columns they were given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.llm import decontamination, language, mixing, simhash, substrings
from cityflow.llm.words import word_count
from cityflow.session import saved, shared_dir


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that fit one of the labelled languages. Texts that are null, have
    no letters or fit none go."""
    found = language.identify(spark, language.train(docs), F.col("text"))
    rows = docs.select(F.struct("*").alias("row"), F.col("text")).withColumn("found", found)
    return rows.where("found.accepted").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest id, or any if none
    has an id. Rows are told apart by their place in the stored files, so a row that is stored
    twice stays once."""
    rows = docs.select("*", F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "_file", "_place")).alias("first")
    prints = saved(simhash.fingerprints(rows, keep=["_file", "_place"]).groupBy("fingerprint").agg(first))
    groups = simhash.near_duplicates(prints.select(F.col("fingerprint").alias("id"), "fingerprint"))
    kept = prints.join(groups, "fingerprint").groupBy("component_id").agg(F.min("first").alias("first"))
    return rows.join(kept.select("first._file", "first._place"), ["_file", "_place"], "left_semi").select(docs.columns)


def unrepeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur more than once. All documents stay, some
    with an empty text; ``n_chars``, where there is one, follows the text."""
    text = F.when(F.col("text").isNotNull(), F.col("_cut.text"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    cut = substrings.without_repeats(docs, name="_cut")
    return cut.select([changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns])


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the table ``benchmark``. Rows are told apart by their
    place in the stored files, so that those without an id can go too."""
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    rows = docs.select("*", place.alias("_place"))
    leaks = decontamination.contaminated(rows, spark.read.parquet(f"{data_dir}/benchmark.parquet"), id_col="_place")
    return rows.join(leaks.select(F.col("id").alias("_place")), "_place", "left_anti").select(docs.columns)


def training_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A row for each use of a document in training, sorted by ``position`` from 0 to 1."""
    sized = docs.withColumn("size", word_count(F.col("text")))
    return mixing.training_order(mixing.mix(sized, mixing.rising_weights(docs)))


STAGES = [
    ("known languages", known_languages),
    ("one of each group of near duplicates", one_of_each_group),
    ("unrepeated text", unrepeated_text),
    ("without benchmark passages", without_benchmark),
    ("training mix", training_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
