"""Find documents that hold passages of a benchmark, also with some words replaced.

At least 12 of some 15 consecutive words (80 %) have to agree. Cut such an overlap into five
groups of three words: three differing words leave at least two groups whole. So pairs of
groups that start 3, 6, 9 or 12 words apart are hashed, and every overlap shares a hash. The
hashes of the benchmark are few; a Bloom filter lets nearly only their likes pass, and a join
finds the exact hits. Around each hit the words of document and benchmark are then compared
one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.llm.bloom import BloomFilter
from cityflow.llm.words import word_array

OVERLAP_WORDS = 15
MIN_SHARE = 0.8
#: Benchmark texts below this length are too short to allow for replaced words: all have to agree.
MIN_REWORDED = 13
#: Shorter benchmark texts are too short to tell from ordinary prose.
MIN_ITEM_WORDS = 8
GROUP = 3
#: How far apart the two groups of a hash start.
DISTANCES = range(GROUP, OVERLAP_WORDS, GROUP)
#: Words before the first group of a hash that can belong to the same overlap.
_BEFORE = OVERLAP_WORDS - 2 * GROUP
#: Up to this many benchmark hashes are sent to every task; more are joined by a shuffle.
BROADCAST_SEEDS = 100_000


def _seeds(texts: DataFrame) -> DataFrame:
    """``id, words, at, seed``: a row for each pair of word groups, from ``id, text``. ``words``
    holds a hash for each word, lower-cased; ``at`` is where the first group starts, from 0.
    Whatever is no letter or digit only separates words, so other punctuation or markup
    hides nothing."""
    plain = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+", " ")
    words = texts.select("id", F.transform(word_array(plain), lambda w: F.xxhash64(w)).alias("words"))
    # One hash for each group keeps the generated code below the size that the JVM compiles. The
    # outer explode adds no filter on ``groups``, which would compute all words again per group.
    groups = F.transform("words", lambda w, i: F.xxhash64(w, *[F.get("words", i + k) for k in range(1, GROUP)]))
    starts = words.withColumn("groups", F.slice(groups, F.lit(1), F.greatest(F.size("words") - GROUP + 1, F.lit(0)))).select(
        "*", F.posexplode_outer("groups").alias("at", "first"))
    second = lambda d: F.get("groups", F.col("at") + d)
    pairs = [F.when(second(d).isNotNull(), F.xxhash64(F.lit(d), "first", second(d))) for d in DISTANCES]
    return starts.select("id", "words", "at", F.explode(F.array(*pairs)).alias("seed")).where("seed IS NOT NULL")


def _around() -> Column:
    """The words of all overlaps that can hold a hit; null before the text."""
    before = F.least("at", F.lit(_BEFORE))
    return F.concat(F.array_repeat(F.lit(None).cast("long"), _BEFORE - before),
                    F.slice("words", F.col("at") - before + 1, before + OVERLAP_WORDS))


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents that overlap with a benchmark text: ``id``, ``items`` (ids of the
    texts; one of them where several share the passage) and ``words``, the most words that
    agree in one overlap of 15. Other documents have no row.

    Benchmark texts of 13 or 14 words count as an overlap if 80 % of them agree, those of 8 to
    12 words if all agree. Shorter ones, and null texts, match nothing.
    """
    items = _seeds(benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).cast("string").alias("text"))).where(
        F.size("words") >= MIN_ITEM_WORDS)
    wanted = items.groupBy("seed", _around().alias("item_words"), F.least(F.size("words"), F.lit(OVERLAP_WORDS)).alias("length")).agg(
        F.min("id").alias("item"))
    count = wanted.count()
    known = BloomFilter(wanted, "seed", count)
    if count <= BROADCAST_SEEDS:
        wanted = F.broadcast(wanted)

    hits = _seeds(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))).where(
        known.may_hold(F.col("seed"))).select("id", "seed", _around().alias("doc_words"))
    same = F.zip_with("doc_words", "item_words", lambda a, b: F.coalesce(a == b, F.lit(False)).cast("int"))
    agreeing = F.array_max(F.array(*[
        F.aggregate(F.slice("same", begin + 1, OVERLAP_WORDS), F.lit(0), lambda n, s: n + s) for begin in range(0, _BEFORE + 1, GROUP)]))
    needed = F.when(F.col("length") < MIN_REWORDED, F.col("length")).otherwise(MIN_SHARE * F.col("length"))
    return (hits.join(wanted, "seed").withColumn("same", same).withColumn("agreeing", agreeing)
            .where(F.col("agreeing") >= needed)
            .groupBy("id").agg(F.sort_array(F.collect_set("item")).alias("items"), F.max("agreeing").alias("words")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold passages of the benchmark, with the items they match."""
    return contaminated(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        spark.read.parquet(f"{data_dir}/benchmark.parquet")).withColumnRenamed("id", "doc_id")
