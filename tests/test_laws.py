"""Relations between the jobs that must hold on any input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cityflow.operators import rides as ride_ops
from cityflow.operators import windows
from cityflow.plans import feed, rides, scores, topic, words


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_sliding_counts_sum_to_three_times_terminals(spark, folder):
    total = rides.sliding_counts(spark, folder).agg(F.sum("count")).first()[0]
    dated = rides.ride_terminals(spark, folder).where(F.col("event_time").isNotNull()).count()
    assert total == 3 * dated
    tumbling = rides.tumbling_place_counts(spark, folder).agg(F.sum("count")).first()[0]
    assert tumbling == dated
    per_cell = rides.terminal_counts_per_cell(spark, folder).agg(F.sum("count")).first()[0]
    assert per_cell == rides.ride_cleansing(spark, folder).count()


def test_popular_places_are_the_sliding_counts_above_30(spark, folder):
    above = rides.sliding_counts(spark, folder).where("count > 30").count()
    assert above == rides.popular_places(spark, folder).count()


def test_last_running_count_is_the_word_count(spark, folder):
    last = words.running_word_count(spark, folder).groupBy("word").agg(
        F.max("count").alias("n"), F.count(F.lit(1)).alias("rows"))
    joined = last.join(words.batch_word_count(spark, folder), "word", "full")
    assert joined.where("n != count or rows != count or n is null or count is null").count() == 0
    by_source = words.word_count_by_source(spark, folder).groupBy("word").agg(F.sum("count").alias("s"))
    assert by_source.join(words.batch_word_count(spark, folder), "word").where("s != count").count() == 0


def test_final_means_are_the_last_running_means(spark, folder):
    averages = scores.score_averages(spark, folder)
    assert averages.count() == 2 * spark.read.parquet(f"{folder}/scores.parquet").count()
    finals = {r.user_id: r.mean for r in scores.user_final_means(spark, folder).collect()}
    last_seq = averages.where("is_overall").groupBy("user_id").agg(F.max("seq").alias("seq"))
    # A repeated last score gives two overall rows at the last seq; the later one,
    # which counts both copies, is the final mean.
    lasts = {}
    for r in averages.where("is_overall").join(last_seq, ["user_id", "seq"]).collect():
        lasts.setdefault(r.user_id, []).append(r.value)

    def same(a, b):
        return (a is None and b is None) or (a is not None and b is not None and
                                              ((a != a and b != b) or abs(a - b) <= 1e-9 * max(1.0, abs(a))))

    assert lasts.keys() == finals.keys()
    assert all(any(same(finals[u], v) for v in values) for u, values in lasts.items())


def test_dedupe_never_raises_a_count(spark, folder):
    once = {(r.lon, r.lat, r.window_end_ms, r.is_start): r["count"]
            for r in topic.popular_places_exactly_once(spark, folder).collect()}
    every = {(r.lon, r.lat, r.window_end_ms, r.is_start): r["count"]
             for r in topic.popular_places_from_topic(spark, folder).collect()}
    assert all(k in every and n <= every[k] for k, n in once.items())


def test_places_of_ride_files_survive_the_topic(spark, folder):
    kept = ride_ops.cleanse(feed.ride_file_scan(spark, folder))
    direct = windows.popular_places(windows.window_counts(ride_ops.terminals(kept)))
    assert Counter(topic.ride_files_to_popular_places(spark, folder).collect()) == Counter(direct.collect())
