"""Streaming jobs fed file by file, stopped and restarted, against their batch forms."""

import os
import time
from collections import Counter
from datetime import datetime, timedelta, timezone
from cityflow.operators import scores as score_ops
from cityflow.operators import words as word_ops
from cityflow.schemas import  SCORE
from cityflow.streaming import scores as score_streams
from cityflow.streaming import words as word_streams

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


class Feed:
    """A source folder that receives files one at a time, oldest first."""

    def __init__(self, spark, root):
        self.spark, self.root, self.n = spark, root, 0
        self.source = os.path.join(root, "source")
        os.makedirs(self.source)

    def _publish(self, folder, suffix):
        for name in sorted(os.listdir(folder)):
            if name.startswith("part-") and name.endswith(suffix):
                target = os.path.join(self.source, f"{self.n:05d}{suffix}")
                os.rename(os.path.join(folder, name), target)
                t = time.time() + self.n
                os.utime(target, (t, t))
                self.n += 1

    def parquet(self, df):
        staging = os.path.join(self.root, f"staging-{self.n}")
        df.coalesce(1).write.parquet(staging)
        self._publish(staging, ".parquet")

    def text(self, lines):
        path = os.path.join(self.root, f"staging-{self.n}.txt")
        with open(path, "w") as f:
            f.write("\n".join(lines) + "\n")
        target = os.path.join(self.source, f"{self.n:05d}.txt")
        os.rename(path, target)
        t = time.time() + self.n
        os.utime(target, (t, t))
        self.n += 1


def _ride(i, is_start, minute, lon=-74.0):
    t = T0 + timedelta(minutes=minute)
    return (i, is_start, t, None if is_start else t, lon, 40.75, -74.0, 40.75, 1, 7, None)


def test_score_stream_restart_equals_batch(spark, scratch):
    feed = Feed(spark, scratch)
    rows = [(i, ["guest", "ann", " guest"][i % 3], f"s{i % 4}",
             None if i % 17 == 0 else {50: float("nan"), 70: float("inf"), 97: float("-inf")}.get(i, (i % 100) / 10), T0)
            for i in range(1, 121)]
    chunks = [rows[i:i + 30] for i in range(0, 120, 30)]
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def run():
        stream = score_streams.read_scores(spark, feed.source, max_files_per_trigger=1)
        score_streams.start_score_averages(stream, out, ckpt).awaitTermination()

    for c in chunks[:2]:
        feed.parquet(spark.createDataFrame(c, SCORE))
    run()
    for c in chunks[2:]:
        feed.parquet(spark.createDataFrame(c, SCORE))
    run()
    norm = lambda rs: Counter((r.seq, r.user_id, r.subject, "NaN" if r.value != r.value else r.value, r.is_overall)
                              for r in rs)
    got = norm(spark.read.parquet(out).collect())
    want = norm(score_ops.score_averages(spark.createDataFrame(rows, SCORE)).collect())
    assert got == want and sum(got.values()) == 240


def test_live_word_count_and_totals(spark, scratch):
    texts = ["Good day", "Good night", "the the THE", "don't stop", "", "--", "the end"]
    feed = Feed(spark, scratch)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    tckpt = os.path.join(scratch, "tckpt")

    def run():
        stream = word_streams.read_text(spark, feed.source, max_files_per_trigger=1)
        word_streams.start_live_word_count(stream, out, ckpt).awaitTermination()
        stream = word_streams.read_text(spark, feed.source, max_files_per_trigger=1)
        word_streams.start_live_word_totals(stream, tckpt).awaitTermination()

    feed.text(texts[:2])
    feed.text(texts[2:4])
    run()
    feed.text(texts[4:])
    feed.text(texts[2:3])
    run()
    got = sorted((r.word, r["count"]) for r in spark.read.parquet(out).collect())
    lines = spark.createDataFrame([(i, "s", t) for i, t in enumerate(texts + texts[2:3])],
                                  "line_id long, source string, text string")
    want = sorted((r.word, r["count"]) for r in word_ops.running_word_counts(word_ops.tokenize(lines)).collect())
    assert got == want
    totals = dict((r.word, r["count"]) for r in word_streams.read_word_totals(spark, tckpt).collect())
    assert totals == dict((r.word, r["count"]) for r in word_ops.word_counts(word_ops.tokenize(lines)).collect())
    assert totals["the"] == 7 and totals["good"] == 2


def test_old_words_cost_a_micro_batch_nothing(spark, scratch):
    """The keys looked up by a micro-batch are those of its own words, however many are stored."""
    feed = Feed(spark, scratch)
    for first in range(0, 50_000, 10_000):
        feed.text([" ".join(f"w{n}" for n in range(first, first + 10_000))])
        feed.text(["the end the end"])
    lines = word_streams.read_text(spark, feed.source, max_files_per_trigger=1)
    query = word_streams.start_live_word_count(lines, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    query.awaitTermination()
    looked_up = [p["stateOperators"][0]["customMetrics"]["rocksdbGetCount"] for p in query.recentProgress if p["numInputRows"]]
    stored = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["numInputRows"]]
    assert stored[-1] == 50_002 and stored[1] == 10_002
    assert max(looked_up[1::2]) <= 8 < 10_000 <= looked_up[2]
