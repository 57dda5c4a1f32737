import math
from collections import Counter

from pyspark.sql import functions as F

from cityflow.functions.render import java_float_text
from cityflow.operators import scores

SAMPLE = [(1, "susan", "algebra", 9.0), (2, "susan", "statistics", 3.0), (3, "susan", "europe", 7.0),
          (4, "susan", "africa", 9.0), (5, "bob", "denmark", 7.0), (6, "bob", "asia", 5.0)]
SCHEMA = "seq long, user_id string, subject string, value float"


def _key(r):
    return (r.seq, r.is_overall)


def test_score_averages_sample(spark):
    out = sorted(scores.score_averages(spark.createDataFrame(SAMPLE, SCHEMA)).collect(), key=_key)
    assert len(out) == 12
    means = [r.value for r in out if r.is_overall]
    assert means[:4] == [9.0, 6.0, 19 / 3, 7.0] and means[4:] == [7.0, 6.0]
    assert all(r.subject == "overall" for r in out if r.is_overall)
    assert [r.subject for r in out if not r.is_overall][:2] == ["algebra", "statistics"]


def test_score_lines_sample(spark):
    avg = scores.score_averages(spark.createDataFrame(SAMPLE, SCHEMA))
    lines = {(r.seq, r.is_overall): r.line for r in scores.score_lines(avg).collect()}
    assert lines[(3, True)] == "Score(susan, overall: 6.3333335)"
    assert lines[(1, False)] == "Score(susan, algebra: 9.0)"


def test_nulls_nan_and_repeats(spark):
    rows = [(1, "u", "a", None), (2, "u", "b", 4.0), (3, "u", "c", None), (4, "u", "d", float("nan")),
            (5, "u", "e", 1.0), (6, " u", "overall", 2.0), (6, " u", "overall", 2.0)]
    out = sorted(scores.score_averages(spark.createDataFrame(rows, SCHEMA)).collect(),
                 key=lambda r: (r.user_id, r.seq, r.is_overall, r.value if r.value is not None else -1))
    u = [r.value for r in out if r.user_id == "u" and r.is_overall]
    assert u[0] is None and u[1] == 4.0 and u[2] == 4.0 and math.isnan(u[3]) and math.isnan(u[4])
    assert [r.value for r in out if r.user_id == "u" and not r.is_overall][0] is None
    spaced = sorted(r.value for r in out if r.user_id == " u" and r.is_overall)
    assert spaced == [2.0, 2.0] and len(out) == 14


def test_blocks_do_not_change_means(spark):
    rows = [(i, "guest" if i % 3 else f"u{i % 11}", "s", (i % 100) / 10) for i in range(1, 3000)]
    df = spark.createDataFrame(rows, SCHEMA)
    small = scores.score_averages(df, block_rows=100).collect()
    large = scores.score_averages(df).collect()
    norm = lambda rs: sorted((r.seq, r.user_id, r.subject, r.value, r.is_overall) for r in rs)
    assert norm(small) == norm(large)


def test_final_means_equal_last_running_mean(spark):
    rows = [(i, f"u{i % 5}", "s", (i % 97) / 10) for i in range(1, 500)] + [(500, "v", "s", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    finals = {r.user_id: (r.n_scores, r.mean) for r in scores.final_means(df).collect()}
    running = {}
    for r in sorted(scores.score_averages(df).where("is_overall").collect(), key=lambda r: r.seq):
        running[r.user_id] = r.value
    assert finals["v"] == (0, None)
    assert all(abs(finals[u][1] - running[u]) < 1e-12 for u in finals if u != "v")


def test_java_float_text(spark):
    values = [9.0, 6.3333335, 5.0e-4, 1.0e7, 123456.7, -73.99951, float("nan"), 0.001, 1.0e-10,
              6.3675891e8, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.t for r in df.select(java_float_text("v").alias("t")).collect()]
    assert got == ["9.0", "6.3333335", "5.0E-4", "1.0E7", "123456.7", "-73.99951", "NaN", "0.001",
                   "1.0E-10", "6.367589E8", None]


def test_hot_user_split_on_table(spark, data_root):
    from cityflow.sources import tables
    df = tables.scores(spark, f"{data_root}/sf0.01")
    split = scores.score_averages(df, block_rows=300)
    whole = scores.score_averages(df)
    norm = lambda d: Counter((r.seq, r.user_id, r.subject, "NaN" if r.value != r.value else r.value,
                              r.is_overall) for r in d.collect())
    assert norm(split) == norm(whole)


def test_earlier_totals_arrive_with_the_blocks(spark):
    """Totals from before the scores are added without one more shuffle of the scores."""
    users = ["busy", "busy", "busy", "new", None, "calm"]
    rows = [(i, users[i % 6], "maths", None if i % 7 == 0 else float(i)) for i in range(60)]
    earlier = [r for r in rows if r[0] < 30 and r[1] in ("busy", "calm")]
    later = [r for r in rows if r[0] >= 30]
    new = spark.createDataFrame(later, SCHEMA)
    before = spark.createDataFrame(earlier, SCHEMA).groupBy("user_id").agg(F.count("value").alias("n_scores"), F.sum("value").alias("total"))
    key = lambda r: tuple(str(v) for v in r)
    got = scores.score_averages(new, block_rows=4, before=before)
    want = scores.score_averages(spark.createDataFrame(earlier + later, SCHEMA)).where("seq >= 30")
    assert sorted(map(key, got.collect())) == sorted(map(key, want.collect()))

    def shuffles(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    saved = before.localCheckpoint()
    assert shuffles(scores.score_averages(new, before=saved)) <= shuffles(scores.score_averages(new)) + 1
