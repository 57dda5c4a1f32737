from collections import Counter

from pyspark.sql import functions as F

from cityflow.operators import words

SAMPLE = [
    (1, "To be, or not to be,--that is the question:--"),
    (2, "Whether 'tis nobler in the mind to suffer"),
    (3, "The slings and arrows of outrageous fortune"),
    (4, "Or to take arms against a sea of troubles,"),
]


def _lines(spark, rows):
    return spark.createDataFrame([(i, "s", t) for i, t in rows], "line_id long, source string, text string")


def test_batch_word_count_sample(spark):
    counts = dict(words.word_counts(words.tokenize(_lines(spark, SAMPLE))).collect())
    assert len(counts) == 26
    assert counts["to"] == 4 and counts["the"] == 3 and counts["be"] == 2
    assert counts["of"] == 2 and counts["or"] == 2 and counts["tis"] == 1


def test_running_word_count_sample(spark):
    rows = words.running_word_counts(words.tokenize(_lines(spark, SAMPLE))).collect()
    assert len(rows) == 34
    to = sorted((r.line_id, r.pos, r["count"]) for r in rows if r.word == "to")
    assert [c for _, _, c in to] == [1, 2, 3, 4]


def test_running_counts_of_the_two_line_stream(spark):
    rows = words.running_word_counts(words.tokenize(_lines(spark, [(1, "Good day"), (2, "Good night")])))
    got = sorted((r.line_id, r.pos, r.word, r["count"]) for r in rows.collect())
    assert got == [(1, 0, "good", 1), (1, 1, "day", 1), (2, 0, "good", 2), (2, 1, "night", 1)]


def test_token_rules(spark):
    cases = [(1, "'tis a_b 42"), (2, "don't"), (3, "café über"), (4, "--"), (5, ""), (6, None),
             (7, "TAB\tnew\nline 漢字 😀x")]
    toks = words.tokenize(_lines(spark, cases)).collect()
    by_line = {}
    for r in sorted(toks, key=lambda r: (r.line_id, r.pos)):
        by_line.setdefault(r.line_id, []).append(r.word)
    assert by_line == {1: ["tis", "a_b", "42"], 2: ["don", "t"], 3: ["caf", "ber"],
                       7: ["tab", "new", "line", "x"]}


def test_running_counts_split_into_blocks_equal_unsplit(spark):
    # Many lines, one very frequent word, and repeated rows: block sizes must not matter.
    rows = [(i, ("the x " * (i % 3 + 1)) + f"w{i % 7}") for i in range(1, 400)]
    rows += rows[:20]
    toks = words.tokenize(_lines(spark, rows))
    small = words.running_word_counts(toks, block_rows=50)
    large = words.running_word_counts(toks)
    key = lambda df: Counter((r.line_id, r.pos, r.word, r["count"]) for r in df.collect())
    assert key(small) == key(large)
    per_word = small.groupBy("word").agg(F.count("*").alias("n"), F.max("count").alias("m"),
                                          F.countDistinct("count").alias("d"))
    assert per_word.where("n != m or n != d").count() == 0


def test_count_lines(spark):
    counts = spark.createDataFrame([("the", 12), ("a", 1)], "word string, count long")
    assert sorted(r.line for r in words.count_lines(counts).collect()) == ["(a,1)", "(the,12)"]


def test_hot_word_split_on_table(spark, data_root):
    from cityflow.sources import tables
    toks = words.tokenize(tables.text_lines(spark, f"{data_root}/sf0.01"))
    split = words.running_word_counts(toks, block_rows=200)
    whole = words.running_word_counts(toks)
    key = lambda df: Counter((r.line_id, r.pos, r.word, r["count"]) for r in df.collect())
    assert key(split) == key(whole)
