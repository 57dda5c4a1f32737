"""The stages of the corpus pipeline, on planted cases and on the smallest tables."""

import random

import corpus_pipeline


def test_stages_catch_planted_cases_and_keep_the_rest(spark, scratch):
    """All texts are made up of invented words."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdeilnorstu", k=rng.randint(2, 8))) for _ in range(3000)]
    some = lambda n: " ".join(rng.choices(words, k=n))
    clean = [some(120) for _ in range(60)]
    passage, item = some(60), some(40)
    docs = [(i, t, "xx", "ab"[i % 2]) for i, t in enumerate(clean)]
    docs += [(100, clean[0], "xx", "a"), (101, None, "xx", "a"), (102, "12 34 !", None, None), (103, some(90) + " " + item, "xx", "b")]
    docs += [(110 + i, some(80) + " " + passage + "\n" + some(70), "xx", "b") for i in range(3)]
    docs.append((None, some(50), None, "a"))
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    frame = frame.selectExpr("*", "length(text) AS n_chars", "1 AS size", "'x' AS row", "2 AS position")
    frame.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    frame = spark.read.parquet(f"{scratch}/documents.parquet")
    ids = set(range(60)) | {103, 110, 111, 112, None}
    for (_, stage), gone in zip(corpus_pipeline.STAGES[:4], [{101, 102}, {100}, set(), {103}]):
        frame = stage(spark, frame, scratch)
        frame.write.parquet(path := f"{scratch}/{stage.__name__}")
        frame = spark.read.parquet(path)
        assert frame.columns == ["doc_id", "text", "lang", "source", "n_chars", "size", "row", "position"]
        ids -= gone
        rows = {r["doc_id"]: r for r in frame.collect()}
        assert set(rows) - {100} == ids
    assert all(rows[i]["text"] == t for i, t in enumerate(clean))
    assert all(passage not in rows[i]["text"] and rows[i]["n_chars"] == len(rows[i]["text"]) for i in (110, 111, 112))

    used = [r["doc_id"] for r in corpus_pipeline.run(spark, scratch).select("doc_id").distinct().collect()]
    assert set(used) <= ids and len(used) > 30


def test_a_row_stored_twice_keeps_its_text_once(spark, scratch):
    """All texts are made up of invented words."""
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randint(0, 5000)}" for _ in range(80)) for _ in range(6)]
    docs = list(enumerate(texts[:4])) + [(None, texts[4]), (None, texts[5]), (1, texts[1]), (None, texts[4]), (None, texts[2])]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    for stage in (None, corpus_pipeline.one_of_each_group, corpus_pipeline.unrepeated_text):
        frame = stage(spark, frame, scratch) if stage else frame
        frame.write.parquet(path := f"{scratch}/{stage and stage.__name__}")
        frame = spark.read.parquet(path)
    want = list(enumerate(texts[:4])) + [(None, texts[4]), (None, texts[5])]
    assert sorted(map(tuple, frame.collect()), key=str) == sorted(want, key=str)


def test_no_documents(spark, scratch, data_root):
    spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(0).write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
