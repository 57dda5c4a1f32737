"""Byte-level BPE against tiktoken with the same vocabulary."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F

from cityflow.llm.tokens import RANKS_FILE, Tokenizer, Vocabulary, documents_tokenized

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Made-up texts: contractions, white space of all kinds, long words, and names of special tokens.
TEXTS = [None, "", " ", "\n\n", "it's we'll they've I'd 'reed ''s \n's  'm", "a" * 3000, "中文" * 900, "x  y   \n z\t", "<|endoftext|>",
         "tab\u0085next line\x1cno", "①²½ 12.5e-3", "\x00\x01 ﻿", "🙂🙂 🏳️‍🌈", "éä", "A" * 70 + " " * 500]


def _path():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def test_equals_tiktoken(spark):
    rng = random.Random(2)
    parts = [*" \n\t'abstmd19.-é中́🙂", "'ll", "'re", "'ve", " the", "  ", "tion"]
    texts = TEXTS + ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(4000)]
    tokenizer = Tokenizer(spark, _path())
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=Vocabulary(_path()).ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").select("id", tokenizer.encode(F.col("text")).alias("t"))
    for row in docs.select("id", "t", tokenizer.decode(F.col("t")).alias("back")).collect():
        text = texts[row["id"]] or ""
        assert np.frombuffer(row["t"]["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert row["back"] == text.encode()
    assert docs.limit(0).select(tokenizer.decode(F.col("t"))).collect() == []


def test_a_stretch_of_tokens_decodes_alone():
    vocabulary = Vocabulary(_path())
    text = "The quick brown fox, 中文 and more."
    (ids,), (starts,) = (part.to_pylist() for part in next(vocabulary.encode(pa.array([text]))).flatten())
    places = [*np.frombuffer(starts, "<u4").tolist(), len(text.encode())]
    for a in range(len(ids) // 4):
        for b in range(a, len(ids) // 4):
            assert vocabulary.decode(ids[4 * a:4 * b], starts[4 * a:4 * b]) == text.encode()[places[a]:places[b]]


def test_documents(spark, data_root):
    rows = documents_tokenized(spark, f"{data_root}/odd").collect()
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    assert {r["doc_id"]: r["decoded_sha256"] for r in rows} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in docs.items()}
