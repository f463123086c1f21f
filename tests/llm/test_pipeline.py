"""The whole pipeline on the smallest tables."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

from corpus_pipeline import STAGES, run


def test_stages_keep_the_columns_of_documents(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{data}/documents.parquet")
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    for _, stage in STAGES[:-1]:
        after = stage(spark, docs, data).cache()
        assert after.columns == docs.columns
        ids = {r.doc_id for r in after.select("doc_id").collect()}
        assert ids <= kept and len(ids) > 0.6 * len(kept)
        docs, kept = after, ids


def test_run(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    packed = run(spark, data)
    sizes = {r["sequence_id"]: r["n"] for r in packed.groupBy("sequence_id").agg({"length": "sum"}).toDF("sequence_id", "n").collect()}
    assert max(sizes.values()) <= 4096
    assert len(sizes) <= sum(sizes.values()) / 4096 + 2
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data}/documents.parquet").collect()}
    for x in packed.collect():
        want = [*tokenizer.encode(texts[x.doc_id], add_special_tokens=False).ids, 1]
        assert np.frombuffer(x.ids, "<u4").tolist() == want[x.start : x.start + x.length]


def test_empty_and_odd_documents(spark):
    """No rows at all, then texts without words and rows that repeat."""
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    schema = spark.read.parquet(f"{data}/documents.parquet").schema
    for _, stage in STAGES:
        assert stage(spark, spark.createDataFrame([], schema), data).collect() == []
    rows = [(1, None, "en", None, 0), (2, "", None, "web", 0), (3, " \n", "en", "web", 2), (4, "one two three", "en", "web", 13), (4, "one two three", "en", "web", 13), (None, "lost", "en", "web", 4)]
    docs = spark.createDataFrame(rows, schema)
    left = []
    for _, stage in STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, data).collect(), schema)
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left[0] == [1, 2, 3, 4, 4] and left[1] == left[2] == [2, 3, 4] and set(left[3]) == {2, 3, 4}
    assert {r.doc_id for r in STAGES[-1][1](spark, docs, data).collect()} == {2, 3, 4}
