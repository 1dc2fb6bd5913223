"""Every stage of the corpus pipeline works on rows, also where ids repeat or lack."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline


@pytest.fixture
def tables(spark, workdir):
    rng = random.Random(12)
    words = ["".join(rng.choices(("th", "er", "on", "an", "re"), k=rng.randint(1, 4))) for _ in range(400)]
    clean = lambda: " ".join(rng.choices(words, k=120))
    junk = lambda: clean().upper().replace(" ", "!! ")
    item = clean()
    rows = [(i, clean() if i % 10 else junk()) for i in range(300)]
    rows += [(1000, rows[1][1]), (1001, clean()), (1002, clean()), (1002, junk()), (None, junk()), (None, clean()), (1003, f"{clean()} {item} {clean()}"), (1004, None), (1005, "")]
    rows.append(rows[-8])
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(i, int(i % 10 > 0), 0) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    return workdir


def test_stages_judge_rows(spark, tables):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, tables)
        result.write.parquet(f"{tables}/stage{i}")
        before, docs = docs, spark.read.parquet(f"{tables}/stage{i}")
        if name != "packing":
            assert docs.schema == before.schema
            kept[name] = [(r["doc_id"], r["text"]) for r in docs.collect()]
    good, lines, near, final = kept.values()
    assert [i for i, _ in good].count(1002) == [i for i, _ in good].count(None) == 1, "junk goes by row, not by id"
    assert not any("!!" in (t or "") for _, t in good)
    assert [i for i, _ in lines].count(1001) == 2 and [i for i, _ in near].count(1001) == 1, "of repeated rows one stays"
    assert {1003} == {i for i, _ in near} - {i for i, _ in final}, "only the leak goes"
    assert docs.count() > 0 and docs.columns == ["sequence_id", "ids", "doc_ids", "lengths"]


def test_no_documents(spark, tables):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).collect() == []
