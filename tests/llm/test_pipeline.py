"""The corpus pipeline from raw documents to packed sequences."""

import os

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.rows import DOCUMENTS

needs_vocabulary = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no folder of vocabularies")


@needs_vocabulary
def test_pipeline_keeps_one_of_each_clean_text(spark, tmp_path):
    dice = np.random.default_rng(6)
    stems = {"xx": ["ka", "ro", "mi", "te"], "yy": ["sch", "ung", "ein", "ach"]}
    rows, toxic = [], {}
    for i in range(400):
        lang = ("xx", "yy")[i % 2]
        words = ["".join(dice.choice(stems[lang], 3)) for _ in range(60)]
        toxic[i] = int(i % 4 == 1)
        rows.append([i, " ".join(words + ["grr", "bah"] * toxic[i]), lang])  # made-up insults
    clean = [r for r in rows if not toxic[r[0]]]
    rows += [[1000 + i, f" {text}\n", lang] for i, text, lang in clean[:5]]  # copies but for white space
    long = " ".join("".join(dice.choice(stems["xx"], 3)) for _ in range(3000))
    rows += [[2000, long, "xx"], [2001, f"{long} karo", None], [2002, long.upper(), "xx"]]  # near copies
    rows += [[3000, None, "xx"], [3001, "", None], [3002, "12 !", "yy"], [3003, "½", None]]
    spark.createDataFrame([(i, t, lang, None, None) for i, t, lang in rows], DOCUMENTS).repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(list(toxic.items()), "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in pieces}
    expected = {i for i, *_ in clean[5:]} | {2000}
    copies = [{i, 1000 + i} for i, *_ in clean[:5]]
    assert kept - set().union(*copies) == expected and all(len(kept & pair) == 1 for pair in copies)
    assert {r.doc_id: r.doc_tokens for r in pieces} == {i: sum(r.length for r in pieces if r.doc_id == i) for i in kept}


def test_stages_return_the_columns_of_documents(spark, tmp_path):
    docs = spark.createDataFrame([(1, "kato miro", None, None, None), (None, None, None, None, None)], DOCUMENTS)
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, table, str(tmp_path)).columns == docs.columns
            stage(spark, table, str(tmp_path)).count()
