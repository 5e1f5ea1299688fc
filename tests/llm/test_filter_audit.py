"""The filters' interactions against a document-by-document replay."""

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from regulars.llm import filter_audit
from tests.llm.rows import DOCUMENTS, clashing

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words = WORD.findall(text)
    return (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall("[#$%&*|]", text)))


@given(st.text(st.sampled_from(" \t\n\v\fabAZ#|é  🙂\u0085\x1c")))
def test_transducer_counts_as_a_regular_expression_does(text):
    assert filter_audit.measures(np.frombuffer(text.encode(), np.uint8)) == plain(text)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(filter_audit, "BLOCK", 3)
        assert filter_audit.measures(np.frombuffer(text.encode(), np.uint8)) == plain(text)


def replay(docs, labels):
    """All result rows but shapley, and shapley by part and filter."""
    fails, parts = {}, {}
    for i, text, lang in docs:
        words, distinct, capitals, points, symbols = plain(text or "")
        e = any(j < i and (t or "") == (text or "") for j, t, _ in docs)
        rules = (words < 200, 100 * distinct < 50 * words, 100 * capitals > 3 * points, symbols > 0, e)
        fails[i] = {f for f, fail in zip("ABCDE", rules) if fail}
        parts.setdefault(lang or "", []).append(i)
    rows, shapley = [], Counter()
    for part, ids in parts.items():
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                hit = {i for i in ids if f in fails[i]}
                gone = left & hit
                shapley[part, f] += len(gone)
                rows.append((part, "".join(order), step, len(left - hit), len(gone), len(hit - left), sum(fails[i] == {f} for i in ids),
                             sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone)))
                left -= hit
    return sorted(rows), shapley


def test_audit_matches_a_replay(spark, tmp_path):
    texts = [None, "", "a b", "A B C", "x|y", "w " * 250, " ".join(f"w{i}" for i in range(250)), " ".join(f"W{i}#" for i in range(300)),
             " ".join(f"v{i}" for i in range(100_000)), "é" * 300]
    docs = [(i, texts[i * i % 10], ("en", "de", None, "")[i % 4]) for i in range(60)]
    labels = {i: (i % 3 % 2, i % 5 // 4) for i in range(0, 60, 2)}
    table = clashing(spark.createDataFrame([(i, t, lang, "s", 0) for i, t, lang in docs], DOCUMENTS).repartition(4)).selectExpr("*", "1 failed", "2 good")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] * 2 + [(99, None, None), (1, None, None)], "doc_id long, quality int, toxic int")
    found = filter_audit.interactions(filter_audit.failures(table, marks, str(tmp_path))).collect()
    rows, shapley = replay(docs, labels)
    names = ("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    assert sorted(tuple(r[n] for n in names) for r in found) == rows
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in found)


def test_rows_without_names_or_text(spark, tmp_path):
    table = spark.createDataFrame([(None, "a", None, None, None), (1, "a", None, None, None), (1, "a", None, None, None)], DOCUMENTS)
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = {r.failed: r.n for r in filter_audit.failures(table, marks, str(tmp_path / "a")).collect()}
    assert found == {"A": 1, "AE": 2}
    assert filter_audit.interactions(filter_audit.failures(table.limit(0), marks, str(tmp_path / "b"))).count() == 0
