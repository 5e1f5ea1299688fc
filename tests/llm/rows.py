"""Small corpora for tests."""

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(spark, texts, schema=DOCUMENTS):
    """Documents 0, 1, ... with the given texts; a pair gives the doc_id too."""
    pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", f"s{k % 3}", len(t or "")) for k, (i, t) in enumerate(pairs)], schema).repartition(3)


def clashing(docs):
    """``docs`` with columns named like those that the operators use inside."""
    names = "row digest part head norm length place run simhash node tree size shard slot curve rank severity word hashes _repeated".split()
    return docs.selectExpr("*", *(f"'x' as {n}" for n in names))
