"""Encoding, packing, formats, shards, rules and classifiers."""

import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from regulars.llm import chat_format, compression_quality, hilbert_shards, language_id, packing, toxicity, vocabulary, word_table_bpe
from tests.llm.rows import clashing, corpus

TEXTS = [None, "", " ", "Hello  world", "a\u00a0 b\n\n c\t", "x<|endoftext|> y", "naïve 東京 🙂\u2003z", "it's 12 o'clock!", "ab " * 30_000, "Hello  world"]
FOLDER = os.environ.get("TOKENIZER_DIR")
needs_vocabulary = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of vocabularies")


def reference_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@needs_vocabulary
@pytest.mark.parametrize("words", [2, 1000])
def test_encoding_matches_the_tokenizer_and_decodes(spark, words):
    rows = word_table_bpe.decode(word_table_bpe.encode(clashing(corpus(spark, TEXTS)), FOLDER, words), FOLDER).collect()
    assert {r.doc_id: r.ids for r in rows} == dict(enumerate(reference_ids(TEXTS)))
    assert {r.doc_id: r.text for r in rows} == {i: t or "" for i, t in enumerate(TEXTS)}


@needs_vocabulary
def test_long_white_space_is_encoded(spark):
    texts = [f"a{blank * 1_200_000}{end}" for blank in " \n" for end in ("", "b", "\tc")] + [" \n" * 600_000 + "."]
    encoding = vocabulary.load(FOLDER)
    ids = reference_ids(texts)
    assert [vocabulary.encode(encoding, t).tolist() for t in texts] == ids
    assert {r.doc_id: r.ids for r in word_table_bpe.encode(corpus(spark, texts[:2]), FOLDER).collect()} == dict(enumerate(ids[:2]))
    packed = packing.pack(corpus(spark, texts[1:3]), FOLDER).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    assert {r.doc_id: r.n for r in packed} == {i: len(own) + 1 for i, own in enumerate(ids[1:3])}


@needs_vocabulary
def test_packing_places_every_id_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "STRETCH", 5_000)
    texts = TEXTS + ["One short sentence. Another one follows!\n" * k for k in range(1, 60)]
    rows = packing.pack(clashing(corpus(spark, texts)), FOLDER).collect()
    ids = [i + [0] for i in reference_ids(texts)]
    for doc, own in enumerate(ids):
        at = 0
        for r in sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(own)
            assert r.ids_crc32 == zlib.crc32(np.array(own[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(own)
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        assert all(a.offset + a.length == b.offset for a, b in pairwise(own)) and own[0].offset == 0
        assert own[-1].offset + own[-1].length <= packing.WINDOW


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 9), st.integers(0, 5)), min_size=1, max_size=12))
def test_cuts_cost_least(steps):
    place = np.cumsum([0] + [s for s, _ in steps])
    penalty = np.array([0] + [p for _, p in steps])

    def cost(cuts):
        return sum(10 - (place[b] - place[a]) + penalty[b] for a, b in pairwise([0, *cuts]))

    best = [0] + [None] * len(steps)
    for j in range(1, len(place)):
        best[j] = min(best[i] + 10 - (place[j] - place[i]) + penalty[j] for i in range(j) if place[j] - place[i] <= 10)
    assert cost(packing.best_cuts(place, penalty, 10)) == best[-1]


@given(*(st.lists(st.sampled_from(["\\", "<", "turn>", "text>", "/turn>", "</turn>", "a\n"]), max_size=9).map("".join) for _ in range(2)))
def test_turns_read_back(role, text):
    assert chat_format.parse(chat_format.render(role, text)) == (role, text)


def test_conversations_read_back(spark):
    # Made-up turns, some with control strings.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", r"a \</turn> <\turn>b"), (1, None, "assistant", None), (1, 2, None, "x"), (None, 0, "user", "")]
    turns += [(2, t, r, x * 100_000) for t in (3, 1) for r, x in (("user", "é"), ("assistant", "<text>"))] + [(3, 0, "assistant", "twice")] * 2
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "1 written", "2 loss_start", "3 learned")
    rows = {r.conv_id: r for r in chat_format.chat_digests(table.repartition(3)).collect()}
    written = {c: [(r, t) for *_, r, t in sorted(own)] for c, own in {
        c: [(t is None, t, chat_format.render(r or "", x or ""), r or "", x or "") for i, t, r, x in turns if i == c] for c in rows}.items()}
    for conv, own in written.items():
        learned = "".join(text for role, text in own if role == "assistant")
        r = rows[conv]
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(own), len(learned), sha256(learned.encode()).hexdigest())
        assert r.turns_sha256 == sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest()
        assert r.formatted_chars == sum(len(chat_format.render(*turn)) for turn in own)
    assert chat_format.render("user", "plain \\ text") == "<turn>user<text>plain \\ text</turn>\n"
    assert chat_format.chat_digests(table.limit(0)).count() == 0


def test_loss_mask_covers_the_learned_text(spark):
    # Made-up turns.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "plain"), (1, 2, "assistant", "<text> é"), (1, 3, "assistant", None)]
    rows = chat_format.format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).orderBy("turn").collect()
    assert [r.loss_start is None for r in rows] == [True, False, False, False]
    assert rows[1].written[rows[1].loss_start : rows[1].loss_end] == "plain"
    assert chat_format.learned_text(*rows[2][2:]) == "<text> é" and rows[3].loss_start == rows[3].loss_end


def test_hilbert_neighbours_touch():
    cells = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    index = hilbert_shards.hilbert_index(list(cells.T), 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1) == 1).all()


def test_shards_are_even_and_written_in_order(spark, tmp_path):
    docs = clashing(corpus(spark, TEXTS * 5))
    placed = hilbert_shards.shards(docs, str(tmp_path / "a"), 7)
    rows = placed.collect()
    sizes = [sorted(r.slot for r in rows if r.shard == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in sizes) and {len(s) for s in sizes} == {7, 8}
    assert hilbert_shards.shards(docs.limit(0), str(tmp_path / "b")).count() == 0
    hilbert_shards.write_shards(docs, placed, str(tmp_path / "c"))
    assert spark.read.parquet(str(tmp_path / "c")).where("shard = 3").count() == len(sizes[3])


def test_compression_bands():
    compressor = zstandard.ZstdCompressor(level=3)
    rng = np.random.default_rng(0)
    letters = list("etaoinshrdlu")
    prose = " ".join("".join(rng.choice(letters, rng.integers(2, 9))) for _ in range(900))
    noise = " ".join("".join(map(chr, rng.integers(0x4E00, 0x9FFF, 12))) for _ in range(300))  # characters drawn at random
    cycle = " ".join(str(i % 997) for i in range(0, 60_000))
    kept = [compression_quality.measures(t, compressor)[6] for t in (prose, cycle, "")]
    assert kept == [True, False, False]
    assert compression_quality.measures(noise, compressor)[5] is False
    assert compression_quality.repeated_words(b"a b c d a b c".split()) == 6
    assert compression_quality.repeated_words(b"a a a a".split()) == 4


def plain_measures(text):
    """The columns before base_failed by regular expressions and plain loops, and base_failed."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    phrases = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i, phrase in enumerate(zip(words, words[1:], words[2:])) if phrases[phrase] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again),
            len(words) < 50 or 100 * len(again) > 50 * len(words))


def test_quality_matches_plain_counts(spark):
    dice = random.Random(1)
    texts = [None, "", " \n", "a b c a b c", "é\u00a0x " * 200_000, "Two words", "Two words"]
    texts += ["".join(dice.choice(["a", "bc", "é", " ", " ", "\n", "#", "\t", "d e f "]) for _ in range(dice.randrange(400))) for _ in range(200)]
    rows = {r.doc_id: r for r in compression_quality.quality(clashing(corpus(spark, texts))).collect()}
    assert [tuple(rows[i][1:7]) for i in range(len(texts))] == list(map(plain_measures, texts))
    assert not any(r.kept and r.base_failed for r in rows.values())
    assert compression_quality.quality(corpus(spark, texts).limit(0)).count() == 0


def test_bands_reject_littered_text(spark):
    rng = np.random.default_rng(2)
    stems = ["".join(rng.choice(list("etaoinshrdlu"), rng.integers(1, 5))) for _ in range(80)]
    words = ["".join(rng.choice(stems, rng.integers(1, 4))) for _ in range(1500)]
    littered = [w + rng.choice(["***", "$$$", "%%%", "###", "&&&"]) for w in words]
    rows = compression_quality.quality(corpus(spark, [" ".join(words), " ".join(littered)])).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True, False] and not rows[1].base_failed


def test_texts_without_letters_have_no_language(spark):
    texts = ["½ ② 10²", "Ⅷ", "_ 12", "½x"]
    model = language_id.Model(["xx"], {}, {})
    found = corpus(spark, texts).select("doc_id", language_id.language(spark, model)["lang_pred"].alias("lang")).collect()
    assert [r.lang for r in sorted(found)] == ["und", "und", "und", "xx"]


def test_language_of_held_out_texts(spark):
    rng = np.random.default_rng(3)
    stems = {"xx": ["ka", "ro", "mi"], "yy": ["sch", "ung", "ein"]}
    rows = [(i, " ".join("".join(rng.choice(stems[lang], 3)) for _ in range(30)), lang) for i, lang in enumerate(["xx", "yy"] * 60)]
    rows += [(500, None, "xx"), (501, "12 !", "xx"), (502, "karo", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs.where(~language_id.held_out()))
    found = {r.doc_id: r.f for r in docs.select("doc_id", language_id.language(spark, model).alias("f")).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang in rows[:120])
    assert [found[i].lang_pred for i in (500, 501, 502)] == ["und", "und", "xx"]
    nothing = language_id.fit(docs.limit(0))
    assert docs.limit(3).select(language_id.language(spark, nothing)["lang_pred"]).distinct().collect()[0][0] == "und"


def test_corpus_without_language_labels_keeps_its_texts(spark):
    docs = corpus(spark, ["Some words", "東京", "12 !", "", None]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.in_a_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1]


def test_severity_rises_with_abuse(spark, tmp_path):
    rng = np.random.default_rng(4)
    plain, bad = [f"w{i}" for i in range(200)], ["grr", "bah", "ugh"]  # made-up insults
    rows = []
    for i in range(400):
        words = list(rng.choice(plain, 40)) + list(rng.choice(bad, (i % 4 == 0) * (1 + i % 3), replace=False))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    labelled = spark.createDataFrame(rows + [(900, None, 0), (901, "grr", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled, str(tmp_path / "a"))
    assert (np.diff(model.thresholds) >= 0).all()
    asked = spark.createDataFrame([(0, "w1 w2"), (1, "w1 grr"), (2, "grr bah ugh"), (3, None), (4, "")], "doc_id long, text string")
    found = {r.doc_id: r.f for r in asked.select("doc_id", toxicity.severity(spark, model).alias("f")).collect()}
    assert [found[i].toxic for i in range(5)] == [False, True, True, False, False]
    assert found[0].severity < found[1].severity < found[2].severity
    one_kind = toxicity.fit(labelled.where("toxic = 0"), str(tmp_path / "b"))
    assert not asked.select(toxicity.severity(spark, one_kind)["toxic"]).distinct().collect()[0][0]
