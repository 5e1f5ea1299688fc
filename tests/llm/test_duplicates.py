"""Exact and near duplicates and repeated passages, against brute force."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from regulars.llm import bktree, content_sort, line_dedup, simhash_dedup
from regulars.operators import components
from tests.llm.rows import clashing, corpus

ODD = ["a b", "a  b ", None, "", " \n", "ab", "A b", "x" * 200_000, "x" * 200_000 + " ", "tie one", "tie one", "ä b"]


def test_equal_texts_keep_the_longest(spark, tmp_path):
    docs = clashing(corpus(spark, ODD + [(50, "a b"), (50, "a b"), (None, "a b")]))
    rows = content_sort.copies(docs, str(tmp_path)).collect()
    assert len(rows) == len(ODD) + 3
    ab = [r for r in rows if r.keep_id == 1]
    assert sorted(str(r.doc_id) for r in ab) == ["0", "1", "5", "50", "50", "None"] and {r.group_size for r in ab} == {6}
    assert [r.doc_id for r in ab if r.kept] == [1]
    assert {r.doc_id: r.keep_id for r in rows if r.doc_id in (2, 3, 4, 7, 8, 9, 10, 11)} == {2: 4, 3: 4, 4: 4, 7: 8, 8: 8, 9: 9, 10: 9, 11: 11}
    stay = content_sort.without_copies(docs)
    assert stay.columns == docs.columns
    assert sorted(r.doc_id for r in stay.collect()) == sorted(r.doc_id for r in rows if r.kept)


def test_many_copies_lie_in_several_places(spark, tmp_path):
    rows = content_sort.copies(corpus(spark, ["same text"] * 500 + ["other"]), str(tmp_path)).collect()
    assert sum(r.kept for r in rows) == 2 and {r.group_size for r in rows} == {500, 1}


def plain_fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    runs = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark, tmp_path):
    random.seed(5)
    words = [f"w{i}" for i in range(300)]
    texts = list(ODD)
    for _ in range(12):
        base = random.choices(words, k=400)
        for _ in range(6):
            own = list(base)
            own[random.randrange(400)] = "changed"
            texts.append(" ".join(own))
    rows = simhash_dedup.near_duplicates(clashing(corpus(spark, texts)), str(tmp_path)).collect()
    prints = [plain_fingerprint(t or "") for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
    assert len(set(group)) < 40


@pytest.mark.parametrize("tree", [3, 20_000])
def test_large_shards_lose_no_link(spark, tmp_path, monkeypatch, tree):
    monkeypatch.setattr(simhash_dedup, "TREE", tree)
    chain = np.cumsum([0] + [1 << i for i in range(40)]).tolist()  # each one bit from the last
    prints = spark.createDataFrame([(i, p) for i, p in enumerate(chain)], "node long, simhash long")
    found = components.components(simhash_dedup.links(prints), str(tmp_path)).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(1, 41)}


def test_tree_search_finds_all_within_the_radius():
    prints = np.unique(np.random.default_rng(1).integers(0, 1 << 12, 800).astype(np.uint64))
    tree = (np.arange(len(prints)) % 3).astype(np.int64)
    found = {(int(q), int(n)) for qs, ns in bktree.search(bktree.plant(prints, tree, 3), prints, tree, 2) for q, n in zip(qs, ns)}
    assert found == {(i, j) for i in range(len(prints)) for j in range(len(prints))
                     if tree[i] == tree[j] and int(prints[i] ^ prints[j]).bit_count() <= 2}


def test_components_of_chains_and_stars(spark, tmp_path):
    edges = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    links = spark.createDataFrame(edges, "node long, other long")
    found = {r.node: r.component for r in components.components(links, str(tmp_path / "a")).collect()}
    assert found == {i: 1 for i in range(2, 31)} | {i: 100 for i in range(101, 160)}
    assert components.components(links.limit(0), str(tmp_path / "b")).count() == 0


def test_later_document_loses_the_shared_passage(spark, tmp_path):
    passage = " ".join(f"Word{i} goes here now." for i in range(20))
    texts = [f"First start. {passage} First end.", "Nothing shared here at all.", f"Second start.\n{passage}\nSecond end.", None, "", passage,
             "First start."]
    docs = clashing(corpus(spark, texts))
    clean = line_dedup.without_repeats(docs, line_dedup.repeated_lines(docs, str(tmp_path)))
    left = {r.doc_id: r.text for r in clean.select("doc_id", "text").collect()}
    assert left == dict(enumerate(texts)) | {2: "Second start.\nSecond end.", 5: ""}


def test_passage_amid_sentences_is_found(spark, tmp_path):
    passage = "goes on, " + ", ".join(f"part {i} of the long passage" for i in range(9)) + " and then"
    texts = [f"One text that {passage} stops.", f"Another which {passage} leaves."]
    docs = corpus(spark, texts)
    clean = line_dedup.without_repeats(docs, line_dedup.repeated_lines(docs, str(tmp_path)))
    left = {r.doc_id: r.text for r in clean.select("doc_id", "text").collect()}
    assert left == {0: texts[0], 1: "Another which goes on, part 8 of the long passage and then leaves."}


def test_lines_put_together_are_the_text():
    for text in ("A b. C d!\n\nE", " . ", "\n", "no end", "a.b. c.  d"):
        assert "".join(line_dedup.cut(text)) == text
    random.seed(3)
    for n in (0, 1, 11, 12, 13, 300):
        text = "".join(random.choice(["a", "bc", "d.", "e,"]) + random.choice([" ", " ", " ", "  ", "\n", "\t", "\u3000", "\n\n"]) for _ in range(n))
        for text in (text, f" {text}", text.replace(".", "").replace(",", "").replace("\n", " ")):
            found = line_dedup.cut(text)
            assert "".join(found) == text
            assert all(0 < len(line.split()) <= 12 and "\n" not in line.strip() for line in found if n)


def test_texts_split_together_have_the_lines_that_each_has_alone():
    dice = random.Random(6)
    blanks = [" "] * 5 + ["  ", "\n", "\t", "\u3000", "\x85", "\x1d", "\u2009"]
    texts = ["", None, " \n", "\n a b"]
    texts += ["".join(dice.choice(["a", "bc", "d.", "é,", "語"]) + dice.choice(blanks) for _ in range(dice.randrange(90))) for _ in range(50)]
    lines = line_dedup.Lines(pa.array(["not looked at. ", *texts])[1:])
    split = [[] for _ in texts]
    for i, owner in enumerate(lines.owner.tolist()):
        split[owner].append(bytes(lines.bytes[lines.begin[i] : lines.end[i]]).decode())
    assert [own or [text or ""] for own, text in zip(split, texts)] == [line_dedup.cut(text or "") for text in texts]
    assert len(lines.words) == sum(len((text or "").split()) for text in texts)


def test_missing_text_under_a_repeated_id_stays_missing(spark, tmp_path):
    passage = "".join(clauses("part"))
    docs = corpus(spark, [(0, passage), (1, "Own. " + passage), (1, None)])
    clean = line_dedup.without_repeats(docs, line_dedup.repeated_lines(docs, str(tmp_path)))
    assert sorted((r.doc_id, str(r.text)) for r in clean.collect()) == [(0, passage), (1, "None"), (1, "Own. ")]


def without_repeats(spark, folder, texts):
    docs = corpus(spark, texts)
    clean = line_dedup.without_repeats(docs, line_dedup.repeated_lines(docs, str(folder)))
    return [r.text for r in clean.orderBy("doc_id").collect()]


def clauses(name, n=5):
    """Made-up clauses of ten words each."""
    return [f"{name}{i} has ten words in all and ends right here, " for i in range(n)]


def test_passage_is_found_behind_an_edited_copy(spark, tmp_path):
    passage = clauses("part")
    edited = [*passage[:2], "this clause is another one, ", *passage[3:]]
    texts = ["".join(edited), "Second. " + "".join(passage), "Third. " + "".join(passage) + "End."]
    assert without_repeats(spark, tmp_path, texts) == [*texts[:2], "Third. End."]


def test_passage_is_found_though_its_clauses_came_first_elsewhere(spark, tmp_path):
    passage = clauses("part")
    texts = [*passage, "".join(passage), "Last. " + "".join(passage)]
    assert without_repeats(spark, tmp_path, texts) == [*texts[:-1], "Last. "]


def test_doubled_and_moved_passages_go(spark, tmp_path):
    p, q = "".join(clauses("part")), "".join(clauses("other"))
    texts = [f"One. {p}Between. {q}", f"Two. {p}{p}", f"Three. {q}Amid. {p}End."]
    assert without_repeats(spark, tmp_path, texts) == [texts[0], "Two. ", "Three. Amid. End."]


def test_deleted_lines_match_a_search_over_all_pairs(spark, tmp_path):
    dice = random.Random(8)
    stock = [" ".join(f"w{dice.randrange(40)}" for _ in range(dice.randrange(3, 12))) + "." for _ in range(30)]
    passages = [[dice.choice(stock) for _ in range(dice.randrange(3, 12))] for _ in range(12)]
    texts = []
    for _ in range(60):
        own = []
        for _ in range(dice.randrange(1, 7)):
            part = dice.choice(passages)
            own += dice.choice([part, part[2:], part[:-1], part + part, [dice.choice(stock)]])
        texts.append("\n".join(own))
    split = [[line.split() for line in line_dedup.cut(text)] for text in texts]

    def repeated(d):
        gone = set()
        for earlier in split[:d]:
            for shift in range(-len(split[d]), len(earlier)):
                block = []
                for i, line in enumerate([*split[d], None]):
                    if line and 0 <= i + shift < len(earlier) and line == earlier[i + shift]:
                        block.append(i)
                        continue
                    if sum(len(split[d][k]) for k in block) >= line_dedup.WORDS:
                        gone.update(block)
                    block = []
        return sorted(gone)

    found = {r.doc_id: r.repeated for r in line_dedup.repeated_lines(clashing(corpus(spark, texts)), str(tmp_path)).collect()}
    expected = {d: gone for d in range(len(texts)) if (gone := repeated(d))}
    assert found == expected and 30 < len(found) < 60


def test_passage_without_punctuation_is_found(spark, tmp_path):
    random.seed(4)
    words = lambda n: " ".join(f"w{random.randrange(10**6)}" for _ in range(n))
    texts = []
    for _ in range(40):
        passage = words(48)
        texts += [f"{words(20)} {passage} {words(20)}", f"{words(31)} {passage} {words(9)}"]
    left = without_repeats(spark, tmp_path, texts)
    assert left[::2] == texts[::2]
    for text, rest in zip(texts[1::2], left[1::2]):
        assert 25 <= len(text.split()) - len(rest.split()) <= 48
        assert rest.split()[:31] == text.split()[:31] and rest.split()[-9:] == text.split()[-9:]


def test_empty_tables(spark, tmp_path):
    docs = corpus(spark, ["x"]).limit(0)
    assert content_sort.copies(docs, str(tmp_path / "a")).count() == 0
    assert simhash_dedup.near_duplicates(docs, str(tmp_path / "b")).count() == 0
    assert line_dedup.repeated_lines(docs, str(tmp_path / "c")).count() == 0
