"""Personal data and credentials in texts.

Patterns find what has a fixed form: e-mail and IP addresses, payment cards that pass
the Luhn check, international phone numbers. A linear-chain conditional random field
adds what has none: numbers and addresses in looser forms, passwords, tokens and keys.

The field reads words (runs of letters and digits, single other signs) around every
digit or at sign, up to ``REACH`` characters away; without one of those near, nothing is
tagged. Its features are the shapes of a word and its neighbours, whether white space
comes before them, and words of the small labelled table that it is fitted on.
Tagging takes many stretches at once: the Viterbi algorithm moves one word ahead in all
of them per step, in numpy. Long stretches are cut into windows of ``WIDTH`` words, read
with ``MARGIN`` words more on both sides. What the field finds must pass a plain check
of its kind, and never displaces what a pattern found.

A missing or empty text has nothing to find. Repeated rows are looked at one by one.
Columns other than doc_id and text are not looked at.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.llm.private_examples import AROUND, MARKED
from regulars.llm.texts import documents

#: In the order in which kinds are listed at one place; patterns know the first four.
KINDS = ("email", "ip", "card", "phone", "secret")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number is tried from its first digit only, and never given back in part, so long ones take linear time.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

REACH = 40
MARK = re.compile(r"[0-9@]+|[(\[][aA][tT][)\]]")
WORD = re.compile(r"[^\W_]+|\S")
WIDTH, MARGIN = 64, 8
#: Stretches tagged together.
TOGETHER = 4096
#: Offsets of the words whose shapes, white space and texts are features of a word.
SHAPES, SPACES, TEXTS = range(-2, 3), (0, 1), (-2, 0)
STEPS, RATE, SHRINK = 250, 0.1, 0.02
NEVER = -1e4

Span = tuple[int, int, str]  # start, end, kind


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    """Whether the digits pass the check of payment cards."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(number)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def is_card(value: str) -> bool:
    number = digits(value)
    return 14 <= len(number) <= 19 and luhn(number)


def is_ip(value: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in value.split("."))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """The longest local part before every host that has one."""
    done = 0
    for host in HOST.finditer(text):
        before = text[done : host.start()]
        start = done + len(before.rstrip(LOCAL_PART))
        if start < host.start():
            yield start, host.end()
            done = host.end()


def fixed_forms(text: str) -> list[Span]:
    """What the patterns find."""
    found = [(a, b, "email") for a, b in emails(text)]
    for kind, pattern, right in (
            ("ip", IP, is_ip), ("card", CARD, is_card), ("phone", PHONE, lambda value: 10 <= len(digits(value)) <= 15)):
        found += [(*m.span(), kind) for m in pattern.finditer(text) if right(m[0])]
    return sorted(found, key=_place)


def _place(span: Span) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


#: What a span that the field proposes must look like.
PLAUSIBLE: dict[str, Callable[[str], bool]] = {
    "email": lambda value: bool(re.search(r"@|\bat\b", value, re.I)) and bool(re.search(r"\.|\bdot\b", value, re.I)),
    "ip": lambda value: value.count(":") > 2 or value.count(".") == 3 and is_ip(value),
    "card": is_card,
    "phone": lambda value: 7 <= len(digits(value)) <= 15,
    "secret": lambda value: len(value) >= 8 and bool(digits(value)),
}


def shape(word: str) -> str:
    """A word's kind of characters and rough length; signs stand for themselves."""
    size = len(word)
    if word.isdigit():
        return f"9*{size if size < 6 else 6 if size < 9 else 9 if size < 14 else 14 if size < 20 else 20}"
    if word.isalpha():
        return "X" if size > 1 and word.isupper() else "Xx" if word[0].isupper() else "x"
    return f"x9*{0 if size < 8 else 8 if size < 16 else 16}{'X' * word.isupper()}" if word.isalnum() else word


class Words(NamedTuple):
    """Words of many texts, one after the other."""

    stretch: np.ndarray  # words of different stretches never influence each other
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray  # a row for each word


class Model(NamedTuple):
    shapes: dict[str, int]  # from 1 on; 0 stands for others
    words: dict[str, int]
    weights: np.ndarray  # feature by label
    follow: np.ndarray  # label by next label


#: Outside of anything, then the first and further words of every kind.
LABELS = 1 + 2 * len(KINDS)


def _barred() -> np.ndarray:
    """A further word follows only words of its kind."""
    barred = np.zeros((LABELS, LABELS))
    for kind in range(len(KINDS)):
        barred[:, 2 * kind + 2] = NEVER
        barred[[2 * kind + 1, 2 * kind + 2], 2 * kind + 2] = 0
    return barred


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Where the field reads a text."""
    start = end = -1
    for mark in MARK.finditer(text):
        if mark.start() - REACH > end:
            if end >= 0:
                yield start, end
            start = max(0, mark.start() - REACH)
        end = mark.end() + REACH
    if end >= 0:
        yield start, min(end, len(text))


def read(texts: Iterable[str], shapes: dict[str, int], words: dict[str, int]) -> Words:
    """The words in all stretches of ``texts`` with their features."""
    rows, number = [], -1
    known: dict[str, tuple[int, int]] = {}
    for i, text in enumerate(texts):
        for a, b in stretches(text):
            number += 1
            last = a
            for word in WORD.finditer(text, a, b):
                value, (start, end) = word[0], word.span()
                if value not in known:
                    known[value] = shapes.get(shape(value), 0), words.get(value.lower(), 0)
                rows.append((number, i, start, end, *known[value], start > last))
                last = end
    table = np.array(rows, np.int64).reshape(-1, 7)
    stretch, text, start, end, shaped, named, spaced = table.T
    columns, base = [], 0
    for values, size, offsets in ((shaped, len(shapes) + 1, SHAPES), (spaced, 2, SPACES), (named, len(words) + 1, TEXTS)):
        for offset in offsets:
            # Beyond a stretch's ends stands one more value.
            beside = np.full(len(table), size)
            here, there = (slice(max(0, -o), max(0, len(table) - max(0, o))) for o in (offset, -offset))
            beside[here] = np.where(stretch[here] == stretch[there], values[there], size)
            columns.append(base + beside)
            base += size + 1
    return Words(stretch, text, start, end, np.stack(columns, 1))


def n_features(shapes: dict[str, int], words: dict[str, int]) -> int:
    return (len(shapes) + 2) * len(SHAPES) + 3 * len(SPACES) + (len(words) + 2) * len(TEXTS)


def best_labels(scores: np.ndarray, sizes: np.ndarray, follow: np.ndarray) -> np.ndarray:
    """Viterbi's labels for sequences of ``sizes`` words; ``scores`` is sequence by word by label."""
    back = np.zeros(scores.shape, np.int8)
    total = scores[:, 0] + follow[0]  # before the first word nothing is open
    for t in range(1, scores.shape[1]):
        ways = total[:, :, None] + follow
        back[:, t] = ways.argmax(1)
        on = (t < sizes)[:, None]
        total = np.where(on, ways.max(1) + scores[:, t], total)
        back[:, t] = np.where(on, back[:, t], np.arange(LABELS))
    labels = np.empty(scores.shape[:2], np.int64)
    labels[:, -1] = total.argmax(1)
    for t in range(scores.shape[1] - 1, 0, -1):
        labels[:, t - 1] = back[np.arange(len(back)), t, labels[:, t]]
    return labels


def tag(words: Words, model: Model) -> np.ndarray:
    """The label of every word."""
    n, labels = len(words.stretch), np.zeros(len(words.stretch), np.int64)
    if not n:
        return labels
    first = np.flatnonzero(np.r_[True, words.stretch[1:] != words.stretch[:-1]])
    last = np.r_[first[1:], n]
    # Cores of WIDTH words cover every stretch once; a window is a core with its margins.
    cores = -(-(last - first) // WIDTH)
    owner = np.repeat(np.arange(len(first)), cores)
    core = first[owner] + WIDTH * (np.arange(len(owner)) - np.repeat(np.cumsum(cores) - cores, cores))
    begin, end = np.maximum(core - MARGIN, first[owner]), np.minimum(core + WIDTH + MARGIN, last[owner])
    order = np.argsort(end - begin, kind="stable")
    for at in range(0, len(order), TOGETHER):
        part = order[at : at + TOGETHER]
        sizes = end[part] - begin[part]
        place = begin[part][:, None] + np.arange(sizes.max())
        scores = model.weights[words.features[np.minimum(place, n - 1)]].sum(2)
        found = best_labels(scores, sizes, model.follow)
        own = (place >= core[part][:, None]) & (place < np.minimum(core + WIDTH, last[owner])[part][:, None])
        labels[place[own]] = found[own]
    return labels


def _parse(marked: str) -> tuple[str, list[Span]]:
    """A marked example's text and spans."""
    text, spans = "", []
    for before, kind, value in re.findall(r"([^{]*)(?:\{(\w+)\|([^}]*)\})?", marked):
        text += before
        if kind:
            spans.append((len(text), len(text) + len(value), kind))
        text += value
    return text, spans


def fit(examples: Iterable[tuple[str, list[Span]]]) -> Model:
    """The field of greatest penalised likelihood for a small labelled table of texts and their spans."""
    texts, spans = zip(*examples)
    found = [w for text in texts for a, b in stretches(text) for w in WORD.findall(text, a, b)]
    shapes = {s: i for i, s in enumerate(sorted({shape(w) for w in found}), 1)}
    # Only words in two examples and more can tell anything about a third.
    often = {w for w in {w.lower() for w in found if w.isalpha()} if sum(w in re.findall(r"\w+", t.lower()) for t in texts) > 1}
    vocabulary = {w: i for i, w in enumerate(sorted(often), 1)}
    words = read(texts, shapes, vocabulary)
    gold = np.zeros(len(words.text), np.int64)
    for i, own in enumerate(spans):
        for start, end, kind in own:
            inside = np.flatnonzero((words.text == i) & (words.start >= start) & (words.end <= end))
            gold[inside] = 2 * KINDS.index(kind) + 2
            gold[inside[:1]] -= 1
    _, first, sizes = np.unique(words.stretch, return_index=True, return_counts=True)
    place = np.minimum(first[:, None] + np.arange(sizes.max()), len(gold) - 1)
    real = np.arange(sizes.max()) < sizes[:, None]
    size, barred = n_features(shapes, vocabulary), _barred()
    want = np.zeros((size, LABELS))
    np.add.at(want, (words.features, gold[:, None]), 1)
    pairs = real[:, 1:]
    steps = np.zeros((LABELS, LABELS))
    np.add.at(steps, (gold[place[:, :-1]][pairs], gold[place[:, 1:]][pairs]), 1)
    np.add.at(steps, (0, gold[first]), 1)
    by = np.argsort(words.features, axis=None, kind="stable")  # words by their features, to sum over each
    used, firsts = np.unique(words.features.ravel()[by], return_index=True)
    values = np.zeros(size * LABELS + LABELS**2)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        weights, follow = values[: size * LABELS].reshape(size, LABELS), values[size * LABELS :].reshape(LABELS, LABELS)
        node, edge = _expected(weights[words.features].sum(1)[place], real, follow + barred)
        mass = np.zeros((size, LABELS))
        mass[used] = np.add.reduceat(node[real][by // words.features.shape[1]], firsts)
        up = np.r_[(want - mass).ravel(), (steps - edge).ravel()] - SHRINK * values
        mean, square = 0.9 * mean + 0.1 * up, 0.99 * square + 0.01 * up**2
        values = values + RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Model(shapes, vocabulary, values[: size * LABELS].reshape(size, LABELS), values[size * LABELS :].reshape(LABELS, LABELS) + barred)


def _expected(scores: np.ndarray, real: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances of every word's labels, and expected numbers of label pairs, by the forward-backward algorithm."""
    chance, step = np.exp(scores - scores.max(2, keepdims=True)), np.exp(follow)
    length, real = scores.shape[1], real[:, :, None]
    ahead, behind, sums = np.empty_like(chance), np.ones_like(chance), np.ones((*chance.shape[:2], 1))
    for t in range(length):
        now = (ahead[:, t - 1] @ step if t else step[0]) * chance[:, t]
        sums[:, t] = np.where(real[:, t], now.sum(1, keepdims=True), 1)
        ahead[:, t] = np.where(real[:, t], now / sums[:, t], ahead[:, t - 1])
    after = chance / sums * real  # what a word adds, times what follows it
    for t in range(length - 1, 0, -1):
        after[:, t] *= behind[:, t]
        behind[:, t - 1] = np.where(real[:, t], after[:, t] @ step.T, 1)
    edge = step * np.einsum("nti,ntj->ij", ahead[:, :-1], after[:, 1:], optimize=True)
    node = ahead * behind
    edge[0] += node[:, 0].sum(0)
    return node, edge


def loose_forms(texts: list[str], model: Model) -> list[list[Span]]:
    """What the field finds in each text."""
    words = read(texts, model.shapes, model.words)
    labels = tag(words, model)
    found: list[list[Span]] = [[] for _ in texts]
    heads = np.flatnonzero(labels % 2)
    for head in heads.tolist():
        tail = head
        while tail + 1 < len(labels) and labels[tail + 1] == labels[head] + 1 and words.stretch[tail + 1] == words.stretch[head]:
            tail += 1
        text, kind = int(words.text[head]), KINDS[int(labels[head]) // 2]
        start, end = int(words.start[head]), int(words.end[tail])
        if PLAUSIBLE[kind](texts[text][start:end]):
            found[text].append((start, end, kind))
    return found


def spans(texts: list[str], model: Model) -> list[list[tuple[int, int, str, bool]]]:
    """Start, end, kind and whether a pattern found it, of all private data in each text, in order."""
    result = []
    for text, loose in zip(texts, loose_forms(texts, model)):
        fixed = fixed_forms(text)
        free = (s for s in loose if not any(s[0] < b and a < s[1] for a, b, _ in fixed))
        result.append([(*s, base) for s, base in sorted([*zip(fixed, repeat(True)), *zip(free, repeat(False))], key=lambda x: _place(x[0]))])
    return result


def default_model() -> Model:
    """A model of the labelled table that comes with the library, each example alone and amid other text."""
    around, marked = AROUND.splitlines(), MARKED.splitlines()
    amid = [f"{around[(i + k) % len(around)]} {line} {around[(3 * i + k) % len(around)]}" for i, line in enumerate(marked) for k in (0, 4, 7)]
    return fit(map(_parse, marked + amid))


def find(docs: DataFrame, model: Model | None = None) -> DataFrame:
    """doc_id and spans (in code points, end exclusive) of every row; ``base`` marks those that a pattern found."""
    sent = docs.sparkSession.sparkContext.broadcast(tuple(model or default_model()))
    kind = "array<struct<start: int, end: int, kind: string, base: boolean>>"
    fields = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("base", pa.bool_())])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*sent.value)
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                rows = [[dict(zip(("start", "end", "kind", "base"), s)) for s in row] for row in spans([t or "" for t in part["text"].to_pylist()], own)]
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), pa.array(rows, pa.list_(fields))], ["doc_id", "spans"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(each, f"doc_id long, spans {kind}")


def listed(found: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count(found: Column, kind: str) -> Column:
    """Number of spans of a kind."""
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")


def private_data(spark: SparkSession, src: str) -> DataFrame:
    """What the whole corpus holds: counts of each fixed form, a digest of those, and all spans."""
    base = F.filter("spans", lambda s: s["base"])
    counts = [count(base, kind).alias(f"n_{kind}") for kind in KINDS[:4]]
    return find(documents(spark, src)).select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
