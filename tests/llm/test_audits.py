"""Filter interactions, diverging sources and fingerprints, against plain versions on made-up texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from ledgerline.llm.divergence import divergences, shares
from ledgerline.llm.filter_audit import filtered, interactions
from ledgerline.llm.fingerprints import SIZE, edited_fingerprints, likeness, parsed

SCHEMA = "doc_id long, text string, lang string, source string, part string, n string, id string, `range` string"


@pytest.fixture(scope="module")
def rows():
    """Texts of few words with copies, nulls, ties, a very long one and a source of all but one row in three."""
    draw = random.Random(11)
    words = ["the", "The", "été", "a1b", "x", "#tag", "ÀÉ", "BIG", *(f"w{c}" for c in "abcdefghijklmnopqrstuvwxyz")]
    texts = [" ".join(draw.choices(words, k=draw.choice([1, 20, 60, 90]))) for _ in range(150)]
    texts += [None, "", " \n\t", "the " * 20_000, *texts[:30], None]
    odd = lambda value, i: None if i % 11 == 0 else value
    made = [(i, t, odd(draw.choice(["en", "fr"]), i), odd(draw.choice(["hot", "hot", "s1", "s2"]), i + 5)) for i, t in enumerate(texts)]
    return [*made, (None, texts[0], "en", "hot"), (7, texts[7], "en", "s1"), (500, "été", "xx", "alone")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*row, "clash", "clash", "clash", "clash") for row in rows], SCHEMA)


def test_interactions_equal_chains_run_one_by_one(spark, docs, rows):
    labels = [(i, i % 3 == 0 if i % 7 else None, i % 2 == 0) for i in range(0, 160, 2)] + [(4, True, True), (None, True, True)]
    marks = spark.createDataFrame(labels, "doc_id long, good boolean, bad boolean")
    good, bad = ({i for i, *mark in labels if i is not None and mark[k]} for k in (0, 1))
    first = {}
    for i, text, *_ in rows:
        first[text or ""] = min(first.get(text or "", 1e9), 1e9 if i is None else i)
    tested = []
    for i, text, _, source in rows:
        text = text or ""
        words = [w for w in re.split("[\x20\x09-\x0D]+", text) if w]
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": any(c in text for c in "#$%&*|"), "E": (1e9 if i is None else i) > first[text]}
        tested.append((source or "", fails, i in good, i in bad))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in interactions(filtered(docs, marks, ["good", "bad"]), "ABCDE", ["good", "bad"]).collect()}
    want = {}
    for part in {row[0] for row in tested}:
        share = Counter()
        for order in permutations("ABCDE"):
            left = [row for row in tested if row[0] == part]
            failing = {k: [row for row in left if row[1][k]] for k in order}
            for step, k in enumerate(order, 1):
                gone, left = [row for row in left if row[1][k]], [row for row in left if not row[1][k]]
                share[k] += len(gone)
                only = sum(sum(row[1].values()) == 1 for row in failing[k])
                want[part, "".join(order), step] = [len(left), len(gone), len(failing[k]) - len(gone), only, sum(row[2] for row in gone), sum(row[3] for row in gone)]
        for (name, order, step), values in want.items():
            if name == part:
                values.append(share[order[step - 1]])
    assert got == {key: tuple(values) for key, values in want.items()}


def test_divergences_equal_brute_force(docs, rows):
    n, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    want = set()
    value = lambda p, q: (p - q) ** 2 // (p + q)
    for lang in held:
        kept = [t for t in held[lang] if held[lang][t] >= 10]
        count = {source: [terms[t] for t in kept] for (of, source), terms in n.items() if of == lang}
        share = lambda c: [1 + 10**9 * (x + 2) // (sum(c) + 2 * len(kept)) for x in c]
        p, q = {source: share(c) for source, c in count.items()}, share([sum(c) for c in zip(*count.values())])
        for source, own in p.items():
            pairs = sorted((-sum(map(value, own, p[other])), other.encode()) for other in p if other != source)
            terms = sorted((-value(a, b), t.encode()) for a, b, t, c in zip(own, q, kept, count[source]) if c and a > b)[:10]
            want |= {(lang, source, part, item.decode(), -v, i + 1) for part, ranked in (("pair", pairs), ("term", terms)) for i, (v, item) in enumerate(ranked)}
    got = [tuple(r) for r in divergences(docs).collect()]
    assert len(got) == len(want) and set(got) == want


def test_shares_of_huge_counts_are_exact():
    count, total, kept = 8_123_456_789_012_345, 8_999_999_999_999_999, 77
    assert shares(np.array([count]), np.array([total]), np.array([kept]))[0] == 1 + 10**9 * (count + 2) // (total + 2 * kept)


def test_fingerprints_follow_the_order_of_ids(docs, rows):
    known = sorted(((-1 if i is None else i), text or "") for i, text, *_ in rows)
    want = []
    for (i, text), (_, after) in zip(known, known[1:] + known[:1]):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        a, b, c = parsed([text, edited, after])
        want.append((i, len(text), hashlib.sha256(edited.encode()).hexdigest(), a.astype(">u4").tobytes().hex(), b.astype(">u4").tobytes().hex(), likeness(a, b), likeness(a, c)))
    got = edited_fingerprints(docs)
    assert got.columns[0] == "doc_id"
    assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in got.collect()) == sorted(want)


def test_likeness_follows_shared_text():
    draw = random.Random(3)
    text = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    for n in (600, 5000, 60_000):
        a, b, shift = text(n), text(n), text(137)
        whole, other, moved, half = parsed([a, b, shift + a, a[: n // 2] + b[n // 2 :]])
        assert len(whole) <= SIZE and likeness(whole, whole) == 1
        assert likeness(whole, other) < 0.1 and likeness(whole, moved) > 0.75 and 0.3 < likeness(whole, half) < 0.7
    once, less = parsed(["Buy now! " * 400, "Buy now! " * 300])
    assert likeness(once, less) > 0.6
    empty, one = parsed(["", "x"])
    assert likeness(empty, empty) == 1 and likeness(empty, one) == 0 and len(one)


def test_empty_tables_give_no_rows(spark, docs):
    none, marks = docs.limit(0), spark.createDataFrame([], "doc_id long, good boolean")
    assert interactions(filtered(none, marks, ["good"]), "ABCDE", ["good"]).count() == 0
    assert divergences(none).count() == edited_fingerprints(none).count() == 0
