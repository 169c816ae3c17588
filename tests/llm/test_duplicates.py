"""Near-duplicate documents, repeated lines and benchmark passages, against plain versions."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from ledgerline.llm.components import connected_components, joined_components
from ledgerline.llm.decontaminate import Decontaminator, words_hit
from ledgerline.llm.lines import SKETCH, SLOTS, Hashes, LineDedup, long_line, near, rare_grams, segment_keys, sketches_near, within_edits, word_edits
from ledgerline.llm.minhash import MinHash

SCHEMA = "doc_id long, text string, component string, row string"


@pytest.fixture(scope="module")
def corpus():
    """Groups of copies with some words changed, and odd texts; all made up."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    texts = [None, "", "  \n", "one", "ONE", "one two", "É x", "é x"]
    for _ in range(12):
        base = [word() for _ in range(120)]
        for _ in range(8):
            copy = list(base)
            for _ in range(draw.randint(0, 6)):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
            base = copy if draw.random() < 0.5 else base
    return list(enumerate(texts + texts[-3:]))


def components(ids, linked):
    label = {i: i for i in ids}
    for a, b in linked:
        x, y = label[a], label[b]
        label = {i: min(x, y) if v in (x, y) else v for i, v in label.items()}
    return label


def test_groups_equal_all_pairs(spark, corpus):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in corpus}
    near = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    label = components(sets, near)
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in corpus], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in MinHash().groups(docs).collect()}
    assert got == {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_rows_without_id_are_kept_and_empty_tables_work(spark):
    docs = spark.createDataFrame([(None, "a b c d e f", "", ""), (None, "a b c d e f", "", ""), (3, "a b c d e f", "", "")], SCHEMA)
    assert all(r.kept for r in MinHash().groups(docs).collect())
    empty = docs.limit(0)
    assert MinHash().groups(empty).count() == LineDedup().report(empty).count() == LineDedup().cleaned(empty).count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last = [i]
        for j, y in enumerate(b, 1):
            last.append(min(row[j] + 1, last[-1] + 1, row[j - 1] + (x != y)))
        row = last
    return row[-1]


def test_edit_distance_and_candidates_miss_nothing():
    draw = random.Random(6)
    for _ in range(3000):
        a = "".join(draw.choice("abc") for _ in range(draw.randint(7, 14)))
        b = "".join(c for c in a if draw.random() > 0.1) + draw.choice(["", "a", "b"])
        edits = draw.randint(1, 3)
        near = distance(a, b) <= edits
        assert within_edits(a, b, edits) == near
        if near and a != b and min(len(a), len(b)) > 2 * edits:
            keys, roles, places = segment_keys(Hashes(sorted((a, b), key=len, reverse=True)), edits, np.arange(2))
            assert set(keys[places == 0]) & set(keys[(places == 1) & (roles == 0)])


def test_lines_with_few_changed_words_share_a_rare_gram():
    draw = random.Random(9)
    common = np.random.default_rng(9).integers(0, 256, SLOTS).astype(np.uint8)
    for letters in ("ab", "abcdefgh"):
        word = lambda: "".join(draw.choice(letters) for _ in range(5))
        for _ in range(1500):
            a = [word() for _ in range(draw.choice([draw.randint(10, 60), draw.randint(60, 900)]))]
            b, edits = list(a), word_edits(len(a))
            for i in range(edits):  # evenly spread, so that they touch most grams
                place = min(len(b) - 1, (i + 1) * len(a) // (edits + 1))
                b[place : place + draw.randint(0, 1)] = [word()] * draw.randint(0, 1)
            assert within_edits(a, b, edits)
            if len(b) >= 10:
                keys, places = rare_grams(*Hashes([" ".join(a), "\t".join(b)]).words(), common, 2)
                assert set(keys[places == 0]) & set(keys[places == 1])
            text = " ".join(a)
            for _ in range(2):  # characters, spaces too
                place = draw.randrange(len(text))
                text = text[:place] + draw.choice(["", " ", "x"]) + text[place + draw.randint(0, 1) :]
            if min(len(a), len(text.split())) >= long_line(2) - 2:
                keys, places = rare_grams(*Hashes([" ".join(a), text]).words(), common, 2)
                assert set(keys[places == 0]) & set(keys[places == 1])


def test_lines_are_looked_up_by_few_grams():
    draw = random.Random(11)
    lines = [" ".join(str(draw.random()) for _ in range(100)) for _ in range(200)]
    keys, _ = rare_grams(*Hashes(lines).words(), np.zeros(SLOTS, np.uint8), 2)
    assert 6 * len(lines) <= len(keys) < 12 * len(lines)  # five words may differ; these touch up to 20 grams


def test_sketches_keep_near_lines_and_rule_out_most_others():
    draw = random.Random(10)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randint(1, 7)))
    n_near = n_far = ruled_out = 0
    for _ in range(4000):
        a = " ".join(word() for _ in range(draw.choice([6, 12, 25, 90])))
        b = a.split()
        for _ in range(draw.choice([0, 1, 1, 2, 4, 20])):
            b[draw.randrange(len(b))] = draw.choice([word(), ""])
        b = " ".join(b)
        for _ in range(draw.randint(0, 2)):
            place = draw.randrange(len(b))
            b = b[:place] + draw.choice(["", " ", "x"]) + b[place + draw.randint(0, 1) :]
        hashes = Hashes([a, b])
        sketch = hashes.sketches(*hashes.words())
        maybe = bool(sketches_near([sketch[c][:1] for c in SKETCH], [sketch[c][1:] for c in SKETCH], 2)[0])
        if near(a, b, 2):
            n_near += 1
            assert maybe
        elif not near(a, b, 6):
            n_far += 1
            ruled_out += not maybe
    assert n_near > 1000 and ruled_out > 0.5 * n_far > 200


def test_line_classes_equal_all_pairs(spark):
    """Lines of 3 to 60 made-up words, each with some near copies, and a passage that unlike lines share."""
    draw = random.Random(12)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 9)))
    passage, lines = [word() for _ in range(30)], []
    for i in range(60):
        base = [word() for _ in range(draw.choice([3, 8, 12, 25, 60]))] + passage * (i % 3 == 0)
        for _ in range(4):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = word()
            lines.append(" ".join(copy))
            text = lines[-1]
            place = draw.randrange(len(text))
            lines.append(text[:place] + draw.choice(["", "x", " "]) + text[place + 1 :])
            base = copy if draw.random() < 0.5 else base
    lines = [x for x in dict.fromkeys(lines) if len(x) >= 30]
    label = components(range(len(lines)), [(a, b) for a, b in combinations(range(len(lines)), 2) if near(lines[a], lines[b], 2)])
    docs = spark.createDataFrame([(i, x, "a", "b") for i, x in enumerate(lines)], SCHEMA)
    got = {r.id: r.line_class for r in LineDedup().repeats(docs).collect()}
    assert set(got) == {i for i in label if label[i] != i}
    classes = {}
    for i, class_ in got.items():
        assert classes.setdefault(label[i], class_) == class_
    assert len(set(classes.values())) == len(classes) > 20


def test_long_lines_with_a_changed_word_repeat(spark):
    words = [f"word{i}" for i in range(45)]
    line = lambda changed: " ".join(changed.get(i, w) for i, w in enumerate(words))
    texts = [line({}), line({20: "another"}), line({5: "one", 30: "two"}), line({5: "a", 15: "b", 25: "c", 35: "d", 44: "e"})]
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id: r.n_repeated for r in LineDedup().report(docs).collect()} == {0: 0, 1: 1, 2: 1, 3: 0}
    short = "one two three four five six seven eight nine ten eleven twelve"
    assert near(short, short.replace("six", "too"), 2) and not near(short, short.replace("seven", "thousand"), 2)


def test_short_lines_repeat_only_equal_ones(spark):
    texts = ["Rights reserved.\n\none", "two\n\nRights reserved.", "Rights reserved!\n\nthree"]
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id: r.positions for r in LineDedup().report(docs).collect()} == {0: [], 1: [2], 2: []}


def test_first_line_of_a_class_stays(spark):
    line = "The same forty characters stand in here."
    docs = spark.createDataFrame([
        (1, f"own first line of the first document\n{line}\nshort", "a", "b"), (2, f"{line[:-1]}!\nshort\n{line}", "a", "b"),
        (3, line, "a", "b"), (4, None, "a", "b"), (5, "", "a", "b"), (6, "short", None, None)], SCHEMA)
    report = {r.doc_id: (r.n_lines, r.positions) for r in LineDedup().report(docs).collect()}
    assert report == {1: (3, []), 2: (3, [0, 1, 2]), 3: (1, [0]), 4: (0, []), 5: (1, []), 6: (1, [0])}
    cleaned = LineDedup().cleaned(docs)
    assert cleaned.columns == docs.columns
    assert {r.doc_id: r.text for r in cleaned.collect()} == {1: f"own first line of the first document\n{line}\nshort", 4: None, 5: ""}


def test_nothing_is_left_of_a_copied_document(spark):
    text = "A line that is longer than thirty characters.\n\nHello.\n  \nAnother line of more than thirty characters."
    docs = spark.createDataFrame([(1, text, "a", "b"), (2, text, "a", "b"), (3, f"{text}\nNew.", "a", "b"), (4, "Hello!", "a", "b")], SCHEMA)
    assert {r.doc_id: r.text.split() for r in LineDedup().cleaned(docs).collect()} == {1: text.split(), 3: ["New."], 4: ["Hello!"]}


def test_hit_words_equal_a_plain_search(spark):
    draw = random.Random(7)
    words = ["Tom", "é", "É", "x1", "of", "the"]
    text = lambda n: " ".join(draw.choice(words) for _ in range(n))
    items = [(1, text(14)), (2, text(12)), (3, text(3)), (4, ""), (5, None), (6, text(10))]
    docs = [(i, text(draw.randint(0, 40)), "", "") for i in range(60)] + [(100, items[0][1].upper().replace("É", "É"), "", ""), (101, f"a, {items[1][1]}!", "", ""), (102, None, "", "")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for i, t in items:
        w = split(t)
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k : k + n]), set()).add(str(i))
    want = {}
    for i, t, *_ in docs:
        w, hit, found = split(t), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= ids
        want[i] = (len(w), len(hit), sorted(found))
    search = Decontaminator(spark.createDataFrame(items, "item_id long, text string"))
    table = spark.createDataFrame(docs, SCHEMA)
    got = {r.id: (r.n_words, r.n_hit, r["items"]) for r in search.hits(table).withColumn("n_hit", words_hit()).collect()}
    assert got == want
    assert {r.doc_id for r in search.clean(table).collect()} == {i for i, (_, hit, _) in want.items() if not hit}


def test_more_edges_join_known_components(spark):
    first, more = [(1, 2), (2, 3), (5, 6), (8, 9)], [(3, 6), (9, 10), (11, 12), (0, 12)]
    edges = lambda pairs: spark.createDataFrame(pairs, "a long, b long")
    got = joined_components(connected_components(edges(first)), edges(more)).collect()
    assert sorted(map(tuple, got)) == sorted(components({x for pair in first + more for x in pair}, first + more).items())


def test_survey_of_lines_has_few_rows_besides_them(spark):
    docs = spark.createDataFrame([(" ".join(f"word{i}" for i in range(5000)),)], "text string")
    survey = LineDedup().survey(docs)
    assert survey.where("slot < 0").count() == 1
    assert survey.count() < 100
    assert np.count_nonzero(LineDedup().commonness(survey)) > 4000
