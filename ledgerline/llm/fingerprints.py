"""Fingerprints of documents by locally consistent parsing.

A text is cut into phrases where its own characters say so, level by level.  Repeated symbols are first joined, so that
neighbours differ.  Deterministic coin tossing then gives each symbol a label from 0 to 5 that depends on it and on
the four symbols before it: in each toss, the lowest bit in which two neighbours differ, and its value.  A phrase begins at
each local maximum of the labels, and its name is a hash of its symbols.  The names are the next level's symbols.
Equal substrings thus get equal phrases wherever they stand, but for a few at either end.

The fingerprint holds the ``SIZE`` smallest hashes of a text's phrases from the second level up (about nine characters
and more), each as eight hexadecimal digits in rising order.  Later occurrences of a phrase count as phrases of their
own.  Two fingerprints estimate which share of their texts' phrases is common to both (Dice coefficient); it is exact
for texts with fewer than ``SIZE`` phrases.

Null texts count as empty ones.  These have an empty fingerprint, which is like another empty one only.  Texts of any
length are parsed whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import staged

SIZE = 64
CHUNK = 500_000  # characters that are parsed at a time, unless one text is longer


def scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def tossed(x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One coin toss; ``first``: the places where a text begins, whose symbols have no neighbour before them."""
    differ = np.empty_like(x)
    differ[1:] = x[1:] ^ x[:-1]
    differ[first] = 1
    low = differ & (~differ + x.dtype.type(1))
    place = np.bitwise_count(low - x.dtype.type(1))
    return place << np.uint8(1) | ((x & low) != 0)


def phrases(x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of the next level's phrases, and where each text begins among them."""
    begins = np.empty(len(x), bool)
    begins[1:] = x[1:] != x[:-1]
    begins[first] = True
    runs = np.flatnonzero(begins)
    length = np.diff(runs, append=len(x)).astype(np.uint64)
    x, first = x[runs], np.searchsorted(runs, first)
    x = np.where(length > 1, scrambled(x + length), x)
    label = x
    for _ in range(4):  # labels of 7, 4 and 3 bits, then 0 to 5
        label = tossed(label, first)
    begins = np.zeros(len(x), bool)
    begins[1:-1] = (label[1:-1] > label[:-2]) & (label[1:-1] > label[2:])
    last = np.append(first[1:], len(x)) - 1
    begins[last] = False  # a text's last symbol has no neighbour behind it
    begins[first] = True
    starts = np.flatnonzero(begins)
    within = np.arange(len(x)) - np.repeat(starts, np.diff(starts, append=len(x)))
    return scrambled(np.add.reduceat(scrambled(x + within.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), starts)), np.searchsorted(starts, first)


def parsed(texts: Sequence[str]) -> list[np.ndarray]:
    """The fingerprint of each text, as numbers."""
    prints = [np.empty(0, np.uint32)] * len(texts)
    owner = np.array([i for i, text in enumerate(texts) if text], np.int64)
    if not len(owner):
        return prints
    first = np.cumsum([0] + [len(texts[i]) for i in owner[:-1]])
    x = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    x, first = phrases(x, first)
    again = np.r_[False, x[1:] == x[:-1]]  # runs become one symbol, so their repetitions count here
    again[first] = False
    found = [np.repeat(owner, np.diff(first, append=len(x)))[again].astype(np.uint64) << np.uint64(32) | x[again] >> np.uint64(32)]
    while len(owner):
        x, first = phrases(x, first)
        length = np.diff(first, append=len(x))
        found.append(np.repeat(owner, length).astype(np.uint64) << np.uint64(32) | x >> np.uint64(32))
        more = length > 1
        x, owner = x[np.repeat(more, length)], owner[more]
        first = np.cumsum(length[more]) - length[more]
    names = np.concatenate(found)
    names.sort()
    new = np.r_[True, names[1:] != names[:-1]]
    places = np.flatnonzero(new)
    time = (np.arange(len(names)) - np.repeat(places, np.diff(places, append=len(names))))[~new].astype(np.uint64)
    names[~new] = names[~new] >> np.uint64(32) << np.uint64(32) | scrambled(names[~new] << np.uint64(32) | time) >> np.uint64(32)
    names.sort()
    names = names[np.r_[True, names[1:] != names[:-1]]]
    text = (names >> np.uint64(32)).astype(np.int64)
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    values = names.astype(np.uint32)
    return [values[a : min(a + SIZE, b)] for a, b in zip(bounds, bounds[1:])]


def written(fingerprint: np.ndarray) -> str:
    return fingerprint.astype(">u4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of phrases that two texts have in common."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    full = [x[-1] for x in (a, b) if len(x) == SIZE]
    if full:  # beyond the last hash of a full fingerprint nothing is known
        a, b = a[a <= min(full)], b[b <= min(full)]
    both = np.concatenate([a, b])
    both.sort()
    return 2 * int((both[1:] == both[:-1]).sum()) / len(both)


def followers(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """(id, text, next text) of each row that isn't a copy, from rows in order."""
    before = None
    for batch in batches:
        for row in zip(batch["copy"], batch["id"], batch["text"]):
            if before and not before[0]:
                yield before[1], before[2], row[2]
            before = row


def in_chunks(rows: Iterator[tuple], size: int = CHUNK) -> Iterator[list[tuple]]:
    """Lists of rows whose texts have about ``size`` characters in all."""
    held, n = [], 0
    for row in rows:
        held.append(row)
        n += len(row[1]) + 1
        if n >= size:
            yield held
            held, n = [], 0
    if held:
        yield held


def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fingerprints of each text and of its edit, and how like they are to each other and to the next text's."""
    for rows in in_chunks(followers(batches)):
        ids, texts, after = zip(*rows)
        edited = [text[: len(text) - len(text) // 4] + other[: len(text) // 4] for text, other in zip(texts, after)]
        # The next text is mostly the next row's, which is parsed anyway.
        apart = [i for i, other in enumerate(after) if i + 1 == len(texts) or other is not texts[i + 1]]
        prints = parsed([*texts, *edited, *(after[i] for i in apart)])
        own, new, others = prints[: len(texts)], prints[len(texts) : 2 * len(texts)], prints[1 : len(texts) + 1]
        for i, other in zip(apart, prints[2 * len(texts) :]):
            others[i] = other
        yield pd.DataFrame({
            "id": pd.Series(ids, dtype="Int64"), "n_chars": [len(text) for text in texts],
            "edited_sha256": [hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest() for text in edited],
            "fingerprint": [written(x) for x in own], "edited_fingerprint": [written(x) for x in new],
            "near_edited": [likeness(x, y) for x, y in zip(own, new)], "near_next": [likeness(x, y) for x, y in zip(own, others)]})


def in_order(rows: DataFrame) -> DataFrame:
    """Rows (id, text) dealt into ranges of ids, sorted, each range followed by a copy of the row that comes next.

    The last range is followed by the first row.  The ranges' bounds and first ids, one for each shuffle partition at most, are
    all that is known in one place.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("place", F.coalesce("id", F.lit(-(1 << 63))))
    steps = [i / parts for i in range(1, parts)] or [0.5]
    bounds = rows.agg(F.percentile_approx("place", steps, 100 * parts)).first()[0] or [0]
    splits = [float("-inf"), *sorted({float(x) for x in bounds}), float("inf")]
    rows = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(rows)
    firsts = rows.groupBy("range").agg(F.min("place").alias("first"))
    lowest = F.max("range").over(Window.partitionBy())
    firsts = firsts.select("first", F.coalesce(F.lag("range").over(Window.orderBy("range")), lowest).alias("before"))
    rows = rows.join(F.broadcast(staged(firsts, "ranges")), F.col("place") == F.col("first"), "left")
    target = lambda range_, copy: F.struct(F.col(range_).alias("range"), F.lit(copy).alias("copy"))
    targets = F.when(F.col("first").isNull(), F.array(target("range", False))).otherwise(F.array(target("range", False), target("before", True)))
    dealt = rows.select("id", "text", "place", F.inline(targets))
    return dealt.repartition("range").sortWithinPartitions("range", "copy", "place", "text").select("copy", "id", "text")


def edited_fingerprints(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edit of it, in which the next text's beginning replaces its last quarter.

    Texts follow each other in the order of their whole-numbered ids, null ids first and equal ones by text; the first
    text follows the last.  near_edited and near_next tell how like a text is to its edit and to the next text.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    schema = "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return in_order(rows).mapInPandas(compared, schema).withColumnRenamed("id", id_column)
