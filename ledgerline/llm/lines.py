"""Removing repeated and nearly repeated lines across a corpus.

Equal lines form a class, and so do lines of at least ``shortest`` characters that are near each other
(also through others between them).  Lines are near within ``edits`` edits, or if they differ in no more
than one word in ``SHARE``; lines of 10 words or more may differ in one word in any case, but with fewer
than ``SHARE`` words only in one character in ``SHARE``.  Only the first line of a class stays: that with the
smallest document id, then the smallest position.  Shorter lines repeat only those that they equal, so
nothing is left of a copied document.  Shorter blank lines always stay.

Candidates among lines of few words come from a segment-partition join.  A line cut into ``edits + 1`` segments keeps at
least one of them whole under ``edits`` edits, so each line is indexed by its segments and probes, for each length that a
partner may have, the few substrings where such a segment can lie.  Long lines are cut at their words: near ones differ in
few of their grams of ``GRAM`` words.  Grams are put in one order for the whole corpus, rare ones first: near lines then
share one among the first of each, so many that the changes can't touch them all.  Passages that many unlike lines hold come last and
are hardly ever looked up.  Each line has a sketch of its words and characters, in which few edits change few bits; it rules
out most candidates before any text moves.  The rest are verified with a bit-parallel edit distance, over characters or words
and the band of ``2 * edits + 1`` diagonals.

A bucket's lines are first held against one of them; pairs of lines that are then still in different
classes are compared in blocks, each pair in the first bucket that both are in.  No link is lost, and no bucket is expanded
into all its pairs.

Null and blank texts have no lines to repeat and stay as they are.  Rows that are equal in id and
text count as one document.  Lines are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import shipped, staged
from .components import connected_components, joined_components
from .minhash import mixed

BLOCK = 1024  # lines of a bucket that are compared at a time
WORD_SLOTS = 1024
SHARE = 20  # one word in so many may differ
FEWEST = 10  # words of a line in which one may differ
GRAM = 4
SLOTS = 1 << 17  # counters by which grams are told to be rare or common; they only set an order
SLOT_ROW = 1 << 12  # of them in a row
PLACES = 1 << 24  # bits of the bitmap that tells lines whose texts are wanted
AT_ONCE = 200_000  # characters whose keys a task makes at a time
APART = 16  # grams of a line that are looked for at most so that no change touches two of them


SKETCH = ["n_words", "n_chars", "words", "pairs"]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


@lru_cache(4)
def powers(base: int, bits: int) -> np.ndarray:
    """The first ``2 ** bits`` powers of ``base``, modulo ``2 ** 64``."""
    found = np.full(1 << bits, base, np.uint64)
    found[0] = 1
    return np.cumprod(found)


class Hashes:
    """Hashes of any parts of some lines, from running sums over their characters."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, lines: list[str]):
        self.length = np.array([len(line) for line in lines], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.chars = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
        n = len(self.chars)
        self.back = powers(pow(self.BASE, -1, 1 << 64), n.bit_length())
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(mixed(self.chars + np.uint64(1 << 40)) * powers(self.BASE, n.bit_length())[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each word, and the place of its line."""
        inside = ~((self.chars == 32) | ((self.chars >= 9) & (self.chars <= 13)))
        fresh = np.zeros(len(inside) + 1, bool)  # where a line begins
        fresh[self.start] = fresh[-1] = True
        starts = np.flatnonzero(inside & (fresh[:-1] | ~np.r_[False, inside[:-1]]))
        ends = np.flatnonzero(inside & (fresh[1:] | ~np.r_[inside[1:], False])) + 1
        member = np.searchsorted(self.start, starts, side="right") - 1
        return self.of(starts, ends), member

    def sketches(self, words: np.ndarray, member: np.ndarray) -> dict[str, np.ndarray]:
        """Each line's length, and which of 64 slots hold an odd number of its words and of its pairs of neighbouring characters."""
        pairs = bits(mixed(self.chars[:-1] * np.uint64(1 << 32) + self.chars[1:]))
        pairs[self.start[1:] - 1] = 0  # from one line to the next
        return {
            "n_words": np.bincount(member, minlength=len(self.length)).astype(np.int32),
            "n_chars": self.length.astype(np.int32),
            "words": odd_bits(bits(words), member, len(self.length)),
            "pairs": odd_bits(pairs, np.repeat(np.arange(len(self.length)), self.length)[:-1], len(self.length)),
        }


def bits(hashes: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (hashes >> np.uint64(58))


def odd_bits(found: np.ndarray, member: np.ndarray, n: int) -> np.ndarray:
    """The bits that are set an odd number of times in each of ``n`` lines; ``member``: the places of their lines, in order."""
    odd = np.zeros(n, np.uint64)
    if len(found):
        starts = np.flatnonzero(np.r_[True, member[1:] != member[:-1]])
        odd[member[starts]] = np.bitwise_xor.reduceat(found, starts)
    return odd.view(np.int64)


def sketches_near(x: Sequence[np.ndarray], y: Sequence[np.ndarray], edits: int) -> np.ndarray:
    """Whether lines with these sketches (the columns of ``SKETCH``) may be near; never False for near ones.

    An edited character changes at most three words, as it may part or join them, and four pairs of characters; an edited
    word changes two words.
    """
    n, size = np.maximum(x[0], y[0]), np.maximum(x[1], y[1])
    words, pairs = np.bitwise_count((x[2] ^ y[2]).view(np.uint64)), np.bitwise_count((x[3] ^ y[3]).view(np.uint64))
    by_chars = (np.abs(x[1] - y[1]) <= edits) & (words <= 3 * edits) & (pairs <= 4 * edits)
    by_words = (n >= FEWEST) & (words <= 2 * np.maximum(n // SHARE, 1)) & ((n >= SHARE) | (pairs <= 4 * (size // SHARE)))
    return by_chars | by_words


def segment_keys(hashes: Hashes, edits: int, every: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the buckets that lines are in, their roles, and the places of their lines; ``every``: the places to look at.

    Role 0: a line is indexed by each of its ``edits + 1`` segments of nearly equal length; 1: it probes for lines that are as
    long or shorter.  Lines must be longer than ``edits``.
    """
    n = hashes.length
    keys, roles, places = [], [], []
    for more in range(edits + 1):  # characters that the partner lacks
        short, longer = np.divmod(n - more, edits + 1)
        for i in range(edits + 1):
            size = short + (i >= edits + 1 - longer)
            own = i * short + np.maximum(0, i - (edits + 1 - longer))
            # Counted from either end, at most i (or edits - i) edits lie before (or behind) the segment.
            for shift in range(max(-i, more - (edits - i)), min(i, more + edits - i) + 1):
                start = own + shift
                fits = every[((start >= 0) & (start + size <= n))[every]]
                start = (start + hashes.start)[fits]
                keys.append(mixed(hashes.of(start, start + size[fits]) + (n[fits] - more).astype(np.uint64) * np.uint64(64) + np.uint64(i)))
                roles.append(np.full(len(fits), int(more > 0 or shift != 0), np.int8))
                places.append(fits)
    return np.concatenate(keys).view(np.int64), np.concatenate(roles), np.concatenate(places)


def word_edits(n: int) -> int:
    """How many words may differ if the longer line has ``n``."""
    return max(n // SHARE, int(n >= FEWEST))


def grams(words: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every ``GRAM`` words in a row of each line, and the places of their lines."""
    n = max(0, len(words) - GRAM + 1)
    found = words[:n]
    for k in range(1, GRAM):
        found = mixed(found + words[k : k + n])
    whole = member[:n] == member[GRAM - 1 :]
    return found[whole], member[:n][whole]


def long_line(edits: int) -> int:
    """The number of words from which on a line's grams show changed characters too, so that it needs no segments."""
    return max(SHARE, edits * (GRAM + 1) + GRAM + edits)


def rare_grams(words: np.ndarray, member: np.ndarray, common: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each line's first grams by ``common`` (how common each slot of grams is, from 0 to 255), and the places of their lines.

    A line of n words that is near a longer one differs from it in at most ``word_edits`` of the longer one's length, and
    each such edit touches at most ``GRAM`` grams; an edit of a character changes two words in a row at most.  A line's
    grams end where the edits can't touch all of them: there are too many, or too many that lie apart.
    """
    n = np.bincount(member)
    longest = n + n // (SHARE - 1) + 1
    by_words, by_chars = np.maximum(longest // SHARE, 1), np.where(n >= long_line(edits) - edits, edits, 0)
    touched = np.maximum(GRAM * by_words, (GRAM + 1) * by_chars)
    words, member = words[n[member] >= FEWEST], member[n[member] >= FEWEST]
    found, member = grams(words, member)
    order = np.argsort(member.astype(np.uint64) << np.uint64(44) | common[found % np.uint64(SLOTS)].astype(np.uint64) << np.uint64(36) | found >> np.uint64(28))
    found, member = found[order], member[order]
    new = np.r_[True, (found[1:] != found[:-1]) | (member[1:] != member[:-1])][: len(found)]
    found, member, place = found[new], member[new], order[new]
    first = np.arange(len(member)) - np.searchsorted(member, member) <= touched[member]
    found, member, place = found[first], member[first], place[first]
    first = np.arange(len(member)) <= ends_apart(member, place, np.maximum(by_words, by_chars))[member]
    return found[first].view(np.int64), member[first]


def ends_apart(member: np.ndarray, place: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Where each line has more than ``most`` grams so far apart that no edit touches two; ``len(place)`` if that isn't found."""
    end, chosen = np.full(len(most), len(place)), np.zeros(len(most), np.int64)
    left = np.flatnonzero((most < APART)[member])
    for n in range(1, APART + 1):
        line = member[left]
        first = np.flatnonzero(np.r_[True, line[1:] != line[:-1]][: len(line)])
        chosen[line[first]] = place[left[first]]
        done = first[most[line[first]] < n]
        end[line[done]] = left[done]
        left = left[(np.abs(place[left] - chosen[line]) > GRAM) & (most[line] >= n)]
    return end


class Fresh:
    """The lines of texts that a task hasn't met before, with their hashes (as xxhash64() in SQL); remembers a bounded number."""

    def __init__(self, shortest: int):
        self.shortest, self.seen = shortest, set()

    def lines(self, text: str | None) -> Iterator[tuple[str, int]]:
        for line in text.encode("utf-8", "surrogatepass").split(b"\n") if text else ():
            if len(line) >= self.shortest:  # no line has more characters than bytes
                id_ = xxhash.xxh64_intdigest(line, 42)
                if id_ not in self.seen:
                    if len(self.seen) > 500_000:
                        self.seen.clear()
                    self.seen.add(id_)
                    line = line.decode("utf-8", "surrogatepass")
                    if len(line) >= self.shortest:
                        yield line, signed(id_)

    def chunks(self, batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[str], list[int]]]:
        """Lines and their hashes, about ``AT_ONCE`` characters at a time."""
        lines, ids, n = [], [], 0
        for batch in batches:
            for text in batch["text"].tolist():
                for line, id_ in self.lines(text):
                    lines.append(line)
                    ids.append(id_)
                    n += len(line)
                    if n >= AT_ONCE:
                        yield lines, ids
                        lines, ids, n = [], [], 0
        if lines:
            yield lines, ids


def split_words(line: str) -> tuple[list[bytes], set[bytes]]:
    found = line.encode("utf-8", "surrogatepass").split()
    return found, set(found)


def near(x: str, y: str, edits: int, of_x: tuple | None = None, of_y: tuple | None = None) -> bool:
    """Whether two lines differ in at most ``edits`` characters, or in few enough words; of_x, of_y: their ``split_words``."""
    (a, in_a), (b, in_b) = of_x or split_words(x), of_y or split_words(y)
    n = max(len(a), len(b))
    if len(in_a - in_b) > max(2 * edits, word_edits(n)):  # an edit of a character changes two words at most
        return False
    if n >= SHARE:
        return within_edits(a, b, word_edits(n)) or within_edits(x, y, edits)
    return within_edits(x, y, edits) or n >= FEWEST and within_edits(a, b, word_edits(n)) and within_edits(x, y, max(len(x), len(y)) // SHARE)


def within_edits(x: Sequence, y: Sequence, edits: int) -> bool:
    """Whether at most ``edits`` insertions, deletions and substitutions turn ``x`` into ``y``."""
    if abs(len(x) - len(y)) > edits:
        return False
    start, end = 0, min(len(x), len(y))
    while start < end:  # skip what both begin with
        half = (start + end + 1) // 2
        start, end = (half, end) if x[start:half] == y[start:half] else (start, half - 1)
    x, y = x[start:], y[start:]
    start, end = 0, min(len(x), len(y))
    while start < end:  # and what both end with
        half = (start + end + 1) // 2
        start, end = (half, end) if x[len(x) - half : len(x) - start] == y[len(y) - half : len(y) - start] else (start, half - 1)
    x, y = x[: len(x) - start], y[: len(y) - start]
    band = (1 << (2 * edits + 1)) - 1
    places: dict = {}  # where each character is in the band, as of a row
    for j, char in enumerate(y[:edits]):
        places[char] = places.get(char, (0, 0))[0] | 1 << (j + edits), 0
    # Bit edits + j - i of reached[e]: at most e edits turn the first i characters of x into the first j of y.
    reached = [((1 << (e + 1)) - 1) << edits & band for e in range(edits + 1)]
    for i, char in enumerate(x):
        if i + edits < len(y):
            found, row = places.get(y[i + edits], (0, i))
            places[y[i + edits]] = found >> (i - row) | 1 << 2 * edits, i
        found, row = places.get(char, (0, i))
        match, before = found >> (i - row), 0
        for e in range(edits + 1):
            now = reached[e] & match
            if e:
                now |= before | before >> 1 | reached[e - 1] << 1
            before, reached[e] = reached[e], now & band
        if not reached[-1]:
            return False
    return bool(reached[-1] >> (edits + len(y) - len(x)) & 1)


def maybe_near(words: list[tuple[list[bytes], set[bytes]]], edits: int, pairs: np.ndarray) -> np.ndarray:
    """Those ``pairs`` of lines (given by their ``split_words``) that may be near, as few of their words differ.

    Words are counted in slots; those that share one only make lines look nearer.
    """
    counts = np.zeros((len(words), WORD_SLOTS), np.int32)
    for i, (found, _) in enumerate(words):
        counts[i] = np.bincount([hash(word) % WORD_SLOTS for word in found], minlength=WORD_SLOTS)
    n = np.array([len(found) for found, _ in words])
    most = np.maximum(max(2 * edits, 1), np.maximum(n[:, None], n) // SHARE)
    held = (counts > 0).astype(np.float32)
    apart = held.sum(axis=1)[:, None] - held @ held.T
    pairs = pairs & (np.maximum(apart, apart.T) <= most)
    a, b = np.nonzero(pairs)
    for start in range(0, len(a), 4096):
        x, y = a[start : start + 4096], b[start : start + 4096]
        more = counts[x] - counts[y]
        apart = np.maximum(np.maximum(more, 0).sum(axis=1), np.maximum(-more, 0).sum(axis=1))
        pairs[x, y] = apart <= most[x, y]
    return pairs


def met_before(key: int, keys: list[np.ndarray], indexed: list[np.ndarray]) -> np.ndarray:
    """A matrix of the pairs of lines that are compared in a bucket with a smaller key; ``indexed``: whether each key is a line's own."""
    member = np.repeat(np.arange(len(keys)), [len(x) for x in keys])
    flat, own = np.concatenate(keys), np.concatenate(indexed)
    names, flat_place = np.unique(flat[flat < key], return_inverse=True)
    member, own = member[flat < key], own[flat < key]
    met = np.zeros((len(keys), len(keys)), bool)
    for start in range(0, len(names), 4096):
        some = (flat_place >= start) & (flat_place < start + 4096)
        every = np.zeros((len(keys), min(4096, len(names) - start)), np.float32)
        first = every.copy()
        every[member[some], flat_place[some] - start] = 1
        first[member[some & own], flat_place[some & own] - start] = 1
        common = first @ every.T > 0
        met |= common | common.T
    return met


def may_link(role: np.ndarray, component: np.ndarray, part: np.ndarray, two_blocks: bool) -> np.ndarray:
    """A matrix of the pairs of a bucket's lines that are in different classes, each pair once."""
    pairs = (component[:, None] < component) & ((role[:, None] == 0) | (role == 0))
    return pairs & (part[:, None] != part) if two_blocks else pairs


def buckets_of(rows: DataFrame) -> DataFrame:
    """The keys of each line's buckets, and whether each is one of its own."""
    buckets = rows.groupBy("line").agg(F.sort_array(F.collect_set(F.struct("key", "role"))).alias("buckets"))
    return buckets.select("line", F.col("buckets.key").alias("keys"), F.transform("buckets.role", lambda role: role == 0).alias("indexed"))


def whole_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by (key, x, y), cut anew so that no cell is parted."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if len(rows):
            last = (rows[["key", "x", "y"]] == rows[["key", "x", "y"]].iloc[-1]).all(axis=1).to_numpy()
            yield from [rows[~last].reset_index(drop=True)] if not last.all() else []
            rest = rows[last]
    if rest is not None:
        yield rest.reset_index(drop=True)


def places_of(ids: DataFrame) -> np.ndarray:
    """A bitmap of ``PLACES`` bits with the lines' last bits; if many lines fill it, it only passes over fewer others."""
    words = ids.groupBy(F.expr(f"shiftright(line & {PLACES - 1}, 6)").alias("word"))
    found = words.agg(F.expr("bit_or(shiftleft(1L, cast(line & 63 as int)))")).toArrow()  # PLACES / 64 rows at most
    bitmap = np.zeros(PLACES // 64, np.int64)
    bitmap[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return bitmap.view(np.uint8)


def lines_of(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()


class LineDedup:
    def __init__(self, edits: int = 2, shortest: int = 30):
        if shortest <= 2 * edits:
            raise ValueError("lines must be longer than twice the number of edits")
        self.edits, self.shortest = edits, shortest

    def lines(self, docs: DataFrame) -> DataFrame:
        """(id, mark, position, line, value) of each line that is long enough or not blank."""
        lines = docs.select("id", F.xxhash64("text").alias("mark"), F.posexplode(F.split("text", "\n", -1)).alias("position", "value"))
        return lines.where((F.length("value") >= self.shortest) | F.col("value").rlike(r"\S")).withColumn("line", F.xxhash64("value"))

    def survey(self, docs: DataFrame) -> DataFrame:
        """One look at all lines: their sketches, with slot -1, and how many grams each slot has in each task, ``SLOT_ROW`` slots a row."""
        shortest = self.shortest

        def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            counts = np.zeros(SLOTS, np.int64)
            for lines, ids in Fresh(shortest).chunks(batches):
                hashes = Hashes(lines)
                words, member = hashes.words()
                counts += np.bincount((grams(words, member)[0] % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
                yield pd.DataFrame({"slot": -1, "counts": None, "line": ids} | hashes.sketches(words, member))
            if counts.any():
                yield pd.DataFrame({"slot": np.arange(0, SLOTS, SLOT_ROW), "counts": list(counts.reshape(-1, SLOT_ROW)), "line": 0} | dict.fromkeys(SKETCH, 0))

        found = docs.select("text").mapInPandas(look, "slot long, counts array<long>, line long, n_words int, n_chars int, words long, pairs long")
        return staged(found, "line-survey")

    def commonness(self, survey: DataFrame) -> np.ndarray:
        """How common the grams of each slot are, from 0 to 255 in equal ratios."""
        counts = survey.where("slot >= 0").select("slot", F.posexplode("counts").alias("place", "n"))
        found = counts.groupBy((F.col("slot") + F.col("place")).alias("slot")).agg(F.sum("n")).toArrow()  # SLOTS rows
        total = np.zeros(SLOTS)
        total[found.column(0).to_numpy()] = found.column(1).to_numpy()
        return np.minimum(255, 8 * np.log2(1 + total)).astype(np.uint8)

    def buckets(self, docs: DataFrame, survey: DataFrame) -> DataFrame:
        """Pairs (a, b) of each bucket's lines with its first; ``more``: whether the bucket may hold a third line."""
        edits, shortest = self.edits, self.shortest
        common = shipped(docs.sparkSession, {"common": self.commonness(survey)})

        def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for lines, ids in Fresh(shortest).chunks(batches):
                hashes = Hashes(lines)
                words, member = hashes.words()
                short = np.flatnonzero(np.bincount(member, minlength=len(lines)) < long_line(edits))
                found, roles, places = segment_keys(hashes, edits, short)
                rare, long = rare_grams(words, member, common.value["common"], edits)
                yield pd.DataFrame({"key": np.r_[found & ~1 | roles, rare & ~1], "line": np.array(ids, np.int64)[np.r_[places, long]]})

        def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            last_key, first = None, None
            for batch in batches:
                key_, line = batch["key"].to_numpy(), batch["line"].to_numpy()
                key_, role = key_ >> 1, (key_ & 1).astype(np.int8)
                fresh = np.r_[True, key_[1:] != key_[:-1]]
                if last_key is not None and len(key_) and key_[0] == last_key:
                    fresh[0] = False
                starts = np.flatnonzero(fresh)
                group = np.cumsum(fresh)  # 0: the bucket that the last batch ended in
                # The smallest line of each bucket's own ones, so that lines meet the same one in all their buckets.
                least = np.minimum.reduceat(np.where(role == 0, line, np.iinfo(np.int64).max), starts) if len(starts) else line[:0]
                heads = np.r_[-1 if first is None else first, least]
                roles = np.r_[1 if first is None else 0, role[starts]]
                head = heads[group]
                other = (roles[group] == 0) & (line != head)
                if other.any():
                    rows = pd.DataFrame({"key": key_[other], "a": line[other], "b": head[other], "role": role[other], "group": group[other]})
                    rows = rows.drop_duplicates(["group", "a"])
                    n, group_ = np.bincount(rows["group"]), rows.pop("group").to_numpy()
                    # The first and the last bucket may go on in other batches.
                    yield rows.assign(more=(n[group_] > 1) | (group_ == 0) | (group_ == group[-1]))
                if len(key_):
                    last_key = key_[-1]
                    first = heads[group[-1]] if roles[group[-1]] == 0 else None

        rows = docs.select("text").mapInPandas(keys, "key long, line long")  # the last bit of a key is the role
        return rows.repartition(F.shiftright("key", 1)).sortWithinPartitions("key").mapInPandas(meet, "key long, a long, b long, role byte, more boolean")

    def texts_of(self, docs: DataFrame, ids: DataFrame) -> DataFrame:
        """(line, value) of the lines in ``ids``; most others are passed over before the shuffle."""
        shortest, wanted = self.shortest, shipped(docs.sparkSession, {"places": places_of(ids)})

        def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            places = wanted.value["places"]
            for lines, found in Fresh(shortest).chunks(batches):
                found = np.array(found, np.int64)
                place = found & (PLACES - 1)
                inside = np.flatnonzero(places[place >> 3] >> (place & 7) & 1)
                yield pd.DataFrame({"line": found[inside], "value": pd.Series([lines[i] for i in inside], dtype=object)})

        lines = docs.select("text").mapInPandas(look, "line long, value string").join(ids, "line", "left_semi")
        return staged(lines.dropDuplicates(["line"]), "line-texts")

    def classes(self, docs: DataFrame) -> DataFrame:
        """(id, component) of the lines that others are near: the smallest line of each one's class."""
        edits = self.edits
        survey = self.survey(docs)
        met = staged(self.buckets(docs, survey), "buckets")
        sketches = survey.where("slot < 0").select("line", F.struct(*SKETCH).alias("sketch"))
        sketches = staged(sketches.join(lines_of(met), "line", "left_semi").dropDuplicates(["line"]), "line-sketches")

        @F.pandas_udf("boolean")
        def maybe(a: pd.DataFrame, b: pd.DataFrame) -> pd.Series:
            return pd.Series(sketches_near([a[c].to_numpy() for c in SKETCH], [b[c].to_numpy() for c in SKETCH], edits))

        pairs = met.select("a", "b").distinct().join(sketches.toDF("a", "x"), "a").join(sketches.toDF("b", "y"), "b")
        pairs = staged(pairs.where(maybe("x", "y")).select("a", "b"), "line-pairs")
        texts = self.texts_of(docs, lines_of(pairs))

        @F.pandas_udf("boolean")
        def alike(a: pd.Series, b: pd.Series) -> pd.Series:
            return pd.Series([near(x, y, edits) for x, y in zip(a.tolist(), b.tolist())], dtype=bool)

        held = pairs.join(texts.select(F.col("line").alias("a"), F.col("value").alias("x")), "a")
        held = held.join(texts.select(F.col("line").alias("b"), F.col("value").alias("y")), "b")
        links = staged(held.where(alike("x", "y")).select("a", "b"), "line-links")
        labels = connected_components(links)
        return joined_components(labels, self.links_apart(docs, self.lines_apart(met, sketches, labels)))

    def lines_apart(self, met: DataFrame, sketches: DataFrame, labels: DataFrame) -> DataFrame:
        """The lines of each bucket that may be near others in it but share no class with them yet, in pairs (x, y) of blocks.

        The bucket's first line has been held against all.
        """
        edits = self.edits
        members = met.where("more").select("key", F.col("a").alias("line"), "role").distinct()
        named = members.join(labels.withColumnRenamed("id", "line"), "line", "left").withColumn("component", F.coalesce("component", "line"))
        open_ = named.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("x"), F.max("component").alias("y"), F.min("role").alias("role"))
        open_ = staged(open_.where("x <> y and role = 0").select("key", "n"), "open-buckets")
        parts = F.ceil(F.col("n") / BLOCK)
        rows = named.join(open_, "key").withColumn("part", F.pmod("line", parts))
        sketches = sketches.join(buckets_of(rows), "line")
        rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        rows = rows.select("key", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"), "part", "line", "role", "component")

        def open_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for cells in whole_cells(batches):
                key, x, y = (cells[c].to_numpy() for c in ("key", "x", "y"))
                starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (x[1:] != x[:-1]) | (y[1:] != y[:-1])])
                part, role, component, keys, indexed, *sketch = (cells[c].to_numpy() for c in ("part", "role", "component", "keys", "indexed", *SKETCH))
                left = np.zeros(len(cells), bool)
                for start, end in zip(starts, np.r_[starts[1:], len(cells)]):
                    one = slice(start, end)
                    pairs = may_link(role[one], component[one], part[one], x[start] != y[start])
                    if pairs.any():
                        pairs &= sketches_near([c[one, None] for c in sketch], [c[one] for c in sketch], edits)
                        some = np.flatnonzero(pairs.any(axis=0) | pairs.any(axis=1))
                        if len(some):
                            pairs = pairs[np.ix_(some, some)] & ~met_before(key[start], list(keys[start + some]), list(indexed[start + some]))
                            left[start + some] = pairs.any(axis=0) | pairs.any(axis=1)
                yield cells.loc[left, ["key", "x", "y", "part", "line", "role", "component"]]

        cells = rows.join(sketches, "line").select("key", "x", "y", "part", "line", "role", "component", "keys", "indexed", "sketch.*")
        cells = cells.repartition("key", "x", "y").sortWithinPartitions("key", "x", "y")
        return staged(cells.mapInPandas(open_lines, rows.schema), "open-lines")

    def links_apart(self, docs: DataFrame, rows: DataFrame) -> DataFrame:
        """Links between the lines that ``lines_apart`` leaves."""
        edits = self.edits
        rows = rows.join(self.texts_of(docs, rows.select("line").distinct()).join(buckets_of(rows), "line"), "line")

        def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            group, current, found = [], None, []
            for batch in batches:
                for row in batch.itertuples(index=False):
                    if (row.key, row.x, row.y) != current:
                        found += linked(group)
                        group, current = [], (row.key, row.x, row.y)
                    group.append(row)
                yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
                found = []
            yield pd.DataFrame(linked(group), columns=["a", "b"], dtype="int64")

        def linked(group: list) -> list[tuple[int, int]]:
            found, same = [], {row.component: row.component for row in group}
            if len(same) < 2:
                return found

            def top(x: int) -> int:
                while same[x] != x:
                    x = same[x]
                return x

            role, component, part = (np.array([getattr(row, c) for row in group]) for c in ("role", "component", "part"))
            pairs = may_link(role, component, part, group[0].x != group[0].y)
            pairs &= ~met_before(group[0].key, [row.keys for row in group], [row.indexed for row in group])
            left = np.flatnonzero(pairs.any(axis=0) | pairs.any(axis=1))
            if len(left):
                rows, words = [group[i] for i in left], [split_words(group[i].value) for i in left]
                for i, j in np.argwhere(maybe_near(words, edits, pairs[np.ix_(left, left)])):
                    a, b = top(rows[i].component), top(rows[j].component)
                    if a != b and near(rows[i].value, rows[j].value, edits, words[i], words[j]):
                        same[a] = b
                        found.append((rows[i].line, rows[j].line))
            return found

        cells = rows.repartition("key", "x", "y").sortWithinPartitions("key", "x", "y")
        return staged(cells.mapInPandas(compare, "a long, b long"), "line-links")

    def repeats(self, docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
        """(id, mark, position, line_class) of every line that isn't the first of its class; mark: a hash of the text."""
        docs = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
        labels = self.classes(docs).withColumnRenamed("id", "line")
        lines = self.lines(docs).select("id", "mark", "position", "line").join(labels, "line", "left")
        lines = staged(lines.select("id", "mark", "position", F.coalesce("component", "line").alias("line_class")), "lines")
        first = lines.groupBy("line_class").agg(F.min(F.struct("id", "mark", "position")).alias("first"), F.count("*").alias("n"))
        first = staged(first.where("n > 1").select("line_class", "first"), "first-lines")
        again = lines.join(first, "line_class").where(~F.struct("id", "mark", "position").eqNullSafe(F.col("first")))
        return again.select("id", "mark", "position", "line_class").distinct()

    def cleaned(self, docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
        """``docs`` without the repeated lines; documents that lose their last word this way go."""
        gone = self.repeats(docs, id_column, text).groupBy(F.col("id").alias("_id"), F.col("mark").alias("_mark")).agg(F.collect_set("position").alias("_gone"))
        rows = docs.select(F.struct("*").alias("_row"), F.col(id_column).alias("_own"), F.col(text).alias("_text"), F.xxhash64(text).alias("_hash"))
        rows = rows.join(gone, F.col("_own").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_mark")), "left")
        rest = F.array_join(F.filter(F.split("_text", "\n", -1), lambda _, i: ~F.array_contains("_gone", i)), "\n")
        rows = rows.withColumn("_rest", F.when(F.col("_gone").isNull(), F.col("_text")).otherwise(rest))
        rows = rows.where(F.col("_gone").isNull() | F.col("_rest").rlike(r"\S"))
        return rows.select(*(F.col("_rest").alias(c) if c == text else F.col("_row").getField(c).alias(c) for c in docs.columns))

    def report(self, docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
        """Per document: its number of lines, how many go, and their positions and classes in order."""
        found = self.repeats(docs, id_column, text).groupBy("id", "mark").agg(F.sort_array(F.collect_list(F.struct("position", "line_class"))).alias("repeated"))
        rows = docs.select(F.col(id_column).alias("own"), F.xxhash64(text).alias("hash"), F.coalesce(F.size(F.split(text, "\n", -1)), F.lit(0)).alias("n_lines"))
        rows = rows.join(found, F.col("own").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("mark")), "left")
        return rows.select(F.col("own").alias(id_column), "n_lines", F.coalesce(F.size("repeated"), F.lit(0)).alias("n_repeated"),
                           F.coalesce("repeated.position", F.array().cast("array<int>")).alias("positions"),
                           F.coalesce("repeated.line_class", F.array().cast("array<bigint>")).alias("line_classes"))
