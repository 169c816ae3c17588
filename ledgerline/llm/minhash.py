"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct shingles of ``width`` words.  Of each of ``bands * rows`` hash
functions the signature keeps the low ``bits`` bits of the smallest value, packed into 64-bit words;
the full minima only serve to hash each band.  Documents with an equal band are candidates.  The share
of equal b-bit values, corrected for the chance of a collision, estimates their similarity, and pairs
that could reach the threshold are confirmed on their full sets.  With the defaults, a pair at the
threshold is missed with a probability of under 0.00001.

Documents with equal sets are one from the start.  Groups aren't expanded into pairs: first each
document is held against the smallest id of each of its buckets; then buckets whose documents are still
in different components are compared in blocks, so that no link is lost.

Texts that are null, empty or white space have no shingles and are linked with nothing; a text of
fewer than ``width`` words has its whole sequence as one shingle.  Very long texts are read whole.
Rows with a null id form no links and are kept.  Rows that share an id count as one document with
several texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import staged
from .components import connected_components, joined_components

BLOCK = 512  # members of a bucket that are compared at a time


class Words(dict):
    """The hash of each word met before; holds a bounded number of them."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 200_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, words: Words, width: int) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles.  Upper case is folded for A to Z only."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    n = min(width, len(hashes))
    if not n:
        return hashes
    total = np.full(len(hashes) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(total)]
    return np.unique(mixed(total))


def minima(hashes: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    low = np.full(len(factors), np.iinfo(np.uint32).max, dtype=np.uint32)
    for i in range(0, len(hashes), 4096):
        part = (hashes[i : i + 4096] >> np.uint64(32)).astype(np.uint32)
        np.minimum(low, (part[:, None] * factors + offsets).min(axis=0), out=low)
    return low


def packed_bits(low: np.ndarray, bits: int) -> np.ndarray:
    """The low bits of each (mixed) minimum, packed into 64-bit words."""
    kept = mixed(low.astype(np.uint64)) & np.uint64((1 << bits) - 1)
    per_word = 64 // bits
    kept = np.pad(kept, (0, -len(kept) % per_word)).reshape(-1, per_word)
    return np.bitwise_or.reduce(kept << (np.arange(per_word, dtype=np.uint64) * np.uint64(bits)), axis=1)


class MinHash:
    """The parameters of a search for near-duplicates; ``threshold`` is in hundredths."""

    def __init__(self, threshold: int = 75, width: int = 5, bands: int = 32, rows: int = 4, bits: int = 2):
        self.threshold, self.width, self.bands, self.rows, self.bits = threshold, width, bands, rows, bits
        # A pair at the threshold has an estimate this low once in millions of pairs.
        chance, s = 2.0**-bits, threshold / 100
        equal = s + (1 - s) * chance
        self.least_equal = max(0, math.floor(bands * rows * equal - 5 * math.sqrt(bands * rows * equal * (1 - equal))))
        rng = np.random.default_rng(11)
        self.factors = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32) | np.uint32(1)
        self.offsets = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32)

    def signatures(self, text: Column) -> Column:
        width, bands, rows, bits, factors, offsets = self.width, self.bands, self.rows, self.bits, self.factors, self.offsets

        @F.pandas_udf("n_shingles long, set_sum long, set_xor long, bands array<long>, packed array<long>")
        def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            words = Words()
            for texts in batches:
                out = []
                for text in texts.tolist():
                    found = shingles(text, words, width)
                    if not len(found):
                        out.append((0, None, None, None, None))
                        continue
                    low = minima(found, factors, offsets)
                    band = np.arange(bands, dtype=np.uint64)
                    for row in low.astype(np.uint64).reshape(bands, rows).T:
                        band = mixed(band * np.uint64(0x9E3779B97F4A7C15) + row)
                    again = mixed(found + np.uint64(1))
                    sums = np.array([found.sum(dtype=np.uint64), np.bitwise_xor.reduce(again)]).astype(np.int64)
                    out.append((len(found), *sums.tolist(), band.astype(np.int64), packed_bits(low, bits).astype(np.int64)))
                yield pd.DataFrame(out, columns=["n_shingles", "set_sum", "set_xor", "bands", "packed"]).astype({"set_sum": "Int64", "set_xor": "Int64"})

        return sign(text)

    def equal_values(self, left: str, right: str) -> Column:
        """How many b-bit values two packed signatures share, from the bit count of their difference."""
        lanes = sum(1 << i for i in range(0, 64, self.bits))
        lanes = lanes - (1 << 64) if lanes >> 63 else lanes
        unequal = F.lit(0)
        for i in range(math.ceil(self.bands * self.rows / (64 // self.bits))):
            differ = F.col(left)[i].bitwiseXOR(F.col(right)[i])
            folded = differ
            for bit in range(1, self.bits):
                folded = folded.bitwiseOR(F.shiftrightunsigned(differ, bit))
            unequal = unequal + F.bit_count(folded.bitwiseAND(F.lit(lanes)))
        return F.lit(self.bands * self.rows) - unequal

    def confirmed(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Those of ``pairs`` (a, b) whose full shingle sets reach the threshold."""
        left, right = (texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
        width, threshold = self.width, self.threshold

        @F.pandas_udf("boolean")
        def similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
            words, last, known = Words(), None, None
            for a, b in batches:
                out = []
                for x, y in zip(a.tolist(), b.tolist()):
                    if y != last:  # pairs come sorted by b
                        last, known = y, shingles(y, words, width)
                    found = shingles(x, words, width)
                    both = np.intersect1d(found, known, assume_unique=True).size
                    out.append(100 * both >= threshold * (len(found) + len(known) - both))
                yield pd.Series(out, dtype=bool)

        return staged(pairs.join(left, "a").join(right, "b").where(similar("text_a", "text_b")).select("a", "b"), "links")

    def links_apart(self, met: DataFrame, firsts: DataFrame, texts: DataFrame, labels: DataFrame) -> DataFrame:
        """Links between documents that share a bucket but no component yet; its first has been held against all.

        Buckets are compared in blocks, which come with their texts.  Members of a bucket's main component
        meet only the others, so a bucket that is nearly connected costs little.  A pair is looked at in its
        first common bucket only, and no more once its documents are connected.
        """
        named = met.where("id <> b").join(labels, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
        sizes = named.groupBy("key", "component").agg(F.count("*").alias("n"))
        open_ = sizes.groupBy("key").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("main")).where("n > main.n")
        blocks = lambda n: F.ceil(n / BLOCK)
        open_ = staged(open_.select("key", F.col("main.component").alias("main"), blocks(F.col("n") - F.col("main.n")).alias("others"), blocks(F.col("main.n")).alias("mains")), "open-buckets")
        in_main, hashed = F.col("component") == F.col("main"), F.xxhash64("id")
        part = F.when(in_main, F.col("others") + F.pmod(hashed, "mains")).otherwise(F.pmod(hashed, "others"))
        meets = F.when(in_main, F.col("others")).otherwise(F.col("others") + F.col("mains"))
        rows = named.join(open_, "key").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), meets - 1)))
        rows = rows.select("key", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"), "part", "id", "component")
        rows = rows.join(firsts.select("id", "packed", "bands"), "id").join(texts, "id")
        values, least, bits, width, threshold = self.bands * self.rows, self.least_equal, self.bits, self.width, self.threshold
        lanes = np.uint64(sum(1 << i for i in range(0, 64, bits)))

        def candidates(group: pd.DataFrame) -> Iterator[tuple[int, int]]:
            part, component = group["part"].to_numpy(), group["component"].to_numpy()
            packed = np.stack(group["packed"].to_numpy()).astype(np.int64).view(np.uint64)
            bands = np.stack(group["bands"].to_numpy()).astype(np.int64)
            here = np.argmax(bands[0] == group["key"].iloc[0])
            within = group["x"].iloc[0] == group["y"].iloc[0]
            for i in range(len(part)):
                differ = packed[i] ^ packed[i + 1 :]
                folded = differ
                for bit in range(1, bits):
                    folded = folded | (differ >> np.uint64(bit))
                may = values - np.bitwise_count(folded & lanes).sum(axis=1, dtype=np.int64) >= least
                may &= component[i + 1 :] != component[i]
                if not within:
                    may &= part[i + 1 :] != part[i]
                others = np.flatnonzero(may) + i + 1
                for j in others[np.argmax(bands[others] == bands[i], axis=1) == here] if len(others) else ():
                    yield i, j

        def links_of(group: pd.DataFrame, words: Words) -> pd.DataFrame:
            ids, component, texts_ = group["id"].tolist(), group["component"].tolist(), group["text"].tolist()
            same, sets, found = {x: x for x in component}, {}, []

            def top(x):
                while same[x] != x:
                    x = same[x]
                return x

            for i, j in candidates(group):
                x, y = top(component[i]), top(component[j])
                if x == y:
                    continue
                for k in (i, j):
                    if k not in sets:
                        sets[k] = shingles(texts_[k], words, width)
                one, other = sorted((sets[i], sets[j]), key=len)
                both = np.count_nonzero(other[np.minimum(np.searchsorted(other, one), len(other) - 1)] == one)
                if 100 * both >= threshold * (len(one) + len(other) - both):
                    same[x] = y
                    found.append((ids[i], ids[j]))
            return pd.DataFrame(found, columns=["a", "b"])

        def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            words, rest = Words(), []
            for batch in batches:  # sorted by bucket and block, so only the last group of a batch may go on
                for key, group in batch.groupby(["key", "x", "y"]):
                    if rest and rest[0] != key:
                        yield links_of(pd.concat(rest[1:]), words)
                        rest = []
                    rest = [*(rest or [key]), group]
            if rest:
                yield links_of(pd.concat(rest[1:]), words)

        kind = dict(met.dtypes)["id"]
        cells = rows.repartition("key", "x", "y").sortWithinPartitions("key", "x", "y")
        return staged(cells.mapInPandas(compare, f"a {kind}, b {kind}"), "links")

    def groups(self, docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
        """Per row of ``docs``: the id, ``n_shingles``, ``component_id`` (the smallest linked id) and ``kept``."""
        texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
        signed = staged(texts.select("id", self.signatures(F.col("text")).alias("s")).select("id", "s.*"), "signatures")
        full = signed.where("n_shingles > 0 and id is not null")
        sets = staged(full.groupBy("set_sum", "set_xor").agg(F.min("id").alias("id")), "sets")
        firsts = staged(full.join(sets, ["id", "set_sum", "set_xor"], "left_semi").dropDuplicates(["id", "set_sum"]), "firsts")
        blocks = firsts.select("id", "packed", F.explode("bands").alias("key"))
        leaders = staged(blocks.groupBy("key").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1").select("key", "b"), "leaders")
        met = staged(blocks.select("id", "key").join(leaders, "key"), "buckets")
        near = staged(texts.join(met.select("id").distinct(), "id", "left_semi"), "texts")
        pairs = met.where("id <> b").select(F.col("id").alias("a"), "b").distinct()
        packed = firsts.select("id", "packed")
        close = pairs.join(packed.select(F.col("id").alias("a"), F.col("packed").alias("packed_a")), "a")
        close = close.join(packed.select(F.col("id").alias("b"), F.col("packed").alias("packed_b")), "b")
        close = staged(close.where(self.equal_values("packed_a", "packed_b") >= self.least_equal).select("a", "b"), "pairs")
        same = full.join(sets.withColumnRenamed("id", "b"), ["set_sum", "set_xor"]).where("id <> b")  # rows of one id may have several sets
        repeated = full.groupBy("id").agg(F.min("set_sum").alias("x"), F.max("set_sum").alias("y")).where("x <> y").select("id")
        links = self.confirmed(close, near).union(same.join(repeated, "id", "left_semi").select(F.col("id").alias("a"), "b"))
        labels = connected_components(links)
        labels = joined_components(labels, self.links_apart(met, firsts, near, labels))
        named = staged(sets.join(labels, "id", "left").select("set_sum", "set_xor", F.coalesce("component", "id").alias("component")), "components")
        out = signed.join(named, ["set_sum", "set_xor"], "left").withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")))
        return out.select(F.col("id").alias(id_column), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
