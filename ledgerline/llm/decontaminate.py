"""Finding benchmark texts in a corpus by winnowing, with DataFrame functions only.

Words are runs of digits, letters and non-ASCII characters, with A to Z in lower case.  A window is
``window`` consecutive words of a benchmark item (all words of a shorter one).  Of the hashes of the
``gram``-word grams in each window only the smallest is kept, on both sides.  Equal windows keep equal
hashes, so every shared span of at least ``window`` words shows up when the few kept hashes are joined.
Documents with a hit are then looked through word by word, which extends hits to all whole windows.

Null and empty texts have no words and no hits, on either side.  Rows that are equal in id and text
count as one document, and a null id is one like any other.  Items without an id mark words, but aren't listed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import staged

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text.  Only A to Z change case: lower() would also fold other letters."""
    folded = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(folded, F.lit("")), SEPARATORS), "")


def grams(size: int, seed: int = 0, words: str = "words") -> Column:
    """A hash of each run of ``size`` consecutive words."""
    run = lambda i: F.xxhash64(F.lit(size + 100 * seed), *(F.get(F.col(words), i + j) for j in range(size)))
    return F.when(F.size(words) >= size, F.transform(F.sequence(F.lit(0), F.size(words) - size), run)).otherwise(F.array().cast("array<bigint>"))


def smallest(count: int, hashes: str = "grams") -> Column:
    """The smallest of each ``count`` consecutive hashes."""
    least = lambda i: F.least(*(F.get(F.col(hashes), i + j) for j in range(count)))
    return F.when(F.size(hashes) >= count, F.transform(F.sequence(F.lit(0), F.size(hashes) - count), least)).otherwise(F.array().cast("array<bigint>"))


class Decontaminator:
    """Looks for the texts of ``items`` in documents."""

    def __init__(self, items: DataFrame, item_id: str = "item_id", text: str = "text", window: int = 10, gram: int = 5):
        self.window, self.gram = window, gram
        items = items.select(F.col(item_id).alias("item"), words_of(F.col(text)).alias("words")).where(F.size("words") > 0)
        self.items = staged(items, "items")
        short = self.items.where(F.size("words") < window).select(F.size("words").alias("n")).distinct().collect()
        self.short = sorted(row.n for row in short)  # fewer than ``window`` lengths

    def fingerprints(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the kept hashes of all windows, and with the grams of each length that a short item has."""
        kept = rows.withColumn("grams", grams(self.gram)).withColumn("kept", F.array_distinct(smallest(self.window - self.gram + 1)))
        return kept.withColumn("kept", F.array_distinct(F.concat("kept", *(grams(n, seed=1) for n in self.short)))) if self.short else kept

    def known(self) -> DataFrame:
        """The kept hashes of the items: of a short item, that of all its words."""
        own = F.when(F.size("words") >= self.window, F.col("kept"))
        for n in self.short:
            own = own.when(F.size("words") == n, grams(n, seed=1))
        rows = self.items.withColumn("grams", grams(self.gram)).withColumn("kept", smallest(self.window - self.gram + 1))
        return rows.select(F.explode(own).alias("hash")).distinct()

    def windows(self, rows: DataFrame, *columns: str) -> DataFrame:
        """A row for each window: its start, its length and two hashes of it."""

        def of(n: int) -> Column:
            hashes = F.zip_with(grams(n, 2), grams(n, 3), lambda x, y: F.struct(x.alias("x"), y.alias("y")))
            return F.transform(hashes, lambda z, i: F.struct(i.alias("start"), F.lit(n).alias("size"), z["x"].alias("x"), z["y"].alias("y")))

        return rows.select(*columns, F.inline(F.concat(*map(of, [*self.short, self.window]))))

    def item_windows(self) -> DataFrame:
        own = self.windows(self.items.withColumn("n", F.size("words")), "item", "n")
        return own.where(F.col("size") == F.least("n", F.lit(self.window))).select("item", "size", "x", "y").distinct()

    def hits(self, docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
        """Per row of ``docs``: id, mark (a hash of the text), n_words, ``spans`` of hit words, and ``items`` found."""
        docs = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("mark"), F.col(text).alias("text"))
        printed = self.fingerprints(docs.withColumn("words", words_of(F.col("text"))))
        printed = staged(printed.select("id", "mark", F.size("words").alias("n_words"), "kept"), "fingerprints")
        maybe = printed.select("id", "mark", F.explode("kept").alias("hash")).join(staged(self.known(), "known"), "hash", "left_semi")
        maybe = staged(maybe.select(F.col("id").alias("maybe_id"), F.col("mark").alias("maybe_mark")).distinct(), "maybe")
        texts = docs.join(maybe, F.col("id").eqNullSafe(F.col("maybe_id")) & (F.col("mark") == F.col("maybe_mark")), "left_semi")
        windows = self.windows(texts.withColumn("words", words_of(F.col("text"))), "id", "mark")
        found = windows.join(staged(self.item_windows(), "windows"), ["size", "x", "y"])
        found = found.groupBy("id", "mark").agg(
            F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("end")))).alias("spans"),
            F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items"))
        found = staged(found.withColumnsRenamed({"id": "hit_id", "mark": "hit_mark"}), "hits")
        rows = printed.select("id", "mark", "n_words").join(found, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("mark") == F.col("hit_mark")), "left")
        spans = F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>"))
        return rows.select("id", "mark", "n_words", spans.alias("spans"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))

    def clean(self, docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
        """The rows of ``docs`` in which no window occurs."""
        bad = staged(self.hits(docs, id_column, text).where(F.size("spans") > 0).select("id", "mark").distinct(), "contaminated")
        rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("own"), F.xxhash64(text).alias("hash"))
        rows = rows.join(bad, F.col("own").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("mark")), "left_anti")
        return rows.select("row.*")


def words_hit(spans: str = "spans") -> Column:
    """How many words lie in at least one of the sorted spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    add = lambda state, span: F.struct(
        F.greatest(state["end"], span["end"]).alias("end"),
        (state["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(state["end"], span["start"]))).alias("n"))
    return F.aggregate(spans, start, add, lambda state: state["n"])
