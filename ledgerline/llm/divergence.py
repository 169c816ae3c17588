"""How the sources of each language differ in their words.

Terms are runs of letters and non-ASCII characters, with A to Z in lower case.  A language keeps the terms that
at least ``least`` of its documents hold.  Each source's share of a kept term, and the language's, is smoothed by
two occurrences and counted in billionths; shares p and q diverge by (p - q)^2 / (p + q), rounded down.  All
arithmetic is in whole numbers.

Most terms share their counts with others, so divergences are evaluated once for each cell of equal counts.  To rank
the terms of a source, cells of (count in the source, count in the language) are merged by value and ranked by their
cumulative number of terms; only those that reach the top are expanded into terms.

Null texts, languages and sources count as empty strings.  A source without terms has zero counts; a language
that keeps no term gives divergences of 0.  Repeated rows count each time.  An empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import staged

FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
HELD = 300_000  # counts that a task holds before it passes them on
DENSE = 2_000_000  # counts in one block of cells times sources


def shares(count: np.ndarray, total: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """Smoothed shares in billionths, by long division in steps that fit 64 bits up to 9e15 occurrences."""
    rest, whole = count + 2, total + 2 * kept
    quotient = np.zeros_like(rest)
    for _ in range(3):
        rest = rest * 1000
        quotient, rest = quotient * 1000 + rest // whole, rest % whole
    return quotient + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences of each term, and documents with it, by language and source."""
    held: dict[tuple, tuple[Counter, Counter]] = {}

    def counted() -> Iterator[pd.DataFrame]:
        for (lang, source), (n, docs) in held.items():
            yield pd.DataFrame({"lang": lang, "source": source, "term": list(n), "n": list(n.values()), "docs": [docs[t] for t in n]})
        held.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            n, docs = held.setdefault((lang, source), (Counter(), Counter()))
            terms = text.translate(FOLDED).split()
            n.update(terms)
            docs.update(set(terms))
        if sum(len(n) for n, _ in held.values()) > HELD:
            yield from counted()
    yield from counted()


def kept_terms(rows: DataFrame, least: int) -> DataFrame:
    """(lang, term, lang_n, sources, counts) of each kept term: its occurrences in the language, and where they are."""
    found = rows.withColumn("text", F.col("text").cast("binary")).mapInPandas(count_terms, "lang string, source string, term binary, n long, docs long")
    found = found.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = found.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("by"))
    return terms.where(F.col("docs") >= least).select("lang", "term", "lang_n", F.col("by.source").alias("sources"), F.col("by.n").alias("counts"))


def by_source(terms: DataFrame, *columns: str) -> DataFrame:
    """A row for each term and each source that has it, with its count ``n`` there."""
    return terms.select(*columns, F.inline(F.arrays_zip(F.col("sources").alias("source"), F.col("counts").alias("n"))))


def source_sizes(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """(lang, source, total, lang_total, kept, n_sources) of every source of a language."""
    langs = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_total"))
    totals = by_source(terms, "lang").groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = rows.select("lang", "source").distinct()
    groups = groups.join(groups.groupBy("lang").agg(F.count("*").alias("n_sources")), "lang").join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
    return groups.fillna(0, ["kept", "lang_total", "total"])


def source_pairs(terms: DataFrame, sizes: DataFrame) -> DataFrame:
    """(lang, source, item, value): the divergence of each two sources of a language, summed over its kept terms.

    Terms with equal counts in all sources form a cell.  Cells are dealt into blocks of bounded size; each
    adds up its part for all pairs.
    """
    blocks = F.floor(F.col("kept") * F.col("n_sources") / DENSE) + 1
    dealt = sizes.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    cells = terms.groupBy("lang", "sources", "counts").agg(F.count("*").alias("terms"))
    cells = cells.join(sizes.groupBy("lang").agg(F.max(blocks).alias("blocks")), "lang").withColumn("block", F.pmod(F.xxhash64("sources", "counts"), "blocks"))

    def diverge(cells: pd.DataFrame, sizes: pd.DataFrame) -> pd.DataFrame:
        sizes = sizes.sort_values("source")
        place = {source: i for i, source in enumerate(sizes["source"])}
        counts = np.zeros((len(cells), len(place)), np.int64)
        if len(cells):
            lengths = cells["counts"].map(len)
            counts[np.repeat(np.arange(len(cells)), lengths), [place[s] for row in cells["sources"] for s in row]] = np.concatenate(cells["counts"].tolist())
        p = shares(counts, sizes["total"].to_numpy(), sizes["kept"].to_numpy()) if len(cells) else counts
        times = cells["terms"].to_numpy(np.int64)
        names = sizes["source"].tolist()
        values = [times @ divergence(p, p[:, [i]]) if len(cells) else np.zeros(len(names), np.int64) for i in range(len(names))]
        pairs = pd.DataFrame({"source": np.repeat(np.array(names, object), len(names)), "item": names * len(names), "value": np.concatenate(values)})
        pairs.insert(0, "lang", sizes["lang"].iloc[0])
        return pairs[pairs["source"] != pairs["item"]]

    parts = cells.select("lang", "block", "sources", "counts", "terms").groupBy("lang", "block").cogroup(dealt.groupBy("lang", "block"))
    parts = parts.applyInPandas(diverge, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def marking_terms(terms: DataFrame, sizes: DataFrame, top: int) -> DataFrame:
    """(lang, source, item, value): the ``top`` terms by divergence among those more frequent in a source than in its language."""

    @F.pandas_udf("long")
    def excess(n: pd.Series, total: pd.Series, lang_n: pd.Series, lang_total: pd.Series, kept: pd.Series) -> pd.Series:
        p, q = shares(n.to_numpy(), total.to_numpy(), kept.to_numpy()), shares(lang_n.to_numpy(), lang_total.to_numpy(), kept.to_numpy())
        return pd.Series(divergence(p, q)).astype("Int64").where(p > q)

    cell = ["lang", "source", "n", "lang_n"]
    cells = by_source(terms, "lang", "lang_n").groupBy(*cell).agg(F.count("*").alias("terms")).join(sizes, ["lang", "source"])
    cells = staged(cells.select(*cell, "terms", excess("n", "total", "lang_n", "lang_total", "kept").alias("value")).where("value is not null"), "cells")
    falling = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    merged = cells.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms")).withColumn("place", F.row_number().over(falling)).where(F.col("place") <= top)
    before = F.coalesce(F.sum("terms").over(falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    reached = merged.withColumn("before", before).where(F.col("before") < top).select("lang", "source", "value")
    reached = staged(cells.join(reached, ["lang", "source", "value"]).select(*cell, "value"), "reached")
    return by_source(terms, "lang", "lang_n", F.col("term").alias("item")).join(reached, cell).select("lang", "source", "item", "value")


def divergences(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", least: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank) of each source of a language.

    Part ``pair`` ranks all other sources by their divergence from it; part ``term`` the ``top`` terms that are more
    frequent in it than in the whole language.  Equal values are ranked by the item's UTF-8 bytes.
    """
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for name, c in (("lang", lang), ("source", source), ("text", text))))
    terms = staged(kept_terms(rows, least), "terms")
    sizes = staged(source_sizes(rows, terms), "sizes")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_pairs(terms, sizes).withColumn("rank", F.row_number().over(order))
    marks = marking_terms(terms, sizes, top).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return pairs.withColumn("part", F.lit("pair")).unionByName(marks.withColumn("part", F.lit("term"))).select("lang", "source", "part", "item", "value", "rank")
