"""Choosing good documents by importance resampling over hashed n-gram models.

Two generative models are counts of hashed n-grams: one of the target (labelled good documents), one
of the raw corpus (every document).  The log of their ratio, summed over a passage, says how much
likelier the target is to produce it.  A document weighs what its worst passage weighs, as a few bad
sentences spoil a long text and would drown in its sum.  The sample is drawn without replacement by
Gumbel top-k: weight plus Gumbel noise, largest first, where the noise comes from the document's id
and so is the same in every run.  As many documents are drawn as the labelled ones held out from the
target would have pass.

A text without words weighs 0, the ratio of an empty product, as does a null text.  Rows are judged
one by one: equal rows are chosen alike, and a null id is one like any other.  Without labels of both
kinds every document is kept.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import compiled, segments, shipped, staged

TOKEN = re.compile(r"\w+|[^\w\s]+")


class Buckets(dict):
    """The bucket of each token met before; holds a bounded number of them."""

    def __init__(self, buckets: int, most: int = 200_000):
        self.buckets, self.most = buckets, most

    def __missing__(self, token: str) -> int:
        if len(self) >= self.most:
            self.clear()
        self[token] = bucket = zlib.crc32(token.encode("utf-8", "surrogatepass")) % self.buckets
        return bucket


def ngrams(text: str | None, buckets: Buckets, order: int) -> np.ndarray:
    """The buckets of a text's n-grams, in order."""
    parts = []
    for part in segments((text or "").lower()):
        tokens = TOKEN.findall(part)
        parts.append(np.fromiter(map(buckets.__getitem__, tokens), np.int64, len(tokens)))
    found = np.concatenate(parts)
    grams = found[: max(0, len(found) - order + 1)]
    for i in range(1, order):
        grams = (grams * 1_000_003 + found[i : i + len(grams)]) % buckets.buckets
    return grams


def labelled_sample(labels: DataFrame, id_column: str, good: str, size: int) -> dict:
    """At most ``size`` labelled ids, those of smallest hash, with whether they are good."""
    chosen = labels.where(F.col(id_column).isNotNull() & F.col(good).isNotNull())
    chosen = chosen.select(F.col(id_column).alias("id"), F.col(good).cast("boolean").alias("good"))
    rows = chosen.orderBy(F.xxhash64("id"), "id", "good").limit(size).collect()
    return {row.id: row.good for row in rows}


def held_out(id_) -> bool:
    return zlib.crc32(str(id_).encode()) % 4 == 0


def log_ratios(docs: DataFrame, sample: dict, buckets: int, order: int, prior: float) -> np.ndarray:
    """For each bucket the log ratio of target to raw frequency, drawn to 0 where there is little to go by."""
    target = shipped(docs.sparkSession, {"ids": {i for i, good in sample.items() if good and not held_out(i)}})

    def count(batches):
        known, ids = Buckets(buckets), target.value["ids"]
        counts = np.zeros((2, buckets), dtype=np.int64)
        for batch in batches:
            for id_, text in zip(batch["id"].tolist(), batch["text"].tolist()):
                found = ngrams(text, known, order)
                np.add.at(counts[0], found, 1)
                if id_ in ids:
                    np.add.at(counts[1], found, 1)
        used = np.flatnonzero(counts[0])
        for part in np.array_split(used, len(used) // 50_000 + 1):
            yield pd.DataFrame({"bucket": part, "raw": counts[0][part], "target": counts[1][part]})

    counted = docs.mapInPandas(count, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target"))
    total = np.zeros((3, buckets))
    got = counted.toArrow()  # at most one row for each bucket
    bucket, raw, hits = (got.column(i).to_numpy() for i in range(3))
    total[0, bucket], total[1, bucket] = raw, hits
    expected = total[0] * (total[1].sum() / max(1, total[0].sum()))
    return np.log((total[1] + prior) / (expected + prior)).astype(np.float32)


def worst_passage(weights: np.ndarray, passage: int) -> float:
    if len(weights) <= passage:
        return float(weights.sum(dtype=np.float64))
    running = np.concatenate([[0.0], np.cumsum(weights, dtype=np.float64)])
    return float((running[passage:] - running[:-passage]).min())


def best_cut(scored: DataFrame) -> float | None:
    """The weight that best parts good from bad labelled documents, to a twentieth; None without both kinds."""
    bins = F.floor(F.greatest(F.least("log_weight", F.lit(100.0)), F.lit(-500.0)) * 20)
    rows = scored.where("good is not null").groupBy(bins.alias("bin")).agg(F.sum(F.col("good").cast("int")).alias("good"), F.count("*").alias("n")).collect()
    rows = sorted((r.bin, r.good, r.n - r.good) for r in rows)
    good, bad = sum(r[1] for r in rows), sum(r[2] for r in rows)
    if not good or not bad:
        return None
    right, best, cut = good, good, -500.0
    for bin_, g, b in rows:
        right += b - g
        if right > best:
            best, cut = right, (bin_ + 1) / 20
    return cut


def largest(df: DataFrame, key: str, k: int, tie: str) -> DataFrame:
    """Add a column ``kept`` that marks the ``k`` rows with the largest ``key``, ties to the smaller ``tie``.

    The k-th largest key is found by counting: each pass splits the range that holds it into 4,096
    bins, until few enough rows are left to sort.  Rows equal in both columns at the border all count as kept.
    """
    low, high = df.agg(F.min(key), F.max(key)).first()
    if k <= 0 or low is None:
        return df.withColumn("kept", F.lit(False))
    inside, above = df, 0
    while low < high:
        width = (high - low) / 4096
        bins = inside.groupBy(F.least(F.floor((F.col(key) - low) / width), F.lit(4095)).alias("bin")).agg(
            F.count("*").alias("n"), F.min(key).alias("low"), F.max(key).alias("high"))
        for row in sorted(bins.collect(), key=lambda r: -r.bin):
            if above + row.n >= k:
                break
            above += row.n
        else:
            return df.withColumn("kept", F.lit(True))
        narrower = (row.low, row.high) != (low, high)
        low, high = row.low, row.high
        inside = df.where(F.col(key).between(low, high))
        if row.n <= 10_000 or not narrower:
            break
    last = inside.orderBy(F.desc(key), F.col(tie).asc_nulls_last()).select(key, tie).limit(max(1, k - above))
    cut, border = last.orderBy(key, F.col(tie).desc_nulls_first()).first()
    within = F.lit(True) if border is None else F.coalesce(F.col(tie) <= F.lit(border), F.lit(False))
    return df.withColumn("kept", (F.col(key) > cut) | ((F.col(key) == cut) & within))


def resample(
    docs: DataFrame,
    labels: DataFrame,
    good: str = "good",
    id_column: str = "doc_id",
    text: str = "text",
    label_sample: int = 20_000,
    buckets: int = 1 << 20,
    order: int = 1,
    prior: float = 6.0,
    passage: int = 20,
    temperature: float = 0.1,
    keep_rows: bool = True,
) -> DataFrame:
    """Weigh every document and mark those drawn into the sample.

    ``labels`` holds ids and a boolean column ``good``; at most ``label_sample`` of its rows are used.
    ``order`` is the length of the n-grams, ``passage`` that of a passage in n-grams, ``prior`` how many
    expected n-grams it takes to trust a ratio, and ``temperature`` scales the noise.  Returns the columns
    of ``docs`` (only the id unless ``keep_rows``) with ``log_weight`` and ``kept``, which replace
    columns of those names.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c not in ("log_weight", "kept")] if keep_rows else [id_column]
    sample = labelled_sample(labels, id_column, good, label_sample)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    model = shipped(spark, {"ratios": log_ratios(texts, sample, buckets, order, prior), "sample": {i: g for i, g in sample.items() if held_out(i)}})

    @F.pandas_udf("log_weight double, good boolean")
    def judge(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        known, ratios = compiled(model, lambda _: Buckets(buckets)), model.value["ratios"]
        weights = [worst_passage(ratios[ngrams(x, known, order)], passage) for x in texts.tolist()]
        return pd.DataFrame({"log_weight": weights, "good": pd.array([model.value["sample"].get(i) for i in ids.tolist()], "boolean")})

    rows = docs.select(F.struct(*columns).alias("row"), F.col(id_column).alias("id"), judge(F.col(id_column), F.col(text)).alias("judged"))
    scored = staged(rows.select("row", "id", "judged.*"), "quality")
    cut = best_cut(scored)
    uniform = (F.shiftrightunsigned(F.xxhash64("id", F.lit(17)), 11) + 0.5) / float(1 << 53)
    drawn = scored.withColumn("key", F.col("log_weight") - temperature * F.log(-F.log(uniform)))
    size = scored.where(F.col("log_weight") >= cut).count() if cut is not None else None
    drawn = drawn.withColumn("kept", F.lit(True)) if size is None else largest(drawn, "key", size, "id")
    return drawn.select("row.*", "log_weight", "kept")
