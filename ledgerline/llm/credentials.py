"""Finding credentials in a corpus, and telling live ones from examples by who owns them.

Patterns find assignments (``password = ...``), access keys and long hexadecimal runs.  Long mixed
tokens without such a context are further candidates, as secrets often stand alone.  Over the whole
corpus each candidate value is counted by distinct repositories and distinct owners: a value that many
owners or very many repositories have is a copied example, one that a single owner has in a few places
looks live.  Every candidate is reported with its verdict.

A copied document says nothing about its secrets, so equal texts count once, for the repository and owner
of the smallest id among those with an owner, when a value is judged.  Who holds a value in any copy is counted too,
as each of them has to be told if it is live.

Null and empty texts have no candidates.  Rows equal in id and text are scanned as one document.  A null
repository or owner counts as none: a value seen only without owners is taken for live.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import staged

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
ALONE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
KINDS = ("assign", "access", "hex", "alone")


def candidates(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, hash of the value) of each candidate in order; positions count characters."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    taken = [(start, end) for start, _, end, _ in found]
    for m in ALONE.finditer(text):
        value = m[0]
        mixed = re.search("[a-z]", value) and re.search("[A-Z]", value) and len(re.findall("[0-9]", value)) >= 3
        if mixed and not any(start < m.end() and m.start() < end for start, end in taken):
            found.append((m.start(), 3, m.end(), value))
    return [(start, kind, end, xxhash.xxh3_64_intdigest(value.encode()) - (1 << 63)) for start, kind, end, value in sorted(found)]


def find_credentials(docs: DataFrame, id_column: str = "doc_id", text: str = "text", repository: str = "doc_id", owner: str = "source",
                     most_owners: int = 1, most_repositories: int = 10) -> DataFrame:
    """Per document: id, and ``spans`` of (start, kind, end, live, owners, repositories, holders, places) in order.

    A value is live if at most ``most_owners`` owners and ``most_repositories`` repositories have it, equal texts counted once.
    ``holders`` and ``places`` are all owners and repositories that have it, those of copies included.
    """

    @F.pandas_udf("array<struct<start:int,kind:int,end:int,value:long>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("start", "kind", "end", "value"), x)) for x in candidates(t)] if t else [] for t in texts.tolist()])

    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("mark"), F.col(repository).cast("string").alias("repository"),
                       F.col(owner).cast("string").alias("owner"), scan(F.col(text)).alias("found"))
    rows = staged(rows, "candidates")
    held = rows.where(F.size("found") > 0)
    first = F.min(F.struct(F.isnull("owner").alias("unowned"), "id", "repository", "owner", F.col("found.value").alias("values")))
    texts = held.groupBy("mark").agg(first.alias("first"))
    seen = texts.select("first.repository", "first.owner", F.explode("first.values").alias("value"))
    owners = seen.select("value", "owner").distinct().groupBy("value").agg(F.count("owner").alias("owners"))
    places = seen.select("value", "repository").distinct().groupBy("value").agg(F.count("repository").alias("repositories"))
    everywhere = held.select("repository", "owner", F.explode("found.value").alias("value")).distinct()
    holders = everywhere.select("value", "owner").distinct().groupBy("value").agg(F.count("owner").alias("holders"))
    copies = everywhere.select("value", "repository").distinct().groupBy("value").agg(F.count("repository").alias("places"))
    known = staged(owners.join(places, "value").join(holders, "value").join(copies, "value"), "ownership")
    judged = held.select("id", "mark", F.inline("found")).join(known, "value")
    judged = judged.withColumn("live", (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories))
    spans = judged.groupBy("id", "mark").agg(
        F.sort_array(F.collect_set(F.struct("start", "kind", "end", "live", "owners", "repositories", "holders", "places"))).alias("spans"))
    spans = staged(spans.withColumnsRenamed({"id": "span_id", "mark": "span_mark"}), "spans")
    out = rows.select("id", "mark").join(spans, F.col("id").eqNullSafe(F.col("span_id")) & (F.col("mark") == F.col("span_mark")), "left")
    none = F.array().cast(dict(spans.dtypes)["spans"])
    return out.select(F.col("id").alias(id_column), F.coalesce("spans", none).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ",")
