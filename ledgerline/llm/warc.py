"""Writing pages to WARC archives and reading archives in parallel.

An archive has no index, and a payload may hold the very bytes that start a record.  So each task takes
every ``WARC/1.1`` line in its part of a file for a record, and works out from its header where the next
one would start.  Most candidates point at the one behind them; such chains count as one link.  Pointer
jumping from the start of each file then finds the chains that are really reached, and the candidates
left over are put back into the payloads that they came from.

Of records with equal payloads of at least ``least_revisit`` bytes only that with the largest id holds the
payload; the others are revisit records that refer to it.  Null payloads are empty ones.  A null id comes
back as null, a null address is left out, and control characters in one are escaped.  Ids should be unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import staged

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
RECORD_ID = "urn:x-page:"


def http_block(size: Column) -> Column:
    return F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"), F.lit(END))


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url: str = "url", payload: str = "html",
                   date: str = "2025-01-01T00:00:00Z", least_revisit: int = 1000, records_per_file: int = 50_000) -> None:
    """Write one record for each row of ``pages`` to uncompressed archives in the folder ``path``."""
    rows = pages.select(F.col(id_column).cast("string").alias("id"), F.col(id_column).alias("order"), F.col(url).alias("url"), F.coalesce(payload, F.lit("")).alias("payload"))
    rows = rows.withColumn("size", F.octet_length("payload")).withColumn("digest", F.sha1("payload"))
    same = rows.where(F.col("size") >= least_revisit).groupBy("digest").agg(F.max(F.struct("order", "id")).alias("kept"), F.count("*").alias("n"))
    same = staged(same.where("n > 1").select("digest", F.col("kept.id").alias("refers_to")), "repeated-payloads")
    rows = rows.join(same, "digest", "left")
    revisit = F.col("refers_to").isNotNull() & ~F.col("id").eqNullSafe(F.col("refers_to"))
    address = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    block = F.concat(http_block(F.col("size")), F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    header = F.concat(
        F.lit(MAGIC),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce("id", F.lit("")), F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", address), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                                 line("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_ID}"), F.col("refers_to"), F.lit(">"))))).otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"))
    # The text writer ends each row with a separator: here, the two line breaks that end a record.
    rows.select(F.concat(header, block)).write.option("lineSep", END).option("maxRecordsPerFile", records_per_file).text(path)


def scanned(spark: SparkSession, path: str) -> DataFrame:
    """(file, block, i, value): what follows each magic line; ``block`` and ``i`` order the rows of a file."""
    parts = spark.read.option("lineSep", MAGIC).text(path)
    return parts.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("i"), "value")


def told_length(head: Column) -> Column:
    return F.regexp_extract(head, r"(?i)(?:^|\r\n)Content-Length: *(\d{1,18})", 1).try_cast("long")


def parsed(value: Column, payloads: bool) -> Column:
    """The fields of a whole record from the text behind its magic line."""
    head = F.substring_index(value, END, 1)
    field = lambda name, pattern: F.nullif(F.regexp_extract(head, rf"(?i)(?:^|\r\n){name}: *{pattern}", 1), F.lit(""))
    body = F.substring(value.cast("binary"), F.octet_length(head) + len(END) + 1, told_length(head).cast("int"))
    http = F.substring_index(body.cast("string"), END, 1)
    kind = field("WARC-Type", r"(\w+)")
    payload = F.when(kind != "revisit", F.substring(body, F.octet_length(http) + len(END) + 1, F.octet_length(body)))
    told = F.regexp_extract(http, r"(?i)\r\nContent-Length: *(\d+)", 1).try_cast("long")
    return F.struct(
        field("WARC-Record-ID", f"<{RECORD_ID}([^>]*)>").alias("id"),
        field("WARC-Target-URI", r"([^\r]*)").alias("url"),
        kind.alias("record_type"),
        field("WARC-Refers-To", f"<{RECORD_ID}([^>]*)>").alias("refers_to"),
        F.coalesce(F.sha1(payload), field("WARC-Payload-Digest", r"sha1:(\w+)")).alias("payload_digest"),
        F.coalesce(F.octet_length(payload).cast("long"), told).alias("payload_bytes"),
        *([payload.alias("payload")] if payloads else []))


def candidates(spark: SparkSession, path: str, payloads: bool) -> DataFrame:
    """Each magic line with its place ``at``, where its header says the ``next`` one is, and its ``chain``.

    ``record`` holds the fields if the header's length fits what was found up to the following magic line; ``mark`` is a hash
    of that text.
    """
    rows = scanned(spark, path)
    size = F.octet_length(F.substring_index("value", END, 1)) + len(END) + told_length(F.substring_index("value", END, 1)) + len(END)
    rows = rows.select("file", "block", "i", F.md5("value").alias("mark"), F.octet_length("value").alias("found"), size.alias("told"),
                       F.when(size == F.octet_length("value"), parsed(F.col("value"), payloads)).alias("record"))
    order = Window.partitionBy("file").orderBy("block", "i")
    before = F.sum(F.col("found") + len(MAGIC)).over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("at", before - len(MAGIC)).where("at is not null")  # nothing precedes the first magic line
    rows = rows.withColumn("next", F.col("at") + len(MAGIC) + F.col("told"))
    starts = F.coalesce((F.lag("next").over(order) != F.col("at")), F.lit(True))
    rows = rows.withColumn("starts", starts.cast("int"))
    return rows.withColumn("chain", F.sum("starts").over(order)).select("file", "mark", "at", "next", "chain", "record")


def reached_chains(found: DataFrame) -> DataFrame:
    """(file, chain, entry): the chains that lie on the way from the start of a file, and where they are entered."""
    chains = found.groupBy("file", "chain").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max_by("next", "at").alias("exit"))
    chains = staged(chains, "chains")
    lands = found.select("file", "at", "chain").join(chains.select("file", F.col("exit").alias("at")), ["file", "at"]).distinct()
    starts = chains.where("first = 0").select("file", F.col("first").alias("at"), "chain")
    points = lands.union(starts).distinct().join(chains.select("file", "chain", "exit"), ["file", "chain"])
    jumps = staged(points.select("file", "at", "chain", F.col("exit").alias("to")), "jumps")
    reached = staged(jumps.where("at = 0").select("file", "at", "chain"), "reached")
    n = reached.count()
    while True:  # after i rounds, jumps span 2^i chains and so many are reached
        onward = jumps.join(reached.select("file", "at"), ["file", "at"]).select("file", F.col("to").alias("at"))
        more = jumps.join(onward, ["file", "at"]).select("file", "at", "chain")
        reached = staged(reached.union(more).distinct(), "reached")
        before, n = n, reached.count()
        if n == before:
            return reached.groupBy("file", "chain").agg(F.min("at").alias("entry"))
        twice = jumps.select("file", F.col("at").alias("to"), F.col("to").alias("then"))
        jumps = staged(jumps.join(twice, ["file", "to"], "left").select("file", "at", "chain", F.col("then").alias("to")), "jumps")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """A row for each record: id, url, record_type, refers_to, payload_digest, payload_bytes and, if asked for, payload.

    Revisit records have no payload; their digest and size are those that they state.
    """
    found = staged(candidates(spark, path, payloads), "records")
    places = found.select("file", "mark", "at", "chain", F.col("record").isNotNull().alias("whole"))
    places = places.join(staged(reached_chains(found), "entries"), ["file", "chain"], "left")
    real = F.coalesce(F.col("at") >= F.col("entry"), F.lit(False))
    owner = F.last(F.when(real, F.col("at")), ignorenulls=True).over(Window.partitionBy("file").orderBy("at"))
    cut = staged(places.withColumn("owner", owner).where(~real | ~F.col("whole")).select("file", "mark", "at", "owner"), "cut-records")
    # Texts are found again by what they hold, since Spark may split the files in another way this time.
    texts = scanned(spark, path).select("file", F.md5("value").alias("mark"), "value").join(cut, ["file", "mark"], "left_semi")
    parts = cut.join(texts.dropDuplicates(["file", "mark"]), ["file", "mark"]).groupBy("file", "owner").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("parts"))
    mended = parts.select(F.array_join("parts.value", MAGIC).alias("value")).select(parsed(F.col("value"), payloads).alias("record"))
    return found.join(cut, ["file", "at"], "left_anti").select("record").union(mended).select("record.*")
