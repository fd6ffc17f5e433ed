"""Web archives: write pages as WARC records, and read archives back by verified record boundaries.

*Writing.*  Pages with equal payloads of 100 bytes or more are stored once: the
one with the smallest id is a ``response``, the others are ``revisit`` records
that name it.  Spark's text writer puts a record's end between records, so an
archive is written by executors to any file system Spark can write to.

*Reading.*  Archives are cut wherever the version line occurs, also inside
payloads.  Each cut is only a candidate: its header says where its successor
must begin.  Following those offsets from the start of each file by pointer
jumping (every round doubles the distance) leaves the true records; a version
line within a payload is reached by none, and its bytes return to the record
around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provena.sources.sinks import cut_lineage, scratch_path

VERSION = "WARC/1.0\r\n"
END = "\r\n\r\n"
#: Payloads shorter than this are always stored.
REVISIT_FROM = 100


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``payload``, its size and digest, and the page it repeats (null if stored itself)."""
    pages = pages.withColumns(
        {"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha2("payload", 256)}
    )
    long_ = F.col("payload_bytes") >= REVISIT_FROM
    first = pages.where(long_).groupBy("payload_digest").agg(F.min("page_id").alias("first"))
    return pages.join(first, "payload_digest", "left").withColumn(
        "refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first"))
    )


def record(page: DataFrame) -> Column:
    """The WARC record of a row of ``with_revisits``, without the version line and the record's end."""
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, "").otherwise(F.col("payload"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    optional = lambda name, value: F.coalesce(field(name, value), F.lit(""))
    return F.concat(
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        optional("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        optional("WARC-Target-URI", F.regexp_replace("url", "[\r\n]", "")),
        optional("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        field("Content-Length", F.octet_length(body).cast("string")),
        F.lit("\r\n"),
        body,
    )


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> str:
    """Write a record per row of ``pages`` to new gzip archives in the folder ``path``.

    A null payload is an empty one; a null id or address leaves its field out.
    Rows that repeat an id are records of their own.  Other columns are not
    read.  Without rows the folder holds no record.
    """
    rows = pages.select(
        F.col(page_id).cast("long").alias("page_id"),
        F.col(url).cast("string").alias("url"),
        F.coalesce(F.col(html).cast("string"), F.lit("")).alias("payload"),
    )
    lines = with_revisits(rows).select(F.concat(F.lit(VERSION), record(rows)).alias("value"))
    lines.write.option("lineSep", END).option("compression", "gzip").text(path)
    return path


def _stretches(spark: SparkSession, path: str) -> DataFrame:
    """Every stretch between two version lines: ``file``, ``block``, its order ``n`` and its ``content``.

    They are stored, because the order numbers depend on how a scan is split and would differ in a second one.
    """
    return cut_lineage(
        spark.read.option("lineSep", VERSION)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("n"),
            F.col("value").alias("content"),
        ),
        "archive-stretches",
    )


def _parsed(content: str = "content") -> dict[str, Column]:
    """``header`` and ``payload`` of a stretch that holds a record and its end."""
    header = F.substring_index(content, END, 1)
    start = F.length(header) + len(END) + 1
    return {"header": header, "payload": F.col(content).substr(start, F.length(content) - start + 1 - len(END))}


def _measured(rows: DataFrame) -> DataFrame:
    """``rows`` with size and digest of ``payload`` in its place."""
    return rows.withColumns(
        {"payload_bytes": F.octet_length("payload").cast("long"), "payload_sha256": F.sha2("payload", 256)}
    ).drop("payload")


def candidate_records(stretches: DataFrame) -> DataFrame:
    """All ``stretches`` with ``start``, ``end`` and ``next``, measured as if each were a whole record.

    ``start`` is the offset in the (uncompressed) file, ``next`` where the header
    says that the following record starts; null without a whole header.  The
    contents stay behind, so what follows moves a few numbers per record.
    """
    cuts = stretches.withColumns(_parsed()).withColumn("bytes", F.octet_length("content").cast("long"))
    length = F.regexp_extract("header", r"(?i)(?:^|\r\n)Content-Length: *(\d+)", 1).try_cast("long")
    whole = F.octet_length("header") < F.col("bytes")
    record = F.when(whole, F.octet_length("header") + len(END) + length + len(END))
    cuts = cut_lineage(_measured(cuts.withColumn("record", record)).drop("content"), "archive-cuts")
    # offsets are running sums: within a block of a file, then over its blocks
    size = F.col("bytes") + len(VERSION)
    within = Window.partitionBy("file", "block").orderBy("n")
    blocks = cuts.groupBy("file", "block").agg(F.sum(size).alias("size"))
    before = blocks.withColumn(
        "before", F.sum("size").over(Window.partitionBy("file").orderBy("block")) - F.col("size")
    ).drop("size")
    return (
        cuts.withColumn("inner", F.sum(size).over(within) - size)
        .join(before, ["file", "block"])
        .withColumn("start", F.col("inner") + F.col("before") - len(VERSION))
        .withColumn("end", F.col("start") + size)
        .withColumn("next", F.col("start") + len(VERSION) + F.col("record"))
        .drop("block", "inner", "before", "bytes", "record")
    )


def reachable(links: DataFrame) -> DataFrame:
    """(file, start) of the records that a chain of ``next`` offsets reaches from the start of their file."""
    jump = cut_lineage(links.select("file", "start", "next"), "jumps")
    found = jump.where("start = 0").select("file", "start")
    while True:
        ahead = found.join(jump, ["file", "start"]).select("file", F.col("next").alias("start"))
        known = jump.select("file", "start")
        more = cut_lineage(found.union(ahead.join(known, ["file", "start"], "left_semi")).distinct(), "reached")
        two = jump.select("file", F.col("start").alias("next"), F.col("next").alias("further"))
        jump = cut_lineage(
            jump.join(two, ["file", "next"], "left").select("file", "start", F.col("further").alias("next")), "jumps"
        )
        found = more
        if jump.where("next is not null").isEmpty():
            return found


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per true record of the archives in ``path``.

    ``page_id``, ``record_type``, ``refers_to``, ``digest`` (as its header has
    it), ``payload_bytes`` and ``payload_sha256`` of what is stored (nothing for a
    revisit), and ``file`` and ``start``, by which ``payloads`` finds the content.
    """
    stretches = _stretches(spark, path)
    cuts = cut_lineage(candidate_records(stretches).where("start >= 0"), "candidates")
    records = cuts.join(reachable(cuts), ["file", "start"])
    split = records.where("next > end")
    columns = ["file", "start", "header", "payload_bytes", "payload_sha256"]
    found = records.where("next <= end").select(columns)
    if not split.isEmpty():
        found = found.union(_measured(_joined(stretches, cuts, split)).select(columns))
    page = lambda name: F.regexp_extract("header", rf"(?:^|\r\n){name}: <urn:page:(-?\d+)>", 1).try_cast("long")
    return found.select(
        page("WARC-Record-ID").alias("page_id"),
        F.regexp_extract("header", r"(?:^|\r\n)WARC-Type: (\w+)", 1).alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
        F.regexp_extract("header", r"(?:^|\r\n)WARC-Payload-Digest: sha256:(\w+)", 1).alias("digest"),
        "payload_bytes",
        "payload_sha256",
        "file",
        "start",
    )


def _joined(stretches: DataFrame, cuts: DataFrame, records: DataFrame) -> DataFrame:
    """``file``, ``start``, ``header`` and ``payload`` of ``records``, put together from all their stretches."""
    owners = records.select("file", "start", F.struct("start", "next").alias("record"))
    # a stretch belongs to the last record that starts at or before it, unless that one has ended
    latest = F.last("record", ignorenulls=True).over(Window.partitionBy("file").orderBy("start"))
    parts = (
        cuts.select("file", "start", "n")
        .join(owners, ["file", "start"], "left")
        .withColumn("record", latest)
        .where("start < record.next")
    )
    pieces = F.sort_array(F.collect_list(F.struct("start", "content")))
    return (
        parts.join(stretches.select("n", "content"), "n")
        .groupBy("file", F.col("record.start").alias("start"))
        .agg(F.array_join(F.transform(pieces, lambda p: p.content), VERSION).alias("content"))
        .withColumns(_parsed())
        .drop("content")
    )


def payloads(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``start`` and stored ``payload`` of every true record of the archives in ``path``."""
    stretches = _stretches(spark, path)
    cuts = cut_lineage(candidate_records(stretches).where("start >= 0"), "candidates")
    records = cuts.join(reachable(cuts), ["file", "start"])
    return _joined(stretches, cuts, records).select("file", "start", "payload")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the whole ``pages`` table of ``folder``, read it back and describe each page's full payload."""
    path = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), scratch_path(spark, "archives"))
    records = cut_lineage(read_archives(spark, path), "records")
    stored = (
        records.where("record_type = 'response'")
        .groupBy(F.col("page_id").alias("refers_to"), F.col("payload_sha256").alias("digest"))
        .agg(F.max("payload_bytes").alias("first_bytes"))
    )
    revisit = F.col("record_type") == "revisit"
    return records.join(stored, ["refers_to", "digest"], "left").select(
        "page_id",
        F.when(revisit, F.col("first_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("digest")).otherwise(F.col("payload_sha256")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
