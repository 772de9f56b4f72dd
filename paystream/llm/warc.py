"""Fixity audit of web archives: two replicas are compared through hash trees over their records.

The leaves of a file's tree are the hashes of its records, in the order of their offsets. Upper nodes hash ever wider
ranges of offsets, up to the whole file. Equal roots settle a file; otherwise only the branches that differ are followed
down to the damaged records.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystream.plans.common import work_dir

#: Bytes of a file below one node of each level; the root has all.
RANGES = (1 << 16, 1 << 20, 1 << 24, 1 << 28, 1 << 62)
SEPARATOR = b"\r\n\r\n"


def archive_pages(pages: DataFrame, date: str, records_per_file: int = 1_000) -> DataFrame:
    """Web pages (page_id, url, html) as WARC response records: file, record_id and the record's text.

    Pages are dealt out to files of about ``records_per_file`` records by a hash. Files hold them in the order of their
    record_id and hash. A null url or html counts as empty.
    """
    files = F.lit(max(1, -(-pages.count() // records_per_file)))
    html, url = F.coalesce("html", F.lit("")), F.coalesce("url", F.lit(""))
    record = F.concat(
        F.lit(f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Date: {date}\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        url,
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(html).cast("string"),
        F.lit("\r\n\r\n"),
        html,
        F.lit("\r\n\r\n"),
    )
    return pages.select(F.concat(F.lit("pages-"), F.pmod(F.xxhash64("page_id", "url"), files)).alias("file"), F.col("page_id").alias("record_id"), record.alias("record"))


def record_digests(records: DataFrame) -> DataFrame:
    """Leaves for the audit from records held in a table, with the offsets at which their files hold them."""
    leaves = records.select("file", F.octet_length("record").cast("long").alias("length"), "record_id", F.sha2(F.col("record").cast("binary"), 256).alias("sha256"))
    before = Window.partitionBy("file").orderBy("record_id", "sha256").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(before), F.lit(0).cast("long"))
    return leaves.select("file", offset.alias("offset"), "length", F.col("record_id").cast("string"), "sha256")


def split_records(data: bytes) -> Iterator[tuple[int, int, str | None, str]]:
    """Offset, length, id and hash of the records in a WARC file. What can't be read as a record ends the file as one
    record without an id."""
    at = 0
    while at < len(data):
        head = data.find(SEPARATOR, at)
        fields = dict(line.split(b": ", 1) for line in data[at : max(head, at)].split(b"\r\n")[1:] if b": " in line)
        names = {key.lower(): value.strip() for key, value in fields.items()}
        size, sound = names.get(b"content-length", b""), data[at : at + 5] == b"WARC/"
        end = head + 2 * len(SEPARATOR) + int(size) if sound and head > 0 and size.isdigit() else len(data)
        end = min(end, len(data))
        name = names.get(b"warc-record-id") if sound else None
        yield at, end - at, name.decode("utf-8", "replace") if name else None, sha256(data[at:end]).hexdigest()
        at = end


def read_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Leaves for the audit from the WARC files of a folder, plain or gzipped, each of which must fit into a task.

    Offsets count in unpacked bytes, and ``file`` is a file's name without its folder.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                data, name = content.as_py(), path.as_py().rsplit("/", 1)[-1]
                data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
                if rows := list(split_records(data)):
                    offset, length, record, digest = zip(*rows)
                    yield pa.record_batch(
                        [pa.array([name] * len(rows)), pa.array(offset, pa.int64()), pa.array(length, pa.int64()), pa.array(record, pa.string()), pa.array(digest)],
                        names=["file", "offset", "length", "record_id", "sha256"],
                    )

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", "content").mapInArrow(scan, "file string, offset long, length long, record_id string, sha256 string")


def _nodes(below: DataFrame, width: int) -> DataFrame:
    """The next level: (file, start, sha256), each hashing what lies in its range in the order of offsets."""
    children = F.array_sort(F.collect_list(F.struct("start", "sha256")))
    lines = F.transform(children, lambda c: F.concat_ws(" ", c["start"].cast("string"), c["sha256"]))
    start = F.col("start") - F.pmod(F.col("start"), F.lit(width))
    return below.groupBy("file", start.alias("start")).agg(F.sha2(F.array_join(lines, "\n"), 256).alias("sha256"))


def _grow(spark: SparkSession, leaves: DataFrame, store: str) -> list[DataFrame]:
    """The tree's levels from the records to the roots, each written once."""
    levels = []
    for height, width in enumerate((0, *RANGES)):
        level = _nodes(levels[-1], width) if levels else leaves.select("file", F.col("offset").alias("start"), "sha256", "length", "record_id")
        level.write.parquet(f"{store}/{height}")
        levels.append(spark.read.parquet(f"{store}/{height}"))
    return levels


def audit(spark: SparkSession, first: DataFrame, second: DataFrame) -> DataFrame:
    """Records in which two replicas differ: file, offset, length, record_id and what happened in the second replica.

    Both tables have file, offset, length, record_id and sha256. ``finding`` is ``changed`` for a record with other
    bytes, ``missing`` for one that only the first replica has, and ``added`` for one that only the second has; then
    offset and length are the second's, otherwise the first's. A lost, longer or shorter record moves all that follow it
    in its file: their branches differ, but they are found again by record_id and hash and not reported. Rows without a
    file or offset can't be placed and are ignored. Repeated rows count as separate records. Equal or empty replicas give
    no rows; further columns are ignored.
    """
    store = work_dir(spark, "fixity")
    trees = [_grow(spark, rows.where("file is not null and offset is not null"), f"{store}/{side}") for side, rows in (("first", first), ("second", second))]
    branches = None
    for height in range(len(RANGES), 0, -1):
        sides = [tree[height] for tree in trees]
        if branches is not None:
            sides = [_below(side, branches, RANGES[height]) for side in sides]
        a, b = (side.select("file", "start", F.col("sha256").alias(name)) for side, name in zip(sides, "ab"))
        a.join(b, ["file", "start"], "full").where(~F.col("a").eqNullSafe(F.col("b"))).select("file", "start").write.parquet(f"{store}/differ-{height}")
        branches = spark.read.parquet(f"{store}/differ-{height}")
    first_side, second_side = (_below(tree[0], branches, RANGES[0]).withColumn("second", F.lit(side)) for side, tree in enumerate(trees))
    own = _paired(first_side.union(second_side), ["file", "record_id", "sha256"]).where("a is null or b is null")
    alone = own.select("file", "record_id", F.coalesce("a", "b").alias("facts"), F.col("a").isNull().cast("int").alias("second"))
    pairs = _paired(alone.select("file", "record_id", "facts.*", "second"), ["file", "record_id"])
    known = F.coalesce("a", "b")
    return pairs.select(
        "file",
        known["start"].alias("offset"),
        known["length"].alias("length"),
        "record_id",
        F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "added").otherwise("changed").alias("finding"),
    )


def _paired(records: DataFrame, keys: list[str]) -> DataFrame:
    """Records of both replicas with equal keys, paired in the order of their places: ``a`` of the first, ``b`` of the
    second replica, NULL where it has fewer."""
    place = F.row_number().over(Window.partitionBy(*keys, "second").orderBy("start"))
    facts = F.struct("start", "length")
    sides = [F.max(F.when(F.col("second") == side, facts)).alias(name) for side, name in enumerate("ab")]
    return records.withColumn("place", place).groupBy(*keys, "place").agg(*sides)


def _below(nodes: DataFrame, branches: DataFrame, width: int) -> DataFrame:
    """The nodes under the branches that differ."""
    parent = F.col("start") - F.pmod(F.col("start"), F.lit(width))
    return nodes.withColumn("_parent", parent).join(branches.withColumnRenamed("start", "_parent"), ["file", "_parent"], "left_semi").drop("_parent")
