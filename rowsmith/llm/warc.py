"""Web pages in WARC archives with a two-level capture index.

Pages are put in the order of their URLs with the host reversed, so that a
site's pages lie together.  Each task writes one archive in that order and, in
blocks, the index of it: compressed lines of key and place.  The directory keeps
the first key of every block.  A search halves the directory, reads one block,
halves its lines and reads one record.  A page whose payload is also found in
another one is written as a revisit that refers to it.
"""

from __future__ import annotations

import base64
import bisect
import datetime as dt
import gzip
import hashlib
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowsmith.session import save_table

#: A block ends with this many records, or as soon as they take this many bytes.
BLOCK_RECORDS, BLOCK_BYTES = 1000, 4 << 20
#: Equal payloads are looked up in this many parts, so that very common ones don't meet in one task.
SALTS = 64
#: Bytes of archives that one task reads.
TASK_BYTES = 64 << 20

DIRECTORY = ("archive string, last_key string, bytes long, "
             "blocks array<struct<first_key:string,offset:long,length:long>>")
CAPTURES = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, "
            "refers_to_url string, payload string")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def reversed_host_key(url: Column) -> Column:
    """``http://www.example.com/a`` as ``com,example,www)/a``; what isn't such a URL stays as it is (null: empty)."""
    url = F.coalesce(url, F.lit(""))
    pattern = r"(?s)^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)(?::[0-9]*)?(.*)$"
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, pattern, 1)), r"\.")), ",")
    key = F.when(url.rlike(pattern), F.concat(host, F.lit(")"), F.regexp_extract(url, pattern, 2))).otherwise(url)
    return F.regexp_replace(key, r"[\x00-\x20\x7F]", "%20")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def _revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """The pages that refer to another one, and that one: the largest id among those with the same payload."""
    payload = F.coalesce("html", F.lit(""))
    sized = pages.where(F.octet_length(payload) >= least_bytes).select(
        "key", "page_id", "url", F.sha1(payload).alias("digest"), F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).alias("salt"))
    latest = F.max(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))).alias("latest")
    parts = sized.groupBy("digest", "salt").agg(latest, F.count("*").alias("n"))
    groups = parts.groupBy("digest").agg(F.max("latest").alias("latest"), F.sum("n").alias("n"),
                                         F.collect_list("salt").alias("salts"))
    shared = groups.where((F.col("n") > 1) & F.col("latest").isNotNull()) \
        .select("digest", "latest", F.explode("salts").alias("salt"))
    return sized.join(shared, ["digest", "salt"]).where(~F.col("page_id").eqNullSafe(F.col("latest.page_id"))).select(
        "key", "page_id", "digest", F.col("latest.page_id").alias("refers_to"), F.col("latest.url").alias("refers_to_url"))


def _header(value) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", str(value))


def _record(page_id: int | None, url: str | None, payload: bytes, refers: tuple | None, date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "revisit" if refers else "response", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
              "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers[0]}>",
                   "WARC-Refers-To-Target-URI": refers[1]}
        payload = b""
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(http) + len(payload)}
    head = "".join(f"{name}: {value if name == 'Content-Type' else _header(value)}\r\n"
                   for name, value in fields.items() if value is not None)
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + http + payload + b"\r\n\r\n", 6, mtime=0)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _page_number(name: str | None) -> int | None:
    digits = name.removeprefix("<urn:page:").removesuffix(">") if name else ""
    return int(digits) if digits else None


def read_record(member: bytes, with_payload: bool = True) -> dict:
    """One archived record as a row of :data:`CAPTURES`; a payload that doesn't match its digest raises."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, is_revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
    if not is_revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return {"page_id": _page_number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "payload_bytes": int(_fields(http)["Content-Length"]),
            "payload_digest": digest, "refers_to": _page_number(fields.get("WARC-Refers-To")),
            "refers_to_url": fields.get("WARC-Refers-To-Target-URI"),
            "payload": payload.decode() if with_payload and not is_revisit else None}


class _Archive:
    """An archive and its index while one task writes them."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        store, path = _open(self.path)
        store.create_dir(path.rpartition("/")[0])
        self.records, self.index = store.open_output_stream(path, compression=None), \
            store.open_output_stream(path + ".index", compression=None)
        self.lines, self.start, self.at, self.index_at, self.blocks = [], 0, 0, 0, []

    def add(self, key: str, record: bytes) -> None:
        self.lines.append(f"{key} {json.dumps({'offset': self.at, 'length': len(record)})}\n")
        self.records.write(record)
        self.at += len(record)
        if len(self.lines) >= BLOCK_RECORDS or self.at - self.start >= BLOCK_BYTES:
            self.end_block()

    def end_block(self) -> None:
        if self.lines:
            block = gzip.compress("".join(self.lines).encode(), 6, mtime=0)
            self.index.write(block)
            self.blocks.append({"first_key": self.lines[0].split(" ")[0], "offset": self.index_at, "length": len(block)})
            self.index_at += len(block)
            self.last_key = self.lines[-1].split(" ")[0]
            self.lines, self.start = [], self.at

    def close(self) -> dict:
        self.end_block()
        self.records.close()
        self.index.close()
        return {"archive": self.path, "last_key": self.last_key, "bytes": self.at, "blocks": self.blocks}


def write(pages: DataFrame, root: str, least_bytes: int = 0, date: dt.datetime | None = None) -> DataFrame:
    """Archive all pages (``page_id``, ``url``, ``html``) under the new folder ``root`` and return the directory.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest id is written whole and the others as revisits.  A null html is an
    empty payload, a null url has an empty key, and a page without an id never
    counts as the largest.  Repeated rows are records of their own; other
    columns are dropped.  A task that is run again writes new files, and the
    directory names only those of the run that counted.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    keyed = pages.select(reversed_host_key(F.col("url")).alias("key"), "page_id", "url", "html")
    # The notes on revisits travel with the pages and come just before them, so no join moves the payloads.
    rows = keyed.withColumn("is_page", F.lit(True)).unionByName(
        _revisits(keyed, least_bytes).withColumn("is_page", F.lit(False)), allowMissingColumns=True)

    schema = _arrow(DIRECTORY)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, page, notes = None, None, {}
        for batch in batches:
            columns = [batch.column(c) for c in ("key", "page_id", "url", "html", "is_page", "digest", "refers_to", "refers_to_url")]
            for row in zip(*columns):
                key, page_id, url, html, is_page, digest, *refers = (v.as_py() for v in row)
                if page != (key, page_id):
                    page, notes = (key, page_id), {}
                if not is_page:
                    notes[digest] = tuple(refers)
                    continue
                payload = (html or "").encode()
                found = notes and notes.get(hashlib.sha1(payload).hexdigest())
                archive = archive or _Archive(root)
                archive.add(key, _record(page_id, url, payload, found or None, stamp))
        if archive is not None:
            yield pa.RecordBatch.from_pylist([archive.close()], schema=schema)

    ordered = rows.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id", "is_page")
    return save_table(ordered.mapInArrow(run, DIRECTORY), "directory", f"{root}/directory")


def _arrow(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _block(store: fs.FileSystem, path: str, offset: int, length: int) -> list[tuple[str, dict]]:
    with store.open_input_file(path + ".index") as index:
        lines = gzip.decompress(index.read_at(length, offset)).decode().split("\n")[:-1]
    return [(key, json.loads(place)) for key, _, place in (line.partition(" ") for line in lines)]


def read(spark: SparkSession, root: str, payloads: bool = True) -> DataFrame:
    """All records of the archives under ``root``, as rows of :data:`CAPTURES`, block by block.

    A revisit has no payload of its own; without ``payloads`` none is returned.
    """
    directory = spark.read.parquet(f"{root}/directory")
    schema = _arrow(CAPTURES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = _open(row["archive"])
                places = [place for _, place in _block(store, path, row["offset"], row["length"])]
                first = places[0]["offset"]
                with store.open_input_file(path) as archive:
                    records = archive.read_at(places[-1]["offset"] + places[-1]["length"] - first, first)
                members = (records[p["offset"] - first: p["offset"] - first + p["length"]] for p in places)
                yield pa.RecordBatch.from_pylist([read_record(m, payloads) for m in members], schema=schema)

    total = directory.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
    return directory.select("archive", F.inline("blocks")).repartition(tasks).mapInArrow(run, CAPTURES)


def lookup(spark: SparkSession, root: str, urls: list[str]) -> DataFrame:
    """The records of a few URLs, by their keys: one block of the index and one piece of an archive for each record."""
    asked = spark.createDataFrame([(u,) for u in urls], "url string")
    keys = sorted({r[0] for r in asked.select(reversed_host_key(F.col("url"))).collect()})
    schema = _arrow(CAPTURES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = _open(row["archive"])
                firsts = [b["first_key"] for b in row["blocks"]]
                for key in keys:
                    # Records of one key may begin in the block before the first that starts with it.
                    for block in row["blocks"][max(bisect.bisect_left(firsts, key) - 1, 0): bisect.bisect_right(firsts, key)]:
                        lines = _block(store, path, block["offset"], block["length"])
                        start = bisect.bisect_left(lines, key, key=lambda line: line[0])
                        end = bisect.bisect_right(lines, key, key=lambda line: line[0])
                        with store.open_input_file(path) as archive:
                            found = [read_record(archive.read_at(p["length"], p["offset"])) for _, p in lines[start:end]]
                        yield pa.RecordBatch.from_pylist(found, schema=schema)

    covers = F.exists(F.array(*[F.lit(k) for k in keys]),
                      lambda k: (k >= F.col("blocks")[0]["first_key"]) & (k <= F.col("last_key")))
    return spark.read.parquet(f"{root}/directory").where(covers).mapInArrow(run, CAPTURES)
