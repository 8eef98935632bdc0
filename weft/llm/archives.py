"""Web archives (WARC) of pages, with a two-level index of captures.

Every record is a gzip member of its own, so it can be read alone. The index
holds one line per capture, sorted by the URL with its host reversed, which puts
the pages of a site together. Lines are packed into compressed blocks, and a
sparse directory keeps only the first capture of each block. A lookup searches the
directory, reads one block, searches that, and reads the bytes of the record.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.session import run_dir

#: payloads from this many bytes on are stored once
LEAST_SHARED_BYTES = 100
BLOCK_LINES = 3000
#: neighbouring records are read together up to this many bytes
READ_BYTES = 8 << 20

CAPTURES = "key string, page_id long, file string, offset long, length long"
DIRECTORY = "first_key string, first_page_id long, file string, offset long, length long"
#: a key to look for and a block that may hold it
WANTED = "key string, file string, offset long, length long"


def url_key(url: str | None) -> str:
    """The sort key of a URL: host labels reversed, then path and query, in
    lower case. ``http://www.shop.example/a?b`` gives ``example,shop,www)/a?b``."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return (url or "").lower()
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def _record(row: dict, date: str) -> bytes:
    payload = row["payload"] if row["refers_to"] is None else b""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(row['payload'])}\r\n\r\n").encode()
    fields = {
        "WARC-Type": "response" if row["refers_to"] is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{row['page_id']}>", "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\s\x00-\x1f]", "", row["url"] or "about:blank"),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(http) + len(payload)}
    if row["refers_to"] is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{row['refers_to']}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + http + payload + b"\r\n\r\n", 5, mtime=0)


def parse_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A record's own fields, its HTTP fields and its payload."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def _open_new(folder: str, name: str):
    """A new file that no other attempt of the task writes to."""
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    name = f"{name}-{uuid.uuid4().hex}"
    return files.open_output_stream(f"{path}/{name}", compression=None), name


def _archive_writer(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name, offset = None, "", 0
        for batch in batches:
            captures = []
            for start in range(0, batch.num_rows, 256):
                for row in batch.slice(start, 256).to_pylist():
                    if out is None:
                        out, name = _open_new(f"{folder}/archives", "pages.warc.gz")
                    member = _record(row, date)
                    out.write(member)
                    captures.append({"key": url_key(row["url"]), "page_id": row["page_id"], "file": name,
                                     "offset": offset, "length": len(member)})
                    offset += len(member)
            if captures:
                yield pa.RecordBatch.from_pylist(captures, _arrow(CAPTURES))
        if out is not None:
            out.close()
    return write


def _arrow(schema: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64()}
    return pa.schema([(n, kinds[k]) for n, k in (c.split() for c in schema.split(", "))])


def _block_writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name, offset, lines = None, "", 0, []
        directory = []

        def close_block() -> None:
            nonlocal offset, lines
            block = zlib.compress("\n".join(json.dumps(x) for x in lines).encode())
            out.write(block)
            directory.append({"first_key": lines[0][0], "first_page_id": lines[0][1], "file": name,
                              "offset": offset, "length": len(block)})
            offset, lines = offset + len(block), []

        for batch in batches:
            if out is None and batch.num_rows:
                out, name = _open_new(f"{folder}/blocks", "captures")
            for row in batch.to_pylist():
                lines.append(list(row.values()))
                if len(lines) == BLOCK_LINES:
                    close_block()
        if lines:
            close_block()
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_pylist(directory, _arrow(DIRECTORY))
    return write


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``)
    and the index of all records under ``folder``.

    Of records with the same payload of ``LEAST_SHARED_BYTES`` or more, the
    one with the smallest ``page_id`` holds it and the others refer to that. A
    NULL html is an empty payload; a NULL url is filed as ``about:blank``; a NULL
    ``page_id`` never holds a shared payload if another does. Repeated rows get a
    record each; other columns are ignored; an empty table gives an empty index.
    A failed task may leave files behind that no index line names.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shared = (rows.where(F.octet_length("payload") >= LEAST_SHARED_BYTES)
              .groupBy("digest").agg(F.min("page_id").alias("_first"), F.count("*").alias("_copies"))
              .where("_copies > 1").drop("_copies"))
    refers_to = F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("_first")), F.col("_first"))
    (rows.join(shared, "digest", "left")
     .select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))
     .mapInArrow(_archive_writer(folder, date), CAPTURES).write.parquet(f"{folder}/captures"))
    captures = pages.sparkSession.read.schema(CAPTURES).parquet(f"{folder}/captures")
    (captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
     .mapInArrow(_block_writer(folder), DIRECTORY).write.parquet(f"{folder}/directory"))


def _read_block(files: FileSystem, path: str, entry: dict) -> list[list]:
    with files.open_input_file(f"{path}/blocks/{entry['file']}") as block:
        block.seek(entry["offset"])
        return [json.loads(x) for x in zlib.decompress(block.read(entry["length"])).decode().split("\n")]


def _lines_of(lines: list[list], key: str) -> list[list]:
    """The lines of a block that have the key."""
    first = bisect.bisect_left(lines, key, key=lambda x: x[0])
    return lines[first:bisect.bisect_right(lines, key, first, key=lambda x: x[0])]


def _place(entry: dict) -> tuple:
    """Sorts blocks as the captures are sorted, NULL ids first, so that a key
    may go on over any number of files."""
    number = entry["first_page_id"]
    return entry["first_key"], number is not None, number or 0, entry["file"], entry["offset"]


class CaptureIndex:
    """Lookups in the archives under ``folder``. Only the sparse directory is
    held in memory: one entry for each ``BLOCK_LINES`` captures."""

    def __init__(self, folder: str):
        self.files, self.path = FileSystem.from_uri(folder)
        table = ds.dataset(f"{self.path}/directory", filesystem=self.files, format="parquet").to_table()
        self.directory = sorted(table.to_pylist(), key=_place)
        self.first_keys = [x["first_key"] for x in self.directory]

    def blocks(self, key: str) -> list[dict]:
        """The blocks that may hold captures of a key."""
        first = max(bisect.bisect_left(self.first_keys, key) - 1, 0)
        return self.directory[first:bisect.bisect_right(self.first_keys, key)]

    def find(self, url: str | None) -> list[tuple[dict[str, str], dict[str, str], bytes]]:
        """All records of a URL."""
        key, found = url_key(url), []
        for entry in self.blocks(key):
            for _, _, name, offset, length in _lines_of(_read_block(self.files, self.path, entry), key):
                with self.files.open_input_file(f"{self.path}/archives/{name}") as archive:
                    archive.seek(offset)
                    found.append(parse_record(archive.read(length)))
        return found


def _key_maker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(map(url_key, batch.column(0).to_pylist()), pa.string())], ["key"])


def _block_finder(folder: str):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for batch in batches:
            index = index or CaptureIndex(folder)
            for start in range(0, batch.num_rows, BLOCK_LINES):
                yield pa.RecordBatch.from_pylist(
                    [{"key": key, "file": x["file"], "offset": x["offset"], "length": x["length"]}
                     for key in batch.column(0).slice(start, BLOCK_LINES).to_pylist() for x in index.blocks(key)],
                    _arrow(WANTED))
    return find


def _block_reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = FileSystem.from_uri(folder)
        names, at, lines = _arrow(CAPTURES).names, None, []
        for batch in batches:
            captures = []
            for row in batch.to_pylist():
                if at != (row["file"], row["offset"]):  # rows of a block are neighbours
                    at, lines = (row["file"], row["offset"]), _read_block(files, path, row)
                captures += [dict(zip(names, x)) for x in _lines_of(lines, row["key"])]
                if len(captures) >= BLOCK_LINES:
                    yield pa.RecordBatch.from_pylist(captures, _arrow(CAPTURES))
                    captures = []
            yield pa.RecordBatch.from_pylist(captures, _arrow(CAPTURES))
    return read


def _page_id(field: str | None) -> int | None:
    number = (field or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def _summary(member: bytes) -> dict:
    fields, http, payload = parse_record(member)
    whole = fields["WARC-Type"] == "response"
    return {"page_id": _page_id(fields["WARC-Record-ID"]),
            "payload_bytes": len(payload) if whole else int(http["Content-Length"]),
            "payload_digest": hashlib.sha256(payload).hexdigest() if whole
            else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "record_type": fields["WARC-Type"], "refers_to": _page_id(fields.get("WARC-Refers-To"))}


RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record_reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = FileSystem.from_uri(folder)
        for batch in batches:
            places = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))))
            while places:
                name, start, _ = places[0]
                n = 1
                while n < len(places) and places[n][0] == name and places[n][1] + places[n][2] - start <= READ_BYTES:
                    n += 1
                with files.open_input_file(f"{path}/archives/{name}") as archive:
                    archive.seek(start)
                    data = archive.read(places[n - 1][1] + places[n - 1][2] - start)
                yield pa.RecordBatch.from_pylist(
                    [_summary(data[at - start:at - start + size]) for _, at, size in places[:n]], _arrow(RECORDS))
                places = places[n:]
    return read


def find_records(urls: DataFrame, folder: str) -> DataFrame:
    """A row for every record under ``folder`` of the URLs in ``urls`` (``url``):
    ``page_id``, the size and SHA-256 of its whole payload, ``record_type``
    (response or revisit) and, for a revisit, the page that holds the payload.

    Each URL is searched in the directory, and only blocks that may hold it are
    read, once each. Repeated URLs count once; a NULL finds the pages without a
    URL; a URL without captures gives no rows."""
    keys = urls.select("url").distinct().mapInArrow(_key_maker, "key string").distinct()
    captures = (keys.mapInArrow(_block_finder(folder), WANTED)
                .repartition("file", "offset").sortWithinPartitions("file", "offset", "key")
                .mapInArrow(_block_reader(folder), CAPTURES))
    return (captures.select("file", "offset", "length").repartition("file").sortWithinPartitions("file", "offset")
            .mapInArrow(_record_reader(folder), RECORDS))


def run_page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, then find every record by its URL."""
    folder = run_dir(spark, "archives")
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    write_archives(pages, folder)
    return find_records(pages, folder)
