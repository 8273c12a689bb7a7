"""Web pages in WARC archives: one gzip member per record, read back in sequence.

The writer stores each distinct payload once: of pages with equal payloads the one with
the largest id is a ``response`` record, the others are ``revisit`` records that keep the
HTTP header - with the payload's length and digest - and refer to it.  The reader takes an
archive as a stream: it decompresses member by member in small steps, cuts header and
block by ``Content-Length``, and checks every digest.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.arrow import portable, record_batch
from shoplens.llm.files import create, new_file, one_task_each, open_stream, stored
from shoplens.session import job_dir

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP = 31           # zlib's window size for gzip members
READ_BYTES = 1 << 20
SALTS = 32


class WarcError(ValueError):
    """An archive that breaks off, or whose lengths or digests don't hold."""


class Record(NamedTuple):
    """One record: its header fields, HTTP header fields (if any) and payload."""
    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes


def digest_of(data: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _header(first: str, fields: dict[str, object]) -> bytes:
    # A line break inside a value would end the field.
    lines = [f"{k}: {' '.join(str(v).split())}\r\n" for k, v in fields.items()]
    return "".join([first, "\r\n", *lines, "\r\n"]).encode()


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {k.strip(): v.strip() for k, _, v in pairs}


def record_member(record_id: str, url: str | None, payload: bytes, refers_to: str | None,
                  date: str) -> bytes:
    """The gzip member of a response, or of a revisit when ``refers_to`` is given."""
    http = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8",
                                       "Content-Length": len(payload)})
    block = http if refers_to else http + payload
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": record_id,
              "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
              "WARC-Block-Digest": f"sha1:{digest_of(block)}"}
    if url:
        fields["WARC-Target-URI"] = url
    if refers_to:
        fields |= {"WARC-Refers-To": refers_to, "WARC-Profile": REVISIT_PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    return packer.compress(_header("WARC/1.1", fields) + block + b"\r\n\r\n") + packer.flush()


class _Members:
    """The decompressed bytes of an archive, one gzip member after the other."""

    def __init__(self, stream):
        self.stream, self.packed, self.ready = stream, b"", bytearray()
        self.unpacker = None

    def _more(self) -> bool:
        """Decompress one more step of the current member; false at its end."""
        if self.unpacker.eof:
            return False
        if not self.packed:
            self.packed = self.stream.read(READ_BYTES)
            if not self.packed:
                raise WarcError("the archive ends inside a record")
        self.ready += self.unpacker.decompress(self.packed, READ_BYTES)
        self.packed = self.unpacker.unused_data if self.unpacker.eof else self.unpacker.unconsumed_tail
        return True

    def next(self) -> bool:
        """Go to the next member; false at the end of the archive."""
        if self.ready or self.unpacker and not self.unpacker.eof:
            raise WarcError("a member holds more than its record")
        self.packed = self.packed or self.stream.read(READ_BYTES)
        self.unpacker = zlib.decompressobj(GZIP)
        return bool(self.packed)

    def until(self, mark: bytes) -> bytes:
        """The bytes up to and with ``mark``."""
        start = 0
        while (at := self.ready.find(mark, start)) < 0:
            start = max(0, len(self.ready) - len(mark) + 1)
            if not self._more():
                raise WarcError("a record's header has no end")
        return self.take(at + len(mark))

    def take(self, count: int) -> bytes:
        while len(self.ready) < count:
            if not self._more():
                raise WarcError("a record is shorter than its Content-Length")
        taken = bytes(self.ready[:count])
        del self.ready[:count]
        return taken

    def finish(self) -> None:
        """Read the member's checksum, which may follow its last byte."""
        while self._more():
            pass


def read_records(stream) -> Iterator[Record]:
    """The records of an archive in order; raises ``WarcError`` where it is damaged."""
    members = _Members(stream)
    while members.next():
        version, *lines = members.until(b"\r\n\r\n")[:-4].split(b"\r\n")
        if not version.startswith(b"WARC/"):
            raise WarcError(f"not a WARC record: {version[:20]!r}")
        fields = _fields(lines)
        block = members.take(int(fields["Content-Length"]))
        if members.take(4) != b"\r\n\r\n":
            raise WarcError("a record is longer than its Content-Length")
        members.finish()
        http, payload = {}, block
        if fields.get("Content-Type", "").startswith("application/http"):
            head, _, payload = block.partition(b"\r\n\r\n")
            http = _fields(head.split(b"\r\n")[1:])
        checks = {"WARC-Block-Digest": block}
        if fields["WARC-Type"] != "revisit":
            checks["WARC-Payload-Digest"] = payload
        for name, data in checks.items():
            if name in fields and fields[name] != f"sha1:{digest_of(data)}":
                raise WarcError(f"{name} of {fields['WARC-Record-ID']} doesn't hold")
        yield Record(fields, http, payload)


ARCHIVES = T.StructType([T.StructField("path", T.StringType()), T.StructField("n_records", T.LongType())])
RECORDS = T.StructType([
    T.StructField("record_id", T.StringType()), T.StructField("record_type", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("payload_bytes", T.LongType()),
    T.StructField("payload_digest", T.StringType()), T.StructField("refers_to", T.StringType()),
    T.StructField("payload", T.BinaryType())])


def record_id(page_id) -> str:
    """The WARC record id of a page."""
    return f"<urn:page:{page_id}>"


def write_archives(pages: DataFrame, least_shared_bytes: int = 0, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html", archive_bytes: int = 64 << 20,
                   date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page; list the archives (path, n_records).

    The payload is the page's text in UTF-8, null as empty.  Pages share a response when
    their payloads are equal and have at least ``least_shared_bytes`` bytes.  Ids must be
    unique; rows without an id are responses of their own.  Archives of about
    ``archive_bytes`` go to a new folder below the session's shared folder.
    """
    folder = job_dir(pages.sparkSession, "warc")
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        payload.alias("payload"), F.sha1(payload.cast("binary")).alias("_digest"))
    shared = F.octet_length("payload") >= least_shared_bytes
    # A very common payload is spread over SALTS keys; each finds its own copy of the answer.
    responses = (rows.where(shared & F.col("id").isNotNull()).groupBy("_digest")
                 .agg(F.max("id").alias("response"), F.count("*").alias("n"))
                 .where("n > 1")
                 .select("_digest", "response",
                         F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
    records = (salted.join(responses, ["_digest", "_salt"], "left")
               .select("id", "url", "payload",
                       F.when(shared & (F.col("id") != F.col("response")), F.col("response"))
                       .alias("refers_to")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, count, size = None, None, 0, 0
        for batch in batches:
            for page, url, text, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    path, count, size = new_file(folder, ".warc.gz"), 0, 0
                    out = create(path)
                member = record_member(record_id(page), url, text.encode(),
                                       None if refers_to is None else record_id(refers_to), date)
                out.write(member)
                count, size = count + 1, size + len(member)
                if size >= archive_bytes:
                    out.close()
                    out = None
                    yield record_batch(ARCHIVES, [[path], [count]])
        if out is not None:
            out.close()
            yield record_batch(ARCHIVES, [[path], [count]])

    return stored(records.mapInArrow(portable(run), ARCHIVES), "warc_lists")


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row per record of the listed archives, each digest checked.

    Revisits have the length and digest of the payload they refer to, and no payload.
    A damaged archive fails the job.
    """
    schema = RECORDS if with_payload else T.StructType(RECORDS[:-1])

    def row(r: Record) -> tuple:
        revisit = r.fields["WARC-Type"] == "revisit"
        size = int(r.http["Content-Length"]) if revisit else len(r.payload)
        return (r.fields["WARC-Record-ID"], r.fields["WARC-Type"], r.fields.get("WARC-Target-URI"),
                size, r.fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                r.fields.get("WARC-Refers-To"), None if revisit else r.payload)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                with open_stream(path) as stream:
                    for r in read_records(stream):
                        rows.append(row(r)[:len(schema)])
                        size += len(r.payload)
                        if len(rows) >= 1000 or size >= 16 << 20:
                            yield record_batch(schema, list(zip(*rows)))
                            rows, size = [], 0
                if rows:
                    yield record_batch(schema, list(zip(*rows)))

    return one_task_each(archives.select("path")).mapInArrow(portable(run), schema)
