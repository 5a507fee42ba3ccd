"""Converting legacy ARC web archives to WARC, and reading WARC archives.

An ARC file begins with a version block that also names the fields of the header lines to come:
five in version 1, ten in version 2. The last field declares the record's length. Each record
becomes a WARC record with an identifier, an ISO timestamp, a type and a payload digest. Of
equal payloads only one is kept whole; the other records refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import materialise

#: Header fields before the declared length, by the version in the version block.
FIELDS = {b"1": 5, b"2": 10}
_ARC = pa.schema([
    ("record_id", pa.string()), ("uri", pa.string()), ("ip", pa.string()), ("date", pa.string()), ("http", pa.bool_()),
    ("mime", pa.string()), ("head", pa.binary()), ("payload", pa.binary()), ("digest", pa.string()), ("number", pa.int64()),
    ("path", pa.string()), ("first", pa.string()),
])
_ARC_SQL = (
    "record_id string, uri string, ip string, date string, http boolean, mime string, head binary, payload binary, digest string, number bigint, "
    "path string, first string"
)
_WARC_SQL = (
    "record_id string, record_type string, date string, uri string, refers_to string, payload_digest string, http_head string, payload binary, "
    "payload_bytes bigint, found_digest string"
)


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1, as WARC files carry it after ``sha1:``."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def unpacked(content: bytes | None) -> bytes:
    """An archive's bytes; archives are usually stored with gzip, as one part or one per record."""
    return gzip.decompress(content) if content and content.startswith(b"\x1f\x8b") else content or b""


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP message's head with its closing empty line, and its payload."""
    found = re.search(rb"\r?\n\r?\n", block)
    return (block[: found.end()], block[found.end() :]) if block.startswith(b"HTTP/") and found else (b"", block)


def http_field(head: bytes, name: str) -> str | None:
    """The value of an HTTP header field, or None."""
    found = re.search(rb"(?im)^" + re.escape(name.encode()) + rb":[ \t]*(.*?)\r?$", head)
    return found[1].decode("utf-8", "replace") if found else None


def arc_records(content: bytes) -> Iterator[tuple[int, list[bytes], bytes]]:
    """(offset, header fields, block) of each record after a version block.

    A version block may come again, as in concatenated files. A header line that does not fit
    its version or declares more bytes than are left is an error: guessing would misread the rest.
    """
    at, fields = 0, FIELDS[b"1"]
    while at < len(content):
        if content[at : at + 1] in b"\r\n":
            at += 1
            continue
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else len(content)].rstrip(b"\r")
        version_block = line.startswith(b"filedesc://")
        header = line.split(b" ") if version_block else line.rsplit(b" ", fields - 1)
        if end < 0 or not header[-1].isdigit() or end + 1 + int(header[-1]) > len(content) or len(header) < 5:
            raise ValueError(f"no ARC record at byte {at}: {line[:80]!r}")
        block = content[end + 1 : end + 1 + int(header[-1])]
        if version_block:
            fields = FIELDS[block.split(b" ", 1)[0]]
        else:
            yield at, header, block
        at = end + 1 + len(block)


def _iso(date: bytes) -> str:
    d = date.decode().ljust(14, "0")
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def read_arcs(files: DataFrame, number_field: str, payloads: bool = True) -> DataFrame:
    """The records of ARC ``files`` (``path`` and ``content``, as Spark's binaryFile source gives).

    ``number`` is the HTTP header field ``number_field`` where it is a whole number, else null.
    ``first`` comes from the files' map ``firsts``, from record identifiers to others, if they have one.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content, firsts in zip(batch["path"].to_pylist(), batch["content"], batch["firsts"]):
                rows, first = [], dict(firsts.as_py() or [])
                for at, header, block in arc_records(unpacked(content.as_py())):
                    head, payload = split_http(block)
                    number = http_field(head, number_field) or ""
                    uri, ip, date, mime = (x.decode("utf-8", "replace") for x in header[:4])
                    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{at}')}>"
                    rows.append({
                        "record_id": record_id, "uri": uri, "ip": ip, "date": _iso(header[2]),
                        "http": bool(head), "mime": mime, "head": head, "payload": payload if payloads else None, "digest": payload_digest(payload),
                        "number": int(number) if re.fullmatch(r"-?\d{1,18}", number) else None, "path": path, "first": first.get(record_id),
                    })
                yield pa.RecordBatch.from_pylist(rows, schema=_ARC)

    firsts = F.col("firsts") if "firsts" in files.columns else F.lit(None).cast("map<string,string>").alias("firsts")
    return files.select("path", "content", firsts).mapInArrow(read, _ARC_SQL)


def convert(files: DataFrame, target: str, number_field: str = "X-Record-Number", records_per_file: int = 5000) -> None:
    """Write the records of ARC ``files`` as gzip-compressed WARC files to the new folder ``target``.

    Of records with equal payloads, empty ones included, the one with the smallest ``number``
    (then the smallest identifier; records without a number come last) keeps the payload. The
    others become ``revisit`` records that hold only the HTTP head. Nothing is written for
    version blocks. Two records with the same number and URL stay two records.
    """
    # Which record keeps a payload is settled on slim rows, so a payload that a third of all
    # records share never gathers those records' contents. Each file then gets the list of its own
    # revisits, so that what moves is archives as they are stored, not their records.
    slim = materialise(read_arcs(files, number_field, payloads=False).select("digest", "record_id", "number", "path"), "arc-records")
    rank = F.struct(F.col("number").isNull().alias("none"), "number", "record_id")
    first = slim.groupBy("digest").agg(F.min(rank)["record_id"].alias("first"))
    rest = slim.join(first, "digest").where("first <> record_id")
    lists = rest.groupBy("path").agg(F.map_from_entries(F.collect_list(F.struct("record_id", "first"))).alias("firsts"))
    kept = read_arcs(files.select("path", "content").join(lists, "path", "left"), number_field)
    revisit = F.col("first").isNotNull()
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    lines = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").when(F.col("http"), "response").otherwise("resource")),
        F.concat(F.lit("WARC-Record-ID: "), "record_id"),
        F.concat(F.lit("WARC-Date: "), "date"),
        F.concat(F.lit("WARC-Target-URI: "), "uri"),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Refers-To: "), "first"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.concat(F.lit("Content-Type: "), F.when(F.col("http"), "application/http; msgtype=response").otherwise(F.col("mime"))),
        F.concat(F.lit("Content-Length: "), F.length(block)),
        F.lit("\r\n"),
    )
    whole = kept.select(F.concat(lines.cast("binary"), block).cast("string").alias("value"))
    # Two line ends close a WARC record, so records can be written as such lines.
    whole.write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", records_per_file).text(target, compression="gzip")


def read_warcs(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the WARC files in ``folder``, one row each, found by their declared lengths.

    ``http_head`` and ``payload`` split an HTTP record's block; other blocks are all payload.
    ``payload_digest`` is what the record's header says, ``payload_bytes`` and ``found_digest`` come from
    the payload itself. Without ``payloads`` that column is null, which spares moving it.
    """
    names = [field.split(" ")[0] for field in _WARC_SQL.split(", ")]
    kinds = {"payload": pa.binary(), "payload_bytes": pa.int64()}
    schema = pa.schema([(name, kinds.get(name, pa.string())) for name in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                data, at, rows = unpacked(content.as_py()), 0, []
                while at < len(data):
                    end = data.index(b"\r\n\r\n", at) + 4
                    fields = dict(line.split(": ", 1) for line in data[at:end].decode("utf-8", "replace").split("\r\n")[1:-2])
                    at = end + int(fields["Content-Length"]) + 4
                    head, payload = split_http(data[end : at - 4])
                    rows.append({
                        "record_id": fields["WARC-Record-ID"], "record_type": fields["WARC-Type"], "date": fields["WARC-Date"],
                        "uri": fields.get("WARC-Target-URI"), "refers_to": fields.get("WARC-Refers-To"),
                        "payload_digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"),
                        "http_head": head.decode("utf-8", "replace"), "payload": payload if payloads else None,
                        "payload_bytes": len(payload), "found_digest": payload_digest(payload),
                    })
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, _WARC_SQL)
