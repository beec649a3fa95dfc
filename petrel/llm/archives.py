"""Web archives in WARC format, and the histories of captures they hold.

Archives are written with one compressed member for each record, so any record can
be read alone.  A page whose payload was archived before becomes a ``revisit``
record, which names the earlier record instead of repeating the payload.

Reading an archive gives a run: its captures sorted by URL key and time.  An index
over all archives is merged from these runs.  Ranges of keys go to different tasks,
which split what they receive where the order falls, and merge the runs by a loser
tree.  A URL or host with very many captures spans several ranges.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Sequence
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrel.workspace import staged

RECORD_ID = "urn:x-capture:"
INDEX = ("url_key string, captured string, record_id string, url string, record_type string, payload_bytes bigint, "
         "payload_digest string, refers_to string, archive string, offset bigint")
RANGE_CAPTURES = 1 << 16
_ORDER = ["url_key", "captured", "record_id", "archive", "offset"]
_CHUNK = 1 << 16
_EMPTY_MEMBER = zlib.compress(b"", wbits=31)


def _record(kind: str, key: str, url: str | None, date: str, digest: str, size: int, payload: bytes, refers_to: str | None) -> bytes:
    """One compressed record.  Its last byte is always zero."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    headers = {"WARC-Type": kind, "WARC-Record-ID": f"<{RECORD_ID}{key}>", "WARC-Date": date,
               "WARC-Target-URI": url and quote(url, safe="%/:=&?~#+!$,;'@()*[]"), "WARC-Payload-Digest": f"sha1:{digest}",
               "WARC-Refers-To": refers_to and f"<{RECORD_ID}{refers_to}>",
               "WARC-Profile": refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
               "Content-Type": "application/http;msgtype=response", "Content-Length": len(http) + len(payload)}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    packer = zlib.compressobj(wbits=31)
    data = packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + http) + packer.compress(payload) + packer.compress(b"\r\n\r\n")
    data += packer.flush()
    # The last byte counts units of 16 MB, so only a very long record needs an empty member behind it.
    return data if data[-1] == 0 else data + _EMPTY_MEMBER


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def _written(key: Column, url: Column, date: Column, payload: Column) -> Column:
    @F.arrow_udf("struct<digest:string,size:bigint,record:binary>")
    def write(keys: pa.Array, urls: pa.Array, dates: pa.Array, payloads: pa.Array) -> pa.Array:
        rows = []
        for name, address, day, text in zip(keys, urls, dates, payloads):
            data = (text.as_py() or "").encode()
            digest = payload_digest(data)
            rows.append((digest, len(data), _record("response", name.as_py(), address.as_py(), day.as_py(), digest, len(data), data, None)))
        digests, sizes, records = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(digests, pa.string()), pa.array(sizes, pa.int64()), pa.array(records, pa.binary())],
                                          ["digest", "size", "record"])

    return write(key, url, date, payload)


def _revisited(key: Column, url: Column, date: Column, digest: Column, size: Column, first: Column) -> Column:
    @F.arrow_udf("binary")
    def write(*columns: pa.Array) -> pa.Array:
        return pa.array([_record("revisit", name, address, day, sha1, length, b"", earlier) if earlier else None
                         for name, address, day, sha1, length, earlier in zip(*(x.to_pylist() for x in columns))], pa.binary())

    return write(key, url, date, digest, size, first)


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   captured: Column | None = None, least_bytes: int = 0) -> None:
    """Write a record for every page to compressed archives in a new folder.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the
    smallest key is a ``response`` record and the others revisit it.  Smaller payloads
    are always written.  Rows with that same key, and rows without a key if no row has
    one, are all responses.  A null payload is empty; a null URL is left out.  The time
    of capture is that of writing unless given.
    """
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp() if captured is None else captured, F.current_timezone()),
                         "yyyy-MM-dd'T'HH:mm:ss'Z'")
    name = F.coalesce(F.col(key).cast("string"), F.lit(""))
    # Payloads are compressed where they are read, so only compressed records are shuffled.
    source = pages.select(F.col(key).alias("key"), name.alias("name"), F.col(url).alias("url"), date.alias("date"),
                          F.coalesce(payload, F.lit("")).alias("payload"))
    records = staged(source.withColumn("w", _written(F.col("name"), F.col("url"), F.col("date"), F.col("payload")))
                     .select("key", "name", "url", "date", "w.*"), "records")
    first = (records.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("digest", "first"))
    known = records.join(first, "digest", "left").withColumn(
        "earlier", F.when((F.col("size") >= least_bytes) & ~F.col("first").eqNullSafe(F.col("key")), F.col("first").cast("string")))
    again = _revisited(F.col("name"), F.col("url"), F.col("date"), F.col("digest"), F.col("size"), F.col("earlier"))
    # Every record ends with a zero byte, which the text writer puts there as its line separator.
    body = F.coalesce(again, F.col("record"))
    body = F.substring(body, F.lit(1), F.length(body) - 1)
    known.select(body.cast("string").alias("value")).write.option("lineSep", "\0").text(path)


def archive_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset of its member, headers in lower case, block) of every record of an archive, compressed or not."""
    view, at = memoryview(content), 0
    while at < len(view):
        start, plain = at, []
        if bytes(view[at:at + 2]) == b"\x1f\x8b":
            unpacker = zlib.decompressobj(wbits=31)
            while not unpacker.eof:
                if at >= len(view):
                    raise ValueError("the archive ends within a record")
                piece = view[at:at + _CHUNK]
                plain.append(unpacker.decompress(piece))
                at += len(piece) - len(unpacker.unused_data)
            data = b"".join(plain)
        else:
            data, at = bytes(view[at:]), len(view)
        place = 0
        while place < len(data):
            end = data.find(b"\r\n\r\n", place)
            if end < 0 or not data.startswith(b"WARC/", place):
                raise ValueError(f"no record where one should start, in the member at {start}")
            headers = dict(re.findall(r"([^:\r\n]+):[ \t]*([^\r\n]*)", data[place:end].decode("utf-8", "replace").partition("\r\n")[2]))
            headers = {name.lower(): value for name, value in headers.items()}
            place = end + 4 + int(headers["content-length"])
            if place > len(data):
                raise ValueError("the archive ends within a record")
            yield start, headers, data[end + 4:place]
            place += 4


def url_key(url: str) -> str:
    """A key that sorts URLs by host, from the domain's end, then by path and query; scheme, port and ``www`` don't count."""
    parts = urlsplit(url if "://" in url else f"//{url}")
    host = re.sub(r"^www\d*\.|:\d*$", "", parts.netloc.rpartition("@")[2].lower())
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def _capture(headers: dict[str, str], block: bytes) -> tuple:
    """What the index holds of a record, but for where it is."""
    http, _, payload = block.partition(b"\r\n\r\n")
    size, digest = len(payload), headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if headers["warc-type"] == "revisit":
        length = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)", http)
        size = int(length[1]) if length else None
    elif digest != (digest := payload_digest(payload)):
        raise ValueError(f"the payload of {headers['warc-record-id']} is not what was archived")
    url, earlier = headers.get("warc-target-uri"), headers.get("warc-refers-to")
    return (url_key(url or ""), headers["warc-date"], headers["warc-record-id"].strip("<>"), url, headers["warc-type"],
            size, digest, earlier and earlier.strip("<>"))


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """The captures in all archives of a folder, one sorted run for each archive.

    Only ``response`` and ``revisit`` records are captures.  A damaged archive, or a
    payload that doesn't match its digest, is an error.
    """
    names = [field.split()[0] for field in INDEX.split(", ")]
    schema = pa.schema([(name, pa.int64() if name in ("payload_bytes", "offset") else pa.string()) for name in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column("path"), batch.column("content")):
                run = sorted(((*_capture(headers, block), archive.as_py(), offset)
                              for offset, headers, block in archive_records(content.as_buffer())
                              if headers["warc-type"] in ("response", "revisit")), key=lambda row: (*row[:3], *row[8:]))
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in run], schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, INDEX)


def merge_sorted(runs: Sequence[Sequence]) -> Iterator[tuple[int, int]]:
    """(run, place in it) of all items of sorted runs, in order; of equal items that of the earlier run first.

    Each inner node of the tree keeps the run that lost there, so the next item costs
    one comparison on each level from its run's leaf to the top.
    """
    count = len(runs)
    places = [0] * count

    def before(a: int, b: int) -> bool:
        if places[a] == len(runs[a]) or places[b] == len(runs[b]):
            return places[b] == len(runs[b]) and (places[a] < len(runs[a]) or a < b)
        one, other = runs[a][places[a]], runs[b][places[b]]
        return one < other or (one == other and a < b)

    # Leaves are the nodes from ``count`` on; node n stands above 2n and 2n + 1.
    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    best = winners[1] if count > 1 else 0
    while count and places[best] < len(runs[best]):
        yield best, places[best]
        places[best] += 1
        node = (best + count) // 2
        while node:
            if before(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def merge_captures(captures: DataFrame, range_captures: int = RANGE_CAPTURES) -> DataFrame:
    """All captures in one order, by URL key, time and record, from the sorted runs of :func:`read_captures`.

    Each task merges one range of about ``range_captures`` captures.
    """
    captures = staged(captures, "capture-runs")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = list(batches)
        if not received:
            return
        table = pa.Table.from_batches(received).combine_chunks()
        keys = list(zip(*(table.column(name).to_pylist() for name in _ORDER)))
        falls = [0, *(at for at in range(1, len(keys)) if keys[at] < keys[at - 1]), len(keys)]
        runs = [keys[a:b] for a, b in zip(falls, falls[1:])]
        order = [falls[run] + place for run, place in merge_sorted(runs)]
        yield from table.take(pa.array(order, pa.int64())).combine_chunks().to_batches()

    ranges = 1 + captures.count() // range_captures
    return captures.repartitionByRange(ranges, *_ORDER).mapInArrow(merge, INDEX)
