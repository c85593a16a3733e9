"""Web archives: writing captures as WARC records, reading them back, and merging their indexes.

Each archive yields an index run sorted by URL key and capture time. The runs are
cut at common keys, and a loser tree merges all pieces of a range, so that the
histories of all URLs come out in global order while no task holds more than its range.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.batches import map_rows, settle

REVISIT_BYTES = 1000  # smaller payloads are stored again rather than referred to
PAYLOADS_PER_ARCHIVE = 2000
RANGE_ROWS = 200_000
_END = "\r\n"
INDEX = ("url_key string, captured_at string, url string, record_id string, page_id long, record_type string, "
         "refers_to long, payload_bytes long, payload_digest string, archive string")


def url_key(url: str | None) -> str:
    """The URL with its host reversed, in lower case, without scheme, port, ``www`` and fragment."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:  # not a URL: it stands for itself
        return (url or "").strip().lower()
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def write_archives(captures: DataFrame, path: str) -> None:
    """Write one WARC record per row of ``captures`` into new gzip files in the folder ``path``.

    ``captures`` has ``page_id``, ``url``, ``html`` and ``captured_at`` (a
    timestamp). Of captures with equal payloads of at least ``REVISIT_BYTES``, the
    one with the greatest ``page_id`` is stored and the others refer to it. A null
    ``html`` is an empty payload. White space in a URL is written as ``%20``.
    """
    rows = captures.select(
        "page_id", "url", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("_date"),
        F.coalesce("html", F.lit("")).alias("_payload"))
    rows = rows.withColumn("_digest", F.sha1(F.col("_payload").cast("binary"))).withColumn(
        "_bytes", F.octet_length("_payload"))
    stored = settle(rows.where(F.col("_bytes") >= REVISIT_BYTES).groupBy("_digest").agg(F.max("page_id").alias("_stored")))
    rows = rows.join(stored, "_digest", "left").withColumn(
        "_again", (F.col("_bytes") >= REVISIT_BYTES) & (F.col("page_id") != F.col("_stored")))
    again = F.coalesce("_again", F.lit(False))

    def line(name: str, value) -> F.Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_END)), F.lit(""))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}"),
                    line("Content-Length", F.col("_bytes").cast("string")), F.lit(_END))
    block = F.when(again, http).otherwise(F.concat(http, "_payload"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    record = F.concat(
        F.lit(f"WARC/1.1{_END}"),
        line("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.coalesce(name("page_id"), F.lit("<urn:page:>"))),
        line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")), line("WARC-Date", F.col("_date")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "_digest")),
        F.when(again, F.concat(line("WARC-Refers-To", name("_stored")), F.lit(
            f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{_END}"))).otherwise(F.lit("")),
        F.lit(f"Content-Type: application/http; msgtype=response{_END}"),
        line("Content-Length", F.octet_length("_block").cast("string")), F.lit(_END), "_block", F.lit(_END))
    # The text writer ends each record with the second of the two line ends that close it.
    (rows.withColumn("_block", block).select(record.alias("value"))
     .write.option("lineSep", _END).option("compression", "gzip")
     .option("maxRecordsPerFile", PAYLOADS_PER_ARCHIVE).text(path))


def records(packed: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of each record of a gzip WARC file, unpacked bit by bit."""
    unpack, held, at = zlib.decompressobj(31), bytearray(), 0

    def more() -> bool:
        nonlocal at, unpack
        while at < len(packed):
            if unpack.eof:  # archives may hold one gzip member per record
                unpack = zlib.decompressobj(31)
            piece = packed[at:at + 65536]
            at += len(piece)
            held.extend(unpack.decompress(piece))
            at -= len(unpack.unused_data)
            return True
        return False

    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not more():
                if held.strip():
                    raise ValueError("The archive ends within a record")
                return
        headers = dict(x.split(": ", 1) for x in held[:end].decode().split(_END)[1:])
        stop = end + 4 + int(headers["Content-Length"])
        while len(held) < stop + 4 and more():
            pass
        if len(held) < stop + 4:
            raise ValueError("The archive ends within a record")
        yield headers, bytes(held[end + 4:stop])
        del held[:stop + 4]


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _entry(headers: dict[str, str], block: bytes, archive: str) -> dict[str, Any]:
    head, _, payload = block.partition(b"\r\n\r\n")
    length = next(int(x.split(b":")[1]) for x in head.split(b"\r\n") if x.startswith(b"Content-Length:"))
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == "response" and (len(payload) != length or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"Damaged payload of {headers['WARC-Record-ID']} in {archive}")
    url = headers.get("WARC-Target-URI")
    return {"url_key": url_key(url), "captured_at": headers.get("WARC-Date", ""), "url": url,
            "record_id": headers["WARC-Record-ID"], "page_id": _page(headers["WARC-Record-ID"]),
            "record_type": headers["WARC-Type"], "refers_to": _page(headers.get("WARC-Refers-To")),
            "payload_bytes": length, "payload_digest": digest, "archive": archive}


_ORDER = ("url_key", "captured_at", "record_id")


def index_runs(spark: SparkSession, path: str) -> DataFrame:
    """The index of each archive in ``path``, sorted by URL key, time and record."""
    def run(batches: Iterable[dict[str, list]]) -> Iterator[dict[str, list]]:
        for b in batches:
            for archive, packed in zip(b["path"], b["content"]):
                entries = sorted((_entry(h, x, archive) for h, x in records(packed)), key=lambda e: [e[c] for c in _ORDER])
                if entries:
                    yield {c: [e[c] for e in entries] for c in entries[0]}

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    return map_rows(files, INDEX, run)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree.

    Each inner node keeps the loser of its match. When the overall winner is
    taken, the next row of its run only plays the losers on the way to the root.
    """
    k = len(runs)
    if k == 0:
        return
    places = [0] * k
    heads: list[tuple] = [(0, r[0], i) if r else (1, (), i) for i, r in enumerate(runs)]
    losers: list[int] = [-1] * k

    def play(node: int) -> int:
        if node >= k:
            return node - k
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (a, b) if heads[a] < heads[b] else (b, a)
        return winner

    winner = play(1) if k > 1 else 0
    while not heads[winner][0]:
        yield heads[winner][1]
        places[winner] += 1
        rest = runs[winner]
        heads[winner] = (0, rest[places[winner]], winner) if places[winner] < len(rest) else (1, (), winner)
        node = (winner + k) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2


def merge_index(runs: DataFrame) -> DataFrame:
    """All index rows in global order of URL key, capture time and record.

    The runs are dealt over ranges of these three, so that one URL with very many
    captures spreads over several tasks.
    """
    runs = settle(runs)
    names = runs.columns
    first = [names.index(c) for c in _ORDER]

    def run(batches: Iterable[dict[str, list]]) -> Iterator[dict[str, list]]:
        pieces: dict[str, list[tuple]] = {}
        for b in batches:
            for row in zip(*(b[c] for c in names)):
                key = tuple(row[i] for i in first)
                pieces.setdefault(row[names.index("archive")], []).append((key, row))
        # Rows of one run can arrive in several blocks; each ascending stretch is a run of its own.
        ascending: list[list[tuple]] = []
        for piece in pieces.values():
            for i, row in enumerate(piece):
                if i == 0 or row[0] < piece[i - 1][0]:
                    ascending.append([])
                ascending[-1].append((row[0], len(ascending), i, row[1]))
        out: list[tuple] = []
        for row in merge_runs(ascending):
            out.append(row[3])
            if len(out) == 10_000:
                yield dict(zip(names, zip(*out)))
                out = []
        if out:
            yield dict(zip(names, zip(*out)))

    ranges = max(runs.count() // RANGE_ROWS + 1, 1)
    return map_rows(runs.repartitionByRange(ranges, *_ORDER), runs.schema, run)
