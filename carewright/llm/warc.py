"""Web archives: pages to WARC files, and files to one globally ordered capture history.

Writing stores each payload once; later captures of the same bytes become revisit records.
Reading scans every archive from front to back and sorts its captures, one run for each
archive.  The runs are then cut at common bounds of (URL key, time), and each task merges
its slices of all runs with a loser tree, so the parts in order are the history of every URL.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewright.llm.tables import sent_if_short
from carewright.storage import fresh_folder, write_once

ARCHIVE_BYTES = 256 << 20  # an archive is closed when it has grown to this
CHUNK = 1 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "url_key string, captured_at string, archive string, record_offset long"
)


def url_key(url: str) -> str:
    """Sort key of a URL: the host's labels from the last to the first, then path and query.

    So the pages of a domain, subdomains included, stand together.  Scheme, port, a leading
    ``www`` and the case of the host don't count.  Text that is no URL is its own key.
    """
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    if not host:
        return url
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}"


def _record(page, uri: str, date: str, digest: str, payload: bytes, refers_to) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    first = refers_to is None
    block = http + payload if first else http
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {re.sub(r'[^!-~]', lambda m: quote(m[0]), uri)}",
        f"WARC-Payload-Digest: sha1:{digest}",
        *([] if first else [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <urn:page:{refers_to}>"]),
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, key: str, url: str, payload: str, captured_at: str, least_revisit: int = 0) -> DataFrame:
    """Write a record for every row into compressed archives; return their paths, ``(archive)``.

    Of rows with equal payloads of at least ``least_revisit`` bytes the one with the smallest key is
    a response and the others revisit it; smaller payloads are always responses.  Null payloads
    count as empty, a null URL as ``about:blank``, a null time as the epoch.  Rows that share the
    smallest key of their payload are all responses.  Every attempt of a task writes files of its
    own, and only those of attempts that succeeded are listed.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    digests = pages.select(F.col(key).alias("id"), F.sha1(body.cast("binary")).alias("digest"), F.octet_length(body).alias("bytes"))
    shared = digests.where(F.col("bytes") >= least_revisit).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    shared = write_once(shared.where("n > 1").select("digest", "first"), "shared-payloads")
    captured = F.coalesce(F.col(captured_at).cast("timestamp"), F.timestamp_seconds(F.lit(0)))
    time = F.date_format(F.to_utc_timestamp(captured, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    rows = pages.select(F.col(key).alias("id"), F.coalesce(url, F.lit("about:blank")).alias("uri"), time.alias("date"), body.alias("body"), F.sha1(body.cast("binary")).alias("digest"))
    rows = rows.join(sent_if_short(shared), "digest", "left").select("id", "uri", "date", "body", F.when(F.col("first") != F.col("id"), F.col("first")).alias("refers_to"))
    folder = fresh_folder(pages.sparkSession, "archives")

    def write(batches) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        store.create_dir(top, recursive=True)
        out, size, name = None, 0, ""
        for batch in batches:
            for page, uri, date, text, refers_to in zip(*(c for c in batch.columns)):
                if out is None:
                    name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{top}/{name}", compression=None)
                data = text.as_py().encode()
                digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
                size += out.write(gzip.compress(_record(page.as_py(), uri.as_py(), date.as_py(), digest, data, refers_to.as_py()), 5, mtime=0)) or 0
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})

    return write_once(rows.mapInArrow(write, "archive string"), "archive-list")


def records(source) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and block of each record of an open archive, one at a time."""
    offset, rest = 0, source.read(CHUNK)
    while rest:
        member, parts, size = zlib.decompressobj(31), [], 0
        while not member.eof:
            if not rest and not (rest := source.read(CHUNK)):
                raise EOFError(f"the record at {offset} is cut off")
            parts.append(member.decompress(rest))
            size += len(rest) - len(member.unused_data)
            rest = member.unused_data
        head, _, body = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield offset, headers, body[: int(headers["Content-Length"])]
        offset += size
        rest = rest or source.read(CHUNK)


def _page(urn: str | None) -> int | None:
    found = re.search(r"urn:page:(-?\d+)", urn or "")
    return int(found[1]) if found else None


def _capture(archive: str, offset: int, headers: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    if headers["WARC-Type"] == "response":
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    else:
        size, digest = int(re.search(rb"Content-Length: (\d+)", http)[1]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
    key = url_key(headers["WARC-Target-URI"])
    return _page(headers["WARC-Record-ID"]), size, digest, headers["WARC-Type"], _page(headers.get("WARC-Refers-To")), key, headers["WARC-Date"], archive, offset


def order(row: tuple) -> tuple:
    """URL key, time, then place in the archives, so no two captures are equal."""
    return row[5], row[6], row[7], row[8]


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree.

    Each inner node remembers the run that lost there, so replacing the winner takes one
    comparison on each level instead of two.
    """
    k = len(runs)
    if not k:
        return
    at, done = [0] * k, ("\U0010ffff",) * 5
    keys = [order(run[0]) if run else done for run in runs]
    losers = [-1] * k
    for run in range(k):  # enter the runs one by one; the first to reach a node waits there
        winner, node = run, (run + k) // 2
        while node > 0:
            if losers[node] < 0:
                losers[node], winner = winner, -1
                break
            if keys[losers[node]] < keys[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2
        if winner >= 0:
            losers[0] = winner
    winner = losers[0]
    while keys[winner] is not done:
        yield runs[winner][at[winner]]
        at[winner] += 1
        keys[winner] = order(runs[winner][at[winner]]) if at[winner] < len(runs[winner]) else done
        node = (winner + k) // 2
        while node > 0:
            if keys[losers[node]] < keys[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([(f, {"long": pa.int64(), "string": pa.string()}[t]) for f, t in (x.split() for x in CAPTURE.split(", "))])
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)


def capture_history(archives: DataFrame) -> DataFrame:
    """Every capture in ``archives (archive)``, ordered by URL key and time across partitions.

    Size and digest are those of the full payload, computed again from what was stored; a revisit
    names the page that holds its payload.  There are as many parts as archives, so a part holds about
    as many captures as one archive, however many there are, and a much captured URL may span several.
    """

    def scan(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as source:
                    run = sorted((_capture(path, *record) for record in records(source)), key=order)
                yield _batch(run)

    def merge(batches):
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                runs.setdefault(row[7], []).append(row)
        for run in runs.values():  # a shuffle may deliver the pieces of a run in another order
            run.sort(key=order)
        out = []
        for row in merge_runs(list(runs.values())):
            out.append(row)
            if len(out) == 10_000:
                yield _batch(out)
                out = []
        yield _batch(out)

    n = max(archives.count(), 1)
    runs = write_once(archives.repartition(n, "archive").mapInArrow(scan, CAPTURE), "capture-runs")
    return runs.repartitionByRange(n, "url_key", "captured_at", "archive", "record_offset").mapInArrow(merge, CAPTURE)
