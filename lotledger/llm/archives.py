"""Web archives: writing pages as WARC records, reading them back, and one global index.

Every archive is a plain WARC 1.1 file, compressed with gzip. Of pages with equal
payloads one is stored as a response; the others are revisits that refer to it.

Reading an archive gives its captures, sorted by URL key and time: a run. The index
of all archives is an external merge of these runs: each task gets a range of the
key order and merges its part of every run with a tree of losers.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.tables import new_folder, settled

_LINE = "\r\n"
_RECORD_ID = "urn:x-capture:"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CAPTURES = "url_key string, captured_at string, record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, archive string, offset long"
_NAMES = [x.split()[0] for x in CAPTURES.split(", ")]


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in upper-case base32, as WARC headers carry it."""
    digits = F.sha1(payload.cast("binary"))
    letters = []
    for i in range(0, 40, 5):  # 5 hexadecimal digits are 4 letters
        bits = F.conv(F.substring(digits, i + 1, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(_BASE32), F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*letters)


def _headers(*fields: tuple[str, Column | str]) -> Column:
    return F.concat(*(F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit(_LINE)) for name, value in fields))


def write_archives(pages: DataFrame, path: str, id_col: str, url_col: str, payload_col: str, captured_at: Column, records_per_file: int = 5_000) -> None:
    """Write one WARC record per page below ``path``, a folder that does not exist yet.

    Of pages with equal payloads, the one with the largest id is the response, and the others are revisits
    that refer to it. A null payload is empty and a null URL is written as ``about:blank``; white space in
    URLs is escaped. Other columns are ignored. Ids must be unique and without white space.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    url = F.regexp_replace(F.coalesce(F.col(url_col), F.lit("about:blank")), r"[\s\x00-\x1F]", "%20")
    rows = pages.select(F.col(id_col).alias("id"), url.alias("url"), payload.alias("payload"), payload_digest(payload).alias("digest"), F.coalesce(captured_at, F.timestamp_seconds(F.lit(0))).alias("at"))
    repeated = settled(rows.groupBy("digest").agg(F.max("id").alias("response"), F.count("*").alias("n")).filter("n > 1").select("digest", "response"))
    rows = rows.join(repeated, "digest", "left")
    revisit = F.col("response").isNotNull() & (F.col("response") != F.col("id"))

    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_LINE}"),
        _headers(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.octet_length("payload").cast("string"))),
        F.lit(_LINE),
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    name = lambda c: F.concat(F.lit(f"<{_RECORD_ID}"), F.col(c).cast("string"), F.lit(">"))
    record = F.concat(
        F.lit(f"WARC/1.1{_LINE}"),
        _headers(
            ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            ("WARC-Record-ID", name("id")),
            ("WARC-Date", F.date_format(F.to_utc_timestamp("at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
            ("WARC-Target-URI", F.col("url")),
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
            ("Content-Type", "application/http;msgtype=response"),
            ("Content-Length", F.octet_length("block").cast("string")),
        ),
        F.when(revisit, _headers(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("WARC-Refers-To", name("response")))).otherwise(""),
        F.lit(_LINE),
        F.col("block"),
    )
    # A WARC record ends with two empty lines, which is what the text writer puts between its rows.
    files = rows.withColumn("block", block).select(record.alias("value")).write
    files.option("lineSep", 2 * _LINE).option("maxRecordsPerFile", records_per_file).option("compression", "gzip").text(path)


def url_key(url: str) -> str:
    """Sort key that keeps the pages of a site together: host labels from the right, then the path, in lower case."""
    parts = re.match(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(?::\d*)?([^#]*)", url.lower())
    if not parts:
        return url.lower()
    host = parts[1].removeprefix("www.")
    return ",".join(reversed(host.split("."))) + ")" + (parts[2] or "/")


def read_records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """The records of a compressed WARC file: offset in the unpacked file, headers by lower-case name, block."""
    with gzip.open(io.BytesIO(archive)) as file:
        while True:
            offset, version = file.tell(), file.readline()
            if not version:
                return
            if not version.startswith(b"WARC/"):
                raise ValueError(f"no WARC record at byte {offset}")
            headers = {}
            while (line := file.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(":")
                headers[name.lower()] = value.strip()
            size = int(headers["content-length"])
            block = file.read(size)
            if len(block) != size or file.read(4) != b"\r\n\r\n":
                raise ValueError(f"the WARC record at byte {offset} is cut short")
            yield offset, headers, block


def _capture(archive: str, offset: int, headers: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)\ncontent-length: *(\d+)", http)[1])
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    if headers["warc-type"] == "response" and (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
        raise ValueError(f"{archive}: the payload at byte {offset} is not the one that was written")
    name = lambda key: headers[key].strip("<>").removeprefix(_RECORD_ID) if key in headers else None
    url = headers["warc-target-uri"]
    return url_key(url), headers["warc-date"], name("warc-record-id"), url, headers["warc-type"], name("warc-refers-to"), size, digest, archive, offset


def _batch(captures: list[tuple]) -> pa.RecordBatch:
    kinds = {"payload_bytes": pa.int64(), "offset": pa.int64()}
    columns = list(zip(*captures)) or [()] * len(_NAMES)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(k, pa.string())) for k, c in zip(_NAMES, columns)], _NAMES)


def _read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            archive = path.as_py().rpartition("/")[2]
            yield _batch(sorted(_capture(archive, *record) for record in read_records(content.as_py())))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The captures in the archives below ``path``, each archive's sorted by URL key, time and record.

    Payloads are checked against their digests; a damaged archive is an error.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("path", "content").mapInArrow(_read_runs, CAPTURES)


def merge_runs(runs: Iterable[list]) -> Iterator:
    """Merge sorted lists. Each inner node of the tree keeps the loser of its match, so a step replays one path."""
    feeds = [iter(run) for run in runs]
    advance = lambda i: next(((False, x) for x in feeds[i]), (True,))  # an ended run loses every match
    heads = [advance(i) for i in range(len(feeds))]
    losers: list[int | None] = [None] * len(feeds)
    winner: int | None = None
    for i in range(len(feeds)):
        winner, node = i, (i + len(feeds)) // 2
        while node and winner is not None:
            if losers[node] is None:
                losers[node], winner = winner, None
            elif heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2
    while winner is not None and len(heads[winner]) > 1:
        yield heads[winner][1]
        heads[winner] = advance(winner)
        node = (winner + len(feeds)) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs = defaultdict(list)
    for batch in batches:
        for capture in zip(*(c.to_pylist() for c in batch.columns)):
            runs[capture[8]].append(capture)
    for run in runs.values():
        run.sort(key=lambda c: c[:3])  # the shuffle may swap pieces of a run; on sorted pieces this takes one pass
    merged = merge_runs([[(c[:3], c) for c in run] for run in runs.values()])
    captures = [c for _, c in merged]
    for at in range(0, len(captures), 10_000):
        yield _batch(captures[at : at + 10_000])


def merged_index(captures: DataFrame) -> DataFrame:
    """The captures of all archives in one order: by URL key, then time, then record.

    A URL's captures are neighbours, so this is the history of every page. A task holds one range of the order;
    a page with very many captures is spread over several.
    """
    return captures.repartitionByRange("url_key", "captured_at", "record_id").mapInArrow(_merge, CAPTURES)


def page_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list every capture in the order of the index.

    The pages carry no time of capture; their ids count up, so they stand in for the seconds.
    """
    path = new_folder(spark)
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    write_archives(pages, path, "page_id", "url", "html", F.timestamp_seconds("page_id"))
    return merged_index(read_archives(spark, path)).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"), "url_key", "captured_at", "archive", "offset"
    )
