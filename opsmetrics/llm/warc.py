"""Write web captures to WARC files, read them back and merge their indexes."""

from __future__ import annotations

import base64
import gzip
import io
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmetrics.llm.tables import stored
from opsmetrics.runtime import work_dir

CRLF = "\r\n"
RECORDS_PER_FILE = 2_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = (
    "url_key string, captured_at string, capture_id long, url string, record_type string, payload_digest string, "
    "payload_bytes long, refers_to long, file string, place int"
)
_COLUMNS = [c.split()[0] for c in INDEX.split(", ")]
_ID = re.compile(r"<urn:capture:(-?\d+)>")
#: Stands for a missing capture_id while captures are sorted, so that it comes first.
_NO_ID = -(2**63)


def _base32(hex_digest: str) -> Column:
    @F.pandas_udf("string")
    def base32(digests: pd.Series) -> pd.Series:
        return digests.map(lambda h: base64.b32encode(bytes.fromhex(h)).decode())

    return base32(hex_digest)


def find_revisits(captures: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``(capture_id, sha1, digest, refers_to)``: the payload digest of each capture, and whom it repeats.

    Of captures with equal payloads of at least ``min_bytes``, the one with the
    smallest id is the original, which the others refer to. Captures with the same id
    and payload have one row here.
    """
    payload = F.coalesce("payload", F.lit("")).cast("binary")
    digests = stored(captures.select("capture_id", F.sha1(payload).alias("sha1"), F.octet_length(payload).alias("bytes")), "payloads")
    originals = (
        digests.where(F.col("bytes") >= min_bytes)
        .groupBy("sha1")
        .agg(F.min("capture_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    refers_to = F.when(F.col("capture_id") != F.col("original"), F.col("original"))
    captures_once = digests.dropDuplicates(["sha1", "capture_id"])
    return captures_once.join(originals, "sha1", "left").select("capture_id", "sha1", _base32("sha1").alias("digest"), refers_to.alias("refers_to"))


def _record(capture: Column) -> Column:
    """One WARC record as text, without the two line breaks that end it."""

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))

    payload = F.coalesce("payload", F.lit(""))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"),
        header("Content-Length", F.octet_length(payload).cast("string")),
        F.lit(CRLF),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, payload))
    url = F.regexp_replace("url", r"[\r\n]", "%0A")
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:capture:"), F.coalesce(capture.cast("string"), F.lit("none")), F.lit(">"))),
        header("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(header("WARC-Target-URI", url), F.lit("")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(
            header("WARC-Profile", F.lit(REVISIT_PROFILE)),
            header("WARC-Refers-To", F.concat(F.lit("<urn:capture:"), F.col("refers_to").cast("string"), F.lit(">"))),
        )).otherwise(""),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit(CRLF),
        block,
    )


def write_warc(captures: DataFrame, path: str, min_revisit_bytes: int = 0, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write ``captures (capture_id, url, captured_at, payload)`` as gzipped WARC files under ``path``.

    A repeated payload is stored once; the other captures become revisit records.
    NULL payloads count as empty, NULL urls leave out their header, and NULL times
    are written as the start of 1970. Captures may share a capture_id or have none.
    """
    repeats = find_revisits(captures, min_revisit_bytes)
    rows = captures.select("capture_id", "url", F.coalesce("captured_at", F.lit("1970-01-01").cast("timestamp")).alias("captured_at"), "payload")
    repeats = repeats.withColumnsRenamed({"capture_id": "repeat_id"})
    same = F.col("capture_id").eqNullSafe(F.col("repeat_id")) & (F.sha1(F.coalesce("payload", F.lit("")).cast("binary")) == F.col("sha1"))
    (
        rows.join(repeats, same)
        .select(_record(F.col("capture_id")).alias("value"))
        .write.option("lineSep", CRLF * 2)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", records_per_file)
        .text(path)
    )


def url_key(url: str | None) -> str:
    """A sort key that keeps a site's pages together: host names reversed, then the rest."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return url or ""
    return f"{host}{port}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
    return {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of each record of a gzipped file."""
    with io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(data))) as stream:
        while version := stream.readline():
            if version in (b"\r\n", b"\n"):
                continue
            if not version.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {version[:40]!r}")
            headers = _headers(stream)
            block = io.BytesIO(stream.read(int(headers["content-length"])))
            http = _headers(block)
            yield headers, http, block.read()


def read_index_runs(data_dir: str, spark) -> DataFrame:
    """The captures in every WARC file under ``data_dir``; each file's are one run, sorted by key and time."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, data in zip(batch["path"], batch["content"], strict=True):
                rows = []
                for place, (warc, http, _) in enumerate(read_records(data)):
                    url, refers_to = warc.get("warc-target-uri"), _ID.fullmatch(warc.get("warc-refers-to", ""))
                    capture = _ID.fullmatch(warc["warc-record-id"])
                    rows.append((
                        url_key(url), warc["warc-date"], int(capture[1]) if capture else _NO_ID, url, warc["warc-type"],
                        warc["warc-payload-digest"].removeprefix("sha1:"), int(http["content-length"]),
                        int(refers_to[1]) if refers_to else None, path.rpartition("/")[2], place,
                    ))
                rows.sort(key=lambda r: r[:3])
                yield pd.DataFrame(rows, columns=_COLUMNS).astype({"refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(data_dir)
    return files.select("path", "content").mapInPandas(index, INDEX)


def merge_runs(runs: list[list[tuple]], key_length: int = 3) -> Iterator[tuple]:
    """Merge sorted runs into one order through a tree of losers.

    Every inner node of the tree remembers which run lost there, so the next row
    costs one comparison on each level between its run's leaf and the top.
    """
    n = len(runs)
    if not n:
        return
    at = [0] * n

    def before(a: int, b: int) -> bool:
        if at[a] == len(runs[a]) or at[b] == len(runs[b]):
            return at[b] == len(runs[b]) and (at[a] < len(runs[a]) or a < b)
        return (runs[a][at[a]][:key_length], a) < (runs[b][at[b]][:key_length], b)

    losers: list[int | None] = [None] * n

    def play(run: int) -> int | None:
        winner, node = run, (run + n) // 2
        while node:
            if losers[node] is None:
                losers[node] = winner
                return None
            if before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        return winner

    champion = next(w for w in [play(run) for run in range(n)] if w is not None)
    while at[champion] < len(runs[champion]):
        yield runs[champion][at[champion]]
        at[champion] += 1
        winner, node = champion, (champion + n) // 2
        while node:
            if before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        champion = winner


def merged_index(runs: DataFrame) -> DataFrame:
    """All captures in order of URL key, time and id, merged from sorted runs.

    Ranges of the key, time and id go to different tasks, so a busy site is split
    like any other stretch; each task merges its slices of the runs.
    """

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slices: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in batch.astype({"refers_to": "Int64"}).itertuples(index=False, name=None):
                slices.setdefault(row[8], []).append(row)
        for rows in slices.values():
            rows.sort(key=lambda r: r[:3])  # in order already, unless the shuffle spilt in between
        out: list[tuple] = []
        for row in merge_runs(list(slices.values())):
            out.append(row)
            if len(out) == 10_000:
                yield pd.DataFrame(out, columns=_COLUMNS).astype({"refers_to": "Int64"})
                out = []
        yield pd.DataFrame(out, columns=_COLUMNS).astype({"refers_to": "Int64"})

    return runs.repartitionByRange("url_key", "captured_at", "capture_id").mapInPandas(merge, INDEX).withColumn("capture_id", F.nullif("capture_id", F.lit(_NO_ID)))


def capture_history(captures: DataFrame) -> DataFrame:
    """Archive ``captures`` as WARC files and return the merged index read back from them."""
    spark = captures.sparkSession
    path = work_dir(spark, "warc")
    write_warc(captures, path)
    return merged_index(stored(read_index_runs(path, spark), "index-runs"))
