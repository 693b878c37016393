"""Web pages as WARC archives, and the ordered index of their captures.

Pages are written as WARC 1.1 records, many to a file. Of pages with equal
payloads the one with the smallest ``page_id`` is written in full; the others are
revisit records that name it and repeat only its HTTP header. Spark's text writer
ends a record with the line feed that closes it, so files are committed by Spark
like any other output.

Reading goes by each record's length, so payloads may hold anything. Every archive
gives a run of captures sorted by URL key and time. The runs are dealt into ranges
of that order, and a loser tree merges the runs of a range, so the result as a
whole is the ordered capture history of every URL, however often one is captured.

Defined cases: a NULL page has an empty payload; a NULL URL is left out of the
record and sorts first; line breaks in URLs are percent-encoded; an empty table
gives no archive and an empty result.
"""

from __future__ import annotations

import base64
import hashlib
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats.llm.common import keep, small

RECORDS_PER_FILE = 2000
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_ID = "urn:page:"
CAPTURE = ("url_key string, captured string, page_id long, url string, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long")


def sha1_base32(text: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in upper-case base 32: each five
    hexadecimal digits are four base-32 digits."""
    digest = F.sha1(text)
    fives = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.conv(F.substring(digest, i * 5 + 1, F.lit(5)), 16, 10).cast("int"))

    def digit(number: Column, shift: int) -> Column:
        return F.substring(F.lit(_BASE32), F.shiftright(number, shift).bitwiseAND(31) + 1, F.lit(1))

    return F.array_join(F.transform(fives, lambda n: F.concat(*(digit(n, s) for s in (15, 10, 5, 0)))), "")


def write(pages: DataFrame, path: str, captured: Column | None = None, revisit_from: int = 0) -> None:
    """Write ``pages (page_id, url, html)`` as archives below ``path``. Payloads of
    fewer than ``revisit_from`` bytes are always written in full. ``captured`` is
    the time of each capture, by default now."""
    utc = F.to_utc_timestamp(F.current_timestamp() if captured is None else captured, F.current_timezone())
    date = F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"), date.alias("date"))
    rows = rows.withColumn("digest", sha1_base32(F.col("payload"))).withColumn("bytes", F.octet_length("payload"))
    first = rows.where(F.col("bytes") >= revisit_from).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    first = keep(first.where("n > 1").select("digest", "first"), "equal-payloads")
    rows = rows.join(small(first), "digest", "left")
    again = (F.col("first") < F.col("page_id")) & (F.col("bytes") >= revisit_from)

    def line(name: str, *value: Column) -> Column:
        return F.concat(F.lit(name + ": "), *value, F.lit("\r\n"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.col("bytes").cast("string")), F.lit("\r\n"))
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    block = F.when(again, http).otherwise(F.concat(http, "payload"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.lit("<" + _ID), F.col("page_id").cast("string"), F.lit(">")),
        line("WARC-Date", F.col("date")),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        line("WARC-Payload-Digest", F.lit("sha1:"), F.col("digest")),
        F.when(again, F.concat(
            line("WARC-Refers-To", F.lit("<" + _ID), F.col("first").cast("string"), F.lit(">")),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        )).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block, F.lit("\r\n\r"),
    )
    rows.select(record.alias("value")).write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def url_key(url: str | None) -> str:
    """A URL in sorting form: host from the top-level domain down, then the rest."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url or ""
    return ",".join(reversed(host.split("."))) + ")" + parts.path + ("?" + parts.query if parts.query else "")


def records(archive: bytes):
    """``(headers, block)`` of every record of an archive."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = dict(x.split(": ", 1) for x in lines)
        start = end + 4
        at = start + int(headers["Content-Length"]) + 4
        yield headers, archive[start : at - 4]


def _capture(headers: dict[str, str], block: bytes) -> tuple:
    head, _, payload = block.partition(b"\r\n\r\n")
    url, page = headers.get("WARC-Target-URI"), int(headers["WARC-Record-ID"].strip("<>").removeprefix(_ID))
    if headers["WARC-Type"] == "revisit":
        size = int(head.rsplit(b"Content-Length: ", 1)[1])
        digest, source = headers["WARC-Payload-Digest"].removeprefix("sha1:"), int(headers["WARC-Refers-To"].strip("<>").removeprefix(_ID))
    else:
        size, digest, source = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), None
    return url_key(url), headers["WARC-Date"], page, url, size, digest, headers["WARC-Type"], source


def merge(runs: list[list[tuple]]):
    """The rows of sorted runs in order, by a tree in which each match keeps its
    loser: after a winner leaves, only the matches on its path are played again."""
    count, heads = len(runs), [iter(run) for run in runs]
    at = [next(head, None) for head in heads]

    def before(a: int, b: int) -> bool:
        return at[b] is None or (at[a] is not None and (at[a], a) < (at[b], b))

    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    best = winners[1] if count > 1 else 0
    while count and at[best] is not None:
        yield at[best]
        at[best], node = next(heads[best], None), (best + count) // 2
        while node:
            if before(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """The captures in all archives below ``path``, ordered by URL key and time."""
    names = [x.split()[0] for x in CAPTURE.split(", ")]

    def index(batches):
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                run = sorted((_capture(*r) for r in records(content)), key=lambda r: r[:3])
                yield pd.DataFrame(run, columns=names).astype({"refers_to": "Int64"}).assign(archive=archive)

    def in_order(batches):
        runs: dict[str, list] = {}
        for batch in batches:
            refers = batch["refers_to"].astype("Int64").astype(object).where(batch["refers_to"].notna(), None)
            for archive, *row in zip(batch["archive"], *(batch[n] for n in names[:-1]), refers):
                runs.setdefault(archive, []).append((tuple(row[:3]), tuple(row[3:])))
        for run in runs.values():
            run.sort(key=lambda r: r[0])  # blocks of a run may arrive out of turn
        merged, part = merge([[(key, i, rest) for i, (key, rest) in enumerate(run)] for run in runs.values()]), []
        for key, _, rest in merged:
            part.append((*key, *rest))
            if len(part) == 10_000:
                yield pd.DataFrame(part, columns=names).astype({"refers_to": "Int64"})
                part = []
        if part:
            yield pd.DataFrame(part, columns=names).astype({"refers_to": "Int64"})

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    runs = archives.mapInPandas(index, CAPTURE + ", archive string")
    return runs.repartitionByRange("url_key", "captured", "page_id").mapInPandas(in_order, CAPTURE)
