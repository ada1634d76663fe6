"""Web pages as WARC archives, and one index in URL and time order over all of them.

Archives are written by Spark's text writer, one gzip file per task, so
they can go to any file system Spark reaches.  Each archive is then read
back into a run of index lines sorted by URL key and time.  The runs are
merged range by range: a task takes the lines of one key range from every
run and merges them with a loser tree, so no task sees the whole index
and a URL with very many captures is divided by time.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import io
import json
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators.ordering import freeze

_END = "\r\n\r\n"
_BASE32_DIGITS = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
_ID_PREFIX = "urn:page:"

#: Index lines in one stored block of a run, and in one key range.
BLOCK_LINES = 2_000
RANGE_LINES = 100_000

CAPTURES = ("page_id long, url_key string, captured_at string, payload_bytes long, payload_digest string, "
            "record_type string, refers_to long, archive string, record_offset long")


def _sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base32: each 5 hexadecimal digits are 4 base32 digits."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), *_BASE32_DIGITS)


def _records(pages: DataFrame) -> DataFrame:
    """One WARC record per page as text, without the blank lines that end it."""
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "captured_at", payload.alias("payload"),
                         F.sha2(payload, 256).alias("content"))
    copies = (pages.groupBy("content").agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    pages = pages.join(copies, "content", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    size = F.octet_length("payload").cast("string")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    size, F.lit(_END))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    kind = F.when(revisit, "revisit").otherwise("response")

    def identifier(page_id: Column) -> Column:
        return F.concat(F.lit(f"<{_ID_PREFIX}"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))
    # As text of a time without a zone, so that neither the session's zone nor its clock changes matter.
    utc = F.expr("timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, unix_seconds(captured_at))")
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20")
    header = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: "), identifier(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), F.translate(utc.cast("string"), " ", "T"), F.lit("Z")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), _sha1_base32(F.col("payload"))),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), identifier(F.col("first_id")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("Content-Type: application/http; msgtype="), F.lit("response")),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return pages.select(F.concat(F.concat_ws("\r\n", *header), F.lit(_END), block).alias("value"))


def write_archives(pages: DataFrame, path: str, records_per_file: int = 20_000) -> None:
    """Write ``pages`` (``page_id, url, html, captured_at``) as gzip WARC files below ``path``.

    Of pages with equal html, the one with the largest ``page_id`` is
    written in full and the others as revisits of it.  A NULL html is an
    empty payload; a NULL url or time leaves out that header.  Rows that
    repeat the ``page_id`` of a full record are full records too.
    """
    (_records(pages).write.option("compression", "gzip").option("lineSep", _END)
     .option("maxRecordsPerFile", records_per_file).text(path))


def parse_records(stream: Iterable[bytes]) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields (lower-case names) and block of each record of an unpacked archive."""
    while True:
        start, line = stream.tell(), stream.readline()
        if not line:
            return
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline().decode("utf-8").rstrip("\r\n")):
            name, _, value = line.partition(":")
            fields[name.lower()] = value.strip()
        yield start, fields, stream.read(int(fields["content-length"]))


def url_key(url: str) -> str:
    """Sort key of a URL: host parts from the top-level domain down, then port, path and query."""
    try:
        parts = urlsplit(url.lower())
        host, port = parts.hostname or "", f":{parts.port}" if parts.port else ""
    except ValueError:
        return url.lower()
    host = host.removeprefix("www.")
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def _page_number(identifier: str | None) -> int | None:
    digits = (identifier or "").strip("<>").removeprefix(_ID_PREFIX)
    return int(digits) if digits else None


def _index_line(archive: str, offset: int, fields: dict[str, str], block: bytes) -> str:
    head, _, payload = block.partition(b"\r\n\r\n")
    if fields["warc-type"] == "revisit":
        size = int(head.rpartition(b"Content-Length: ")[2])
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    entry = {"id": _page_number(fields["warc-record-id"]), "bytes": size, "digest": digest,
             "type": fields["warc-type"], "refers": _page_number(fields.get("warc-refers-to")),
             "file": archive.rpartition("/")[2], "offset": offset}
    when = "".join(c for c in fields.get("warc-date", "") if c.isdigit()) or "-"
    return f"{url_key(fields.get('warc-target-uri', ''))} {when} {json.dumps(entry)}"


def _sorted_runs(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in files:
        for path, content in zip(batch["path"], batch["content"]):
            with gzip.open(io.BytesIO(content)) as stream:
                run = sorted(_index_line(path, *record) for record in parse_records(stream))
            for i in range(0, len(run), BLOCK_LINES):
                yield pd.DataFrame({"run": [path], "block": [i], "lines": [run[i:i + BLOCK_LINES]]})


def index_runs(spark: SparkSession, path: str) -> DataFrame:
    """Read every archive below ``path`` into a sorted run of index lines, stored in blocks.

    Sizes and digests of full records are taken from the payloads as read
    back; those of revisits are the ones their record states.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
             .select("path", "content"))
    return freeze(files.mapInPandas(_sorted_runs, "run string, block long, lines array<string>"))


def merge_runs(runs: list[list[str]]) -> Iterator[str]:
    """Merge sorted lists with a loser tree: each step replays one path from leaf to root.

    Inner node i holds the loser of the match between its two subtrees, as
    (line, run); a run that has ended loses against every line.
    """
    k = len(runs)
    sources = [iter(r) for r in runs]

    def following(run: int) -> tuple[bool, str, int]:
        line = next(sources[run], None)
        return (line is None, line or "", run)

    players = [None] * k + [following(i) for i in range(k)]
    losers = [None] * max(k, 1)
    for i in range(k - 1, 0, -1):
        players[i], losers[i] = sorted((players[2 * i], players[2 * i + 1]))
    winner = players[1] if k > 1 else players[-1] if k else (True, "", 0)
    while not winner[0]:
        yield winner[1]
        run = winner[2]
        winner, i = following(run), (k + run) // 2
        while i:
            if losers[i] < winner:
                winner, losers[i] = losers[i], winner
            i //= 2


def _merge_range(blocks: pd.DataFrame) -> pd.DataFrame:
    blocks = blocks.sort_values(["run", "block"])
    runs = [[line for lines in own for line in lines] for _, own in blocks.groupby("run", sort=True)["lines"]]
    rows = []
    for line in merge_runs(runs):
        key, when, entry = line.split(" ", 2)
        e = json.loads(entry)
        rows.append((e["id"], key, when, e["bytes"], e["digest"], e["type"], e["refers"], e["file"], e["offset"]))
    names = [c.split()[0] for c in CAPTURES.split(", ")]
    out = pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
    return out.assign(key_range=blocks["key_range"].iloc[0], position=range(len(out)))


def merge_index(runs: DataFrame, range_lines: int = RANGE_LINES) -> DataFrame:
    """Merge sorted runs into one index: the columns of ``CAPTURES``, ``key_range`` and ``position``.

    Ordered by ``key_range`` and ``position``, rows are in order of URL key
    and capture time over all archives.  Ranges are cut at the first lines
    of stored blocks, of which about 20 per range are looked at.
    """
    n = runs.agg(F.sum(F.size("lines"))).first()[0] or 0
    n_ranges = -(-n // range_lines)
    heads = []
    if n_ranges > 1:
        share = min(1.0, 20 * n_ranges * BLOCK_LINES / n)
        picked = F.pmod(F.xxhash64("run", "block"), F.lit(1_000_000)) < int(share * 1_000_000)
        heads = sorted(r[0] for r in runs.where(picked).select(F.col("lines")[0]).collect())
    cuts = sorted({heads[len(heads) * i // n_ranges] for i in range(1, n_ranges)}) if heads else []

    def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run, block, lines in zip(batch["run"], batch["block"], batch["lines"]):
                lines = list(lines)
                first, last = bisect.bisect(cuts, lines[0]), bisect.bisect(cuts, lines[-1])
                ends = [0, *(bisect.bisect_left(lines, c) for c in cuts[first:last]), len(lines)]
                yield pd.DataFrame([(first + i, run, block, lines[a:b]) for i, (a, b) in enumerate(
                    zip(ends, ends[1:])) if b > a], columns=["key_range", "run", "block", "lines"])

    sliced = runs.mapInPandas(slices, "key_range long, run string, block long, lines array<string>")
    return sliced.groupBy("key_range").applyInPandas(_merge_range, f"{CAPTURES}, key_range long, position long")
