"""WARC archives of crawled pages and one ordered index over all of them.

Pages are written as standard WARC files.  Reading a file back gives its capture
run: index lines sorted by URL key, time and page.  The runs are merged into one
globally ordered capture history as in an external merge sort: ranges of keys are
merged side by side, each by a loser tree over the runs.  Runs travel in blocks,
and a block is delivered while the one ahead of it is in use, so Spark sorts
block headers only and a merging task holds about two blocks per run."""

from __future__ import annotations

import hashlib
import math
import re
import uuid
import zlib
from bisect import bisect_right
from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillage.llm.expressions import require
from tillage.llm.storage import stored
from tillage.session import fresh_path
from tillage.sources.tables import read_table

#: Pages with smaller payloads are always stored in full.
LEAST_REVISIT_BYTES = 100
FILE_BYTES = 256 << 20
BLOCK_LINES = 1000
#: Blocks cut by range have this many lines on average, or more.
LEAST_LINES = 100

CAPTURE = ("url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, "
           "payload_bytes long, payload_digest string, file string, offset long, length long")
_KINDS = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(),
          pa.string(), pa.int64(), pa.int64()]
_NAMES = [c.split()[0] for c in CAPTURE.split(", ")]
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def url_key(url: str) -> str:
    """The sorting form of a URL: host parts from right to left, then port, path and query."""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return url.lower()
    return f"{host}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _name(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def _page(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def warc_record(page: int | None, url: str, time: str, payload: bytes, digest: str, original: int | None,
                revisit: bool) -> bytes:
    """One compressed WARC record.  A revisit keeps the HTTP header but not the payload."""
    block = _HTTP.format(len(payload)).encode() + (b"" if revisit else payload)
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _name(page), "WARC-Date": time,
            "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha256:{digest}",
            "Content-Type": "application/http;msgtype=response"}
    if revisit:
        head |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": _name(original)}
    head["Content-Length"] = len(block)
    lines = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items())
    gzip = zlib.compressobj(6, wbits=31)
    return gzip.compress(lines.encode() + b"\r\n" + block + b"\r\n\r\n") + gzip.flush()


def read_records(stream: pa.NativeFile) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """(offset, compressed length, headers, block) of each record, one record in memory at a time."""
    offset, data = 0, b""
    while data := data or stream.read(1 << 20):
        gzip, parts, length = zlib.decompressobj(wbits=31), [], 0
        while not gzip.eof:
            if not data and not (data := stream.read(1 << 20)):
                raise EOFError("the archive ends inside a record")
            parts.append(gzip.decompress(data))
            length += len(data) - len(gzip.unused_data)
            data = gzip.unused_data
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield offset, length, headers, rest[:int(headers["Content-Length"])]
        offset += length


def write_archives(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", html: str = "html",
                   time: str | None = None, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a WARC record per row to new files in ``folder``; returns their paths (``file``).

    The payload is the page in UTF-8; NULL is an empty page and a NULL URL an empty one.
    Of rows with equal payloads of at least 100 bytes, that with the smallest id holds the
    payload and the others revisit it.  ``time`` names a column of capture times in WARC
    form; rows without one get ``date``.  Files of tasks that had to be repeated are left
    unlisted."""
    require(pages, id, url, html)
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    when = F.coalesce(F.col(time), F.lit(date)) if time else F.lit(date)
    rows = pages.select(F.col(id).cast("long").alias("page"), F.coalesce(F.col(url), F.lit("")).alias("url"),
                        when.alias("time"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    first = stored(rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest")
                   .agg(F.min("page").alias("original"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, full = None, "", 0
        for batch in batches:
            for r in batch.to_pylist():
                if out is None:
                    path, full = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                    system, name = _open(path)
                    system.create_dir(name.rpartition("/")[0])
                    out = system.open_output_stream(name, compression=None)
                revisit = r["original"] is not None and r["original"] != r["page"]
                record = warc_record(r["page"], quote(r["url"], safe="%/:=&?~#+!$,;'@()*[]|"), r["time"], r["payload"],
                                     r["digest"], r["original"], revisit)
                out.write(record)
                full += len(record)
                if full >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"file": [path]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [path]})

    return stored(rows.join(first, "digest", "left").mapInArrow(write, "file string"))


def _captures(path: str) -> list[tuple]:
    """The capture run of one archive, sorted; payload digests are checked on the way."""
    system, name = _open(path)
    run = []
    with system.open_input_stream(name, compression=None) as stream:
        for offset, length, head, block in read_records(stream):
            http, _, payload = block.partition(b"\r\n\r\n")
            size = int(re.search(rb"Content-Length: (\d+)", http)[1])
            digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
            revisit = head["WARC-Type"] == "revisit"
            if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
                raise ValueError(f"damaged record at {offset} in {path}")
            run.append((url_key(head["WARC-Target-URI"]), head["WARC-Date"], _page(head["WARC-Record-ID"]),
                        head["WARC-Target-URI"], head["WARC-Type"], _page(head["WARC-Refers-To"]) if revisit else None,
                        size, digest, path, offset, length))
    return sorted(run, key=_order)


def _order(capture: tuple) -> tuple:
    """URL key, time, page (none first), then the place in the archives."""
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0, capture[8], capture[9]


def merge_runs(runs: list[Callable[[], tuple | None]]) -> Iterator[tuple]:
    """All items of sorted runs in order, by a loser tree.  A run is a function that
    gives its next item, or None at its end."""
    k = len(runs)
    heads = [run() for run in runs]
    keys = [(h is None, h and _order(h)) for h in heads]

    def play(node: int) -> int:
        """The winner below a node; the loser stays at the node."""
        if node >= k:
            return node - k
        a, b = play(2 * node), play(2 * node + 1)
        if keys[b] < keys[a]:
            a, b = b, a
        losers[node] = b
        return a

    losers = [0] * k
    winner = play(1) if k > 1 else 0
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = head = runs[winner]()
        keys[winner] = (head is None, head and _order(head))
        node = (winner + k) // 2
        while node:
            if keys[losers[node]] < keys[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2


def _table(captures: list[tuple]) -> pa.RecordBatch:
    columns = zip(*captures) if captures else [()] * len(_NAMES)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, _KINDS)], _NAMES)


def _packed(captures: list[tuple], compression: str | None = None) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, _table([]).schema, options=pa.ipc.IpcWriteOptions(compression=compression)) as out:
        out.write_batch(_table(captures))
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> list[tuple]:
    return [tuple(r.values()) for r in pa.ipc.open_stream(data).read_all().to_pylist()]


def _delivered(blocks: DataFrame, parts: int) -> DataFrame:
    """Blocks (``part``, ``run``, ``block``, ``first``, ``lines``) of each part in one task, each while the
    block ahead of it in its run is in use."""
    own = Window.partitionBy("part", "run")
    heads = (blocks.withColumn("ahead", F.lag("first").over(own.orderBy("block")))
             .withColumn("blocks", F.count("*").over(own)))
    return heads.repartition(parts, "part").sortWithinPartitions("part", F.asc_nulls_first("ahead"), "run", "block")


def _merged(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[int, int, list[tuple]]]:
    """The captures of each part of :func:`_delivered` blocks in order: (part, place of the first, up to ``size`` captures)."""
    rows = (r for batch in batches for r in batch.to_pylist())
    row = next(rows, None)
    while row is not None:
        part, opening = row["part"], []
        waiting: dict[str, deque] = defaultdict(deque)
        left: dict[str, int] = {}
        while row is not None and row["part"] == part and row["ahead"] is None:  # the first block of every run
            opening.append(row["run"])
            waiting[row["run"]].append(row["lines"])
            left[row["run"]] = row["blocks"]
            row = next(rows, None)

        def reader(run: str) -> Callable[[], tuple | None]:
            block: deque = deque()

            def take() -> tuple | None:
                nonlocal row
                if not block:
                    if not left[run]:
                        return None
                    while not waiting[run]:
                        waiting[row["run"]].append(row["lines"])
                        row = next(rows, None)
                    left[run] -= 1
                    block.extend(_unpacked(waiting[run].popleft()))
                return block.popleft()

            return take

        out, place = [], 0
        for capture in merge_runs([reader(run) for run in opening]):
            out.append(capture)
            if len(out) == size:
                yield part, place, out
                place, out = place + len(out), []
        if out:
            yield part, place, out


def _first(block: list[tuple]) -> str:
    return "\x00".join(map(str, block[0][:2]))


def capture_history(files: DataFrame, ranges: int) -> DataFrame:
    """The captures of all archives (``file``) in one order: by ``part``, then ``place``.

    ``part`` numbers ranges of (URL key, time, page), about ``ranges`` of them, cut at keys
    sampled from the runs; a URL with very many captures spreads over several.  Where the runs of
    single files are too short to be cut into so many ranges, groups of runs are merged
    first, so the number of blocks grows with the captures only."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("file").to_pylist():
                run = _captures(path)
                for number, start in enumerate(range(0, len(run), BLOCK_LINES)):
                    block = run[start:start + BLOCK_LINES]
                    yield pa.RecordBatch.from_pydict({"run": [path], "block": [number], "first": [_first(block)],
                                                      "n": [len(block)], "lines": [_packed(block, "zstd")]})

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The merged run of each group, in blocks."""
        for part, place, block in _merged(batches, BLOCK_LINES):
            yield pa.RecordBatch.from_pydict({"run": [f"group {part}"], "block": [place // BLOCK_LINES], "first": [_first(block)],
                                              "n": [len(block)], "lines": [_packed(block, "zstd")]})

    kinds = "run string, block long, first string, n long, lines binary"
    number = files.count()
    runs = stored(files.repartition(max(1, number), "file").mapInArrow(index, kinds))
    total, captures = runs.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    groups = max(1, int(captures / (LEAST_LINES * ranges)))
    if groups < number:
        grouped = runs.drop("n").withColumn("part", F.pmod(F.xxhash64("run"), F.lit(groups)).cast("int"))
        runs = stored(_delivered(grouped, groups).mapInArrow(join, kinds))

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A few keys per block, about ten per range from all blocks together."""
        each = max(1, min(BLOCK_LINES, 10 * ranges // max(total, 1)))
        for batch in batches:
            for data in batch.column("lines").to_pylist():
                block = _unpacked(data)
                picked = [block[len(block) * i // each] for i in range(each)]
                yield pa.RecordBatch.from_pydict({"a": [c[0] for c in picked], "b": [c[1] for c in picked],
                                                  "c": pa.array([c[2] for c in picked], pa.int64())})

    share = min(1.0, 10 * ranges / max(total, 1))
    keys = sorted((r.a, r.b, r.c is not None, r.c or 0) for r in
                  runs.sample(share, seed=1).select("lines").mapInArrow(marks, "a string, b string, c long").collect())
    cuts = sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks cut at the range borders."""
        for batch in batches:
            for run, number, data in zip(*(batch.column(c).to_pylist() for c in ("run", "block", "lines"))):
                parts = defaultdict(list)
                for capture in _unpacked(data):
                    parts[bisect_right(cuts, _order(capture)[:4])].append(capture)
                for part, block in parts.items():
                    yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "run": [run], "block": [number],
                                                      "first": [_first(block)], "lines": [_packed(block)]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, place, captures in _merged(batches, 10_000):
            more = [pa.array([part] * len(captures), pa.int32()), pa.array(range(place, place + len(captures)), pa.int64())]
            yield pa.RecordBatch.from_arrays([*_table(captures).columns, *more], [*_NAMES, "part", "place"])

    blocks = stored(runs.select("run", "block", "lines").mapInArrow(
        split, "part int, run string, block long, first string, lines binary"))
    return _delivered(blocks, len(cuts) + 1).mapInArrow(merge, f"{CAPTURE}, part int, place long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """``pages`` written as WARC archives and read back as one ordered capture history."""
    pages = read_table(spark, folder, "pages")
    files = write_archives(pages, fresh_path(spark, "archives"))
    history = capture_history(files, max(1, math.isqrt(pages.count()) // 4))
    return history.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                          "url_key", "captured_at", "part", "place")
