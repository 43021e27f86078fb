"""Write pages to WARC files, read WARC records, and assemble the records of each capture into one row.

A crawler writes a request, a response and often a metadata record for every page it fetches. These reference each
other via `WARC-Concurrent-To` and may be in different files, so they are matched with joins rather than by position.
"""

import gzip
import io
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    isnull,
    length,
    lit,
    sha1,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casemill.llm.batches import Batches, map_batches
from casemill.llm.documents import stored
from casemill.llm.warc_format import (
    CorruptArchiveError,
    compress_record,
    digest,
    resolve_filesystem,
    parse_records,
)
from casemill.operators.skew import lookup_join_with_counts, lookup_join
from casemill.sources.folders import Folder

RECORD_COLUMNS = """
    file string, position long, record_id string, record_type string, concurrent_to array<string>, refers_to string,
    target_uri string, date string, content_type string, http_head string, payload binary, payload_bytes long,
    payload_digest string, problem string
"""

# Record types that contain or reference the fetched content. Every capture has one.
CONTENT_TYPES = ("response", "revisit", "resource")

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HOST_AND_TARGET = re.compile(r"://([^/?#]*)/?([^#]*)")
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n")
_BASE32_SHA1 = re.compile(r"sha1:([A-Z2-7]{32})")
_BATCH_BYTES = 1 << 23
_RECORD_BYTES = 1 << 10
_PAGE_BATCH_SIZE = 64


def write_archives(
    pages: DataFrame, output_path: str, fetched_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Write `page_id`, `url` and `html` as `.warc.gz` in a new directory; return each `file` and its `captures` count.

    Each page produces a request, a response, and a metadata record with its `page-id`. Payloads of at least
    `min_revisit_bytes` are deduplicated: the smallest id (nulls last) gets the response and the rest get revisits.
    Null html becomes an empty payload, a null URL becomes `about:blank`, and invalid URL characters are
    percent-encoded. Duplicate rows produce one capture. Payloads are never truncated, extra columns are ignored,
    and empty input creates an empty directory.

    Each task commits its file by renaming it to a deterministic name, so task retries are idempotent.
    """
    output_dir = Folder(pages.sparkSession, output_path)
    if output_dir.children():
        raise FileExistsError(f"{output_path} is not empty")
    output_dir.file_system.mkdirs(output_dir.path())
    uri = output_dir.address()
    date = fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Batches) -> Batches:
        chunks = chain.from_iterable(
            pa.table(batch).to_batches(_PAGE_BATCH_SIZE) for batch in batches
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        if (first_row := next(rows, None)) is None:
            return
        filename, (file_system, path) = (
            f"part-{TaskContext.get().partitionId():05d}.warc.gz",
            resolve_filesystem(uri),
        )
        temp_path = f"{path}/_{uuid.uuid4().hex}"
        n_captures = 0
        with file_system.open_output_stream(
            temp_path, buffer_size=_BATCH_BYTES
        ) as stream:
            for row in chain([first_row], rows):
                stream.write(_serialize_capture(row, date))
                n_captures += 1
        file_system.move(temp_path, f"{path}/{filename}")
        yield pa.record_batch({"file": [f"{uri}/{filename}"], "captures": [n_captures]})

    return stored(
        map_batches(
            _plan_captures(pages, min_revisit_bytes),
            write_partition,
            "file string, captures long",
        )
    )


def read_records(spark: SparkSession, pattern: str) -> DataFrame:
    """Read plain or gzipped WARC files from a directory or glob pattern, using the `RECORD_COLUMNS` schema.

    `payload` is the content after `http_head`, if present; its size and digest are computed on read. `problem` flags
    a block digest mismatch. If a file is corrupt or truncated, its last row reports the error.
    """
    schema = StructType.fromDDL(RECORD_COLUMNS)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(
            _read_file_records(path)
            for batch in batches
            for path in batch[0].to_pylist()
        ):
            rows.append(row)
            buffered_bytes += row.get("payload_bytes", 0) + _RECORD_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return map_batches(
        spark.read.format("binaryFile").load(pattern).select("path"),
        read_partition,
        schema,
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture with `capture_id`, `response` (or revisit or resource), `requests` and `metadata`.

    Each record is a struct of all input columns, which must include `record_id`, `record_type` and `concurrent_to`.
    Links are undirected, and metadata may link to the response through the request. If several responses match,
    direct links take precedence, then the smallest id. An unmatched request or metadata record becomes a capture with
    a null response. Records of other types or with a null id are dropped, and the rest are deduplicated by id.
    """
    kind = col("record_type")
    is_content = col("record_type").isin(*CONTENT_TYPES)
    records = stored(
        records.where(
            col("record_id").isNotNull()
            & (is_content | kind.isin("request", "metadata"))
        )
    )
    directed_links = records.select(
        "record_id", explode("concurrent_to").alias("other")
    )
    links = directed_links.selectExpr(
        "stack(2, record_id, other, other, record_id) AS (record_id, other)"
    )
    nested = records.select("record_id", "record_type", struct("*").alias("record"))

    def propagate_ids(id_map: DataFrame, alias: str) -> DataFrame:
        return (
            links.join(id_map.toDF("other", alias), "other")
            .groupBy("record_id")
            .agg(F.min(alias).alias(alias))
        )

    direct = propagate_ids(
        records.where(is_content).select("record_id", "record_id"), "direct"
    )
    auxiliary = nested.where(~is_content).dropDuplicates(["record_id"])
    joined = auxiliary.join(direct, "record_id", "left").join(
        propagate_ids(direct, "indirect"), "record_id", "left"
    )
    assigned = joined.select(
        coalesce("direct", "indirect", "record_id").alias("capture_id"),
        "record_type",
        "record",
    )
    content_records = nested.where(is_content).withColumnRenamed(
        "record_id", "capture_id"
    )
    by_id = (
        "(a, b) -> if(a.record_id < b.record_id, -1, int(a.record_id > b.record_id))"
    )
    return (
        assigned.union(content_records)
        .groupBy("capture_id")
        .agg(
            first(when(is_content, col("record")), ignorenulls=True).alias("response"),
            expr(
                f"array_sort(collect_list(record) FILTER (WHERE record_type = 'request'), {by_id}) AS requests"
            ),
            expr(
                f"array_sort(collect_list(record) FILTER (WHERE record_type = 'metadata'), {by_id}) AS metadata"
            ),
        )
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add `original`, the full capture that a revisit `refers_to`. It is null for non-revisits and missing targets."""
    captures = stored(captures)
    revisits = captures.withColumn("target", col("response.refers_to")).where(
        "target IS NOT NULL"
    )
    originals = captures.select(
        col("capture_id").alias("target"), struct("*").alias("original")
    )
    resolved = lookup_join(revisits, originals, "target", how="left").select(
        *captures.columns, "original"
    )
    return resolved.unionByName(
        captures.where("response.refers_to IS NULL"), allowMissingColumns=True
    )


def _plan_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Deduplicate pages and add a `capture` key, plus the `original` key for revisits. Payloads are shuffled once."""
    payloads = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    hashed = payloads.withColumn("content", unhex(sha2("payload", 256)))
    keyed = hashed.withColumn(
        "capture", unhex(sha1(to_json(struct("page_id", "url", "content"))))
    )
    sort_key = struct(isnull("page_id").alias("unnamed"), "page_id", "capture").alias(
        "order"
    )
    eligible = stored(
        keyed.where(length("payload") >= min_revisit_bytes).select(
            "content", "capture", sort_key
        )
    )
    groups = eligible.groupBy("content").agg(
        F.min("order")["capture"].alias("original"), count("*").alias("copies")
    )
    duplicates = lookup_join_with_counts(
        eligible, stored(groups.where("copies > 1")), "content", count="copies"
    )
    revisits = (
        duplicates.where("capture != original").select("capture", "original").distinct()
    )
    return (
        keyed.drop("content")
        .dropDuplicates(["capture"])
        .join(revisits, "capture", "left")
    )


def _record_id(capture_key: bytes, role: str) -> str:
    return f"<{uuid.uuid5(uuid.UUID(bytes=capture_key[:16]), role).urn}>"


def _serialize_capture(page: dict[str, Any], date: str) -> bytes:
    """Serialize a page as compressed request, response (or revisit) and metadata records."""
    url = quote(page["url"] or "about:blank", safe=string.punctuation)
    payload = page["payload"]
    response_id = _record_id(page["capture"], f"response {date}")
    host, target = (
        match.groups() if (match := _HOST_AND_TARGET.search(url)) else ("", "")
    )

    def encode_record(
        kind: str, content_type: str, block: bytes, fields: dict[str, str]
    ) -> bytes:
        common_fields = {"WARC-Type": kind, "WARC-Date": date, "WARC-Target-URI": url}
        return compress_record(
            {**common_fields, **fields, "Content-Type": content_type}, block
        )

    def encode_aux(kind: str, content_type: str, block: str) -> bytes:
        ids = {
            "WARC-Record-ID": _record_id(page["capture"], f"{kind} {date}"),
            "WARC-Concurrent-To": response_id,
        }
        return encode_record(kind, content_type, block.encode(), ids)

    head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Record-ID": response_id,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
    }
    if page["original"]:
        fields |= {
            "WARC-Refers-To": _record_id(page["original"], f"response {date}"),
            "WARC-Profile": _REVISIT_PROFILE,
        }
    kind, block = (
        ("revisit", head) if page["original"] else ("response", head + payload)
    )
    metadata = (
        "" if page["page_id"] is None else f"page-id: {quote(str(page['page_id']))}\r\n"
    )
    return (
        encode_aux(
            "request",
            "application/http; msgtype=request",
            f"GET /{target} HTTP/1.1\r\nHost: {host}\r\n\r\n",
        )
        + encode_record(kind, "application/http; msgtype=response", block, fields)
        + encode_aux("metadata", "application/warc-fields", metadata)
    )


def _read_file_records(uri: str) -> Iterator[dict[str, Any]]:
    file_system, path = resolve_filesystem(uri)
    position = 0
    with io.BufferedReader(file_system.open_input_file(path), _BATCH_BYTES) as raw:
        try:
            for fields, block in parse_records(
                gzip.open(raw) if raw.peek(2).startswith(b"\x1f\x8b") else raw
            ):
                yield {
                    "file": uri,
                    "position": position,
                    **_record_to_row(fields, block),
                }
                position += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {"file": uri, "position": position, "problem": str(error)}


def _record_to_row(fields: list[tuple[str, str]], block: bytes) -> dict[str, Any]:
    headers = dict(fields)
    http_head = None
    payload = block
    if headers.get("content-type", "").lower().startswith("application/http"):
        head, *body = _END_OF_HTTP_HEAD.split(block, maxsplit=1)
        http_head = head.decode(errors="replace")
        payload = b"".join(body)
    expected_digest = _BASE32_SHA1.fullmatch(headers.get("warc-block-digest", ""))
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "concurrent_to": [
            value for name, value in fields if name == "warc-concurrent-to"
        ],
        "refers_to": headers.get("warc-refers-to"),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "content_type": headers.get("content-type"),
        "http_head": http_head,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest(payload),
        "problem": (
            "the block fails its digest"
            if expected_digest and expected_digest[1] != digest(block)
            else None
        ),
    }
