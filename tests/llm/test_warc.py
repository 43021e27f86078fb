"""Tests for WARC round trips and grouping records into captures. Pages and corrupt files are synthetic."""

import gzip
import zlib
from datetime import UTC, datetime

import pytest

from casemill.llm import queries, queries_sql
from casemill.llm.warc import (
    assemble_captures,
    read_records,
    resolve_revisits,
    write_archives,
)
from casemill.llm.warc_format import compress_record
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted
from tests.llm.corpus import LONG_TEXT, with_clashing_columns

FETCHED_AT = datetime(2024, 5, 1, 12, tzinfo=UTC)
PAGE_COLUMNS = "page_id long, url string, html string"


def record(
    record_type: str, record_id: str, block: bytes = b"", concurrent_to: str = ""
) -> bytes:
    link_header = {"WARC-Concurrent-To": concurrent_to} if concurrent_to else {}
    return compress_record(
        {"WARC-Type": record_type, "WARC-Record-ID": record_id, **link_header}, block
    )


def test_sample_pages_match_sql(spark, sample_dir):
    assert_matches_sql(
        queries.archived_pages(spark, sample_dir),
        sample_dir,
        queries_sql.ARCHIVED_PAGES,
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("n_pages", [0, 3600])
def test_pages_with_skewed_payloads_match_sql(spark, tmp_path, n_pages):
    payloads = ["hot", "hot", None, "", "é {}", "{}"]
    rows = [
        (-n, None, payloads[n % 6] and payloads[n % 6].format(n // 12))
        for n in range(n_pages)
    ]
    spark.createDataFrame(rows, PAGE_COLUMNS).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert_matches_sql(
        queries.archived_pages(spark, str(tmp_path)),
        str(tmp_path),
        queries_sql.ARCHIVED_PAGES,
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    warc_like = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00é\U0001f600"
    rows = [
        (2, "http://a.test/x y\r\nWARC-Type: z?q#f", warc_like),
        (1, None, LONG_TEXT),
        (3, "b", warc_like),
    ]
    rows += [(None, "c", warc_like), (4, "d", "tiny"), (5, "e", "tiny"), (6, "f", None)]
    pages = with_clashing_columns(spark.createDataFrame(rows + rows[:1], PAGE_COLUMNS))
    output_dir = tmp_path / "a b%20"
    assert sum(
        row.captures
        for row in write_archives(pages, str(output_dir), FETCHED_AT, 5).collect()
    ) == len(rows)

    captures = resolve_revisits(
        assemble_captures(read_records(spark, str(output_dir)))
    ).collect()
    captures_by_metadata = {
        bytes(capture.metadata[0].payload): capture for capture in captures
    }
    assert len(captures) == len(rows)
    for page_id, _, html in rows:
        capture = captures_by_metadata[b"page-id: %d\r\n" % page_id if page_id else b""]
        assert capture.response.record_type == (
            "revisit" if page_id in (3, None) else "response"
        )
        assert (capture.original or capture).response.payload.decode() == (html or "")
        assert (capture.response.date, capture.response.problem) == (
            "2024-05-01T12:00:00Z",
            None,
        )
    request = captures_by_metadata[b"page-id: 2\r\n"].requests[0]
    assert (
        request.http_head == "GET /x%20y%0D%0AWARC-Type:%20z?q HTTP/1.1\r\nHost: a.test"
    )

    first_member = zlib.decompressobj(31).decompress(
        next(output_dir.glob("*.warc.gz")).read_bytes()
    )
    assert (
        first_member.startswith(b"WARC/1.1\r\nWARC-Type: request")
        and first_member.count(b"WARC/1.1") == 1
    )
    with pytest.raises(FileExistsError):
        write_archives(pages, str(output_dir), FETCHED_AT)


def test_resolves_links_in_either_direction_and_across_files(spark, tmp_path):
    first = [
        record("warcinfo", "info"),
        record("request", "q1"),
        record("metadata", "m2", concurrent_to="q2"),
    ]
    first += [
        record("metadata", "m3", concurrent_to="r2"),
        record("request", "lost", concurrent_to="missing"),
    ]
    second = [
        record("response", "r1", concurrent_to="q1"),
        record("response", "r2"),
        record("resource", "alone"),
    ]
    second += [record("request", "q2", concurrent_to="r2"), first[1], second[0]]
    (tmp_path / "first.warc.gz").write_bytes(b"".join(first))
    (tmp_path / "second.warc").write_bytes(gzip.decompress(b"".join(second)))
    captures = assemble_captures(read_records(spark, f"{tmp_path}/*.warc*"))
    assert_same_rows(
        collect_sorted(
            captures.select(
                "capture_id",
                "response.record_id",
                "requests.record_id",
                "metadata.record_id",
            )
        ),
        [
            ("r1", "r1", ["q1"], []),
            ("r2", "r2", ["q2"], ["m2", "m3"]),
            ("alone", "alone", [], []),
            ("lost", None, ["lost"], []),
        ],
    )


def test_reports_corruption_and_preserves_earlier_records(spark, tmp_path):
    valid_record = record("resource", "r", b"content")
    (tmp_path / "cut.warc.gz").write_bytes(valid_record + valid_record[:-30])
    (tmp_path / "changed.warc").write_bytes(
        gzip.decompress(valid_record).replace(b"\ncontent", b"\nCONTENT")
    )
    (tmp_path / "text.warc").write_bytes(b"<html>")
    records = read_records(spark, str(tmp_path))
    assert collect_sorted(
        records.selectExpr(
            "substring_index(file, '/', -1)", "position", "problem IS NULL"
        )
    ) == [
        ("changed.warc", 0, False),
        ("cut.warc.gz", 0, True),
        ("cut.warc.gz", 1, False),
        ("text.warc", 0, False),
    ]
