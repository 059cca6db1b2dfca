"""WARC tests, including payloads that resemble records. All archives and corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib
from datetime import UTC, datetime

import pytest
from pyspark import TaskContext

from hourlake.llm.warc import read_archives, resolve_revisits, write_archives
from hourlake.llm.warc.records import decode_record, encode_record
from tests.llm.corpus import table, with_clashing_columns
from tests.support.compare import row_multiset, sorted_column_values

FORGED_RECORD = encode_record(
    {"WARC-Type": "response", "Page-ID": 666}, b"forged", compress=False
)


def digest(text: str) -> str:
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


@pytest.mark.parametrize("compress", [False, True])
def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path, compress):
    long_text = "é" * 700_000
    rows = [(1, "a b\r\nX: y", long_text), (2, "u", long_text), (None, "", long_text)]
    rows += [(3, None, None), (4, "u", ""), *[(5, "u", FORGED_RECORD.decode())] * 2]
    pages = with_clashing_columns(table(spark, "pages", rows))

    write_archives(pages, str(tmp_path), compress=compress)
    records = read_archives(spark, str(tmp_path))

    assert row_multiset(resolve_revisits(records)) == {
        (1, 1_400_000, digest(long_text), "revisit", 2, "a%20b%0D%0AX:%20y"): 1,
        (2, 1_400_000, digest(long_text), "response", None, "u"): 1,
        (None, 1_400_000, digest(long_text), "revisit", 2, "about:blank"): 1,
        (3, 0, digest(""), "revisit", 4, "about:blank"): 1,
        (4, 0, digest(""), "response", None, "u"): 1,
        (
            5,
            len(FORGED_RECORD),
            digest(FORGED_RECORD.decode()),
            "response",
            None,
            "u",
        ): 2,
    }
    assert sorted_column_values(records, "payload") == [b""] * 4 + [
        FORGED_RECORD
    ] * 2 + [long_text.encode()]


def test_writes_standard_warc_and_skips_revisits_for_small_payloads(spark, tmp_path):
    pages = table(spark, "pages", [(1, "u", "hi"), (2, "u", "hi")]).coalesce(1)
    captured_at = datetime(2024, 3, 5, 12, tzinfo=UTC)

    manifest = write_archives(
        pages, str(tmp_path), min_revisit_bytes=3, captured_at=captured_at
    )

    content = gzip.decompress((tmp_path / "pages-000000.warc.gz").read_bytes())
    assert sorted_column_values(manifest, "record_count") == [2]
    assert (
        content.count(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:")
        == 2
    )
    assert b"\r\nWARC-Date: 2024-03-05T12:00:00Z\r\n" in content
    assert content.endswith(b"Content-Length: 2\r\n\r\nhi\r\n\r\n")
    with pytest.raises(FileExistsError):
        write_archives(pages, str(tmp_path))


@pytest.mark.parametrize("split_bytes", [23, 400])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, split_bytes):
    def wrap_in_gzip(record: bytes) -> bytes:
        """Wrap a record in an uncompressed gzip member so embedded members appear verbatim."""
        return zlib.compress(record, level=0, wbits=31)

    # The record embedded in the second payload ends at the same offset as its enclosing record.
    payloads = [
        FORGED_RECORD * 30,
        FORGED_RECORD[:-4],
        b"",
        b"WARC/1.0\r\n" * 9,
        wrap_in_gzip(FORGED_RECORD) * 3,
    ] * 3
    records = [
        encode_record({"WARC-Type": "resource"}, payload, False) for payload in payloads
    ]
    (tmp_path / "a b.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(wrap_in_gzip, records)))
    (tmp_path / "empty.warc").touch()

    parsed_records = (
        read_archives(spark, str(tmp_path), split_bytes)
        .orderBy("path", "offset")
        .collect()
    )

    assert [record.payload for record in parsed_records] == payloads * 2


def test_truncated_record_raises_if_strict_else_returns_valid_prefix(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        FORGED_RECORD + FORGED_RECORD[:-9] + FORGED_RECORD
    )

    with pytest.raises(
        ValueError, match=f"no whole record at offset {len(FORGED_RECORD)}"
    ):
        read_archives(spark, str(tmp_path))
    assert sorted_column_values(
        read_archives(spark, str(tmp_path), strict=False), "offset"
    ) == [0]


def test_parses_folded_and_case_insensitive_headers():
    raw = b"WARC/1.0\r\nwarc-type: a\r\n\tb\r\nCONTENT-LENGTH:1\r\n\r\nx\r\n\r\n"

    record = decode_record(io.BytesIO(raw), 0, len(raw), compressed=False)

    assert record == ({"warc-type": "a b", "content-length": "1"}, b"x", len(raw))


def test_writes_each_page_once_with_task_retries_and_salted_hot_payload(
    spark, tmp_path, everything_is_large
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("injected loss of a task")

    pages = table(spark, "pages", ((n, "u", "same") for n in range(20)))

    write_archives(pages.mapInArrow(fail_first_attempt, pages.schema), str(tmp_path))

    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    assert sorted_column_values(resolved_df, "refers_to") == [None] + [19] * 19
