"""Write pages to WARC archives with payload deduplication."""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.folder import Folder
from hourlake.llm.support.documents import fingerprint, null_to_empty
from hourlake.llm.support.storage import create_file
from hourlake.llm.warc.records import encode_record, payload_digest
from hourlake.operators.salting import key_totals, lookup_join
from hourlake.session import save_working_copy

# The standard WARC profile URI for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to the empty directory ``path``.

    The payload is the UTF-8 encoded HTML. Among pages sharing a payload of at least
    ``min_revisit_bytes``, the one with the largest id is written as a response and the rest as
    revisits. Each task writes one archive, which is fully overwritten on retry. Returns the
    ``path`` and ``record_count`` of each archive.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Null ids
    sort lowest. Rows that tie for the largest id are all written as responses.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.make()

    payload = null_to_empty("html").cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumn("fingerprint", fingerprint("payload"))
    dedup_candidates = pages.filter(F.length("payload") >= min_revisit_bytes)
    payload_stats = key_totals(
        dedup_candidates, ["fingerprint"], F.max("page_id").alias("response_id")
    )
    duplicates = save_working_copy(
        payload_stats.filter("key_rows > 1").drop("key_rows"), "shared-payloads"
    )
    records = lookup_join(pages, duplicates, ["fingerprint"], duplicates.count()).drop(
        "fingerprint"
    )

    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_archive, root=folder.root, date=date, compress=compress
    )
    manifest = records.mapInArrow(write_partition, "path string, record_count long")
    return save_working_copy(manifest, "archives")


def _write_archive(
    batches: Iterator[pa.RecordBatch], root: str, date: str, compress: bool
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    if (first_page := next(pages, None)) is None:
        return
    path = f"{root}/pages-{TaskContext.get().partitionId():06}.warc{'.gz' if compress else ''}"
    record_count = 0
    with create_file(path) as archive:
        for page in chain([first_page], pages):
            archive.write(encode_record(*_build_record(date, **page), compress))
            record_count += 1
    yield pa.record_batch({"path": [path], "record_count": [record_count]})


def _build_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    response_id: int | None,
) -> tuple[dict[str, object], bytes]:
    """Build the WARC header fields and content block for a page."""
    digest = payload_digest(payload)
    is_revisit = response_id not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_HEADER_CHARS.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(response_id, digest) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    return fields, _HTTP_HEADER_TEMPLATE % len(payload) + (
        b"" if is_revisit else payload
    )


def _record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic id, so a revisit can reference its response without reading it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"
