"""Read WARC archives and derive metadata (WAT) and plain-text (WET) records.

A derived record references its source response in `WARC-Refers-To` and copies its target URI and
date. Record IDs are derived from the response ID, so task retries produce identical output.
"""

import json
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm import warc_format
from panelwise.llm.frames import (
    BATCH_BYTES,
    expand,
    repartition_small_input,
    text_bytes,
)
from panelwise.llm.markup import Page, parse_page
from panelwise.llm.warc_format import Message
from panelwise.sources.storage import staged

HTML_TYPES = ("text/html", "application/xhtml+xml", "")

_DERIVED_SCHEMA = (
    "record_type string, record_id string, refers_to string, target_uri string, "
    "source_digest string, digest_matches boolean, block_digest string, problem string, "
    "record binary"
)


class DerivedRecord(NamedTuple):
    """A derived `record` with its main headers and validation results for the source response.

    `source_digest` is the response's declared payload digest, or a computed one if it is missing.
    `digest_matches` is the result of verifying a declared digest. `problem` holds any parse error.
    """

    record_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    source_digest: str | None = None
    digest_matches: bool | None = None
    block_digest: str | None = None
    problem: str | None = None
    record: bytes | None = None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per record: `file`, `position` and `record`.

    `position` is zero-based. Each task loads a raw file (up to 2 GB) into memory and decompresses
    it one record at a time.
    """

    def split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, n_bytes = [], 0
                for position, record in enumerate(
                    warc_format.split_archive(content.as_py())
                ):
                    rows.append(
                        {"file": file_path, "position": position, "record": record}
                    )
                    if (n_bytes := n_bytes + len(record)) >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows)
                        rows, n_bytes = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(
        split_records, "file string, position long, record binary"
    )


def write_archives(derived_df: DataFrame, path: str) -> None:
    """Write records as gzipped archives to a new directory, partitioned by `record_type`."""
    # The text writer preserves raw bytes and appends a line feed, so strip each record's last one.
    line = F.substring("record", F.lit(1), F.length("record") - 1).cast("string")
    lines_df = derived_df.filter("record IS NOT NULL").select(
        "record_type", line.alias("line")
    )
    with staged(derived_df.sparkSession, path) as staging:
        lines_df.write.partitionBy("record_type").text(
            staging, compression="gzip", lineSep="\n"
        )


def build_derivatives(records_df: DataFrame) -> DataFrame:
    """Expand each response in the `record` column into `DerivedRecord` rows, without a shuffle.

    Every response produces a `metadata` record with all WARC and HTTP headers as JSON. Responses
    with readable HTML or plain text, even if empty, also produce a `conversion` record. Other
    record types are dropped. A null or malformed record produces one row with only `problem` set.
    Records are not deduplicated. Input columns that share a name with an output column are
    overwritten; all others are copied to each output row.
    """

    def derive_batch(batch: pa.Array):
        return [[derive_records(raw) for raw in batch.to_pylist()]]

    return expand(
        repartition_small_input(records_df),
        text_bytes("record"),
        _DERIVED_SCHEMA,
        lambda: derive_batch,
    )


def derive_records(raw: bytes) -> list[DerivedRecord]:
    """Return the `build_derivatives` output rows for a single WARC record."""
    try:
        source = warc_format.parse_record(raw)
    except ValueError as error:
        return [DerivedRecord(problem=str(error))]
    if source.get("WARC-Type", "").lower() != "response":
        return []
    if not (source.get("WARC-Record-ID") and source.get("WARC-Date")):
        return [DerivedRecord(problem="no WARC-Record-ID or WARC-Date")]

    response = None
    payload = source.body
    page = None
    parse_error = None
    try:
        response = Message.parse(source.body, "HTTP")
        payload = warc_format.dechunk_payload(response)
        page = _read_payload(response, payload)
    except ValueError as error:
        parse_error = str(error)

    declared_digest = source.get("WARC-Payload-Digest")
    digest_matches = warc_format.digest_matches(declared_digest, payload)
    if digest_matches is False and response:
        # Crawlers differ on whether the payload includes the chunk sizes.
        digest_matches = warc_format.digest_matches(declared_digest, response.body)
    base_row = DerivedRecord(
        refers_to=source.get("WARC-Record-ID"),
        target_uri=source.get("WARC-Target-URI"),
        source_digest=declared_digest or warc_format.digest(payload),
        digest_matches=digest_matches,
        problem=parse_error,
    )
    envelope = _build_metadata_json(
        source, response, len(payload), base_row.source_digest, page
    )
    rows = [_build_record(source, base_row, "metadata", "application/json", envelope)]
    if page:
        content_type = "text/plain; charset=utf-8"
        metadata_id = rows[0].record_id
        rows.append(
            _build_record(
                source, base_row, "conversion", content_type, page.text, metadata_id
            )
        )
    return rows


def _read_payload(response: Message, payload: bytes) -> Page | None:
    media_type = response.get("Content-Type", "").partition(";")[0].strip().lower()
    if media_type in HTML_TYPES:
        return parse_page(warc_format.decode_payload(response, payload))
    return (
        Page(warc_format.decode_payload(response, payload))
        if media_type == "text/plain"
        else None
    )


def _build_metadata_json(
    source: Message,
    response: Message | None,
    payload_size: int,
    digest: str,
    page: Page | None,
) -> str:
    """Build the JSON body of a metadata (WAT) record."""
    metadata = {"Entity-Length": payload_size, "Entity-Digest": digest}
    if response:
        status = dict(
            zip(["Version", "Status", "Reason"], response.first_line.split(None, 2))
        )
        metadata |= {"Response-Message": status, "Headers": _headers_to_dict(response)}
    if page:
        head = {"Title": page.title, "Language": page.language, "Metas": page.metas}
        metadata["HTML-Metadata"] = {"Head": head, "Links": page.links}
    envelope = {
        "Format": source.first_line,
        "WARC-Header-Metadata": _headers_to_dict(source),
        "Payload-Metadata": {"HTTP-Response-Metadata": metadata},
    }
    return json.dumps({"Envelope": envelope}, ensure_ascii=False, separators=(",", ":"))


def _headers_to_dict(message: Message) -> dict[str, str | list[str]]:
    """Map each header name to its value, or to a list of values if the header is repeated."""
    grouped = {}
    for name, value in message.headers:
        grouped.setdefault(name, []).append(value)
    return {
        name: values[0] if len(values) == 1 else values
        for name, values in grouped.items()
    }


def _build_record(
    source: Message,
    base_row: DerivedRecord,
    record_type: str,
    content_type: str,
    content: str,
    metadata_id: str | None = None,
) -> DerivedRecord:
    block = content.encode(errors="replace")
    record_id = (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{base_row.refers_to}#{record_type}').urn}>"
    )
    digest = warc_format.digest(block)
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": source.get("WARC-Date"),
        "WARC-Target-URI": base_row.target_uri,
        "WARC-Refers-To": base_row.refers_to,
        "WARC-Refers-To-Payload-Digest": base_row.source_digest,
        "WARC-Metadata-ID": metadata_id,
        "WARC-Block-Digest": digest,
        "Content-Type": content_type,
    }
    record = warc_format.format_record(headers, block)
    return base_row._replace(
        record_type=record_type, record_id=record_id, block_digest=digest, record=record
    )
