"""Build metadata (WAT) and plain-text (WET) derivatives from WARC records."""

import json
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.html_text import parse_page
from tillhouse.llm.spans import to_object_array
from tillhouse.llm.warc_format import (
    RECORD_END,
    Message,
    digest_matches,
    compute_digest,
    format_record,
    parse_record,
    decode_payload,
    split_records,
)
from tillhouse.llm.workers import BATCH_BYTES, limit_arrow_batch_size

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_RECORD_SCHEMA = pa.schema({"file": pa.string(), "record": pa.binary()})
_DERIVATIVE_SCHEMA = pa.schema(
    {
        "warc_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "block_digest": pa.string(),
        "source_block_digest": pa.string(),
        "source_payload_digest": pa.string(),
        "source_intact": pa.bool_(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build ``metadata`` and ``conversion`` rows for each response in the binary ``record`` column.

    The output ``record`` is a complete WARC record. The metadata block is JSON containing all WARC
    and HTTP headers of the response, plus the page's title, meta tags and links. The conversion
    block is the visible text; responses that are neither HTML nor text have no conversion. Both
    reference the response by ID, URI and date, and the conversion also references the metadata.
    Their IDs are derived from the response ID, so task retries write identical bytes and duplicate
    input rows produce duplicate output rows.

    The response's digests are carried over, and ``source_intact`` indicates whether they match its
    bytes, or is null if it declares none. A response without an ID gets one from its content hash.
    If the payload cannot be decoded, only the metadata row is emitted, with ``problem`` set. Null
    or malformed records pass through unchanged, with ``problem`` set and a null type. Other record
    types and other input columns are dropped. No shuffle is required.
    """

    def derive_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_records = (
            raw_record
            for batch in batches
            for raw_record in to_object_array(batch["record"])
        )
        return _to_record_batches(
            (
                row
                for raw_record in raw_records
                for row in _build_derivative_rows(raw_record)
            ),
            _DERIVATIVE_SCHEMA,
        )

    limit_arrow_batch_size(records.sparkSession)
    raw_records = records.select(F.col("record").cast("binary").alias("record"))
    return raw_records.mapInArrow(
        derive_partition, from_arrow_schema(_DERIVATIVE_SCHEMA)
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files under ``path`` into one row per ``record``, with its ``file``.

    Each task holds one file in memory at a time. Spark requires its stored size to be under 2 GB.
    """

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(
                to_object_array(batch["path"]), to_object_array(batch["content"])
            ):
                rows = (
                    {"file": file_path, "record": raw_record}
                    for raw_record in split_records(content)
                )
                yield from _to_record_batches(rows, _RECORD_SCHEMA)

    limit_arrow_batch_size(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_files, from_arrow_schema(_RECORD_SCHEMA))


def write_derivatives(derivatives: DataFrame, path: str) -> None:
    """Write gzipped WARC files to a new ``path``, partitioned by ``warc_type``."""
    # The text writer passes arbitrary bytes through and restores each record terminator via lineSep.
    unterminated = F.expr(
        f"string(substring(record, 1, length(record) - {len(RECORD_END)}))"
    )
    output_df = derivatives.where("warc_type IS NOT NULL").select(
        "warc_type", unterminated.alias("record")
    )
    output_df.write.partitionBy("warc_type").text(
        path, compression="gzip", lineSep=RECORD_END.decode()
    )


def _build_derivative_rows(raw_record: bytes | None) -> list[dict]:
    try:
        source = parse_record(raw_record or b"")
    except ValueError as error:
        return [{"problem": str(error), "record": raw_record}]
    if source["WARC-Type"].lower() != "response":
        return []

    response = _parse_http_response(source)
    text = None
    html_metadata = None
    error_message = None
    media_type = response["Content-Type"].partition(";")[0].strip().lower()
    try:
        if media_type in _HTML_TYPES or (
            not media_type and response.body.lstrip()[:1] == b"<"
        ):
            text, html_metadata = parse_page(decode_payload(response))
        elif media_type.startswith("text/"):
            text = decode_payload(response)
    except ValueError as error:
        error_message = str(error)

    source_metadata = _source_metadata(source, response, raw_record) | {
        "problem": error_message
    }
    envelope = _build_envelope_json(
        source, response, source_metadata["source_payload_digest"], html_metadata
    )
    rows = [
        _build_derivative_row("metadata", "application/json", envelope, source_metadata)
    ]
    if text is not None:
        text_media_type = "text/plain; charset=utf-8"
        rows.append(
            _build_derivative_row(
                "conversion",
                text_media_type,
                text,
                source_metadata,
                rows[0]["record_id"],
            )
        )
    return rows


def _parse_http_response(source: Message) -> Message:
    """Parse the HTTP response in a record's block. A non-HTTP block is treated as the payload."""
    if source.body.startswith(b"HTTP/"):
        return Message(source.body)
    return Message(
        f"\nContent-Type: {source['Content-Type']}\n\n".encode() + source.body
    )


def _source_metadata(source: Message, response: Message, raw_record: bytes) -> dict:
    """Return the column values shared by all derivatives of a response."""
    block_digest = source["WARC-Block-Digest"]
    payload_digest = source["WARC-Payload-Digest"]
    digest_checks = {
        digest_matches(block_digest, source.body),
        digest_matches(payload_digest, response.body),
    } - {None}
    return {
        "refers_to": source["WARC-Record-ID"]
        or _make_record_id(compute_digest(raw_record)),
        "target_uri": source["WARC-Target-URI"] or None,
        "date": source["WARC-Date"] or None,
        "source_block_digest": block_digest or compute_digest(source.body),
        "source_payload_digest": payload_digest or compute_digest(response.body),
        "source_intact": all(digest_checks) if digest_checks else None,
    }


def _build_envelope_json(
    source: Message, response: Message, payload_digest: str, html_metadata: dict | None
) -> str:
    status_line = zip(
        ("Version", "Status", "Reason"), response.first_line.split(maxsplit=2)
    )
    response_metadata = {
        "Response-Message": dict(status_line),
        "Headers": response.fields,
        "Entity-Length": len(response.body),
        "Entity-Digest": payload_digest,
    }
    if html_metadata:
        response_metadata["HTML-Metadata"] = html_metadata
    envelope = {
        "Format": source.first_line,
        "WARC-Header-Metadata": source.fields,
        "Payload-Metadata": {"HTTP-Response-Metadata": response_metadata},
    }
    return json.dumps({"Envelope": envelope})


def _build_derivative_row(
    warc_type: str,
    media_type: str,
    content: str,
    source_metadata: dict,
    metadata_record_id: str = "",
) -> dict:
    block = content.encode(errors="replace")
    record_id, block_digest = _make_record_id(
        f"{source_metadata['refers_to']}#{warc_type}"
    ), compute_digest(block)
    headers = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": source_metadata["date"],
        "WARC-Target-URI": source_metadata["target_uri"],
        "WARC-Refers-To": source_metadata["refers_to"],
        "WARC-Metadata-Record-ID": metadata_record_id,
        "WARC-Source-Block-Digest": source_metadata["source_block_digest"],
        "WARC-Source-Payload-Digest": source_metadata["source_payload_digest"],
        "WARC-Block-Digest": block_digest,
        "Content-Type": media_type,
    }
    record_metadata = {
        "warc_type": warc_type,
        "record_id": record_id,
        "block_digest": block_digest,
    }
    return source_metadata | record_metadata | {"record": format_record(headers, block)}


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, size_bytes = [], 0
    for row in rows:
        batch.append(row)
        # A fixed per-row overhead caps the batch's row count even when the records are empty.
        size_bytes += len(row["record"] or b"") + 256
        if size_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, size_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)
