"""Parse and serialize WARC records (ISO 28500) and decode the HTTP responses they contain."""

import base64
import codecs
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa

# Content blocks and decompressed payloads above this size are reported as corrupt.
MAX_PAYLOAD_BYTES = 256 << 20

RECORD_END = b"\r\n\r\n"

# Max Content-Length digits to parse: larger than any real file, but still a valid seek offset.
_LENGTH_DIGITS = 18
_READ_BYTES = 1 << 16
_GZIP_MAGIC = b"\x1f\x8b"
_HEADER_END = re.compile(rb"\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.I)
# Maps HTTP content encodings to Arrow codec names. gzip and deflate are handled separately.
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Browsers decode these charsets as their supersets, and pages rely on that behavior.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
}


class Message:
    """A WARC record or HTTP response, parsed into its start line, header fields and body."""

    def __init__(self, data: bytes):
        header, *body = _HEADER_END.split(data, maxsplit=1)
        first_line, *lines = _HEADER_FOLD.sub(
            " ", header.decode(errors="replace")
        ).split("\n")
        self.first_line = first_line.strip()
        self.body = b"".join(body)
        self.fields: dict[str, str] = {}
        self._spelling: dict[str, str] = {}
        for name, colon, value in (line.partition(":") for line in lines):
            if colon:
                name = self._spelling.setdefault(name.lower(), name)
                value = value.strip()
                existing = self.fields.get(name)
                self.fields[name] = (
                    value if existing is None else f"{existing}, {value}"
                )

    def __getitem__(self, name: str) -> str:
        """Look up a header, ignoring case. Repeats are comma-joined; a missing header is empty."""
        return self.fields.get(self._spelling.get(name.lower()), "")


def parse_record(data: bytes) -> Message:
    """Parse a record, with its content block as the body. Raise ``ValueError`` if malformed."""
    record = Message(data)
    if not record.first_line.startswith("WARC/"):
        raise ValueError("not a WARC record")
    length = record["Content-Length"]
    if not length.isdecimal() or len(record.body) < int(length):
        raise ValueError("wrong Content-Length")
    record.body = record.body[: int(length)]
    return record


def format_record(fields: dict[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty header fields."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    return b"".join([header.encode(), block, RECORD_END])


def split_records(content: bytes) -> Iterator[bytes]:
    """Yield the records of a plain or gzip file, including malformed data for error reporting."""
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    header, length = [], 0
    try:
        for line in stream:
            if line.strip():
                header.append(line)
                name, _, value = line.partition(b":")
                if name.lower() == b"content-length" and value.strip().isdigit():
                    length = int(value.strip()[:_LENGTH_DIGITS])
            elif header:
                block = stream.read(min(length, MAX_PAYLOAD_BYTES))
                # Skip the rest of an oversized block so it is not parsed as more records.
                stream.seek(length - len(block), io.SEEK_CUR)
                yield b"".join(
                    [*header, line, block, RECORD_END if len(block) == length else b""]
                )
                header, length = [], 0
    except (EOFError, OSError, zlib.error):
        yield b"".join(header)
    else:
        if header:
            yield b"".join(header)


def compute_digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def digest_matches(declared_digest: str, data: bytes) -> bool | None:
    """Check a base32 or hex digest against ``data``. Return None for an unknown algorithm."""
    algorithm, _, expected = declared_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    if expected == actual.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def decode_payload(response: Message) -> str:
    """Undo the body's transfer and content encodings, then decode it with its declared charset."""
    body = response.body
    if "chunked" in response["Transfer-Encoding"].lower():
        body = b"".join(_iter_chunks(body))
    for encoding in reversed(
        response["Content-Encoding"].lower().replace(",", " ").split()
    ):
        body = _decompress(body, encoding)
    try:
        return body.decode(_detect_charset(response["Content-Type"], body), "replace")
    except (LookupError, UnicodeError):
        return body.decode("utf-8", "replace")


def _detect_charset(content_type: str, body: bytes) -> str:
    """Detect the charset from the BOM, the header or the page's own declaration, in that order."""
    for bom, charset in _BYTE_ORDER_MARKS.items():
        if body.startswith(bom):
            return charset
    match = _CHARSET.search(f"{content_type} {body[:1024].decode('latin-1')}")
    charset = codecs.lookup(match[1]).name if match else "utf-8"
    return _CHARSET_SUPERSETS.get(charset, charset)


def _iter_chunks(body: bytes) -> Iterator[bytes]:
    stream = io.BytesIO(body)
    while size_match := re.match(rb"[0-9a-fA-F]{1,8}\b", stream.readline()):
        if not int(size_match[0], 16):
            return
        yield stream.read(int(size_match[0], 16))
        stream.readline()
    raise ValueError("damaged chunked payload")


def _decompress(body: bytes, encoding: str) -> bytes:
    if encoding == "identity" or not body:
        return body
    try:
        if encoding in ("gzip", "x-gzip", "deflate"):
            return _inflate(body)
        if encoding in _ARROW_CODECS:
            return _read_bounded(
                pa.input_stream(pa.py_buffer(body), _ARROW_CODECS[encoding])
            )
    except (EOFError, OSError, zlib.error) as error:
        raise ValueError("damaged compressed payload") from error
    raise ValueError(f"unsupported content encoding {encoding}")


def _inflate(body: bytes) -> bytes:
    """Decompress gzip, zlib or raw deflate data. Some servers send deflate without a header."""
    has_header = body.startswith(_GZIP_MAGIC) or body[0] & 0x0F == zlib.DEFLATED
    decompressor = zlib.decompressobj(
        zlib.MAX_WBITS | 32 if has_header else -zlib.MAX_WBITS
    )
    payload = decompressor.decompress(body, MAX_PAYLOAD_BYTES)
    if not decompressor.eof:
        raise EOFError
    return payload


def _read_bounded(stream: pa.NativeFile) -> bytes:
    payload = bytearray()
    while chunk := stream.read(_READ_BYTES):
        payload += chunk
        if len(payload) > MAX_PAYLOAD_BYTES:
            raise EOFError
    return bytes(payload)
