"""Secret detection using regular expressions, with structural validation of encoded secrets.

Three regexes detect the base kinds ``assign``, ``access`` and ``hex``. In addition, every long run
of base64 or hex is decoded, and reported only if the bytes parse as one of the following:

- ``private_key``: a DER-encoded PKCS #1, PKCS #8, SEC 1 or DSA key, or an OpenSSH key, with
  consistent nested lengths. Certificates and public keys are also well formed, but are not secrets.
- ``signed_token``: a JSON Web Token (JWT) whose signature length matches its header's algorithm.
- ``encoded_secret``: text that itself contains an assignment, an access key or one of the above.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelscore.llm.batches import map_values
from panelscore.llm.documents import sanitize_text

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "private_key", "signed_token", "encoded_secret")

Span = tuple[str, int, int]

_SECRET_NAME = "(?i:password|passwd|secret|token|api_?key)"

# Maps each base kind to a regex that captures the secret and the minimum length of that capture.
_BASE_RULES = {
    "assign": (
        re.compile(_SECRET_NAME + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.A),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}

# Every kind of secret matches this pattern, so a fast DFA scan can skip texts that do not.
_PREFILTER_PATTERN = _SECRET_NAME + r"""["']? *[:=]|[A-Za-z0-9+/_-]{20}"""

# A match must not start at the "r" or "n" of an escaped line break.
_ENCODED_RUN = re.compile(r"(?!(?<=\\)[rn])[A-Za-z0-9+/_-]{20,}={0,2}")
_HEX_RUN = re.compile("(?:0x)?([0-9A-Fa-f]+)")
# Matches the next line of a wrapped block, after a literal or JSON-escaped line break.
_NEXT_LINE = re.compile(r"(?:\s|\\[rn]){1,80}([A-Za-z0-9+/_-]+={0,2})", re.A)
_JWT_PATTERN = re.compile(r"(?<![\w-])(?=([\w-]{12,})\.([\w-]*)\.([\w-]{20,}))", re.A)

# Valid signature lengths in bytes for each JOSE algorithm.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **{
        f"{rsa}{bits}": range(128, 2049)
        for rsa in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}

_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
# OID arcs 1.2.840.113549.1.5 and .12, which identify password-based encryption (PBE) schemes.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"


def find_secrets(
    docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Scan each row's full text and return a ``secrets`` array of ``(kind, start, end)`` spans.

    Offsets are zero-based code points, and the end is exclusive. A span covers an assignment's name
    and value, or an armoured key's body. Spans are sorted by start and then by ``KINDS`` order;
    spans of different kinds may overlap. Null or empty text has no spans. Duplicate rows are
    preserved, and empty input returns an empty DataFrame.
    """

    def scan_batch(texts: pa.Array) -> list[list[list[Span]]]:
        spans_by_row: list[list[Span]] = [[]] * len(texts)
        for row in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN)):
            spans = _find_secret_spans(texts[row].as_py())
            spans_by_row[row] = sorted(
                spans, key=lambda span: (span[1], KINDS.index(span[0]))
            )
        return [spans_by_row]

    output_schema = "secrets array<struct<kind: string, start: long, end: long>>"
    return map_values(docs, sanitize_text(text), scan_batch, output_schema, keep)


def _find_secret_spans(text: str) -> Iterator[Span]:
    for kind, (pattern, min_length) in _BASE_RULES.items():
        yield from (
            (kind, *m.span()) for m in pattern.finditer(text) if len(m[1]) >= min_length
        )
    for jwt_match in _JWT_PATTERN.finditer(text):
        if _is_signed_token(header=jwt_match[1], signature=jwt_match[3]):
            yield "signed_token", jwt_match.start(1), jwt_match.end(3)
    offset = 0
    while run_match := _ENCODED_RUN.search(text, offset):
        offset = run_match.end()
        if key_end := _find_private_key_end(text, run_match):
            offset = key_end
            yield "private_key", run_match.start(), key_end
        elif _contains_encoded_secret(run_match[0]):
            yield "encoded_secret", *run_match.span()


def _decode_run(encoded: str) -> bytes:
    if hex_match := _HEX_RUN.fullmatch(encoded):
        return bytes.fromhex(hex_match[1][: len(hex_match[1]) // 2 * 2])
    return _decode_base64(encoded)


def _decode_base64(encoded: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding."""
    encoded = encoded.replace("=", "")
    return base64.urlsafe_b64decode(
        (encoded[:-1] if len(encoded) % 4 == 1 else encoded) + "=="
    )


def _is_signed_token(header: str, signature: str) -> bool:
    try:
        valid_sizes = _SIGNATURE_BYTES[json.loads(_decode_base64(header))["alg"]]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
    return len(_decode_base64(signature)) in valid_sizes


def _contains_encoded_secret(encoded: str) -> bool:
    try:
        decoded = _decode_run(encoded).decode()
    except UnicodeDecodeError:
        return False
    return any(kind != "hex" for kind, _, _ in _find_secret_spans(decoded))


def _find_private_key_end(text: str, run_match: re.Match) -> int | None:
    """Read wrapped lines up to the declared length and return the end offset if they form a key."""
    lines, end = [run_match[0]], run_match.end()
    while (size := _min_key_size(data := _decode_run("".join(lines)))) > len(data):
        # Each byte is encoded as more than one character, so this never reads past the key.
        remaining = size - len(data)
        while remaining > 0:
            if not (line_match := _NEXT_LINE.match(text, end)):
                return None
            lines.append(line_match[1])
            end = line_match.end()
            remaining = remaining - len(line_match[1])
    if size and (data.startswith(_OPENSSH_MAGIC) or _is_der_private_key(data[:size])):
        return end
    return None


def _min_key_size(data: bytes) -> int:
    """Return the minimum size of a key starting with ``data``, or 0 if it is not a key prefix."""
    if data.startswith(_OPENSSH_MAGIC):
        offset = len(_OPENSSH_MAGIC)
        for field in ("cipher", "derivation", "options", "count", "public", "private"):
            value = int.from_bytes(data[offset : offset + 4], "big")
            offset = offset + 4
            if offset > len(data):
                break
            if value >= 2**16 or (field == "count" and value != 1):
                return 0
            offset += 0 if field == "count" else value
        return offset
    if data[0] != _SEQUENCE or data[1] > 0x82:
        return 0
    start, end = _der_content_bounds(data, 0)
    return end if data[start] in (_INTEGER, _SEQUENCE) else 0


def _der_content_bounds(data: bytes, offset: int) -> tuple[int, int]:
    """Return the start and end of the content of the DER element whose tag is at ``offset``."""
    size, start = data[offset + 1], offset + 2
    if size >= 0x80:
        start += size - 0x80
        size = int.from_bytes(data[offset + 2 : start], "big")
    return start, start + size


def _parse_der_elements(data: bytes) -> list[tuple[int, bytes | list]]:
    """Recursively parse DER into ``(tag, content)`` pairs. Elements must fill ``data`` exactly."""
    elements, offset = [], 0
    while offset < len(data):
        tag = data[offset]
        start, offset = _der_content_bounds(data, offset)
        if offset > len(data):
            raise ValueError("an element is longer than what holds it")
        content = data[start:offset]
        elements.append(
            (tag, _parse_der_elements(content) if tag & _CONSTRUCTED else content)
        )
    return elements


def _is_der_private_key(data: bytes) -> bool:
    try:
        [(_, fields)] = _parse_der_elements(data)
        tags, (first, *_) = zip(*fields, strict=True)
    except (ValueError, IndexError, RecursionError):
        return False
    if tags == (_SEQUENCE, _OCTETS):
        return any(
            tag == _OBJECT_ID and oid.startswith(_PBE_OID_PREFIXES)
            for tag, oid in first
        )
    if tags[0] != _INTEGER or first not in (b"\0", b"\1"):
        return False
    is_rsa_or_dsa = tags[:9] == (_INTEGER,) * 9 or tags == (_INTEGER,) * 6
    is_pkcs8 = tags[1:3] == (_SEQUENCE, _OCTETS)
    is_sec1 = first == b"\1" and tags[1:2] == (_OCTETS,)
    return is_rsa_or_dsa or is_pkcs8 or is_sec1
