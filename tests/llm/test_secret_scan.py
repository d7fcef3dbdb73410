"""Test secret patterns and structural validation. All credentials and keys here are fake."""

import base64
import hashlib
import json
import random
import textwrap

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelscore.llm import queries
from panelscore.llm.secret_scan import BASE_KINDS, find_secrets
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted,
)

pytestmark = pytest.mark.together

random_bytes = random.Random(0).randbytes


def encode_der(tag, *contents):
    content = b"".join(contents)
    size = len(content).to_bytes(2, "big")
    return bytes([tag]) + (size[1:] if len(content) < 128 else b"\x82" + size) + content


def b64(data):
    return base64.b64encode(data).decode()


def b64_wrapped(data, newline="\n", width=64):
    return newline.join(textwrap.wrap(b64(data), width))


def make_jwt(algorithm, signature_bytes):
    parts = (
        json.dumps({"alg": algorithm}).encode(),
        b'{"sub":"1"}',
        random_bytes(signature_bytes),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_length_prefixed(*fields):
    return b"".join(len(field).to_bytes(4, "big") + field for field in fields)


ALGORITHM = encode_der(0x30, encode_der(0x06, b"\x2b\x65\x70"))
RSA_KEY = encode_der(
    0x30,
    encode_der(0x02, b"\0"),
    *(encode_der(0x02, random_bytes(64)) for _ in range(8)),
)
PKCS8_KEY = encode_der(
    0x30,
    encode_der(0x02, b"\0"),
    ALGORITHM,
    encode_der(0x04, encode_der(0x04, random_bytes(32))),
)
EC_KEY = encode_der(
    0x30,
    encode_der(0x02, b"\1"),
    encode_der(0x04, random_bytes(32)),
    encode_der(0xA0, encode_der(0x06, random_bytes(8))),
)
ENCRYPTION_SCHEME = encode_der(
    0x30, encode_der(0x06, bytes.fromhex("2a864886f70d01050d"))
)
ENCRYPTED_KEY = encode_der(0x30, ENCRYPTION_SCHEME, encode_der(0x04, random_bytes(200)))
PUBLIC_KEY = encode_der(0x30, ALGORITHM, encode_der(0x03, random_bytes(33)))
OPENSSH_HEADER = (
    b"openssh-key-v1\0" + encode_length_prefixed(b"none", b"none", b"") + b"\0\0\0\1"
)
OPENSSH_HEADER += encode_length_prefixed(random_bytes(51), random_bytes(144))


def collect_secrets(spark, texts):
    spans_by_doc = dict(
        find_secrets(documents(spark, list(enumerate(texts)))).collect()
    )
    return [
        [(kind, text[start:end]) for kind, start, end in spans_by_doc[doc_id]]
        for doc_id, text in enumerate(texts)
    ]


def test_pattern_boundary_cases(spark):
    access_key = "AKIA" + "Z7" * 8
    hex_digits = "0f" * 12
    cases = {
        "🙂 PassWord\" : 'abc-12 x": [("assign", "PassWord\" : 'abc-12")],
        "apikey=short api_key\t=abcdefg toKen=abcdefg": [],
        "secret=token :abcdefg": [],
        f"{access_key} {access_key[:-1]}": [("access", access_key)],
        f"x{hex_digits}x {hex_digits[1:]} {hex_digits.upper()}": [("hex", hex_digits)],
        f"token={hex_digits}": [("assign", f"token={hex_digits}"), ("hex", hex_digits)],
    }
    assert collect_secrets(spark, list(cases)) == list(cases.values())


def test_confirms_only_structurally_valid_secrets(spark):
    bodies = [b64_wrapped(key) for key in (RSA_KEY, PKCS8_KEY, EC_KEY, ENCRYPTED_KEY)]
    bodies += [
        b64_wrapped(OPENSSH_HEADER, "\r\n", 70),
        b64_wrapped(RSA_KEY, "\\n"),
        b64(RSA_KEY),
        PKCS8_KEY.hex().upper(),
    ]
    positives = [("private_key", body) for body in bodies]
    positives += [
        ("signed_token", make_jwt("HS256", 32)),
        ("signed_token", make_jwt("RS256", 256)),
    ]
    positives += [
        ("encoded_secret", b64(text.encode()))
        for text in ("the password=made-up", bodies[0])
    ]
    bad_length_key = RSA_KEY[:8] + b"\x41" + RSA_KEY[9:]
    negatives = [
        b64_wrapped(data)
        for data in (
            PUBLIC_KEY,
            RSA_KEY[:-40],
            bad_length_key,
            OPENSSH_HEADER[:99],
            random_bytes(300),
        )
    ]
    negatives += [
        make_jwt("HS256", 31),
        make_jwt("XX", 32),
        b64(b"an ordinary sentence"),
        "3" * 99,
    ]
    texts = [
        f"é -----\n{body}\n----- and so on"
        for body in [body for _, body in positives] + negatives
    ]
    actual = collect_secrets(spark, texts)
    confirmed = [
        [secret for secret in doc_secrets if secret[0] not in BASE_KINDS]
        for doc_secrets in actual
    ]
    assert confirmed == [[secret] for secret in positives] + [[]] * len(negatives)


def test_detects_private_key_in_json_string(spark):
    text = json.dumps(
        {"key": f"-----BEGIN KEY-----\n{b64_wrapped(RSA_KEY)}\n-----END KEY-----\n"}
    )
    assert collect_secrets(spark, [text]) == [
        [("private_key", b64_wrapped(RSA_KEY, "\\n"))]
    ]


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(1, 50_000) + " passwd: made-up"),
        (2, "A" * 300_000),
    ]
    actual = find_secrets(documents(spark, rows)).collect()
    assert len(actual) == len(rows)
    assert [tuple(row) for row in actual if row.secrets] == [
        (1, [("assign", 300_000, 300_015)])
    ]
    assert find_secrets(documents(spark, [])).count() == 0


def test_report_hashes_only_base_spans(spark, tmp_path):
    texts = [f"token={'ab' * 12} {make_jwt('HS256', 32)}", None]
    pq.write_table(
        pa.table({"doc_id": [1, 2], "text": texts}), tmp_path / "documents.parquet"
    )
    base_spans = "assign:0:30,hex:6:30"
    all_spans = f"{base_spans},signed_token:31:{len(texts[0])}"
    assert collect_sorted(queries.secret_spans(spark, str(tmp_path))) == [
        (1, 1, 0, 1, hashlib.sha256(base_spans.encode()).hexdigest(), all_spans),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
