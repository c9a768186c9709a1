"""Secret scans: patterns propose, and the structure of what they found confirms.

Base kinds are reported wherever their pattern matches and their length suffices: assignments
to password-like names (assign), access key ids (access) and long hexadecimal runs (hex).
Further kinds are reported only once decoded and parsed: signed tokens whose header is JSON
naming an algorithm (signed_token), and key material in base64 or hexadecimal whose nested
DER lengths, or OpenSSH field lengths, fill the decoded bytes exactly (key).

Texts are scanned whole, one at a time, inside Arrow batches. Positions count code points.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

BASE = ("assign", "access", "hex")
KINDS = (*BASE, "signed_token", "key")

NAMES = ("password", "passwd", "secret", "token", "api")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{64,}+")
SIGNED = re.compile(r"eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+")
BEFORE_DOT = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]++(?=\.)")
ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{40})(?:[A-Za-z0-9+/_-]{40,}+\r?\n(?!-----))*+(?:(?<=\n)[A-Za-z0-9+/_-]{1,64}(?![A-Za-z0-9+/_-])|[A-Za-z0-9+/_-]{40,}+)?+={0,2}")

FOUND = "array<struct<kind:string,start:int,stop:int>>"


def decoded(text: str) -> bytes:
    """The bytes of base64 text in either alphabet, line breaks allowed; empty if invalid."""
    plain = re.sub(r"[\r\n=]", "", text).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def signed_token(text: str) -> bool:
    """True if the first part decodes to a JSON object that names a signing algorithm."""
    try:
        header = json.loads(decoded(text.split(".", 1)[0]))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _der_items(data: bytes, at: int, end: int) -> list[tuple[int, int, int]] | None:
    """(tag, start, stop) of the values that fill data[at:end] exactly, or None."""
    items = []
    while at < end:
        if at + 2 > end:
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 0x80:
            n = length & 0x7F
            if not 1 <= n <= 4 or at + n > end:
                return None
            length, at = int.from_bytes(data[at : at + n], "big"), at + n
        if at + length > end:
            return None
        items.append((tag, at, at + length))
        at += length
    return items


def key_material(data: bytes) -> bool:
    """True for DER keys (a sequence whose nested lengths add up and that holds a number and
    a further number, sequence or string) and for OpenSSH keys (a name and length-led fields)."""
    if data.startswith(b"openssh-key-v1\0"):
        return True
    if data[:4] in (b"\0\0\0\x07", b"\0\0\0\x0b", b"\0\0\0\x13") and data[4:8] in (b"ssh-", b"ecds"):
        at = 0
        while at + 4 <= len(data):
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at == len(data)
    outer = _der_items(data, 0, len(data))
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = _der_items(data, *outer[0][1:])
    return bool(inner) and len(inner) >= 2 and {t for t, _, _ in inner} <= {0x02, 0x03, 0x04, 0x30, 0xA0, 0xA1} and inner[0][0] in (0x02, 0x30)


def _ends(data: bytes, size: int) -> list[int]:
    """Where a key that starts `data` may end, the farthest first, among `size` bytes in all."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for skipped in (0, 0, 0, 4, 0):  # cipher, key derivation and its options; after the number of keys, both keys
            at += skipped
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return [at, size] if at <= size else [size]
    if data[:1] == b"\x30" and len(data) > 1:
        n = data[1] & 0x7F if data[1] & 0x80 else 0
        end = 2 + n + (int.from_bytes(data[2 : 2 + n], "big") if n else data[1])
        return [end] if n <= 4 and end <= size else []
    ends, at = [], 0
    if data[:3] == b"\0\0\0" and data[4:8] in (b"ssh-", b"ecds"):
        while at + 4 <= len(data) and (at := at + 4 + int.from_bytes(data[at : at + 4], "big")) <= size:
            ends.append(at)
    return ends[::-1]


def encoded_keys(text: str) -> list[tuple[int, int]]:
    """(start, stop) of the keys in base64. A key starts a run of encoded lines or one of its
    lines, and ends with a line: its own lengths tell which, whatever the next line holds."""
    found = []
    for m in ENCODED.finditer(text):
        lines = [(m.start() + x.start(), m.start() + x.end()) for x in re.finditer(r"[^\r\n=]+", m[0])]
        plain = re.sub(r"[\r\n=]", "", m[0])
        stops, at = {}, 0  # places in `plain` where lines end, and the same places in the text
        for a, b in lines:
            at += b - a
            stops[at] = b
        if text[b : b + 1] == "=":
            stops[at] = m.end()
        at = after = 0
        for a, b in lines:
            if a >= after and plain[at] in "MAb":  # a DER sequence, a field length or the OpenSSH name
                head = decoded(plain[at : at + 24])
                if head.startswith(b"openssh-key-v1\0") or head[4:8] in (b"ssh-", b"ecds"):
                    head = decoded(plain[at : len(plain) - ((len(plain) - at) % 4 == 1)])  # one sign alone is no byte
                for end in _ends(head, (len(plain) - at) * 3 // 4):
                    stop = at + -(-end * 4 // 3)
                    if stop in stops and key_material(decoded(plain[at:stop])):
                        after = stops[stop]
                        found.append((a, after))
                        break
            at += b - a
    return found


def signed_tokens(text: str) -> list[tuple[int, int]]:
    """(start, stop) of the signed tokens. One starts at the first possible place of a run of its
    characters, so that a long run is tried once and not from each place in it."""
    found, after = [], 0
    for run in BEFORE_DOT.finditer(text):
        start = text.find("eyJ", max(run.start(), after), run.end())
        if start >= 0 and (m := SIGNED.match(text, start)):
            after = m.end()
            if signed_token(m[0]):
                found.append(m.span())
    return found


def scan(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, stop) of every secret in a text, in the order of their starts."""
    found: list[tuple[str, int, int]] = []
    low = text.lower()
    if any(name in low for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    # A run in lower case may be a key although capitals stand beside it.
    runs = {m.span() for pattern in (HEX, HEX_KEY) for m in pattern.finditer(text) if len(m[0]) >= 64 and len(m[0]) % 2 == 0}
    found += [("key", a, b) for a, b in runs if key_material(bytes.fromhex(text[a:b]))]
    if "eyJ" in text:
        found += [("signed_token", *span) for span in signed_tokens(text)]
    found += [("key", *span) for span in encoded_keys(text)]
    order = {kind: i for i, kind in enumerate(KINDS)}
    return sorted(found, key=lambda s: (s[1], order[s[0]], s[2]))


def _scan(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
    return pa.array([[dict(zip(("kind", "start", "stop"), s)) for s in scan(t.as_py())] for t in texts], kind)


def secrets(text: Column) -> Column:
    """All secrets of a text as (kind, start, stop); none for a null text."""
    return arrow_udf(_scan, FOUND)(F.coalesce(text, F.lit("")))


def joined(spans: Column) -> Column:
    """`kind:start:end`, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def digest(docs: DataFrame) -> DataFrame:
    """Counts per base kind, the hash of the base spans' positions, and all spans as text."""
    found = docs.select("doc_id", secrets(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in BASE], F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans")
    )
