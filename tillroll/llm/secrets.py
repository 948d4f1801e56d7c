"""Finding credentials in text.

Three patterns report by their look alone: assignments to telling names, cloud access keys and
long hex strings. Other candidates are reported only when their structure holds up: base64 and hex
strings are decoded and must parse as a private key (nested DER lengths that fill the content
exactly, or the length-prefixed OpenSSH layout), and dotted strings must have a signed token's JSON
header. Keys may be wrapped over lines, and the line breaks and signs may be escaped as in JSON.
"""

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The kinds of finding; spans that start together are listed in this order.
KINDS = ["assign", "access", "hex", "pem", "key", "jwt"]

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Characters that JSON and environment files may write with backslashes: line breaks, and / + =.
BREAK = r"\\++(?:[nrt]|u000[ADad]|\r?\n)"
SIGN = r"\\++(?:/|u002[BFbf])"
PAD = r"(?:=|\\++u003[Dd])"
ESCAPED = re.compile(rf"{BREAK}|{SIGN}|\\++u003[Dd]")
PEM = re.compile(rf"-----BEGIN ([A-Z ]{{0,20}}PRIVATE KEY)-----((?:[A-Za-z0-9+/\s]++|{BREAK}|{SIGN}|{PAD})++)-----END \1-----", re.ASCII)
#: The first line of what may be a key: DER sequences and OpenSSH keys start with these letters.
ENCODED = re.compile(rf"(?:(?<![A-Za-z0-9+/_-])|(?<=\\[nrt]))(?=M[A-P]|b3Bl)(?:[A-Za-z0-9+/_-]|{SIGN}){{40,}}+")
NEXT_LINE = re.compile(rf"(?:\s|{BREAK})++((?:[A-Za-z0-9+/_-]++|{SIGN})++)", re.ASCII)
PADDING = re.compile(rf"{PAD}{{0,2}}")
DOTTED = re.compile(r"(?<![A-Za-z0-9_-])(ey[A-Za-z0-9_-]{10,})\.([A-Za-z0-9_-]{2,})\.([A-Za-z0-9_-]*)")

SEQUENCE, INTEGER, OCTETS = 0x30, 0x02, 0x04
#: Object identifiers of password-based encryption: PKCS#5 and PKCS#12.
ENCRYPTIONS = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))


def _plain(text: str) -> str:
    """Text without white space and with escaped characters resolved."""
    if "\\" in text:
        text = ESCAPED.sub(lambda m: chr(int(m[0][-4:], 16)) if "u" in m[0] else "/" if m[0][-1] == "/" else "", text)
    return "".join(text.split())


def _decoded(text: str) -> bytes:
    """Bytes of a base64 string in either alphabet, padded or not; empty if it is none."""
    text = _plain(text).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def _items(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) items of a DER body; None unless their lengths fill it exactly."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size > 0x80:
            width = size - 0x80
            if width > 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at : at + width]), at + width
        elif size == 0x80:
            return None
        if at + size > len(data):
            return None
        found.append((tag, data[at : at + size]))
        at += size
    return found


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key: PKCS#1, PKCS#8 (encrypted or not), SEC 1 or OpenSSH."""
    if data.startswith(b"openssh-key-v1\0"):
        at, fields = 15, 0
        while at + 4 <= len(data) and fields < 3:  # cipher, key derivation and its options
            at += 4 + int.from_bytes(data[at : at + 4])
            fields += 1
        return fields == 3 and at + 4 <= len(data)
    outer = _items(data) if data[:1] == b"\x30" else None
    inner = _items(outer[0][1]) if outer and len(outer) == 1 else None
    if inner and [tag for tag, _ in inner] == [SEQUENCE, OCTETS]:
        algorithm = _items(inner[0][1])
        return bool(algorithm) and algorithm[0][0] == 0x06 and algorithm[0][1].startswith(ENCRYPTIONS)
    if not inner or inner[0][0] != INTEGER or len(inner[0][1]) != 1:
        return False
    tags = [tag for tag, _ in inner]
    if len(tags) >= 9 and set(tags[:9]) == {INTEGER}:
        return True
    if tags[1:3] == [SEQUENCE, OCTETS]:
        algorithm = _items(inner[1][1])
        return bool(algorithm) and algorithm[0][0] == 0x06
    return tags[1:2] == [OCTETS] and len(inner[1][1]) >= 16


class _Body:
    """The bytes of a base64 string from a place on, of which only what is asked for is decoded."""

    def __init__(self, text: str, start: int):
        self.text, self.start = text, start

    def __len__(self) -> int:
        return (len(self.text) - self.start) * 3 // 4

    def __getitem__(self, part: slice) -> bytes:
        first, last = part.start or 0, min(part.stop, len(self))
        at = first // 3 * 4
        data = _decoded(self.text[self.start + at : self.start + -(-last // 3) * 4])
        return data[first - first // 3 * 3 : last - first // 3 * 3]


def _claimed_size(data: _Body) -> int:
    """The size in bytes that the first fields of a private key state; 0 if ``data`` starts none."""
    if data[:15] == b"openssh-key-v1\0":
        at, fields = 15, 3  # cipher, key derivation and its options; then the public keys and the private part
        for counted in (False, True):
            while fields:
                if at + 4 > len(data):
                    return 0
                at, fields = at + 4 + int.from_bytes(data[at : at + 4]), fields - 1
            if not counted:
                at, fields = at + 4, int.from_bytes(data[at : at + 4]) + 1
        return at
    head = data[:8]
    width = max(0, head[1] - 0x80) if head[:1] == b"\x30" and len(head) == 8 else 9
    if width > 4 or head[2 + width : 4 + width] != bytes([INTEGER, 1]) and head[2 + width] != SEQUENCE:
        return 0
    return 2 + width + (int.from_bytes(head[2 : 2 + width]) if width else head[1])


class _Lines:
    """Lines of base64 that follow each other, read once however many keys may start in them."""

    def __init__(self, text: str, line: re.Match):
        parts, at = [_plain(line[0])], line.end()
        self.offsets = {line.start(): 0}
        self.ends = {len(parts[0]): at}  # where the text is after so many characters of the body
        length = len(parts[0])
        while m := NEXT_LINE.match(text, at):
            self.offsets[m.start(1)] = length
            parts.append(_plain(m[1]))
            length, at = length + len(parts[-1]), m.end()
            self.ends[length] = at
        self.body = "".join(parts)

    def key_end(self, start: int) -> int:
        """Where the private key ends whose first line starts at ``start``; 0 if there is none."""
        offset = self.offsets[start]
        length = -(-_claimed_size(_Body(self.body, offset)) * 4 // 3)
        end = self.ends.get(offset + length, 0) if length else 0
        return end if end and is_private_key(_decoded(self.body[offset : offset + length])) else 0


def _keys(text: str) -> Iterator[tuple[str, int, int]]:
    """Private keys in bare base64, on one line or wrapped over several."""
    lines = None
    for line in ENCODED.finditer(text):
        if lines is None or line.start() not in lines.offsets:
            lines = _Lines(text, line)
        end = lines.key_end(line.start()) or (line.end() if is_private_key(_decoded(line[0])) else 0)
        if end:
            yield "key", line.start(), PADDING.match(text, end).end()


def is_token_header(text: str) -> bool:
    """Whether a base64url string is the JSON header of a signed token."""
    try:
        header = json.loads(_decoded(text))
    except ValueError:
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each finding, in code points, end exclusive, by start and then kind."""
    text = text or ""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    for m in HEX.finditer(text):
        found.append(("hex", *m.span()))
        if (m.end() - m.start()) % 2 == 0 and is_private_key(bytes.fromhex(m[0])):
            found.append(("key", *m.span()))
    if "-----BEGIN" in text:
        found += [("pem", *m.span()) for m in PEM.finditer(text) if is_private_key(_decoded(m[2]))]
    found += _keys(text)
    found += [("jwt", *m.span()) for m in DOTTED.finditer(text) if is_token_header(m[1])]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def secrets(text: str) -> Column:
    """Column expression for :func:`find_secrets`: an array of (kind, start, end), empty for null."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)] for t in texts], dtype=object)

    return of(F.col(text))
