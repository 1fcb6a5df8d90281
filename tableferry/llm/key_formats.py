"""Detect private keys by their binary structure.

Each parser starts at an offset into decoded bytes and validates every nested length field.
Public keys and certificates have different structures and are not matched.
"""

from __future__ import annotations

import re
from typing import NamedTuple

_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30

# DER-encoded OID prefixes under 1.2.840.113549.1: PKCS #5 and #12 ciphers, and PKCS #7.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_PKCS7_OID_PREFIX = bytes.fromhex("2a864886f70d0107")

_OPENSSH_MAGIC = b"openssh-key-v1\0"
_OPENSSH_KEY_TYPE = re.compile(rb"(ssh|ecdsa|sk)-[!-~]+")

# OpenPGP (RFC 9580) algorithm ID -> (has a curve OID, number of multiprecision integers (MPIs) in
# the public key).
_OPENPGP_PUBLIC_PARTS = {
    1: (False, 2),
    2: (False, 2),
    3: (False, 2),
    16: (False, 3),
    17: (False, 4),
    19: (True, 1),
    22: (True, 1),
}
_OPENPGP_SECRET_KEY_TAG = 5
_OPENPGP_PROTECTIONS = (0, 253, 254, 255)

_MIN_SECRET_BYTES = 16


class KeyMatch(NamedTuple):
    kind: str
    end: int


class _MalformedKeyError(Exception):
    """Raised when the bytes do not match the expected key format."""


class _ByteReader:
    """A bounds-checked cursor over a byte range."""

    def __init__(self, data: bytes, offset: int, end: int):
        self.data, self.at, self.end = data, offset, end

    def __len__(self) -> int:
        return self.end - self.at

    def __bytes__(self) -> bytes:
        return self.data[self.at : self.end]

    def take(self, size: int) -> _ByteReader:
        _require(size <= len(self))
        self.at += size
        return _ByteReader(self.data, self.at - size, self.at)

    def number(self, size: int) -> int:
        return int.from_bytes(bytes(self.take(size)))

    def prefixed(self, prefix_size: int) -> _ByteReader:
        """Read a field with a length prefix of `prefix_size` bytes."""
        return self.take(self.number(prefix_size))

    def der_element(self) -> tuple[int, _ByteReader]:
        tag, length = self.number(1), self.number(1)
        _require(length < 0x80 or 0x81 <= length <= 0x84)
        return tag, self.take(length) if length < 0x80 else self.prefixed(length - 0x80)


def identify_key(data: bytes, start: int = 0) -> KeyMatch | None:
    """Return the kind and end offset of the complete private key at `start`, or None."""
    for parse in (_read_der, _read_openssh, _read_openpgp):
        reader = _ByteReader(data, start, len(data))
        try:
            return KeyMatch(parse(reader), reader.at)
        except _MalformedKeyError:
            continue
    return None


def _read_der(reader: _ByteReader) -> str:
    """Parse a PKCS #1, #8 or #12, SEC 1 or OpenSSL DSA key and return its kind."""
    tag, content = reader.der_element()
    _require(tag == _SEQUENCE)
    tags, fields = [], []
    while content:
        _require(len(fields) < 10)
        tag, field = content.der_element()
        tags.append(tag)
        fields.append(field)
    _require(len(fields) > 1)

    if tags == [_SEQUENCE, _OCTETS]:
        _require(_leading_object_id(fields[0]).startswith(_PBE_OID_PREFIXES))
        return "encrypted_key"
    _require(tags[0] == _INTEGER and len(fields[0]) == 1)
    version = fields[0].number(1)
    if (
        version <= 1
        and tags[:9] == [_INTEGER] * 9
        and len(fields[3]) >= _MIN_SECRET_BYTES
    ):
        return "rsa_key"
    if version == 0 and tags == [_INTEGER] * 6 and len(fields[5]) >= _MIN_SECRET_BYTES:
        return "dsa_key"
    if version == 1 and tags[1] == _OCTETS and set(tags[2:]) <= {0xA0, 0xA1}:
        _require(len(fields[1]) >= _MIN_SECRET_BYTES)
        return "ec_key"
    if (
        version <= 1
        and tags[1:3] == [_SEQUENCE, _OCTETS]
        and _leading_object_id(fields[1])
    ):
        # For any algorithm, the key is a single nested DER element that fills the OCTET STRING.
        _, private_key = fields[2].der_element()
        _require(len(private_key) >= _MIN_SECRET_BYTES and not fields[2])
        return "pkcs8_key"
    _require(version == 3 and tags[1] == _SEQUENCE)
    _require(_leading_object_id(fields[1]).startswith(_PKCS7_OID_PREFIX))
    return "pkcs12_store"


def _leading_object_id(sequence: _ByteReader) -> bytes:
    tag, content = sequence.der_element()
    _require(tag == _OBJECT_ID)
    return bytes(content)


def _read_openssh(reader: _ByteReader) -> str:
    _require(bytes(reader.take(len(_OPENSSH_MAGIC))) == _OPENSSH_MAGIC)
    cipher, _kdf_name, _kdf_options = (reader.prefixed(4) for _ in range(3))
    n_keys = reader.number(4)
    _require(n_keys > 0)
    for _ in range(n_keys):
        _require(_OPENSSH_KEY_TYPE.fullmatch(bytes(reader.prefixed(4).prefixed(4))))
    private_section = reader.prefixed(4)
    _require(len(private_section) % 8 == 0)
    # An unencrypted private section starts with two identical check integers.
    _require(
        bytes(cipher) != b"none"
        or private_section.number(4) == private_section.number(4)
    )
    if bytes(cipher).endswith(b"@openssh.com"):
        _authentication_tag = reader.take(16)
    return "openssh_key"


def _read_openpgp(reader: _ByteReader) -> str:
    """Parse a version 4 secret key packet and any trailing user IDs, signatures and subkeys."""
    tag, packet = _read_openpgp_packet(reader)
    _require(tag == _OPENPGP_SECRET_KEY_TAG and packet.number(1) == 4)
    _created_at = packet.number(4)
    algorithm = packet.number(1)
    _require(algorithm in _OPENPGP_PUBLIC_PARTS)
    has_curve_oid, n_mpis = _OPENPGP_PUBLIC_PARTS[algorithm]
    if has_curve_oid:
        packet.prefixed(1)
    for _ in range(n_mpis):
        bits = packet.number(2)
        _require(bits > 0 and packet.number((bits + 7) // 8).bit_length() == bits)
    _require(
        packet.number(1) in _OPENPGP_PROTECTIONS and len(packet) >= _MIN_SECRET_BYTES
    )

    while True:
        end = reader.at
        try:
            _read_openpgp_packet(reader)
        except _MalformedKeyError:
            reader.at = end
            return "openpgp_key"


def _read_openpgp_packet(reader: _ByteReader) -> tuple[int, _ByteReader]:
    header_byte = reader.number(1)
    _require(header_byte & 0x80)
    if not header_byte & 0x40:
        return header_byte >> 2 & 0x0F, reader.prefixed(1 << (header_byte & 0x03))
    length = reader.number(1)
    _require(length < 224 or length == 255)
    if length == 255:
        length = reader.number(4)
    elif length >= 192:
        length = (length - 192 << 8) + reader.number(1) + 192
    return header_byte & 0x3F, reader.take(length)


def _require(condition: object) -> None:
    if not condition:
        raise _MalformedKeyError
