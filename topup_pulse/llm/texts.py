"""Reading text columns inside Arrow tasks: null-safe, whole texts, a bounded amount at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Bytes of text that a task turns into numpy arrays at once; one longer text is handled alone.
SLICE_BYTES = 256 << 10


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null gives no bytes."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def text_slices(texts: list[bytes], size: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """``texts`` in consecutive groups of about ``size`` bytes, at least one text each."""
    group: list[bytes] = []
    held = 0
    for text in texts:
        if group and held + len(text) > size:
            yield group
            group, held = [], 0
        group.append(text)
        held += len(text)
    if group:
        yield group


def _word_bytes() -> bytes:
    table = bytearray(b" " * 128) + bytearray(range(128, 256))
    for byte in b"0123456789abcdefghijklmnopqrstuvwxyz":
        table[byte] = byte
    for byte in b"ABCDEFGHIJKLMNOPQRSTUVWXYZ":
        table[byte] = byte + 32
    return bytes(table)


#: Lower-cases A-Z, keeps digits, letters and every non-ASCII byte, and makes the rest spaces.
WORD_BYTES = _word_bytes()


def plain_words(text: bytes) -> list[bytes]:
    """The words of a text: runs of digits, ASCII letters (lower-cased) and non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


#: Lower-cases A-Z and makes each kind of ASCII white space a space.
SPACED_BYTES = bytes(range(9)) + b" " * 5 + bytes(range(14, 65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def word_lists(text: bytes, table: bytes = WORD_BYTES, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text translated by ``table``, about ``size`` bytes at a time and never cut."""
    held = b""
    for start in range(0, len(text), size):
        held += text[start : start + size].translate(table)
        end = held.rfind(b" ") + 1
        yield held[:end].split()
        held = held[end:]
    yield held.split()
