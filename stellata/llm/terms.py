"""Words made of letters and digits, in lower case: what is left of a text without its punctuation."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

# Letters beyond ASCII stay as they are; every other byte separates words.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The words of a text in UTF-8: A to Z lower-cased, split at all ASCII characters but letters and digits."""
    return text.translate(_PLAIN).split()


def utf8_texts(column: pa.Array) -> Iterator[bytes]:
    """Each text of a string column as UTF-8, one at a time; NULL is an empty text."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""
