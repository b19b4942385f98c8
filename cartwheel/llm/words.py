"""Words of a text as hashes, computed with NumPy over whole texts inside Spark tasks."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SPACE = 0x20
#: Words separated by ASCII white space; case kept or A-Z lower-cased.
_SPACED = bytes(SPACE if b in b"\t\n\v\f\r" else b for b in range(256))
_SPACED_LOWER = LOWER.translate(_SPACED)
#: Words of ASCII digits and letters (lower-cased) and any character beyond ASCII.
_ALNUM_LOWER = bytes(b if b >= 0x80 or chr(b).isalnum() else SPACE for b in range(128)).translate(LOWER) + bytes(
    range(128, 256)
)
#: Bytes hashed at once; bounds the working memory for texts of any length.
_BLOCK = 1 << 16
_STEP = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def utf8(text: str | None) -> bytes:
    """The text as UTF-8; a null text is empty."""
    return text.encode("utf-8", "replace") if isinstance(text, str) else b""


def spaced(text: str | None) -> bytes:
    """The text with every ASCII white-space character as a space."""
    return utf8(text).translate(_SPACED)


def spaced_lower(text: str | None) -> bytes:
    """As spaced(), with A-Z lower-cased."""
    return utf8(text).translate(_SPACED_LOWER)


def alphanumeric_lower(text: str | None) -> bytes:
    """The lower-cased text with everything but letters, digits and non-ASCII characters as spaces."""
    return utf8(text).translate(_ALNUM_LOWER)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value's information over all its bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and their inverses."""
    both = []
    for base in (_STEP, pow(_STEP, -1, 2**64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of each space-separated word."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = np.frombuffer(data, np.uint8) != SPACE
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def _block_hashes(block: bytes) -> np.ndarray:
    starts, ends = word_spans(block)
    size = 1 << max(16, (len(block) + 1).bit_length())
    powers, inverse = _powers(size)
    sums = np.zeros(len(block) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[np.frombuffer(block, np.uint8)] * powers[: len(block)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each space-separated word, in order."""
    if len(data) <= _BLOCK:
        return _block_hashes(data)
    found, at = [], 0
    while at < len(data):
        end = at + _BLOCK
        if end < len(data):
            cut = data.rfind(b" ", at, end)
            cut = cut if cut > at else data.find(b" ", end)
            end = cut if cut >= 0 else len(data)
        found.append(_block_hashes(data[at:end]))
        at = end
    return np.concatenate(found)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words; shorter texts give one run of all their words."""
    if not len(words):
        return words
    size = min(size, len(words))
    last = len(words) - size + 1
    runs = words[:last]
    for k in range(1, size):
        runs = mix(runs * np.uint64(_STEP) + words[k : k + last])
    return runs + np.uint64(size * _STEP % 2**64)
