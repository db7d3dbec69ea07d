"""Texts as sets of word shingles, each shingle a 64-bit hash.

A-Z are lower-cased, and words are what lies between ASCII white space. A text of fewer
words than a shingle is one shingle, a text without words has none.
"""

from __future__ import annotations

import numpy as np

#: Bytes that are hashed at once; a longer text is hashed in parts.
PART = 1 << 22

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_BASE = 0x9E3779B97F4A7C15  # odd, so powers of it can be undone modulo 2**64
_UNDO = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers (the finaliser of the splitmix64 generator)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def _words(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word."""
    letters = _FOLD[np.frombuffer(b" " + raw + b" ", np.uint8)]
    space = _SPACE[letters]
    start = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    end = np.flatnonzero(~space[:-1] & space[1:]) + 1
    total = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum((letters + np.uint64(1)) * _powers(_BASE, len(letters) - 1), out=total[1:])
    return mixed((total[end] - total[start]) * _powers(_UNDO, len(letters))[start]), start - 1


def _long_text(raw: bytes) -> np.ndarray:
    """Words of one text, hashed part by part; only a longer word makes a part longer."""
    found, at, space = [], 0, b" \t\n\v\f\r"
    while at < len(raw):
        end = at + PART
        while end < len(raw) and raw[end] not in space:
            end += 1
        found.append(_words(raw[at:end])[0])
        at = end
    return np.concatenate(found)


def _shingles(words: np.ndarray, width: int) -> np.ndarray:
    size = min(width, len(words))
    found = np.zeros(len(words) - size + 1 if size else 0, np.uint64)
    for k in range(size):
        found = mixed(found + words[k:len(words) - size + 1 + k] + np.uint64(size))
    found.sort()
    return found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Per text in UTF-8, the ascending hashes of its distinct shingles."""
    out, held, size = [], [], 0

    def finish():
        hashes, start = _words(b" ".join(held))
        bounds = np.searchsorted(start, np.cumsum([0] + [len(x) + 1 for x in held]))
        out.extend(_shingles(hashes[a:b], width) for a, b in zip(bounds, bounds[1:]))

    for text in texts:
        if held and size + len(text) > PART:
            finish()
            held, size = [], 0
        if len(text) > PART:
            out.append(_shingles(_long_text(text), width))
        else:
            held.append(text)
            size += len(text)
    if held:
        finish()
    return out


def set_number(tokens: np.ndarray) -> int | None:
    """One number for a set; two different sets share it with a chance of 1 in 2**64."""
    return int(mixed(mixed(tokens ^ np.uint64(_BASE)).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0]) if len(tokens) else None
