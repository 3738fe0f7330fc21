"""Feature hashing for the text classifiers. Each full text maps to (sorted buckets, counts)."""

import numpy as np

Counts = tuple[np.ndarray, np.ndarray]

NGRAM_BITS = 15
WORD_BITS = 22

_NGRAM_ORDERS = 3
_STEM_LENGTHS = (4, 5, 6)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 2**64))
_SPACE = ord(" ")
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)


def ngram_counts(text: str) -> Counts:
    """Count hashed character n-grams of length one to three."""
    code_points = _normalized_code_points(text)
    hashes = [code_points * _MULTIPLIER]
    for order in range(1, _NGRAM_ORDERS):
        hashes.append((hashes[-1][:-1] + code_points[order:]) * _MULTIPLIER)
    return _count_hash_buckets(np.concatenate(hashes), NGRAM_BITS)


def word_counts(text: str) -> Counts:
    """Count hashed words and their prefix stems, which let inflected forms share weights."""
    code_points = _normalized_code_points(text)
    boundaries = np.flatnonzero(np.diff(code_points == _SPACE))
    starts, ends = boundaries[::2], boundaries[1::2]
    # Prefix sums of a polynomial hash give the hash of any substring in constant time.
    prefix_sums = np.cumsum(
        code_points * np.cumprod(np.full(len(code_points), _MULTIPLIER))
    )
    inverse_powers = np.cumprod(np.full(len(code_points), _INVERSE))
    hashes = [(prefix_sums[ends + 1] - prefix_sums[starts]) * inverse_powers[starts]]
    for length in _STEM_LENGTHS:
        stem_starts = starts[ends - starts >= length]
        hashes.append(
            (prefix_sums[stem_starts + length] - prefix_sums[stem_starts])
            * inverse_powers[stem_starts]
        )
    return _count_hash_buckets(np.concatenate(hashes), WORD_BITS)


def _normalized_code_points(text: str) -> np.ndarray:
    """Return lowercase code points, space-padded and with ASCII non-letters replaced by spaces."""
    normalized = f" {text.lower()} ".encode().translate(_LETTERS_ONLY_TABLE).decode()
    return np.frombuffer(normalized.encode("utf-32-le"), "<u4").astype(np.uint64)


def _count_hash_buckets(hashes: np.ndarray, bits: int) -> Counts:
    return np.unique(
        (hashes >> np.uint64(64 - bits)).astype(np.int32), return_counts=True
    )
