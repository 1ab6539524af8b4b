"""Words and word hashes shared by the text operators."""

from __future__ import annotations

import numpy as np
import xxhash


def words(text: str | None) -> list[bytes]:
    """The words of a text: A-Z lower-cased, split at ASCII white space; a null text has none."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that sums and products of hashes can serve as keys."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
