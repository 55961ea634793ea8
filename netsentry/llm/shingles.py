"""Word shingles as sorted 64-bit hashes, the same on every machine."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd

from netsentry.llm.quality_rules import window_hashes

TOKEN = re.compile(r"\w+")
WORDS = 5


def shingle_set(text: str | None, size: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words, ignoring case and punctuation.

    A shorter text is one shingle of all its words; a text without words has none.
    """
    words = TOKEN.findall(text.lower()) if isinstance(text, str) else []
    if not words:
        return np.empty(0, np.uint64)
    codes = pd.util.hash_array(np.array(words, dtype=object))
    return np.unique(window_hashes(codes, min(size, len(words))))
