"""Brute-force reference implementation of periodic runs: checks every period at every position."""

import hashlib
from fractions import Fraction

import numpy as np


def reference_runs(
    words: list[str], min_words: int = 6, min_periods: int = 4
) -> list[tuple]:
    """Return the start, length and smallest period of each run, sorted by start and period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_periods + 1):
        edges = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        for start, end in edges.reshape(-1, 2)[np.diff(edges)[::2] >= period].tolist():
            if (length := end + period - start) >= max(min_words, min_periods * period):
                periods.setdefault((start, length), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda r: (r[0], r[2]),
    )


def reference_summary(doc_id: int | None, words: list[str]) -> tuple:
    """Return the expected `summarize_runs` row for a document with the given words."""
    runs, top_run = reference_runs(words), (None,) * 4
    if runs:
        start, length, period = min(
            runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])
        )
        top_run = start, length, period, 1000 * length // period
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed_text = " ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_runs, collapsed_text)
    ]
    return doc_id, len(runs), *top_run, *digests
