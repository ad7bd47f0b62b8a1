"""Per-text statistics used by the quality filters."""

from __future__ import annotations

import numpy as np

from statcube.llm.texts import WHITE_SPACE, TextBatch, flag_duplicate_hashes

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3


def count_word_characters(batch: TextBatch) -> np.ndarray:
    """Count the code points in each text's words."""
    words = batch.words
    return np.bincount(words.owners, words.ends - words.starts, len(batch)).astype(
        np.int64
    )


def count_symbols(batch: TextBatch) -> np.ndarray:
    """Count occurrences of `SYMBOLS` characters in each text."""
    return np.array([sum(map(text.count, SYMBOLS)) for text in batch.texts])


def count_duplicate_lines(batch: TextBatch) -> np.ndarray:
    """Count non-blank lines, split on line feeds, that duplicate an earlier line in the text."""
    lines_per_text = (
        [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
        for text in batch.texts
    )
    return np.array([len(lines) - len(set(lines)) for lines in lines_per_text])


def count_repeated_words(batch: TextBatch) -> np.ndarray:
    """Count words covered by word trigrams repeated within a text, including first occurrences."""
    words = batch.words
    ngram_hashes, ngram_starts = words.grams(REPEAT_WINDOW)
    repeated_starts = ngram_starts[
        flag_duplicate_hashes(ngram_hashes, words.owners[ngram_starts])
    ]
    is_repeated = np.zeros(len(words.hashes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(words.owners[is_repeated], minlength=len(batch))
