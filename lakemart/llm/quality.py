"""Quality rules: how much of a text lies inside repeated passages.

Every text is measured by itself, so a corpus of any size is one pass without
a shuffle. Rolling hashes of several n-gram lengths find the n-grams that
occur twice or more; what counts is how many of the text's word characters
they cover. The longer the n-grams, the less they may cover, as long passages
hardly recur by chance. A text is rejected when it is too short, when repeated passages
or repeated lines cover too much of it, or when symbols crowd out its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.words import ngram_hashes, span_hashes, word_spans

MIN_WORDS = 50
WINDOW = 3  # words in the windows of the base rule
MAX_REPEAT_WORDS = 0.5
MAX_COVERAGE = {5: 0.35, 6: 0.345, 7: 0.34, 8: 0.335, 9: 0.3, 10: 0.25}  # by n-gram length, of the word characters
MAX_LINE_COVERAGE = 0.2  # of the word characters, inside repeats of earlier lines
MAX_SYMBOLS_PER_WORD = 0.1

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_SCHEMA = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
           "n_repeat_words": "long", "ngram_coverage": "double", "line_coverage": "double",
           "base_failed": "boolean", "kept": "boolean"}


def _repeated(hashes: np.ndarray) -> np.ndarray:
    """Positions whose hash occurs elsewhere too."""
    order = np.argsort(hashes, kind="stable")
    same = np.diff(hashes[order]) == 0
    return order[np.append(same, False) | np.insert(same, 0, False)]


def _covered(words: np.ndarray, n: int) -> np.ndarray:
    """Which words lie inside an n-gram that occurs twice or more."""
    edges = np.zeros(len(words) + 1, np.int64)
    if len(words) > n:
        at = _repeated(ngram_hashes(words, n))
        edges[at] += 1
        edges[at + n] -= 1
    return np.cumsum(edges[:-1]) > 0


def measure(text: str | None) -> tuple:
    """The measures and the verdict of one text, in the order of the result's fields."""
    data = (text or "").encode()
    codes = np.frombuffer(data, np.uint8)
    starts, ends = word_spans(data)
    words = span_hashes(data, starts, ends)
    letters = np.concatenate(([0], np.cumsum((codes & 0xC0) != 0x80)))  # UTF-8 lead bytes: code points
    sizes = letters[ends] - letters[starts]
    n_words, chars = len(words), int(sizes.sum())
    n_symbols = int(_SYMBOLS[codes].sum())
    n_repeat = int(_covered(words, WINDOW).sum())
    coverage = {n: int(sizes[_covered(words, n)].sum()) / max(chars, 1) for n in MAX_COVERAGE}

    breaks = np.flatnonzero(codes == 10)
    line_starts, line_ends = np.insert(breaks + 1, 0, 0), np.append(breaks, len(data))
    first, last = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    filled = last > first
    first, last = first[filled], last[filled]
    repeats = np.ones(len(first), bool)
    repeats[np.unique(span_hashes(data, line_starts[filled], line_ends[filled]), return_index=True)[1]] = False
    upto = np.concatenate(([0], np.cumsum(sizes)))
    line_coverage = int((upto[last] - upto[first])[repeats].sum()) / max(chars, 1)

    failed = n_words < MIN_WORDS or n_repeat > MAX_REPEAT_WORDS * n_words
    kept = (not failed and all(coverage[n] <= most for n, most in MAX_COVERAGE.items())
            and line_coverage <= MAX_LINE_COVERAGE and n_symbols <= MAX_SYMBOLS_PER_WORD * n_words)
    return n_words, chars, n_symbols, int(repeats.sum()), n_repeat, max(coverage.values()), line_coverage, failed, kept


def _measures(texts: pa.Array) -> pa.Array:
    columns = zip(*(measure(text.as_py()) for text in texts)) if len(texts) else [[] for _ in _SCHEMA]
    kinds = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}
    return pa.StructArray.from_arrays([pa.array(values, kinds[kind]) for values, kind
                                       in zip(columns, _SCHEMA.values())], list(_SCHEMA))


def quality(text: Column | str) -> Column:
    """A struct of quality measures for each text, with ``base_failed`` and the verdict ``kept``.

    A null text counts as empty, and an empty one fails for want of words.
    """
    return F.arrow_udf(_measures, ", ".join(f"{name} {kind}" for name, kind in _SCHEMA.items()))(text)


def keep_good(documents: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text passes the rules, unchanged, repeated rows included."""
    return documents.where(quality(F.col(text))["kept"])
