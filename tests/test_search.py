"""Text search: trigram index equals the plain pattern scan; word search obeys its laws."""

import unicodedata

import duckdb
import pyarrow as pa
import pytest
import regex

from grosz.functions.text import pattern_trigrams

WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")


def _brute_trigrams(text):
    out = set()
    letters = "".join(c if unicodedata.category(c)[0] in "LN" else " " for c in text.lower())
    for w in letters.split():
        p = "  " + w + " "
        out |= {p[i : i + 3] for i in range(len(p) - 2)}
    return out


def test_pattern_trigrams_use_only_literal_runs():
    assert pattern_trigrams("%Kas_tan%") == ["kas", "tan"]
    assert pattern_trigrams("%ab%") == []
