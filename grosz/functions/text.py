"""Text expressions: whole-word tokens, trigrams and wildcard patterns.

Words are compared in lower case.  For whole-word search of descriptions they
are maximal runs of Unicode letters, combining marks and digits; for trigrams
and for names, of letters and digits only.  Everything else separates words.  Tokenising runs in
the JVM (``regexp_extract_all``), so it stays inside whole-stage code
generation.
"""

from __future__ import annotations

import regex

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKED_WORD = r"[\p{L}\p{M}\p{N}]+"  # letters, combining marks and digits
PLAIN_WORD = r"[\p{L}\p{N}]+"  # letters and digits


def words(text_col, word: str = MARKED_WORD) -> Column:
    """Array of the lower-cased words of a text column (NULL text gives NULL)."""
    c = F.col(text_col) if isinstance(text_col, str) else text_col
    return F.regexp_extract_all(F.lower(c), F.lit(f"({word})"), 1)


def query_words(query: str, word: str = MARKED_WORD) -> list[str]:
    """Distinct lower-case words of a search query, in first-seen order."""
    seen: list[str] = []
    for w in regex.findall(word, query.lower()):
        if w not in seen:
            seen.append(w)
    return seen


def contains_all_words(text_col, query: str, word: str = MARKED_WORD) -> Column:
    """True when every query word is a whole word of the text, in any case or order.

    A query without words matches nothing; NULL text never matches.
    """
    q = query_words(query, word)
    if not q:
        return F.lit(False)
    toks = words(text_col, word)
    needed = F.array(*[F.lit(w) for w in q])
    return F.coalesce(F.size(F.array_except(needed, toks)) == 0, F.lit(False))


def padded_words(text_col) -> Column:
    """A text's words in lower case, each with two spaces before and one after.

    Its trigrams are then every three consecutive code points of which the last two are not both spaces.
    """
    c = F.col(text_col) if isinstance(text_col, str) else text_col
    return F.concat(F.lit("  "), F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]+", "   "), F.lit(" "))


def trigrams(text_col) -> Column:
    """Distinct trigrams of a text, by the usual database trigram rule.

    Lower-case the text, split it into words, pad each word with two spaces
    before and one after, and take every run of three consecutive code points.
    """
    return F.array_distinct(F.regexp_extract_all(padded_words(text_col), F.lit(r"(?=(.[^ ].|..[^ ]))."), 1))


def pattern_trigrams(pattern: str) -> list[str]:
    """Trigrams that every match of a ``LIKE`` pattern must contain.

    Only the literal runs between wildcards are used, and only their inner
    trigrams (no word padding), because a run may sit inside a longer word.
    An empty list means the index cannot narrow the search.
    """
    out: list[str] = []
    for run in _literal_runs(pattern):
        for word in regex.findall(PLAIN_WORD, run.lower()):
            chars = list(word)
            for i in range(len(chars) - 2):
                g = "".join(chars[i : i + 3])
                if g not in out:
                    out.append(g)
    return out


def _literal_runs(pattern: str) -> list[str]:
    runs, cur, i = [], [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            cur.append(pattern[i + 1])
            i += 2
            continue
        if ch in "%_":
            if cur:
                runs.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    if cur:
        runs.append("".join(cur))
    return runs
