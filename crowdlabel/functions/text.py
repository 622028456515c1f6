"""Text expressions that stay inside Spark's JVM (no Python UDFs)."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Non-white-space runs. White space is Unicode White_Space (which includes the
# no-break space) plus the four separators U+001C..U+001F, as str.split() sees it.
NON_WHITESPACE_RUN = r"(?U)[^\s\x{1c}-\x{1f}]+"

# ASCII punctuation characters (string.punctuation).
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def word_count(text: Column) -> Column:
    """Number of maximal runs of non-white-space characters; a null text counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(NON_WHITESPACE_RUN)), F.lit(0)).cast("int")


def split_words(text: Column) -> Column:
    """Runs of non-white-space characters, in order; a null text gives an empty list."""
    return F.coalesce(F.regexp_extract_all(text, F.lit("(" + NON_WHITESPACE_RUN + ")"), 1),
                      F.array().cast("array<string>"))


def split_pipe(col: Column) -> Column:
    """Split a pipe-packed list and trim spaces from each piece. Null stays null.

    Trimming the whole string and splitting on spaces-pipe-spaces gives the
    same pieces as trimming each piece, without a per-element lambda.
    """
    return F.split(F.trim(col), " *[|] *")


def _accent_table() -> tuple[str, str]:
    """Accented Latin letters and their bare ASCII letters, derived from Unicode decomposition."""
    src, dst = [], []
    for cp in list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00)):
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)
        if len(base) > 1 and base[0].isascii() and base[0].isalpha() and all(
                unicodedata.combining(c) for c in base[1:]):
            src.append(ch)
            dst.append(base[0])
    return "".join(src), "".join(dst)


_ACCENT_SRC, _ACCENT_DST = _accent_table()


def strip_accents(col: Column) -> Column:
    """Replace decomposable accented Latin letters by their base letter ('café' -> 'cafe')."""
    return F.translate(F.regexp_replace(col, r"\p{M}+", ""), _ACCENT_SRC, _ACCENT_DST)


def strip_ascii_punctuation(col: Column) -> Column:
    """Remove every ASCII punctuation character."""
    return F.regexp_replace(col, r"[!-/:-@\[-`{-~]", "")
