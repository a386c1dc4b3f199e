"""Tokenisers and lenient number readers, as array and scalar column expressions.

Tokenisers return arrays with empty tokens removed, so they can be counted with ``size``
without exploding, or exploded into one row per token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators: runs of anything but ASCII letters, digits and underscore (the JVM's \W).
ASCII_SEPARATORS = r"[^A-Za-z0-9_]+"
# Separators: runs of anything but Unicode letters, combining marks, digits and underscore.
UNICODE_SEPARATORS = r"[^\p{L}\p{M}\p{N}_]+"
# Separators: runs of white space.
WHITESPACE = r"\s+"
# Separator: one space character.
SPACE = " "

ALL_DIGITS = r"^[0-9]+\z"

# Token patterns: the maximal runs between the separators above, so counting matches of a
# token pattern counts the non-empty pieces of the matching split without building arrays.
ASCII_WORD = r"[A-Za-z0-9_]+"
UNICODE_WORD = r"[\p{L}\p{M}\p{N}_]+"
NON_SPACE = r"[^ ]+"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str, separators: str) -> Column:
    """Split ``text`` on a separator pattern and drop empty pieces; null text gives [].

    ``array_remove`` is code-generated, unlike a lambda ``filter``.
    """
    return F.array_remove(F.split(F.coalesce(_c(text), F.lit("")), separators), "")


def count_tokens(text: Column | str, token_pattern: str) -> Column:
    """Number of tokens, as matches of a token pattern; null text counts 0."""
    return F.regexp_count(F.coalesce(_c(text), F.lit("")), F.lit(token_pattern))


def space_tokens(text):
    return tokens(text, SPACE)


def ascii_words(text):
    return tokens(text, ASCII_SEPARATORS)


def unicode_words(text):
    return tokens(text, UNICODE_SEPARATORS)


def whitespace_tokens(text):
    return tokens(text, WHITESPACE)


INTEGER_TEXT = r"^[+-]?[0-9]+\z"
FRACTION_TEXT = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)\z"


def lenient_int(token: Column | str) -> Column:
    """Read a token as a 32-bit integer the way a non-ANSI cast does.

    ``+7`` -> 7, ``-0`` -> 0; ``3.7`` -> 3, ``-4.2`` -> -4 and ``.5`` -> 0 (the fraction is
    dropped, truncating toward zero).  ``x``, ``1e3``, ``0x1F``, non-ASCII digits and values
    outside the 32-bit range give null.
    """
    t = _c(token)
    whole = F.regexp_extract(t, r"^([+-]?)([0-9]*)", 0)
    whole = F.when(whole.rlike(r"[0-9]\z"), whole).otherwise(F.concat(whole, F.lit("0")))
    return (F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))
            .when(t.rlike(FRACTION_TEXT), whole.try_cast("int")))


NUMBER_PIECE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def number_list(line: Column | str) -> Column:
    """Pieces of a line split at every single space and comma, empty pieces kept."""
    return F.split(_c(line), "[ ,]")


def number_list_total(line: Column | str) -> Column:
    """Sum of a number list as a double, or null when the line is empty or a piece is bad."""
    pieces = number_list(line)
    valid = (_c(line) != "") & F.forall(pieces, lambda p: p.rlike(NUMBER_PIECE))
    total = F.aggregate(pieces, F.lit(0.0).cast("double"), lambda acc, p: acc + p.cast("double"))
    return F.when(valid, total)
