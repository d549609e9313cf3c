"""Column functions that clean complaint narratives.

Every function maps a ``Column`` to a ``Column``. All but ``prepare_text``,
which cleans whole Arrow batches, use only built-in Spark expressions. Regular expressions are Java's: ``.`` stops at LF, CR,
U+0085, U+2028 and U+2029, and character classes are ASCII unless a
pattern asks for Unicode classes with ``(?U)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from narrata.functions.ascii_cleaning import clean_lines
from narrata.operators.tasks import ship_by_value

# ASCII white space: space, tab, LF, VT, FF, CR.
ASCII_SPACE = r"[ \t\n\x0B\f\r]"
# A '[...]' span with no line terminator inside, matched shortest first:
# the first ']' after the '[' closes it.
BRACKETED = r"\[[^\]\n\r\u0085\u2028\u2029]*+\]"
# Anything but ASCII letters, digits, '_' and ASCII white space.
ASCII_PUNCT = r"[^\w\s]"
# A maximal run of ASCII word characters that holds a digit. The match can
# only start where a run starts and never backtracks, so it is linear in the
# text length even for very long runs.
ASCII_DIGIT_WORD = r"(?<!\w)[A-Za-z_]*+\d\w*+"
# Anything but Unicode word characters and Unicode white space.
UNICODE_PUNCT = r"(?U)[^\w\s]"
# A maximal run of Unicode word characters that holds a decimal digit.
UNICODE_DIGIT_WORD = r"(?U)(?<!\w)[\w&&[^\d]]*+\d\w*+"
# The redaction mask; consecutive masks form one run.
MASK = "(?:xxxx)+"


def lowercase(c: Column) -> Column:
    """Lower-case by Unicode rules (Java's ``String.toLowerCase``)."""
    return F.lower(c)


def strip_bracketed(c: Column) -> Column:
    """Delete each shortest ``[...]`` span that stays within one line."""
    return F.regexp_replace(c, BRACKETED, "")


def strip_punctuation(c: Column, unicode: bool = False) -> Column:
    """Delete every character that is neither a word character nor white space."""
    return F.regexp_replace(c, UNICODE_PUNCT if unicode else ASCII_PUNCT, "")


def strip_digit_words(c: Column, unicode: bool = False) -> Column:
    """Delete each word that holds a digit; the white space around it stays."""
    return F.regexp_replace(c, UNICODE_DIGIT_WORD if unicode else ASCII_DIGIT_WORD, "")


def trim_spaces(c: Column) -> Column:
    """Strip outer U+0020 spaces only; tabs, newlines and inner runs stay."""
    return F.trim(c)


def strip_masks(c: Column, replacement: str = "", unicode: bool = False) -> Column:
    """Replace each run of ``xxxx`` masks, with all white space touching it.

    With the default ``replacement=""`` neighbouring words are glued together
    (``paid xxxx dollars`` becomes ``paiddollars``); ``" "`` keeps them apart.
    The mask also matches inside longer runs of x. NULL stays NULL.
    """
    space = r"\s" if unicode else ASCII_SPACE
    prefix = "(?U)" if unicode else ""
    # Starts where a white-space run starts or where the last match ended,
    # and never backtracks over white space.
    pattern = f"{prefix}(?:(?<!{space})|\\G){space}*+{MASK}{space}*+"
    return F.regexp_replace(c, F.lit(pattern), F.lit(replacement))


def clean_text(c: Column, unicode: bool = False) -> Column:
    """Lower-case, drop bracketed notes, punctuation and digit words, strip spaces.

    With ``unicode=True`` letters and digits of every script survive, so
    accented and non-Latin words are kept.
    """
    out = lowercase(c)
    out = strip_bracketed(out)
    out = strip_punctuation(out, unicode)
    out = strip_digit_words(out, unicode)
    return trim_spaces(out)


def prepare_text(c: Column, unicode: bool = False, mask_replacement: str = "") -> Column:
    """Full narrative preparation: ``clean_text`` followed by mask removal.

    In its plain form, which every training and scoring job runs over all
    texts, it works on whole batches instead of one pattern after another.
    """
    if not unicode and not mask_replacement:
        ship_by_value()
        return trim_spaces(F.arrow_udf(clean_lines, StringType())(F.concat(lowercase(c), F.lit("\n"))))
    return strip_masks(clean_text(c, unicode), mask_replacement, unicode)


def is_blank(c: Column) -> Column:
    """True for NULL, or text that is empty once outer U+0020 spaces go.

    Tab-only text is not blank here: only spaces are considered.
    """
    return c.isNull() | (F.trim(c) == F.lit(""))


def has_visible_char(c: Column) -> Column:
    """True when the text holds a character that is not Unicode white space."""
    return F.coalesce(c.rlike(r"(?U)\S"), F.lit(False))


def truncate_chars(c: Column, n: int = 512) -> Column:
    """The first ``n`` characters (code points)."""
    return F.substring(c, 1, n)


def category_of(product: Column, sub_product: Column) -> Column:
    """Product and sub-product joined by '+', skipping NULLs; '' if both are NULL."""
    return F.concat_ws("+", product, sub_product)


def count_masks(c: Column) -> Column:
    """Non-overlapping 'xxxx' occurrences after Unicode lower-casing."""
    lowered = F.lower(c)
    return ((F.length(lowered) - F.length(F.regexp_replace(lowered, "xxxx", ""))) / 4).cast("long")


def char_length(c: Column) -> Column:
    """Length in code points."""
    return F.char_length(c)


def utf8_bytes(c: Column) -> Column:
    return F.octet_length(c)
