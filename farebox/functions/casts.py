"""Text-to-number conversion of trip fields, NULL when the text is not a number.

The loader converts vendor, passenger count, rate code and payment type to
``bigint`` and every other numeric field to ``double``. A value that does not
convert becomes NULL and the row is kept. What counts as a number:

* integers: optional sign and decimal digits, single underscores between
  digits, white space around, within 64 bits (``+2``, ``007``, `` 7 ``,
  ``1_000``); ``1.0``, ``1e3`` and ``0x10`` are not integers;
* decimals: the same digits with an optional fraction and exponent, or a
  fraction alone (``.5``, ``1.``, ``1e3``), or ``inf``, ``infinity`` and
  ``nan`` in any case; ``1d``, ``1f`` and hexadecimal forms are not numbers.

Digits may come from any script (Arabic-Indic, Devanagari, full width, ...)
and white space may be any Unicode space. Both are mapped to ASCII first with
one ``translate``; the guard patterns then run on ASCII text. Everything stays
a JVM column expression.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _unicode_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII digit, by rule."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def _unicode_space_chars() -> str:
    """Every character that counts as white space around a number, by rule."""
    return "".join(chr(cp) for cp in range(sys.maxunicode + 1) if chr(cp).isspace() and chr(cp) != " ")


DIGITS_FROM, DIGITS_TO = _unicode_digit_map()
SPACE_CHARS = _unicode_space_chars()
# Characters mapped before the number patterns apply, and what they become.
TRANSLATE_FROM = DIGITS_FROM + SPACE_CHARS
TRANSLATE_TO = DIGITS_TO + " " * len(SPACE_CHARS)

_D = r"[0-9]+(?:_[0-9]+)*"
INT_PATTERN = rf"^ *[+-]?{_D} *\z"
FLOAT_PATTERN = rf"(?i)^ *[+-]?(?:(?:{_D}(?:\.(?:{_D})?)?|\.{_D})(?:e[+-]?{_D})?|inf|infinity) *\z"
NAN_PATTERN = r"(?i)^ *[+-]?nan *\z"

# Plain ASCII text that needs no normalisation: the common case on real data.
_PLAIN_INT = r"^-?[0-9]{1,18}\z"
_PLAIN_DECIMAL = r"^-?[0-9]{1,15}(?:\.[0-9]{1,15})?\z"
_NEEDS_TRANSLATE = r"[^\x21-\x7e]"
# Of text with these characters only, a plain cast takes the same numbers as the patterns above.
CASTS_PLAINLY = r"^[0-9,.: YN+-]*\z"


def normalize_number_text(text: Column) -> Column:
    """Map non-ASCII digits to ASCII digits and any white space to a plain space."""
    return F.when(
        text.rlike(_NEEDS_TRANSLATE), F.translate(text, TRANSLATE_FROM, TRANSLATE_TO)
    ).otherwise(text)


def _strip_separators(text: Column) -> Column:
    return F.regexp_replace(text, "[ _]", "")


def int_text(text: Column) -> Column:
    """Integer text as a plain cast reads it, NULL when it is not an integer."""
    norm = normalize_number_text(text)
    return F.when(norm.rlike(INT_PATTERN), _strip_separators(norm))


def double_text(text: Column) -> Column:
    """Decimal text as a plain cast reads it, NULL when it is not a number."""
    norm = normalize_number_text(text)
    return F.when(norm.rlike(FLOAT_PATTERN), _strip_separators(norm)).when(norm.rlike(NAN_PATTERN), F.lit("NaN"))


def int_or_null(text: Column) -> Column:
    """``bigint`` value of integer text, NULL when it is not an integer."""
    return F.when(text.rlike(_PLAIN_INT), text).otherwise(int_text(text)).try_cast("bigint")


def double_or_null(text: Column) -> Column:
    """``double`` value of decimal text, NULL when it is not a number; ``nan`` gives NaN."""
    return F.when(text.rlike(_PLAIN_DECIMAL), text).otherwise(double_text(text)).try_cast("double")
