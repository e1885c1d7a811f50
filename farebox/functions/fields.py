"""Splitting raw CSV lines into fields, the way the trip loader reads them.

The rules are those of a plain CSV reader with a comma separator and the
double quote as quote character:

* a field that *starts* with ``"`` is quoted and runs to the next lone quote;
  ``""`` inside it stands for one quote, text after the closing quote is
  appended as is, and a quote that never closes takes the rest of the line;
* anywhere else a quote is an ordinary character, as are spaces and
  backslashes;
* an empty line has no fields at all.

Lines without a quote take the fast path, a plain ``split`` on commas, which
Spark compiles into the stage's generated code. Only lines holding a quote go
through the regular-expression tokenizer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field, matched after a leading comma: an optional quoted part (possibly
# unclosed), then everything up to the next comma.
FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+"?+)?+[^,]*+)'

# A quoted field token: group 1 is the quoted text, group 2 whatever follows the
# closing quote.
QUOTED_PATTERN = r'(?s)^"((?:[^"]++|"")*+)"?(.*)$'


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return, left by files written with CRLF ends.

    Bytes that are not UTF-8 become U+FFFD. Only such lines and those with a return are searched.
    """
    odd = line.endswith("\r") | ~F.is_valid_utf8(line)
    return F.when(odd, F.regexp_replace(line, r"\r\z", "")).otherwise(line)


def _unquote(token: Column) -> Column:
    quoted = F.regexp_extract(token, QUOTED_PATTERN, 1)
    rest = F.regexp_extract(token, QUOTED_PATTERN, 2)
    return F.when(
        token.startswith('"'), F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), rest)
    ).otherwise(token)


def split_csv_fields(line: Column) -> Column:
    """``array<string>`` of the CSV fields of ``line`` (already without its line break)."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return (
        F.when(line == "", F.array().cast("array<string>"))
        .when(~line.contains('"'), F.split(line, ",", -1))
        .otherwise(F.transform(tokens, _unquote))
    )


def field(fields: Column, pos: int) -> Column:
    """Field ``pos`` (zero-based) of a split line, NULL when the line is shorter."""
    return F.get(fields, pos)
