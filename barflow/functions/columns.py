"""Reusable column expressions. All of them are native Spark expressions that
stay inside whole-stage code generation and are safe under ANSI mode."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() and str.split() treat as white space:
# tab, line feed, vertical tab, form feed, carriage return, the four
# information separators U+001C-U+001F, space, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
PY_SPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"

# A decimal number as a feed cell writes it: optional sign, digits, optional
# point and fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A number Python's float() accepts once Unicode digits are made ASCII:
# underscores only between digits, or one of the words inf, infinity, nan.
_DIGITS = r"[0-9](_?[0-9])*"
PY_FLOAT_PATTERN = (rf"^[+-]?(({_DIGITS})(\.({_DIGITS})?)?|\.{_DIGITS})([eE][+-]?{_DIGITS})?\z"
                    r"|^(?i)[+-]?(inf|infinity|nan)\z")


@lru_cache(maxsize=1)
def decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value.

    Generated from the Unicode database by rule rather than listed: Python's
    int() and float() accept a digit of any script.
    """
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if cp > 0x7F and unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def computed_once(df, name: str, expr: Column):
    """Append ``expr`` as column ``name``, evaluated once per row.

    The value comes out of a one-element generator, so the optimizer cannot
    substitute the expression into later filters or lambdas; without this, a
    filter on a column derived from a parsed document is pushed down and
    re-parses the document for every reference.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def spread(df, key: str):
    """Spread rows over at least the session's default parallelism.

    Feed documents are large rows whose parsing is CPU-heavy; when a landed
    table arrives in few input partitions (for example one file with one row
    group), the documents, one row each, are hash-partitioned by ``key``
    before they are exploded into lines, so parsing runs on every core.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target, key)
    return df


def present(c: Column) -> Column:
    """True when a value is there: not NULL and, for numbers, not NaN."""
    return c.isNotNull() & ~F.isnan(c)


def all_present(cols, numeric) -> Column:
    """True when every column holds a value; NaN counts as missing in numeric columns."""
    conds = [present(F.col(c)) if c in numeric else F.col(c).isNotNull() for c in cols]
    return reduce(lambda a, b: a & b, conds)


def py_strip(c: Column) -> Column:
    """Remove white space at both ends, as Python's str.strip() does."""
    return F.regexp_replace(c, rf"^{PY_SPACE_CLASS}+|{PY_SPACE_CLASS}+$", "")


def ascii_digits(c: Column) -> Column:
    """Replace decimal digits of any script by their ASCII digits."""
    src, dst = decimal_digit_table()
    return F.translate(c, src, dst)


def decimal_or_null(c: Column) -> Column:
    """The double a cell denotes when it reads as a decimal number, else NULL."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def compact_date(token: Column) -> Column:
    """Date of a YYMMDD or YYYYMMDD token; YY under 50 is 20YY, otherwise 19YY.

    NULL when the token is no such calendar date (or has another length).
    """
    yy = F.substring(token, 1, 2)
    full = (F.when(F.length(token) == 8, token)
            .when(F.length(token) == 6,
                  F.concat(F.when(yy.try_cast("int") < 50, F.lit("20")).otherwise(F.lit("19")), token)))
    parsed = F.try_to_date(full, "yyyyMMdd")
    return F.when(full.rlike("^[0-9]{8}$") & (F.substring(full, 1, 4) != "0000"), parsed)


def iso_date(c: Column) -> Column:
    """Date of a year-month-day text with '-' separators, NULL when it is no such date."""
    ok = c.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$") & (F.substring(c, 1, 4) != "0000")
    return F.when(ok, F.try_to_date(c, "yyyy-M-d"))


def stamp(ts: Column) -> Column:
    """Run stamp ``yyyyMMdd_HHmmss`` of a local date-time."""
    return F.date_format(ts, "yyyyMMdd_HHmmss")
