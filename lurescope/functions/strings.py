"""Small string and expression helpers shared by the other functions."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, including non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def coalesce_or_empty(*columns: Column | str) -> Column:
    """Return the first non-null value, or an empty string if all are null."""
    return F.coalesce(*columns, F.lit(""))


def drop_invalid_utf8(text: Column) -> Column:
    """Drop bytes that are not valid UTF-8."""
    repaired = F.replace(F.make_valid_utf8(text), F.lit("\ufffd"))
    return F.when(F.is_valid_utf8(text), text).otherwise(repaired)


def normalize_whitespace(text: Column) -> Column:
    """Trim the text and collapse consecutive Unicode whitespace to a single space."""
    return F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def is_blank(text: Column) -> Column:
    """Check whether `text` is empty or contains only Unicode whitespace."""
    return ~text.rlike(r"\P{IsWhite_Space}")


def count_substring(text: Column, substring: str) -> Column:
    """Count matches of an ASCII `substring` by removing a byte from each and comparing lengths."""
    return F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(substring), F.lit(substring[1:]))
    )


def contains_any(text: Column, words: Sequence[str]) -> Column:
    """Check whether `text` contains any of `words`. Faster than a regex on long texts."""
    return reduce(or_, (text.contains(word) for word in words))


def explode_non_null(value: Column) -> Column:
    """Select an expensive `value` and drop rows where it is null. A filter would compute it twice."""
    return F.explode(F.array_compact(F.array(value)))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive `value`, evaluating `value` only once per row.

    Reusing a Column duplicates its whole expression, and inside an array lambda the expression is
    re-evaluated for every element.
    """
    return F.transform(F.array(value), func)[0]
