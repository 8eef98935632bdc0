"""Column-level building blocks shared by the jobs.

All of them compose built-in expressions. Where Spark's ANSI mode would raise
on dirty input (a bad cast, a bad URL, a division by zero), the ``try_``
variants are used so that a dirty row becomes NULL instead of failing a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters, Unicode digits and '_'.
WORD_PATTERN = r"[\p{L}\p{N}_]+"

# Whitespace trimmed around raw text lines: space, tab, CR, LF, FF, VT.
_WHITESPACE = " \t\r\n\f\u000b"

#: the first and last second of the years 1 to 9999, counted from 1970
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_all(text: Column | str) -> Column:
    """Remove every kind of ASCII whitespace from both ends (``trim`` only
    removes spaces)."""
    return F.btrim(_col(text), F.lit(_WHITESPACE))


def plain_number(text: Column | str, kind: str = "double") -> Column:
    """A number written in digits, with an optional sign, fraction and exponent,
    as ``kind``; NULL for anything else, such as ``NaN``, ``Infinity`` or ``4d``,
    and for a number too large for ``kind``."""
    c = _col(text).cast("string")
    value = c.try_cast(kind)
    written = c.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
    return F.when(written & (F.abs(value) < float("inf")), value)


def is_digits(text: Column | str, n: int) -> Column:
    """True when the text is exactly ``n`` ASCII digits."""
    return _col(text).rlike(rf"^[0-9]{{{n}}}\z")


def date_prefix(text: Column | str, n: int) -> Column:
    """The first ``n`` characters of a textual timestamp (8 = day, 4 = year);
    NULL for NULL or empty text."""
    c = _col(text)
    return F.when(F.length(c) > 0, F.substring(c, 1, n))


def epoch_to_timestamp(text: Column | str) -> Column:
    """Epoch seconds written as text to a timestamp, dropping any fraction.

    The text goes through a decimal so that ``1522588856.7`` parses; anything
    that is not a number gives NULL, as does a time outside the years 1 to 9999,
    such as one in nanoseconds.
    """
    seconds = _col(text).try_cast("decimal(38,6)").try_cast("bigint")
    return F.timestamp_seconds(F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds))


def url_host(url: Column | str) -> Column:
    """Host of a URL with case kept and port dropped; NULL for an invalid URL
    or one with no scheme and authority."""
    return F.try_parse_url(_col(url), F.lit("HOST"))


def zone_of(host: Column | str, suffix: str = ".ru", inside: str = "ru",
            outside: str = "not ru") -> Column:
    """Two-way zone label: ``inside`` when the host ends with ``suffix``
    (case-sensitive), else ``outside``; a NULL host is outside."""
    h = _col(host)
    return F.when(h.endswith(suffix), F.lit(inside)).otherwise(F.lit(outside))


def tokenize(text: Column | str) -> Column:
    """Lower-case the text (full Unicode) and return its word tokens in order."""
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)


def adjacent_pairs(tokens: Column | str) -> Column:
    """``array<struct<a, b>>`` of neighbouring tokens of one array."""
    t = _col(tokens)
    n = F.greatest(F.size(t) - 1, F.lit(0))
    zipped = F.arrays_zip(F.slice(t, 1, n), F.slice(t, 2, n))
    return zipped.cast("array<struct<a:string,b:string>>")


def ordered_pairs(values: Column | str, first: str = "a", second: str = "b") -> Column:
    """``array<struct<first, second>>`` of every pair ``first < second`` of
    the distinct values of one short array, such as a post's tags or a
    movie's genres. The array is sorted and de-duplicated first, so each pair
    appears once per array."""
    s = F.array_sort(F.array_distinct(_col(values)))
    return F.flatten(F.transform(
        s, lambda a, i: F.transform(F.slice(s, i + 2, F.greatest(F.size(s) - i - 1, F.lit(0))),
                                    lambda b: F.struct(a.alias(first), b.alias(second)))))


def pair_label(a: Column | str, b: Column | str, sep: str = "_") -> Column:
    """Join two tokens into one label such as ``new_york``."""
    return F.concat_ws(sep, _col(a), _col(b))


def npmi(n_ab: Column | str, n_a: Column | str, n_b: Column | str,
         words: Column | str, pair_total: Column | str, digits: int = 3) -> Column:
    """Normalised pointwise mutual information, rounded half away from zero.

    ``p_a = n_a / words``, ``p_b = n_b / words``, ``p_ab = n_ab / pair_total``,
    ``npmi = ln(p_ab / (p_a p_b)) / -ln(p_ab)``.
    """
    p_ab = F.try_divide(_col(n_ab).cast("double"), _col(pair_total))
    p_a = F.try_divide(_col(n_a).cast("double"), _col(words))
    p_b = F.try_divide(_col(n_b).cast("double"), _col(words))
    score = F.try_divide(F.ln(F.try_divide(p_ab, p_a * p_b)), -F.ln(p_ab))
    return F.round(score, digits)


def split_list(text: Column | str, sep: str = "|") -> Column:
    """Split a delimited list such as ``Action|Drama``."""
    import re

    return F.split(_col(text), re.escape(sep))


def tag_list(tags: Column | str) -> Column:
    """Names inside ``<a><b>`` tag markup, in order, repeats kept."""
    return F.regexp_extract_all(F.coalesce(_col(tags), F.lit("")), F.lit(r"<([^<>]+)>"), 1)


def as_set(values: Column | str) -> Column:
    """Sorted and de-duplicated, as a set-typed column is stored."""
    return F.array_sort(F.array_distinct(_col(values)))


def title_year(title: Column | str) -> Column:
    """The first parenthesised four-digit number of a title, as int."""
    year = F.regexp_extract(_col(title), r"\((\d{4})\)", 1)
    return F.when(year != "", year.try_cast("int"))


def clean_title(title: Column | str) -> Column:
    """Remove every parenthesised number, then surrounding spaces."""
    return F.trim(F.regexp_replace(_col(title), r"\(\d+\)", ""))
