"""Scalar Column functions: every one is a built-in Spark SQL expression, so
it runs inside whole-stage code generation with no Python in the loop."""

from weft.functions.scalar import (
    WORD_PATTERN,
    adjacent_pairs,
    as_set,
    clean_title,
    date_prefix,
    epoch_to_timestamp,
    is_digits,
    npmi,
    ordered_pairs,
    pair_label,
    plain_number,
    split_list,
    strip_all,
    tag_list,
    title_year,
    tokenize,
    url_host,
    zone_of,
)

__all__ = [
    "WORD_PATTERN", "adjacent_pairs", "as_set", "clean_title", "date_prefix",
    "epoch_to_timestamp", "is_digits",
    "npmi", "ordered_pairs", "pair_label", "plain_number", "split_list", "strip_all",
    "tag_list", "title_year", "tokenize", "url_host", "zone_of",
]
