"""Parsing and formatting for the two text formats: raw rating lines and published lists.

Patterns end in ``\\z`` because ``$`` would also match before a trailing newline.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemill.functions.scores import SCORE_DECIMALS, round_score

TRIM_CHARS = " \t\r"
DIGITS_PATTERN = r"\A[0-9]+\z"
UNSIGNED_DECIMAL_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"
CANONICAL_INTEGER_PATTERN = r"(0|-?[1-9][0-9]*)"
LIST_ENTRY_PATTERN = rf"\A{CANONICAL_INTEGER_PATTERN}:-?[0-9]+\.[0-9]+\z"
ENTRY_SEPARATOR = ","


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and carriage returns."""
    return F.btrim(text, F.lit(TRIM_CHARS))


def split_fields(line: Column | str, sep: str) -> Column:
    """Split a line on a literal separator, keeping empty fields."""
    return F.split(line, re.escape(sep))


def parse_id(field: Column) -> Column:
    """Parse ASCII digits as a bigint, returning null for malformed input or overflow."""
    text = trim_whitespace(field)
    return F.when(text.rlike(DIGITS_PATTERN), text.try_cast("bigint"))


def parse_decimal(field: Column) -> Column:
    """Parse an ASCII decimal as a double, or return null. Signs, exponents and ``NaN`` are rejected."""
    text = trim_whitespace(field)
    return F.when(text.rlike(UNSIGNED_DECIMAL_PATTERN), text.try_cast("double"))


def extract_first_id(text: str) -> Column:
    """Extract the first sequence of ASCII digits as a bigint, or null if there is none or it overflows."""
    return F.regexp_substr(text, F.lit("[0-9]+")).try_cast("bigint")


def format_list_key(prefix: str, id_column: str) -> Column:
    """Format the store key of a list, such as ``user:7``."""
    return F.concat(F.lit(f"{prefix}:"), F.col(id_column).cast("string"))


def parse_list_key(prefix: str, key: str) -> Column:
    """Extract the id from a key, or return null unless the key exactly matches the ``format_list_key`` format."""
    return F.regexp_extract(
        key, rf"\A{re.escape(prefix)}:{CANONICAL_INTEGER_PATTERN}\z", 1
    ).try_cast("bigint")


def format_list_entry(member: str, score: str) -> Column:
    """Format one entry of a published list, such as ``11:3.000000``."""
    return F.format_string(f"%d:%.{SCORE_DECIMALS}f", member, round_score(score))


def entry_member(entry: Column) -> Column:
    """Extract the member id from a list entry, or return null if any part of the entry is malformed."""
    return F.regexp_extract(entry, LIST_ENTRY_PATTERN, 1).try_cast("bigint")


def parse_entry_score(entry: Column) -> Column:
    """Extract the score from a well-formed list entry."""
    return F.substring_index(entry, ":", -1).try_cast("double")


def concat_entries(position: str, entry: Column | str) -> Column:
    """Aggregate the entries of a bounded-size list into its serialised string, ordered by position."""
    entries = F.sort_array(
        F.collect_list(
            F.named_struct(F.lit("position"), position, F.lit("entry"), entry)
        )
    )
    return F.array_join(entries["entry"], ENTRY_SEPARATOR)
