"""SQL expressions for string columns."""

from __future__ import annotations

from gridload.functions.sql import any_of, literal


def matches(column: str, pattern: str) -> str:
    """True if the entire string, including any trailing newline, matches a Java regular expression."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({column} RLIKE {literal(anchored)})"


def any_blank(*columns: str) -> str:
    """True if any column is null, empty or only whitespace.

    Whitespace includes tabs, line breaks and Unicode spaces, which `trim` would miss, but not non-breaking spaces.
    Most values start with a visible ASCII character and take a fast path that skips the regex.
    """
    return any_of(
        rf"({column} >= '!' AND {column} < '~' OR {column} RLIKE r'\P{{javaWhitespace}}') IS NOT TRUE"
        for column in columns
    )


def title_case(column: str) -> str:
    """Trim a string and capitalize each space- or hyphen-separated word, e.g. `Smith-Jones`.

    `initcap` only splits words on spaces, so a space is temporarily inserted after each hyphen.
    """
    return f"replace(initcap(replace(trim({column}), '-', '- ')), '- ', '-')"


def truncate_text(column: str, max_length: int) -> str:
    """Truncate a string to `max_length` characters, ending with an ellipsis if truncated."""
    return f"IF(length({column}) > {max_length}, left({column}, {max_length - 3}) || '...', {column})"


def padded_id(prefix: str, number: str, min_digits: int) -> str:
    """Concatenate the prefix and the number, zero-padded to `min_digits` and never truncated."""
    return f"{literal(prefix)} || format_string('%0{min_digits}d', {number})"


def stable_hash(column: str, salt: str) -> str:
    """Compute a 60-bit MD5-based hash that any database can reproduce. Each salt gives an independent hash."""
    return f"CAST(conv(left(md5({column} || {literal(':' + salt)}), 15), 16, 10) AS bigint)"


def fingerprint(*columns: str) -> str:
    """Hash the column values into a deterministic, non-negative id."""
    return f"shiftrightunsigned(xxhash64({', '.join(columns)}), 1)"
