"""String expressions for whitespace, case, wildcards, paths and durations."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_WILDCARDS = {"_": ".", "%": ".*"}


def trim_whitespace(text: Column | str) -> Column:
    """Strip all Unicode whitespace from both ends; ``trim`` would leave tabs and non-breaking spaces."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def has_text(text: Column | str) -> Column:
    """Return false for null, empty and whitespace-only strings, and true otherwise."""
    return F.coalesce(F.rlike(text, F.lit(r"(?U)\S")), F.lit(False))


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _matches(text: Column | str, pattern: str, wildcards: dict[str, str]) -> Column:
    regex = "".join(
        wildcards.get(character, rf"\x{{{ord(character):x}}}") for character in pattern
    )
    return F.rlike(text, F.lit(rf"(?is)\A{regex}\z"))


def equals_ignoring_ascii_case(text: Column | str, value: str) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    # Every case variant sorts between the upper- and lowercase forms. This range filter is pushed down to Parquet.
    in_range = text.between(
        value.encode().upper().decode(), value.encode().lower().decode()
    )
    # The cheap equality and length checks short-circuit the regex for nearly all remaining rows.
    return in_range & (
        (text == value)
        | ((F.octet_length(text) == len(value.encode())) & _matches(text, value, {}))
    )


def like_ignoring_ascii_case(text: Column | str, pattern: str) -> Column:
    """Match the whole string against a LIKE pattern: ``_`` matches one character and ``%`` matches zero or more."""
    return _matches(text, pattern, _WILDCARDS)


def file_name(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def parent_dir_name(path: Column | str) -> Column:
    """Return the name of a file's parent directory."""
    return F.try_element_at(F.split(path, "/"), F.lit(-2))


def format_duration(seconds: Column | str) -> Column:
    """Format a duration as ``H:MM:SS``, rounded down to whole seconds. Hours do not wrap at 24."""
    whole_seconds = F.floor(seconds)
    return F.format_string(
        "%d:%02d:%02d",
        F.floor(whole_seconds / 3600),
        F.floor(whole_seconds % 3600 / 60),
        whole_seconds % 60,
    )
