"""String helpers for normalizing and comparing names, and parsing and merging delimited lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Appended to the login of a user who is not found in the directory.
UNMAPPED_MARKER = "?"
LIST_SEPARATOR = ";"

# Space and all control characters below it. Spark's built-in trim strips only spaces.
_TRIM_CHARS = "".join(chr(code) for code in range(0x21))


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing spaces and control characters from ``text``."""
    return F.btrim(text, F.lit(_TRIM_CHARS))


def normalize_name(text: ColumnOrName) -> Column:
    """Trim and lowercase a name for comparison."""
    return F.lower(trimmed(text))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_flag_set(flag_col: str) -> Column:
    """Return whether ``flag_col`` equals ``Y``. The result is never null."""
    return F.col(flag_col).eqNullSafe("Y")


def substring_before(text: ColumnOrName, delimiter: str) -> Column:
    """Return the substring before the first ``delimiter``, or all of ``text`` if there is none."""
    return F.substring_index(text, delimiter, 1)


def substring_after(text: ColumnOrName, delimiter: str) -> Column:
    """Return the substring after the first ``delimiter``, or null if there is none."""
    position = F.instr(text, delimiter)
    return F.when(position > 0, F.substr(text, position + len(delimiter)))


def broker_family(broker: ColumnOrName) -> Column:
    """Return the broker's family prefix, e.g. ``depot2`` for ``Depot2_east`` or ``depot2_west``."""
    return F.lower(substring_before(broker, "_"))


def matches_any_name(name: ColumnOrName, *candidates: str) -> Column:
    """Return whether ``name`` is one of ``candidates``, ignoring case and trailing spaces."""
    return F.lower(F.rtrim(name)).isin([candidate.lower() for candidate in candidates])


def is_unmapped(username: ColumnOrName) -> Column:
    """Return whether ``username`` ends with the marker for users not found in the directory."""
    return F.endswith(username, F.lit(UNMAPPED_MARKER))


def normalize_login(username: ColumnOrName) -> Column:
    """Lowercase a feed username and strip trailing unmapped markers, which can change over time."""
    return F.rtrim(F.lower(username), F.lit(UNMAPPED_MARKER))


def split_tokens(text: ColumnOrName) -> Column:
    """Split a ``;``-delimited string into non-empty tokens, without trimming them."""
    return F.array_remove(F.split(text, LIST_SEPARATOR), "")


def split_trimmed_tokens(text: ColumnOrName) -> Column:
    """Split a manually entered ``;``-delimited string into trimmed, non-empty tokens."""
    return F.array_remove(F.transform(F.split(text, LIST_SEPARATOR), trimmed), "")


def joined(items: ColumnOrName) -> Column:
    """Join an array into a ``;``-delimited string."""
    return F.array_join(items, LIST_SEPARATOR)


def sorted_token_set(text: ColumnOrName) -> Column:
    """Deduplicate and sort a ``;``-delimited list so that equal sets produce equal strings."""
    return joined(F.sort_array(F.array_distinct(split_tokens(text))))


def normalize_list_separators(text: ColumnOrName) -> Column:
    """Replace comma delimiters with ``;``."""
    return F.replace(text, F.lit(","), F.lit(LIST_SEPARATOR))


def merge_tokens(lists: ColumnOrName) -> Column:
    """Merge an array of ``,``- or ``;``-delimited lists into one ``;``-delimited list.

    Tokens are deduplicated and kept in first-seen order.
    """
    return joined(
        F.array_distinct(split_tokens(normalize_list_separators(joined(lists))))
    )


def merge_tokens_by_substring(lists: ColumnOrName) -> Column:
    """Merge lists with the legacy logic, which skips any token already present as a substring.

    This drops ``Administrator`` after ``CM Administrator``. It is retained to audit old reports.
    """

    def append_token(acc: Column, token: Column) -> Column:
        appended = F.when(acc == "", token).otherwise(
            F.concat_ws(LIST_SEPARATOR, acc, token)
        )
        return F.when(acc.contains(token), acc).otherwise(appended)

    return F.aggregate(
        split_tokens(normalize_list_separators(joined(lists))),
        normalize_list_separators(F.get(lists, 0)),
        append_token,
    )


def escape_html(text: ColumnOrName) -> Column:
    """Escape HTML special characters in ``text``."""
    entities = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}
    for character, entity in entities.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text
