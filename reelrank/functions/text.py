"""Text parsing for titles, genres, tags and keywords. Whitespace always means Unicode whitespace, not just ASCII."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_GENRES = "(no genres listed)"

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_SPACE = r"\p{IsWhite_Space}"


def normalize_tag(tag: Column | str) -> Column:
    """Lowercase the tag and trim leading and trailing whitespace."""
    return F.btrim(F.lower(tag), F.lit(WHITE_SPACE))


def release_year(title: Column | str) -> Column:
    """Extract the year from a title's trailing ``(YYYY)``, or return null if there is none."""
    return F.regexp_extract(title, rf"\(([0-9]{{4}})\){_SPACE}*+\z", 1).try_cast("int")


def strip_title_year(title: Column | str) -> Column:
    """Remove a trailing ``(YYYY)`` from the title if it is preceded by whitespace."""
    # The lookbehind anchors the match to the start of a whitespace run, so a long run is scanned only once.
    return F.regexp_replace(title, rf"(?<!{_SPACE}){_SPACE}++\([0-9]{{4}}\)\z", "")


def split_genres(genres: Column | str) -> Column:
    """Split on ``|``, keeping all values as is, including empty strings and the ``NO_GENRES`` placeholder."""
    return F.split(genres, r"\|")


def parse_valid_genres(genres: Column | str) -> Column:
    """Split the genres and drop empty strings and ``NO_GENRES``, preserving order and duplicates."""
    return F.array_remove(F.array_remove(split_genres(genres), ""), NO_GENRES)


def tokenize_words(text: Column | str) -> Column:
    """Extract tokens of two or more letters, numbers or underscores."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}_]{2,}+"), 0)


def distinct_words(text: Column | str) -> Column:
    """Lowercase the text and return its distinct whitespace-separated tokens."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(rf"[^{_SPACE}]++"), 0)
    )
