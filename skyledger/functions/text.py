"""Text cleaning: title case for region names and the description tokeniser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop words removed from descriptions, as listed by the word analysis.  Words of
# fewer than three letters are dropped by the length rule anyway.
STOP_WORDS = [
    "the", "and", "to", "of", "a", "in", "that", "it", "was", "for",
    "on", "is", "with", "as", "at", "by", "an", "this", "i", "my",
    "we", "our", "you", "your", "they", "their", "he", "she", "his",
    "her", "its", "from", "or", "which", "me", "him", "them", "were",
    "been", "have", "has", "had", "be", "there", "when", "who", "what",
    "where", "why", "how",
]

# White space the tokeniser splits on: tab, line feed, vertical tab, form feed,
# carriage return, the information separators U+001C-U+001F, space, next line
# (U+0085) and every Unicode space separator.
WHITE_SPACE_CLASS = r"\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Zs}"
MIN_TOKEN_LENGTH = 3


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(s: str | Column) -> Column:
    """Upper-case a letter at the start or after any non-letter, lower-case every other
    letter and keep other characters: 'new york' -> 'New York',
    'District of Columbia' -> 'District Of Columbia'."""
    # Split after every non-letter, so each piece starts with its first letter,
    # then capitalise each piece and glue the pieces back together.
    pieces = F.split(_col(s), r"(?<=\P{L})", -1)
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def strip_white_space(text: str | Column) -> Column:
    """Text without the white space at both ends."""
    return F.regexp_replace(_col(text), rf"^[{WHITE_SPACE_CLASS}]+|[{WHITE_SPACE_CLASS}]+\z", "")


def _letters(text: str | Column) -> Column:
    """Lower-cased text without anything but ASCII letters and white space."""
    return F.regexp_replace(F.lower(F.coalesce(_col(text), F.lit(""))), f"[^a-z{WHITE_SPACE_CLASS}]", "")


def clean_text(text: str | Column) -> Column:
    """Lower-case, delete everything but ASCII letters and white space, and fold each
    run of white space into one blank; null text gives the empty string."""
    return F.trim(F.regexp_replace(_letters(text), f"[{WHITE_SPACE_CLASS}]+", " "))


def raw_words(text: str | Column) -> Column:
    """Cleaned text split into words, before stop words and short words are removed; white
    space at an end leaves an empty word there."""
    return F.split(_letters(text), f"[{WHITE_SPACE_CLASS}]+")


def is_content_word(word: str | Column) -> Column:
    """True for a word of three or more letters that is not a stop word."""
    w = _col(word)
    return (F.length(w) >= MIN_TOKEN_LENGTH) & ~w.isin(STOP_WORDS)


def tokenize(text: str | Column) -> Column:
    """A description's content words in order, repeats kept: punctuation and digits are
    deleted ('miles-away' -> 'milesaway'), short words and stop words dropped."""
    return F.filter(raw_words(text), is_content_word)
