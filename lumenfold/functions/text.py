"""Native text-cleaning and tokenising expressions.

Java's ``\\W`` is ASCII-only, so word characters are spelled out as Unicode
letters, Unicode digits and underscore; accented and non-Latin words survive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Web links: "http" or "www" and the run of non-space characters after it.
LINK = r"(?U)(http\S+|www\S+)"
NON_WORD = r"[^\p{L}\p{N}_]"
WORD_RUN_2 = r"[\p{L}\p{N}_]{2,}"
# Word-frequency tokens: runs of letters, digits and apostrophes.
FREQ_TOKEN = r"[\p{L}\p{N}'\x{2019}]+"
POSSESSIVE = r"['\x{2019}]s$"


def clean_text(text: Column) -> Column:
    """Delete links, turn non-word characters into spaces, collapse spaces, trim."""
    no_links = F.regexp_replace(text, LINK, "")
    spaced = F.regexp_replace(no_links, NON_WORD, " ")
    return F.trim(F.regexp_replace(spaced, r" +", " "))


def whitespace_tokens(text: Column) -> Column:
    """White-space separated pieces of the text (no empty pieces)."""
    trimmed = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"(?U)\s+"))


def term_tokens(text: Column) -> Column:
    """Lower-cased runs of two or more word characters (bag-of-words terms)."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_RUN_2), 0)


def frequency_tokens(text: Column, stop_words: list[str]) -> Column:
    """Word-frequency tokens: lower-cased, possessive removed, short, numeric and stop words dropped."""
    raw = F.regexp_extract_all(F.lower(text), F.lit(FREQ_TOKEN), 0)
    stripped = F.transform(raw, lambda t: F.regexp_replace(t, POSSESSIVE, ""))
    stops = F.array(*[F.lit(w) for w in stop_words]) if stop_words else F.array().cast("array<string>")
    return F.filter(
        stripped,
        lambda t: (F.length(t) >= 2) & ~t.rlike(r"^\p{N}+$") & ~F.array_contains(stops, t),
    )
