"""Menu name normalization for matching, and name-based identifiers."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-word regex patterns for menu abbreviations, mapped to their expansions.
ABBREVIATIONS = {
    r"([0-9]+)pc": "$1 piece",
    r"oz": "ounce",
    r"slaw": "coleslaw",
}


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, collapse punctuation and whitespace to single spaces, and expand abbreviations."""
    text = F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}0-9_]+", " "))
    for pattern, replacement in ABBREVIATIONS.items():
        text = F.regexp_replace(text, rf"(?<![^ ]){pattern}(?![^ ])", replacement)
    return text


def sort_words(text: Column | str) -> Column:
    """Sort the words of a normalized name by code point, so that comparisons ignore word order."""
    return F.array_join(F.sort_array(F.split(text, " ")), " ")


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams, padding each word with two leading spaces and one trailing space."""
    padded = F.concat(
        F.lit("  "), F.replace(text, F.lit(" "), F.lit("   ")), F.lit(" ")
    )
    # Skip trigrams that end in two spaces: they span the padding between words and belong to neither.
    return F.array_distinct(
        F.regexp_extract_all(padded, F.lit(r"(?=(...))(?!.  )."), 1)
    )


def uuid5(namespace: uuid.UUID, name: Column) -> Column:
    """Return the RFC 4122 version 5 (name-based) UUID as a lowercase, hyphenated string."""
    digest = F.sha1(F.concat(F.unhex(F.lit(namespace.hex)), F.encode(name, "UTF-8")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    digest_with_variant = F.overlay(digest, variant, 17)
    return F.regexp_replace(
        digest_with_variant, r"^(.{8})(.{4}).(.{3})(.{4})(.{12}).*", "$1-$2-5$3-$4-$5"
    )
