"""Normalization of Spanish labels, names and free text."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    trim,
    when,
)

# Smaller differences between mean sentiment scores are floating-point noise from summation order.
_SENTIMENT_TOLERANCE = 1e-9


def fold_accents(text: Column) -> Column:
    """Strip acute accents from lowercase vowels, preserving ñ and ü."""
    return translate(text, "áéíóú", "aeiou")


def clean_text(text: Column | str, stop_words: Collection[str]) -> Column:
    """Normalize text to its lowercase content words, in order and joined by single spaces.

    Symbols and line feeds are removed without inserting a space, so "hijo(a)" becomes "hijoa".
    Tokens containing a digit and stop words are dropped. Stop words are matched before accent
    folding: "más" is dropped but "mas" is kept. Null input returns null.
    """
    normalized = regexp_replace(lower(text), r"(?U)[^\p{L}\p{N}_\s]|\n", "")
    words = transform(split(normalized, " "), lambda word: btrim(word, lit("_")))
    ignored_words = ["", *sorted(stop_words)]
    content_words = F.filter(
        words, lambda word: ~(word.isin(ignored_words) | word.rlike(r"[\p{Nd}¹²³]"))
    )
    return fold_accents(array_join(content_words, " "))


def compact_label(label: Column | str, stop_words: Collection[str]) -> Column:
    """Normalize a plan or profession label to a single token; null becomes "noIdentificado"."""
    cleaned = clean_text(coalesce(label, lit("No Identificada")), stop_words)
    joined = replace(cleaned, lit(" "))
    return replace(joined, lit("identificada"), lit("noIdentificado"))


def fold_name(name: Column | str) -> Column:
    """Normalize case, acute accents and spacing in a person's name."""
    return trim(regexp_replace(fold_accents(lower(name)), " {2,}", " "))


def sentiment_label(negative: Column, positive: Column) -> Column:
    """Return the dominant sentiment: "1" negative, "2" positive, "0" tied or unknown."""
    return (
        when(negative - positive >= _SENTIMENT_TOLERANCE, "1")
        .when(positive - negative >= _SENTIMENT_TOLERANCE, "2")
        .otherwise("0")
    )
