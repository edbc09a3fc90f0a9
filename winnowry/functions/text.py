"""Column functions for normalizing and comparing names, cities, categories and ids."""

from __future__ import annotations

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from winnowry.functions.dates import ISO_DATE_PATTERN

# Accented letters that can appear in Portuguese names.
ACCENTED = "ÁÉÍÓÚÂÊÔÃÕÀÜÇ"

# List characters explicitly: Java regex uses a bit set for plain character classes, but not for those with ranges.
LETTERS = string.ascii_letters + ACCENTED + ACCENTED.lower()

# Regex character class bodies defining the characters that profiling accepts within a word.
NAME_ALPHABET = LETTERS + "£'"
PRODUCT_ALPHABET = NAME_ALPHABET + string.digits + r'"()\-.,&'

VALUE_CLASSES = ("null", "blank", "date", "number", "other")


def _get_alphabet(keep_digits: bool) -> str:
    return LETTERS + string.digits if keep_digits else LETTERS


def _strip_accents(letters: str) -> str:
    return "".join(unicodedata.normalize("NFD", letter)[0] for letter in letters)


@cache
def _get_accented_latin_chars() -> str:
    """Return all characters whose NFD decomposition is a Latin letter followed by accents."""
    decomposed = (
        (chr(codepoint), unicodedata.normalize("NFD", chr(codepoint)))
        for codepoint in range(0xC0, 0x2200)
    )
    return "".join(
        letter
        for letter, parts in decomposed
        if len(parts) > 1 and unicodedata.name(parts[0], "").startswith("LATIN")
    )


def fold_name(column: Column | str, keep_digits: bool = False) -> Column:
    """Normalize a name to lowercase ASCII words separated by single spaces.

    Unsupported characters are removed first, without inserting a space. This repairs many cases of
    mis-decoded UTF-8 (``SÃ£o`` becomes ``sao``) but drops foreign letters (``Muñoz`` becomes ``muoz``).
    """
    filtered = F.regexp_replace(column, f"[^{_get_alphabet(keep_digits)}' ]", "")
    single_spaced = F.trim(F.regexp_replace(filtered, " {2,}", " "))
    letters = string.ascii_uppercase + ACCENTED + ACCENTED.lower()
    return F.translate(single_spaced, letters, _strip_accents(letters).lower())


def normalize_name(column: Column | str, keep_digits: bool = False) -> Column:
    """Apply :func:`fold_name`, then capitalize the first letter and each letter after a space or apostrophe."""
    # initcap only treats spaces as word boundaries, so temporarily add one after each apostrophe.
    apostrophe = F.lit("'")
    padded_apostrophe = F.lit("' ")
    words = F.replace(fold_name(column, keep_digits), apostrophe, padded_apostrophe)
    return F.replace(F.initcap(words), padded_apostrophe, apostrophe)


def fold_accents(column: Column | str) -> Column:
    """Lowercase the text and strip Latin and combining accents, preserving all other characters."""
    letters = _get_accented_latin_chars()
    without_combining_marks = F.regexp_replace(column, r"[̀-ͯ]+", "")
    return F.lower(
        F.translate(without_combining_marks, letters, _strip_accents(letters))
    )


def normalize_id(column: str) -> Column:
    """Trim an id and uppercase its ASCII letters. Return null if the result is empty."""
    # Few ids contain lowercase letters, and checking for one is cheaper than always calling translate.
    return F.expr(f"""CASE WHEN `{column}` RLIKE '[a-z]'
                 THEN translate(trim(`{column}`), '{string.ascii_lowercase}', '{string.ascii_uppercase}')
                 WHEN trim(`{column}`) <> '' THEN trim(`{column}`) END""")


def is_blank(column: str) -> Column:
    """Check whether the value is empty or contains only spaces."""
    return F.expr(f"trim(`{column}`) = ''")


def is_missing(column: str) -> Column:
    """Check whether the value is null, is empty or contains only spaces."""
    return F.expr(f"`{column}` IS NULL OR trim(`{column}`) = ''")


def is_regular_text(column: str, alphabet: str) -> Column:
    """Check whether the value is one or more words of ``alphabet`` characters, separated by single spaces."""
    return F.rlike(column, F.lit(rf"\A(?>[{alphabet}]+)(?: [{alphabet}]+)*+\z"))


def has_unsupported_alphanumerics(column: str, keep_digits: bool = False) -> Column:
    """Check whether :func:`fold_name` would remove any Unicode letter or decimal digit."""
    return F.rlike(
        column, F.lit(rf"[\p{{L}}\p{{Nd}}&&[^{_get_alphabet(keep_digits)}]]")
    )


def classify_value(column: str) -> Column:
    """Classify the value as one of :data:`VALUE_CLASSES` based on its format."""
    return F.expr(rf"""CASE WHEN `{column}` IS NULL THEN 'null'
                  WHEN trim(`{column}`) = '' THEN 'blank'
                  WHEN ascii(`{column}`) > ascii('9') THEN 'other'
                  WHEN `{column}` RLIKE r'\A-?\d+(?:\.\d+)?\z' THEN 'number'
                  WHEN `{column}` RLIKE r'\A{ISO_DATE_PATTERN}\z' THEN 'date'
                  ELSE 'other' END""")
