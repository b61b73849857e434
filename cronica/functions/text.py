"""Column expressions for Spanish text: folding, word splitting and punctuation stripping.

All are built-in Spark SQL expressions, so they run inside whole-stage code generation
and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case vowels with an acute accent or a diaeresis, and their plain forms.  The
# letter ñ is a letter of its own in Spanish and is never folded.
ACCENTED = "áéíóúýäëïöüÿ"
PLAIN = "aeiouyaeiouy"
# The same marks as characters of their own, after their letter.
COMBINING = "\u0301\u0308"
# Upper-case vowels with an acute accent, and their plain forms.
ACCENTED_UPPER = "ÁÉÍÓÚ"
PLAIN_UPPER = "AEIOU"

# Runs of white space (Unicode), the separator of title words.
WHITESPACE_RUN = r"(?U)\s+"
# A word for the normalised filter: a run of Unicode letters and digits.
WORD = r"[\p{L}\p{N}]+"
# Everything that is not a Unicode letter, number, underscore or white space.  The
# information-separator controls U+001C..U+001F count as white space, as in Python.
NOT_WORD_OR_SPACE = r"(?U)[^\p{L}\p{N}_\s\x{1c}-\x{1f}]"


def fold(col: Column) -> Column:
    """Lower case with acute accents and diaeresis removed; ñ is kept."""
    return F.translate(F.lower(col), ACCENTED + COMBINING, PLAIN)


def fold_text(value: str) -> str:
    """The same folding for a Python string (used for lookup lists on the driver)."""
    return value.lower().translate(str.maketrans(ACCENTED, PLAIN, COMBINING))


def json_object(col: Column, fields: str) -> Column:
    """A text parsed as exactly one JSON object with the given fields; NULL if it is anything else.

    Parsed inside brackets, text after the object makes the array invalid or longer than one.
    """
    parsed = F.from_json(F.concat(F.lit("["), col, F.lit("]")), f"ARRAY<STRUCT<{fields}>>", {"allowSingleQuotes": "false"})
    return F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0)))


def split_words(col: Column) -> Column:
    """Words of a text split at runs of white space, without empty words."""
    return F.filter(F.split(col, WHITESPACE_RUN), lambda w: w != F.lit(""))


def strip_punctuation(col: Column, drop_newlines: bool = False) -> Column:
    """Deletes every character that is not a letter, number, '_' or white space."""
    stripped = F.regexp_replace(col, NOT_WORD_OR_SPACE, "")
    if drop_newlines:
        stripped = F.regexp_replace(stripped, "\n", "")
    return stripped


def normalize_label(col: Column) -> Column:
    """Trimmed, upper-cased label with acute accents removed; NULL and '' become NULL."""
    label = F.translate(F.upper(F.trim(col)), ACCENTED_UPPER, PLAIN_UPPER)
    return F.when(label != F.lit(""), label)
