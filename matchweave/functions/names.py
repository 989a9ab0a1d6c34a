"""Normalization and fuzzy matching of team and player names."""

import unicodedata
from itertools import filterfalse

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from matchweave.functions.subsequences import subsequence_ratio

# Legal forms and generic words that providers include inconsistently in club names.
LEGAL_WORDS = (
    "fc",
    "cf",
    "afc",
    "sc",
    "ac",
    "cd",
    "ud",
    "sd",
    "fk",
    "bk",
    "if",
    "club",
    "calcio",
)

_WORD_CHARACTERS = r"\p{L}\p{N}_"
# Dotted legal forms only match when attached to the following word, as in "F.C.Porto".
_ATTACHED_LEGAL_FORM_PATTERN = (
    rf"(?:^|[^{_WORD_CHARACTERS}])(?:f\.c\.|c\.f\.)+(?=[{_WORD_CHARACTERS}])"
)
_LEGAL_WORD_PATTERN = rf" (?:{'|'.join(LEGAL_WORDS)})(?= )"


def _remove_accents(text: str | None) -> str | None:
    if text is None or text.isascii():
        return text
    return "".join(
        filterfalse(unicodedata.combining, unicodedata.normalize("NFKD", text))
    )


def strip_accents(text: Column | str) -> Column:
    """Apply Unicode NFKD and drop combining characters, which Spark has no built-in for; ø and ł are unchanged."""

    @F.arrow_udf("string")
    def strip_accents_udf(texts: pa.Array) -> pa.Array:
        return pa.array(map(_remove_accents, texts.to_pylist()), texts.type)

    return strip_accents_udf(text)


def normalize_name(name: Column | str) -> Column:
    """Lowercase and strip accents, punctuation and legal words: "1. FC Köln" becomes "1 koln"; null becomes ""."""
    padded = F.concat_ws("", F.lit(" "), F.lower(strip_accents(name)), F.lit(" "))
    words = F.regexp_replace(
        F.regexp_replace(padded, _ATTACHED_LEGAL_FORM_PATTERN, " "),
        f"[^{_WORD_CHARACTERS}]+",
        " ",
    )
    return F.trim(F.regexp_replace(words, _LEGAL_WORD_PATTERN, ""))


def sort_words(normalized: Column | str) -> Column:
    """Sort the words of a normalized name by code point so that comparisons ignore word order."""
    return F.array_join(F.sort_array(F.split(normalized, " ")), " ")


def name_similarity(first: Column | str, second: Column | str) -> Column:
    """Score the similarity of two raw names from 0 to 100, ignoring word order."""
    return subsequence_ratio(
        sort_words(normalize_name(first)), sort_words(normalize_name(second))
    )
