"""Parse JSON strings and extract data embedded in HTML script elements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON = {"allowSingleQuotes": "false"}

# Matches from an opening script tag (case-insensitive, any attributes) to the next closing tag or the end of the page.
_SCRIPT_ELEMENT = (
    r"""(?i)<script(?=[\s/>])(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+>"""
    r"((?:[^<]++|<(?!/script[\s/>]))*+)"
)
_JSON_VARIABLE = r"(?U)var\s+([\p{L}\p{N}_]+)\s*=\s*JSON\.parse"


def parse_json(text: Column, schema: str) -> Column:
    """Parse JSON strictly, returning null unless the text is exactly one complete value matching `schema`.

    `from_json` alone accepts trailing garbage and returns partial results for truncated input. To reject both, the
    text is wrapped in an object with a trailing sentinel field, and must also parse as the only element of an array.
    No trailing content is valid in both an object and an array, so no input can close or extend both wrappers.
    """

    def parse_strict(json_text: Column) -> Column:
        envelope = F.concat(F.lit('{"value":'), json_text, F.lit(',"complete":true}'))
        parsed = F.from_json(
            envelope, f"value {schema}, complete boolean", _STRICT_JSON
        )
        is_single_value = (
            F.json_array_length(F.concat(F.lit("["), json_text, F.lit("]"))) == 1
        )
        return F.get(
            F.filter(
                F.array(parsed), lambda record: record["complete"] & is_single_value
            ),
            0,
        )["value"]

    # Bind the text to a lambda variable so Spark evaluates it once rather than once per wrapper.
    return F.transform(F.array(text), parse_strict)[0]


def extract_script_texts(html: Column | str) -> Column:
    """Extract the text of each script element, in document order."""
    return F.coalesce(F.regexp_extract_all(html, F.lit(_SCRIPT_ELEMENT)), F.array())


def extract_json_variables(scripts: Column | str) -> Column:
    """Extract NAME from each `var NAME = JSON.parse` in the scripts, preserving order and duplicates."""
    return F.flatten(
        F.transform(
            scripts, lambda script: F.regexp_extract_all(script, F.lit(_JSON_VARIABLE))
        )
    )


def extract_embedded_text(scripts: Column | str, variable: str) -> Column:
    """Extract the text between `('` and `')` after `var <variable>`, from the first script containing that declaration."""
    declaration = f"var {variable}"
    script = F.get(F.filter(scripts, lambda text: text.contains(declaration)), 0)
    return F.regexp_extract(
        script, rf"(?s)\A(?>.*?\Q{declaration}\E)(?>.*?\(')((?:[^']++|'(?!\)))*+)'\)", 1
    )


def decode_hex_escapes(text: Column | str) -> Column:
    r"""Decode `\xHH` escapes in a single pass, leaving all other text unchanged.

    The escapes are rewritten as JSON `\u00HH` escapes so that Spark's JSON parser does the decoding.
    """
    escaped = F.regexp_replace(text, r"\\(?!x\p{XDigit}{2})", r"\\u005C")
    json_escaped = F.replace(
        F.replace(escaped, F.lit('"'), F.lit(r"\"")), F.lit(r"\x"), F.lit(r"\u00")
    )
    json_array = F.concat(F.lit('["'), json_escaped, F.lit('"]'))
    return F.get(
        F.from_json(json_array, "array<string>", {"allowUnquotedControlChars": "true"}),
        0,
    )
