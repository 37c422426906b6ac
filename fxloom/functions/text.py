"""Words, paragraphs and chunks of whole texts. Every pattern runs in time linear in the text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    unhex,
)

from fxloom.config import CHUNK_TARGET

PARAGRAPH_BREAK = "\n\n"

_TERM_PATTERN = r"[\p{L}\p{Nd}]++"
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"
_PARAGRAPH_BREAK_PATTERN = r"(?U)(?<!\s)[^\S\n]*+\n[^\S\n]*+\n\s*+"


def terms(text: Column | str) -> Column:
    """The runs of letters and digits of a text, lower-cased, in order and with repeats."""
    return regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)


def digest(text: Column | str) -> Column:
    """The SHA-256 of a text: 32 bytes to compare and shuffle in its place."""
    return unhex(sha2(text, 256))


def strip_whitespace(text: Column | str) -> Column:
    """Remove surrounding Unicode white space, where ``trim`` removes only spaces."""
    return regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def normalize_paragraphs(text: Column | str) -> Column:
    """The text's stripped paragraphs with exactly one blank line between them and LF line ends."""
    unix = regexp_replace(text, r"\r\n?", "\n")
    return regexp_replace(
        strip_whitespace(unix), _PARAGRAPH_BREAK_PATTERN, PARAGRAPH_BREAK
    )


def split_paragraphs(text: Column | str) -> Column:
    """The non-empty, stripped paragraphs of a text."""
    return array_remove(split(normalize_paragraphs(text), PARAGRAPH_BREAK), "")


def chunk_text(text: Column | str, target: int = CHUNK_TARGET) -> Column:
    """Cut a text into consecutive runs of whole paragraphs of about ``target`` characters.

    A paragraph joins a chunk if the two are together shorter than ``target``, not counting the blank line
    between them, so a chunk is the longest run of at most ``target + 1`` characters. The first chunk is
    also charged for a leading blank line. A paragraph that exceeds the limit by itself stays whole.
    """
    if target < 2:
        raise ValueError("the chunk target must be at least two characters")
    longest_run = rf"\A.{{1,{target - 1}}}|(?!\A).{{1,{target + 1}}}"
    chunk = rf"(?s)\G(?:\n\n)?+({longest_run}|.+?)(?=\n\n|\z)"
    return regexp_extract_all(normalize_paragraphs(text), lit(chunk), 1)
