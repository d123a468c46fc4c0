"""Tag constants and expressions that detect post-level signals.

Signals are detected on lowercase text, before links and punctuation are removed.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, transform

from postlens.functions.text import strip_prefix

EMO_POS = "TAG_EMO_POS"
EMO_NEG = "TAG_EMO_NEG"
SARCASM = "TAG_SARCASM"
EXCLAM_STRONG = "TAG_EXCLAM_STRONG"
QUESTION_STRONG = "TAG_QUESTION_STRONG"
LAUGHTER = "TAG_LAUGHTER"
HASHTAG = "TAG_HASHTAG"
ELONGATED = "TAG_ELONGATED"
SLANG_POS = "TAG_SLANG_POS"
SLANG_NEG = "TAG_SLANG_NEG"
PROFANITY = "TAG_PROFANITY"
BRAND_PREFIX = "TAG_BRAND_"

# Written laughter: "ахаха" and variants at the start of a word, "хаха" or "хехе" anywhere, and "хии".
LAUGHTER_PATTERN = r"(\A|[^\p{L}\p{N}_])(а?х[ае]?){2}|(х[ае]){2}|хии"
# Every laughter match contains this pattern. Its literal first character rules out most posts several times faster.
_LAUGHTER_PREFILTER_PATTERN = "х[ае]{0,2}[хи]"


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    """Check whether the text contains any of the phrases as a literal substring."""
    pattern = "|".join(_escape_regex(phrase) for phrase in phrases)
    return text.rlike(pattern) if pattern else lit(False)


def has_emoji(text: Column, emoji: Iterable[str]) -> Column:
    """Check for any of the given emoji. Only single code points are used, so emoticons such as ``:)`` never match."""
    escaped_emoji = [_escape_regex(entry) for entry in sorted(emoji) if len(entry) == 1]
    if not escaped_emoji:
        return lit(False)
    # Java tests character class members sequentially; the enclosing range rejects ordinary letters in one check.
    return text.rlike(
        f"[{escaped_emoji[0]}-{escaped_emoji[-1]}&&[{''.join(escaped_emoji)}]]"
    )


def has_sarcasm(text: Column, markers: Iterable[str]) -> Column:
    """Check whether the text contains both an exclamation mark and a sarcasm marker, even inside a word."""
    return text.contains("!") & contains_any(text, markers)


def has_strong_exclamation(text: Column) -> Column:
    """Check for two consecutive exclamation marks."""
    return text.contains("!!")


def has_strong_question(text: Column) -> Column:
    """Check for two consecutive question marks."""
    return text.contains("??")


def has_laughter(text: Column) -> Column:
    """Check whether the text contains written laughter."""
    return text.rlike(_LAUGHTER_PREFILTER_PATTERN) & text.rlike(LAUGHTER_PATTERN)


def brand_tag(display_name: Column) -> Column:
    """Build a brand mention tag from the brand's display name."""
    return concat(lit(BRAND_PREFIX), display_name)


def mentioned_brands(tags: Column) -> Column:
    """Extract brand display names from a post's tags, including duplicates."""
    brand_tags = F.filter(tags, lambda tag: tag.startswith(BRAND_PREFIX))
    return transform(brand_tags, lambda tag: strip_prefix(tag, BRAND_PREFIX))


def _escape_regex(literal: str) -> str:
    return "".join(
        char if char.isalnum() else f"\\x{{{ord(char):x}}}" for char in literal
    )
