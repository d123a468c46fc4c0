"""Text cleaning and tokenization.

A *token* is a word or a ``#`` in the cleaned post. A *term* is a token's lemma, prefixed with ``NEG_`` if the token
is negated. ``processed_text`` holds a post's terms, separated by spaces.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    when,
)

from postlens.language import RUSSIAN, Language

NEGATION_PREFIX = "NEG_"
HASH_SIGN = "#"

# A link extends to the next Unicode whitespace character and may start in the middle of a word.
LINK_PATTERN = r"(?U)http\S+|www\S+"
# Three or more consecutive identical characters.
ELONGATION_PATTERN = r"(.)\1{2,}+"
# A sentence ends after a newline, or after a period, exclamation mark or question mark followed by whitespace.
SENTENCE_END_PATTERN = r"(?U)(?<=\n)|(?<=[.!?])(?=\s)"


def or_empty(text: Column) -> Column:
    """Coalesce null to an empty string."""
    return coalesce(text, lit(""))


def combine_text(title: Column, body: Column) -> Column:
    """Concatenate title and body with a space, which is kept even if either is null."""
    return concat(or_empty(title), lit(" "), or_empty(body))


def split_sentences(text: Column) -> Column:
    """Split text into sentences without trimming them. Null yields one empty sentence."""
    return split(or_empty(text), SENTENCE_END_PATTERN)


def lowercase(value: Column) -> Column:
    """Cast a value to a lowercase string."""
    return lower(value.cast("string"))


def strip_links(text: Column) -> Column:
    """Replace each link in lowercase text with a space."""
    # Most posts have no link, and a substring search is far cheaper than the regex.
    may_have_link = text.contains("http") | text.contains("www")
    return when(may_have_link, regexp_replace(text, LINK_PATTERN, " ")).otherwise(text)


def clean_text(text: Column) -> Column:
    """Lowercase the text and strip links."""
    return strip_links(lowercase(text))


def strip_non_alphabet(text: Column, language: Language = RUSSIAN) -> Column:
    """Replace each character of lowercase text that is not a letter of the language or a ``#`` with a space."""
    return regexp_replace(text, f"[^{language.letters}{HASH_SIGN} ]", " ")


def split_tokens(cleaned_text: Column, language: Language = RUSSIAN) -> Column:
    """Split cleaned text into tokens: runs of the language's letters and individual ``#`` characters."""
    return regexp_extract_all(
        cleaned_text, lit(f"[{language.letters}]+|{HASH_SIGN}"), 0
    )


def token_separators(cleaned_text: Column, language: Language = RUSSIAN) -> Column:
    """Return the separator that follows each token in cleaned text."""
    separator_pattern = f"[^{language.letters}{HASH_SIGN}]*"
    return regexp_extract_all(
        cleaned_text,
        lit(f"(?:[{language.letters}]+|{HASH_SIGN})({separator_pattern})"),
        1,
    )


def tokenize(text: Column, language: Language = RUSSIAN) -> Column:
    """Clean raw post text and split it into tokens."""
    return split_tokens(clean_text(text), language)


def extract_hashtags(text: Column, language: Language = RUSSIAN) -> Column:
    """Extract lowercase hashtags without the leading ``#``, ignoring any inside links."""
    return regexp_extract_all(
        clean_text(text), lit(f"{HASH_SIGN}([{language.letters}]+)"), 1
    )


def normalize_elongation(word: Column) -> Column:
    """Collapse each run of three or more identical characters into one."""
    return regexp_replace(word, ELONGATION_PATTERN, "$1")


def negate(lemma: Column) -> Column:
    """Add the negation prefix to a lemma."""
    return concat(lit(NEGATION_PREFIX), lemma)


def strip_prefix(text: Column, prefix: str) -> Column:
    """Remove ``prefix`` from the start of the text, if present."""
    return when(text.startswith(prefix), substr(text, lit(len(prefix) + 1))).otherwise(
        text
    )


def split_terms(processed_text: Column) -> Column:
    """Split processed text into terms. Null yields an empty array."""
    return array_remove(split(or_empty(processed_text), " "), "")


def text_length(text: Column) -> Column:
    """Return the text length in code points."""
    return length(text).cast("long")
