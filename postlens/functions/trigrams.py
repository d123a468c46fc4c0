"""Trigram extraction from text and from regex search patterns."""

import re
from collections import deque

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, lit, regexp_extract_all

# Only a common subset of regex syntax is supported. Anything else, such as an inline flag, may change the meaning of
# the rest of the pattern, so no required trigrams are derived from such patterns.
_REGEX_TOKEN = re.compile(
    r"""(?P<open> \( (?: \?: | (?!\?) ) ) | (?P<close> \) ) | (?P<bar> \| )
    | (?P<optional> (?: [*?] | \{ 0+ (?: ,[0-9]* )? \} ) [?+]? )
    | (?P<repeated> (?: \+ | \{ [0-9]+ (?: ,[0-9]* )? \} ) [?+]? )
    | (?P<unknown> [.^$] | \\[wWdDsSbBAzZ] | \[ \^?+ (?: [^][\\] | \\[wWdDsS] )+ \] )
    | (?P<literal> [^][(){}\\] | \\[ -/:-@[-`{-~] )
    | (?P<unsupported> . )""",
    re.VERBOSE | re.DOTALL,
)
# A group that would push the number of alternatives over this limit is treated as unknown text.
_MAX_ALTERNATIVES = 64
_UNKNOWN = (None,)


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams of a text column."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def required_trigrams(pattern: str) -> set[frozenset[str]] | None:
    """Return trigram sets such that any match of a valid pattern contains at least one full set, or None if unknown."""
    tokens = deque(
        (match.lastgroup, match[0][-1]) for match in _REGEX_TOKEN.finditer(pattern)
    )
    try:
        alternatives = _expand_alternatives(tokens)
    except (ValueError, RecursionError):
        return None
    required = {
        frozenset("".join(gram) for gram in zip(alt, alt[1:], alt[2:]) if all(gram))
        for alt in alternatives
    }
    return required if all(required) else None


def _expand_alternatives(tokens: deque) -> list[tuple[str | None, ...]]:
    """Consume tokens to the end of the group and return its alternatives, with None for each span of unknown text."""
    finished, current = [], [()]
    while tokens:
        kind, char = tokens.popleft()
        if kind == "close":
            break
        if kind == "bar":
            finished, current = finished + current, [()]
            continue
        if kind not in ("open", "literal", "unknown"):
            raise ValueError(f"Cannot tell what {char} requires")
        suffixes = (
            _expand_alternatives(tokens)
            if kind == "open"
            else [(char,) if kind == "literal" else _UNKNOWN]
        )
        if tokens and tokens[0][0] in ("optional", "repeated"):
            suffixes = (
                [alt + _UNKNOWN for alt in suffixes]
                if tokens.popleft()[0] == "repeated"
                else [_UNKNOWN]
            )
        if len(current) * len(suffixes) > _MAX_ALTERNATIVES:
            suffixes = [_UNKNOWN]
        current = [prefix + suffix for prefix in current for suffix in suffixes]
    return finished + current
