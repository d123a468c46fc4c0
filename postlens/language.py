"""Language-specific settings for text processing."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Language:
    """A language's alphabet and negation words.

    ``letters`` is the body of a regex character class listing the lowercase letters allowed in words. Words shorter
    than ``min_word_length`` carry too little meaning to be used as terms.
    """

    letters: str
    negators: tuple[str, ...]
    min_word_length: int = 3


RUSSIAN = Language(letters="а-яё", negators=("не", "нет", "ни", "никогда"))
