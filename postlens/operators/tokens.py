"""Build the token table (one row per token of each post) and derive terms and tags from tokens."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    length,
    lit,
    transform,
    when,
)

from postlens.functions import tags
from postlens.functions.arrays import labels_where, empty_string_array
from postlens.functions.text import HASH_SIGN, negate, normalize_elongation, tokenize
from postlens.language import RUSSIAN, Language
from postlens.operators.items import explode_items, previous_item
from postlens.operators.lookup import join_lookup
from postlens.operators.partitioning import broadcast_if_small
from postlens.sources.wordlists import WordLists


def is_negator(word: Column, language: Language) -> Column:
    """Return whether the word is a negator, or false if it is null."""
    return coalesce(word.isin(*language.negators), lit(False))


def negator_heads(words: Column, heads: Column, language: Language) -> Column:
    """Return the position of each negator's head in a post's dependency parse."""
    return array_compact(
        transform(
            words, lambda word, pos: when(is_negator(word, language), get(heads, pos))
        )
    )


def token_table(posts: DataFrame, language: Language = RUSSIAN) -> DataFrame:
    """Tokenize ``combined_text`` into ``(post_id, pos, word, negated)`` rows.

    A word is flagged as negated if it directly follows a negator, since a negator usually modifies the next word.
    """
    tokens = explode_items(posts, tokenize(col("combined_text"), language), "word")
    is_negated = is_negator(previous_item(), language) & (col("word") != HASH_SIGN)
    return tokens.select("post_id", "pos", "word", is_negated.alias("negated"))


def negated_by_parse(
    posts: DataFrame, parses: DataFrame, language: Language = RUSSIAN
) -> DataFrame:
    """Return the syntactic heads of negators as ``(post_id, pos, word, negators)`` rows.

    ``parses`` has columns ``(post_id, heads)``, where ``heads[i]`` is the position of the head of token ``i``. Missing
    or out-of-range heads, such as those from a stale parse, are ignored.
    """
    parsed = posts.join(parses, "post_id")
    tokens = explode_items(parsed, tokenize(col("combined_text"), language), "negator")
    head = get("heads", col("pos"))
    return (
        tokens.filter(is_negator(col("negator"), language))
        .select("post_id", head.alias("pos"), get("items", head).alias("word"))
        .filter(col("word") != HASH_SIGN)
        .groupBy("post_id", "pos", "word")
        .agg(count("*").alias("negators"))
    )


def screen_tokens(tokens: DataFrame, word_lists: WordLists) -> DataFrame:
    """Determine whether each ``word`` is a candidate term, based on its original spelling.

    Adds ``canonical``, the matching brand if any, and ``form``, the word with elongation normalized. ``form`` is null
    for excluded tokens: hash signs, brand names, stop words and words below the minimum length.
    """
    word = col("word")
    is_excluded = (
        (word == HASH_SIGN)
        | col("canonical").isNotNull()
        | (length(word) < word_lists.language.min_word_length)
        | word_lists.holds("stop_word", word)
    )
    aliases = broadcast_if_small(word_lists.brand_aliases).selectExpr(
        "alias AS word", "canonical"
    )
    form = when(is_excluded, None).otherwise(normalize_elongation(word))
    return tokens.join(aliases, "word", "left").withColumn("form", form)


def form_counts(posts: DataFrame, word_lists: WordLists) -> DataFrame:
    """Count the ``occurrences`` of each ``word`` that needs a lemma, after normalizing elongation."""
    word_counts = token_table(posts, word_lists.language).groupBy("word").count()
    forms = screen_tokens(word_counts, word_lists).filter(col("form").isNotNull())
    return forms.groupBy(col("form").alias("word")).agg(
        F.sum("count").alias("occurrences")
    )


def with_lemma(forms: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Add ``lemma`` and a ``known`` flag with a single dictionary lookup. Unknown words fall back to their ``form``."""
    joined = join_lookup(forms, "form", lemmas.selectExpr("word AS form", "lemma"))
    return joined.withColumns(
        {"known": col("lemma").isNotNull(), "lemma": coalesce("lemma", "form")}
    )


def annotate(tokens: DataFrame, word_lists: WordLists) -> DataFrame:
    """Apply all token rules to rows with ``word`` and ``negated`` columns.

    Adds ``canonical``, ``form``, ``lemma``, ``term`` (null for excluded tokens) and ``tags``.
    Negation is applied before the slang and profanity lookups, so a negated word does not match its plain entry.
    Slang listed with both polarities is treated as positive.
    """
    return with_terms(
        with_lemma(screen_tokens(tokens, word_lists), word_lists.lemmas), word_lists
    )


def with_terms(tokens: DataFrame, word_lists: WordLists) -> DataFrame:
    """Add ``term`` and ``tags`` to screened tokens with a ``lemma``. The last step of :func:`annotate`."""
    word = col("word")
    lemma = col("lemma")
    term = col("term")
    canonical = col("canonical")
    spelling_tags = (
        when(word == HASH_SIGN, lit([tags.HASHTAG]))
        .when(canonical.isNotNull(), array(tags.brand_tag(canonical)))
        .when(col("form") != word, lit([tags.ELONGATED]))
        .otherwise(empty_string_array())
    )
    slang_tags = (
        when(word_lists.holds("slang_pos", term), lit([tags.SLANG_POS]))
        .when(word_lists.holds("slang_neg", term), lit([tags.SLANG_NEG]))
        .otherwise(empty_string_array())
    )
    profanity_tags = labels_where({tags.PROFANITY: word_lists.holds("profanity", term)})
    terms = tokens.withColumn(
        "term", when(col("negated"), negate(lemma)).otherwise(lemma)
    )
    return terms.withColumn("tags", concat(spelling_tags, slang_tags, profanity_tags))


def expand_negation_variants(entries: DataFrame, column: str) -> DataFrame:
    """Expand each word list entry into two rows, one with its plain ``term`` and one with its ``negated`` term."""
    entry = col(column)
    variants = entries.withColumn("negated", explode(lit([False, True])))
    return variants.withColumn(
        "term", when(col("negated"), negate(entry)).otherwise(entry)
    )
