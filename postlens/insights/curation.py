"""Reports for maintaining the word lists. Input posts must have a unique ``post_id`` and a ``combined_text`` column."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    size,
    split,
    transform,
    when,
)

from postlens.functions.numbers import or_zero
from postlens.functions.text import HASH_SIGN, clean_text, split_tokens, tokenize
from postlens.operators.history import union_tables
from postlens.operators.items import count_items, explode_items
from postlens.operators.partitioning import broadcast_if_small, repartition_by_post
from postlens.operators.tokens import (
    annotate,
    expand_negation_variants,
    screen_tokens,
    token_table,
    with_lemma,
)
from postlens.sources.wordlists import TERM_KINDS, WordLists
from postlens.sources.workspace import materialize

ALIAS_LIST = "brand_alias"


def vocabulary(posts: DataFrame, word_lists: WordLists) -> DataFrame:
    """Return each word that needs a lemma (elongation removed), its frequency and whether it is in the dictionary.

    Each task holds one entry per post and word. Pass posts directly from the source so tasks can be sized by length.
    """
    texts = repartition_by_post(posts.select("post_id", "combined_text"))
    tokens = screen_tokens(token_table(texts, word_lists.language), word_lists)
    counts = (
        tokens.groupBy("post_id", "form")
        .agg(
            count("*").alias("occurrences"),
            count_if(col("form") != col("word")).alias("stretched"),
        )
        .groupBy("form")
        .agg(
            *(F.sum(name).alias(name) for name in ("occurrences", "stretched")),
            count("form").alias("posts"),
        )
        .filter(col("posts") > 0)
    )
    lemmatized = with_lemma(counts, word_lists.lemmas)
    return lemmatized.select(
        col("form").alias("word"), "lemma", "known", "occurrences", "stretched", "posts"
    )


def audit_entries(posts: DataFrame, word_lists: WordLists) -> DataFrame:
    """Count matches for each slang, profanity, topic and alias entry. Unmatchable entries, e.g. phrases, get zeros."""
    term_entries = union_tables(
        word_lists.lexicon.filter(col("kind").isin(*TERM_KINDS)).selectExpr(
            "kind AS list_name", "term AS entry"
        ),
        word_lists.topic_keywords.selectExpr("topic AS list_name", "keyword AS entry"),
    ).distinct()
    aliases = word_lists.brand_aliases.select(
        lit(ALIAS_LIST).alias("list_name"), col("alias").alias("entry")
    )
    # Aliases match on the original word; all other entries match on the term.
    entry_lookup = union_tables(
        expand_negation_variants(term_entries, "entry").withColumn(
            "is_alias", lit(False)
        ),
        aliases.selectExpr(
            "*", "entry AS term", "false AS negated", "true AS is_alias"
        ),
    )
    is_alias = col("canonical").isNotNull()
    tokens = annotate(token_table(posts, word_lists.language), word_lists).select(
        "post_id",
        is_alias.alias("is_alias"),
        when(is_alias, col("word")).otherwise(col("term")).alias("term"),
    )
    metrics = {
        "hits": count_if(~col("negated")),
        "posts": count_distinct(when(~col("negated"), col("post_id"))),
        "negated_hits": count_if("negated"),
    }
    hit_counts = (
        tokens.join(broadcast_if_small(entry_lookup), ["term", "is_alias"])
        .groupBy("list_name", "entry")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return (
        union_tables(term_entries, aliases)
        .join(hit_counts, ["list_name", "entry"], "left")
        .fillna(0, list(metrics))
    )


def missed_mentions(posts: DataFrame, word_lists: WordLists) -> DataFrame:
    """Compare each brand's tagged posts with the posts found by loose alias matching.

    Loose matching also accepts Latin letters, multi-word aliases and inflected forms.
    """
    language_with_latin = replace(
        word_lists.language, letters=f"a-z{word_lists.language.letters}"
    )
    cleaned = clean_text(col("combined_text"))
    # Concatenate both tokenisations into one array so the text is read and cleaned only once.
    tokenized = posts.select(
        "post_id",
        split_tokens(cleaned, word_lists.language).alias("tokens"),
        array_remove(split_tokens(cleaned, language_with_latin), HASH_SIGN).alias(
            "loose_words"
        ),
    )
    words = explode_items(tokenized, concat("tokens", "loose_words"), "word").select(
        "post_id", "pos", "word", (col("pos") >= size("tokens")).alias("loose")
    )
    # Group matching words by the alias start position they imply, and keep only complete matches.
    mentions = (
        words.join(
            broadcast_if_small(
                materialize(_alias_spellings(word_lists), "alias-spellings")
            ),
            ["word", "loose"],
        )
        .groupBy(
            "post_id",
            "canonical",
            "alias",
            "loose",
            "pieces",
            col("pos") - col("piece_no"),
        )
        .count()
        .filter(col("count") == col("pieces"))
    )
    post_matches = mentions.groupBy("post_id", "canonical").agg(
        bool_or(~col("loose")).alias("tagged"), bool_or("loose").alias("found")
    )
    return (
        union_tables(post_matches, word_lists.brand_aliases.select("canonical"))
        .groupBy("canonical")
        .agg(
            count_if("tagged").alias("tagged_posts"),
            count_if("found").alias("found_posts"),
            count_if(col("found") & ~col("tagged")).alias("missed_posts"),
        )
    )


def _alias_spellings(word_lists: WordLists) -> DataFrame:
    """Build a lookup of each ``word`` that matches one of an alias's ``pieces``, for ``loose`` and exact matching."""
    exact = word_lists.brand_aliases.selectExpr(
        "*", "alias AS word", "0 AS piece_no", "1 AS pieces", "false AS loose"
    )
    loose = explode_items(
        word_lists.brand_aliases, array_remove(split("alias", " "), ""), "word"
    ).selectExpr(
        "alias",
        "canonical",
        "word",
        "pos AS piece_no",
        "size(items) AS pieces",
        "true AS loose",
    )
    inflected = loose.withColumnRenamed("word", "lemma").join(
        word_lists.lemmas.filter("word != lemma"), "lemma"
    )
    return union_tables(exact, loose, inflected.drop("lemma"))


def alias_candidates(
    posts: DataFrame, word_lists: WordLists, min_length: int = 5
) -> DataFrame:
    """Return out-of-vocabulary words at Levenshtein distance 1 from a brand alias, with their frequencies.

    Two such strings become equal after deleting at most one letter from each, so an equi-join on deletion variants
    finds every pair without a cross join of words and aliases.
    """
    aliases = word_lists.brand_aliases.filter(length("alias") >= min_length)
    max_alias_length = aliases.agg(or_zero(F.max(length("alias")))).scalar()
    words = (
        count_items(posts, tokenize(col("combined_text"), word_lists.language), "word")
        .filter(length("word").between(min_length, max_alias_length + 1))
        .join(word_lists.lemmas, "word", "left_anti")
        .join(word_lists.brand_aliases.selectExpr("alias AS word"), "word", "left_anti")
    )
    return (
        words.withColumn("variant", explode(_deletion_variants(col("word"))))
        .join(
            aliases.withColumn("variant", explode(_deletion_variants(col("alias")))),
            "variant",
        )
        .filter(levenshtein("word", "alias") == 1)
        .select("word", "alias", "canonical", "occurrences", "posts")
        .distinct()
    )


def _deletion_variants(text: Column) -> Column:
    # Deleting one position past the end is a no-op, which includes the original text as a variant.
    positions = sequence(lit(1), length(text) + 1)
    return array_distinct(
        transform(positions, lambda pos: overlay(text, lit(""), pos, 1))
    )
