"""Text analysis: extract terms, tags and topics from post text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    size,
    sort_array,
    struct,
    when,
)

from postlens.functions import tags
from postlens.functions.arrays import join_labels, labels_where
from postlens.functions.text import HASH_SIGN, lowercase, or_empty, tokenize
from postlens.functions.topics import topic_flags
from postlens.models.linear import WEIGHT_COLUMNS, LinearModel
from postlens.operators.items import (
    aggregate_per_post,
    post_key,
    previous_item,
    explode_posts,
)
from postlens.operators.tokens import annotate, is_negator, negator_heads
from postlens.sources.wordlists import WordLists


def post_signals(text: Column, word_lists: WordLists) -> dict[str, Column]:
    """Map each post-level tag to the condition that triggers it, in output order."""
    lowercase_text = lowercase(text)
    return {
        tags.EMO_POS: tags.has_emoji(lowercase_text, word_lists.entries("emoji_pos")),
        tags.EMO_NEG: tags.has_emoji(lowercase_text, word_lists.entries("emoji_neg")),
        tags.SARCASM: tags.has_sarcasm(lowercase_text, word_lists.entries("sarcasm")),
        tags.EXCLAM_STRONG: tags.has_strong_exclamation(lowercase_text),
        tags.QUESTION_STRONG: tags.has_strong_question(lowercase_text),
        tags.LAUGHTER: tags.has_laughter(lowercase_text),
    }


def analyze(
    posts: DataFrame,
    word_lists: WordLists,
    parses: DataFrame | None = None,
    model: LinearModel | None = None,
    likely_heads: Column | None = None,
) -> DataFrame:
    """Analyse ``combined_text``, preserving all input rows and columns. ``post_id`` must be unique.

    Adds ``processed_text`` (terms in token order), ``tags`` (post-level tags, then token tags in order, including
    duplicates), ``topics`` (in declaration order), their string forms ``tags_str`` and ``topics_str``, and one flag per
    topic. If ``parses`` is given, posts with a dependency parse use it for negation and are flagged as ``parsed``.
    Other posts negate the positions in ``likely_heads`` if provided, or otherwise the word after each negator.

    Tokenisation, lookups and aggregation run within one task, so at most one row per post is shuffled, and none if the
    posts are already partitioned by id. If ``model`` is given, its ``logit_*`` columns are computed in the same pass.
    """
    return aggregate_tokens(
        annotate(explode_tokens(posts, word_lists, parses, likely_heads), word_lists),
        word_lists,
        model,
    )


def aggregate_tokens(
    tokens: DataFrame,
    word_lists: WordLists,
    model: LinearModel | None,
    **aggregates: Column
) -> DataFrame:
    """Aggregate annotated tokens per post, with any extra ``aggregates``. The second stage of :func:`analyze`."""
    if model and not word_lists.lemmas_are_single_terms:
        return model.with_logits(
            aggregate_tokens(tokens, word_lists, None, **aggregates)
        )
    aggregated = aggregate_per_post(
        _findings(tokens, word_lists, model),
        _terms=sort_array(collect_list("placed_term")),
        _tagged=sort_array(collect_list("placed_tags")),
        _topics=flatten(collect_list("topics")),
        **aggregates,
    )
    output_columns = {
        "processed_text": array_join("_terms.term", " "),
        "tags": concat("_signals", flatten("_tagged.tags")),
        "topics": labels_where(
            {topic: array_contains("_topics", topic) for topic in word_lists.topics}
        ),
        **(model.logits_of(col("_terms")).named("logit") if model else {}),
    }
    analysed = aggregated.withColumns(output_columns).drop(
        "_signals", "_terms", "_tagged", "_topics"
    )
    string_columns = {
        "tags_str": join_labels(col("tags")),
        "topics_str": join_labels(col("topics")),
    }
    return analysed.withColumns(
        topic_flags(col("topics"), word_lists.topics) | string_columns
    )


def _findings(
    tokens: DataFrame, word_lists: WordLists, model: LinearModel | None
) -> DataFrame:
    """Prepare each token's term, tags and topics for aggregation, nulling empty ones so ``collect_list`` skips them."""
    term = col("term")
    # Drop stop words (a third of all tokens), which add nothing to the output, unless the row holds the post struct.
    is_relevant = (
        coalesce("term", "canonical").isNotNull()
        | (col("word") == HASH_SIGN)
        | col("post").isNotNull()
    )
    topics = labels_where(
        {topic: word_lists.holds(topic, term) for topic in word_lists.topics}
    )
    token_columns = {
        "placed_term": when(
            term.isNotNull(), struct("pos", "term", *(WEIGHT_COLUMNS if model else ()))
        ),
        "placed_tags": when(size("tags") > 0, struct("pos", "tags")),
        "topics": when(size("topics") > 0, col("topics")),
    }
    weighted = (
        model.with_weights(tokens.filter(is_relevant), "term")
        if model
        else tokens.filter(is_relevant)
    )
    return weighted.withColumn("topics", topics).withColumns(token_columns)


def explode_tokens(
    posts: DataFrame,
    word_lists: WordLists,
    parses: DataFrame | None = None,
    likely_heads: Column | None = None,
) -> DataFrame:
    """Explode posts into one row per ``word`` with a ``negated`` flag, retaining post columns and post-level tags."""
    text = or_empty(col("combined_text"))
    words = tokenize(text, word_lists.language)
    negated_positions = likely_heads
    if parses is not None:
        posts = posts.join(parses, post_key(parses), "left").withColumn(
            "parsed", col("heads").isNotNull()
        )
        negated_positions = when(
            col("parsed"), negator_heads(words, col("heads"), word_lists.language)
        ).otherwise(likely_heads)
    posts = posts.withColumn("_signals", labels_where(post_signals(text, word_lists)))
    follows_negator = is_negator(previous_item(), word_lists.language)
    if negated_positions is None:
        return explode_posts(posts, words, "word").withColumn(
            "negated", follows_negator
        )
    tokens = explode_posts(posts, words, "word", marks=negated_positions)
    return tokens.withColumn(
        "negated", coalesce(array_contains("marks", col("pos")), follows_negator)
    )
