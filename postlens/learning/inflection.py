"""Learn inflection rules from a dictionary to lemmatize out-of-vocabulary (OOV) words.

Each entry defines a **rewrite**: strip trailing letters from the word, then append a suffix. Counting the rewrites of
all entries that share an ending gives a rule for that ending, and an OOV word uses the rule of its longest known ending.

Endings alone are ambiguous: ``скидку`` is a form of ``скидка``, but ``заказу`` is a form of ``заказ``. All known words
therefore vote for their candidate lemmas, and lemmas that other inflected forms also support score higher.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    least,
    left,
    lit,
    ln,
    max_by,
    product,
    right,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from postlens.functions.numbers import or_zero
from postlens.operators.lookup import join_lookup
from postlens.sources.tables import store_table
from postlens.sources.workspace import Workspace

MAX_ENDING = 6

_RULES_SCHEMA = "ending string, rewrites array<struct<probability: double, cut: int, suffix: string>>"
_VOTES_SCHEMA = "lemma string, votes double"
# An ending with this many entries gets the same weight as the backoff to its shorter endings.
_SMOOTHING_ENTRIES = 10
# Rewrites below this probability are pruned, which limits each rule to 100 rewrites.
_MIN_PROBABILITY = 0.01
# Amount that a vote with probability 1 adds to a lemma's log probability.
_VOTE_WEIGHT = 3
# Probabilities are summed as decimals so that row order cannot affect tie-breaking.
_PROBABILITY_DECIMAL_TYPE = "decimal(10, 9)"
_PLACEHOLDER_LEMMA = "-"


@dataclass(frozen=True)
class InflectionModel:
    """Lemmatization model with the likely rewrites per ending (``rules``) and the ``votes`` per candidate lemma."""

    rules: DataFrame
    votes: DataFrame

    @classmethod
    def learn(
        cls, dictionary: DataFrame, words: DataFrame, path: str
    ) -> InflectionModel:
        """Train on ``(word, lemma)`` entries and the distinct corpus ``words``, and save the model under ``path``."""
        with Workspace(dictionary.sparkSession, "rewrites") as workspace:
            rules = store_table(
                _smooth_rules(workspace.store(_observed_rewrites(dictionary))),
                f"{path}/rules",
            )
        oov_candidates = _candidate_lemmas(
            words.join(dictionary, "word", "left_anti"), rules
        )
        candidates = dictionary.withColumn("probability", lit(1.0)).unionByName(
            oov_candidates
        )
        votes = candidates.groupBy("lemma").agg(
            _exact_sum(col("probability")).alias("votes")
        )
        return cls(rules, store_table(votes, f"{path}/votes"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> InflectionModel:
        """Load a saved model."""
        schemas = {"rules": _RULES_SCHEMA, "votes": _VOTES_SCHEMA}
        return cls(
            *(
                spark.read.schema(schema).parquet(f"{path}/{name}")
                for name, schema in schemas.items()
            )
        )

    def guess(self, words: DataFrame) -> DataFrame:
        """Predict the lemma of each distinct ``word``, with votes (``guess``) and without (``guess_by_ending``).

        A prediction does not depend on the other input words. It is never empty: a word with no matching rule is its
        own lemma, and the empty string maps to a hyphen. Ties go to the lemma that sorts first.
        """
        candidates = join_lookup(
            _candidate_lemmas(words, self.rules), "lemma", self.votes
        )
        log_prob = ln("probability")
        return candidates.groupBy("word").agg(
            _best_lemma(log_prob + _VOTE_WEIGHT * or_zero(col("votes"))).alias("guess"),
            _best_lemma(log_prob).alias("guess_by_ending"),
        )

    def complete(self, dictionary: DataFrame, words: DataFrame) -> DataFrame:
        """Return the dictionary extended with a predicted lemma for each OOV word."""
        predictions = self.guess(words.join(dictionary, "word", "left_anti"))
        return dictionary.unionByName(
            predictions.select("word", col("guess").alias("lemma"))
        )


def _smooth_rules(observed: DataFrame) -> DataFrame:
    """Interpolate each ending's rewrite probabilities with those of its shorter endings. Rare endings back off more."""
    endings = observed.select(
        col("ending").alias("longest"),
        _explode_endings(col("ending"), F.length("ending")),
    )
    backoff_weight = _SMOOTHING_ENTRIES / (col("entries") + _SMOOTHING_ENTRIES)
    window = (
        Window.partitionBy("longest")
        .orderBy(F.length("ending"))
        .rowsBetween(1, Window.unboundedFollowing)
    )
    weight = (1 - backoff_weight) * coalesce(
        product(backoff_weight).over(window), lit(1.0)
    )
    return (
        join_lookup(endings, "ending", observed)
        .withColumn("weight", weight)
        .select("longest", "weight", inline("shares"))
        .groupBy(col("longest").alias("ending"), "cut", "suffix")
        .agg(_exact_sum(col("weight") * col("share")).alias("probability"))
        .filter(col("probability") >= _MIN_PROBABILITY)
        .groupBy("ending")
        .agg(
            sort_array(
                collect_list(struct("probability", "cut", "suffix")), asc=False
            ).alias("rewrites")
        )
    )


def _observed_rewrites(dictionary: DataFrame) -> DataFrame:
    """For each ending with multiple ``entries``, compute the frequencies (``shares``) of rewrites confined to it."""
    word, lemma = col("word"), col("lemma")
    lengths = sequence(lit(0), least(F.length(word), F.length(lemma)))
    stem_length = array_max(
        F.filter(lengths, lambda length: left(word, length) == left(lemma, length))
    )
    rewrites = dictionary.withColumn("stem", stem_length).select(
        (F.length(word) - col("stem")).alias("cut"),
        substr(lemma, col("stem") + 1).alias("suffix"),
        _explode_endings(word, F.length(word) - 1),
    )
    counts = (
        rewrites.filter(col("cut") <= F.length("ending"))
        .groupBy("ending", "cut", "suffix")
        .count()
    )
    totals = (
        counts.groupBy("ending")
        .agg(F.sum("count").alias("entries"))
        .filter(col("entries") > 1)
    )
    shares = counts.join(totals, "ending").withColumn(
        "share", col("count") / col("entries")
    )
    frequent = shares.filter(col("share") >= _MIN_PROBABILITY)
    return frequent.groupBy("ending", "entries").agg(
        collect_list(struct("cut", "suffix", "share")).alias("shares")
    )


def _candidate_lemmas(words: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply the rule for each word's longest known ending and return ``(word, lemma, probability)`` candidates."""
    word = col("word")
    matches = join_lookup(
        words.select(word, _explode_endings(word, F.length(word) - 1)), "ending", rules
    )
    longest_match = max_by(
        "rewrites", when(col("rewrites").isNotNull(), F.length("ending"))
    )
    noop_rule = array(
        struct(
            lit(1.0).alias("probability"), lit(0).alias("cut"), lit("").alias("suffix")
        )
    )
    word_rules = matches.groupBy("word").agg(
        coalesce(longest_match, noop_rule).alias("rewrites")
    )
    lemma = concat(left(word, F.length(word) - col("cut")), "suffix")
    return word_rules.select(word, inline("rewrites")).select(
        word,
        when(word == "", _PLACEHOLDER_LEMMA).otherwise(lemma).alias("lemma"),
        "probability",
    )


def _explode_endings(word: Column, max_length: Column) -> Column:
    """Explode a word into one row per ``ending`` of length 0 to ``max_length``, capped at ``MAX_ENDING``."""
    lengths = sequence(lit(0), greatest(least(max_length, lit(MAX_ENDING)), lit(0)))
    return explode(transform(lengths, lambda length: right(word, length))).alias(
        "ending"
    )


def _exact_sum(probability: Column) -> Column:
    return F.sum(probability.cast(_PROBABILITY_DECIMAL_TYPE)).cast("double")


def _best_lemma(score: Column) -> Column:
    return F.min(struct(-score, "lemma"))["lemma"]
