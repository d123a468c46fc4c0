"""Unsupervised learning of inflection from posts, for languages or jargon without a dictionary.

Each word is split into a stem and an ending in every possible way. The set of endings observed with a stem is its
**signature** (Goldsmith, 2001), and a signature shared by many stems is a **paradigm**. Each word is assigned the stem
and paradigm that explain most of its related forms, and its lemma is that stem plus the paradigm's normal ending.

Counts cover the full vocabulary, and only the most frequent endings and signatures are collected to the driver.
Irregular forms and stem changes are not detected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    inline,
    left,
    length,
    lit,
    ln,
    sequence,
    size,
    sort_array,
    struct,
    substr,
)

from postlens.models.morphology import Analyser
from postlens.sources.tables import collect_settings, literal_table, store_table

MIN_STEM = 3
MAX_ENDING = 4
# Model size limits: the number of candidate endings and of candidate signatures built from them.
MAX_ENDINGS = 1000
MAX_SIGNATURES = 2000

_SCHEMA = (
    "normal_ending string, stems long, endings array<string>, shares array<double>"
)
# Signatures outside this range are noise: a few endings can co-occur by chance, and short stems match many endings.
_MIN_FORMS, _MAX_FORMS = 3, 40
_MIN_STEMS = 3
# Minimum paradigm strength (number of related word pairs), as a fraction of the strongest paradigm's.
_MIN_STRENGTH = 0.02
# Minimum ratio of stems with the full paradigm to stems with only a subset of it.
_MIN_SUPERSET_SHARE = 1 / 3
# Approximate cost (negative log-probability) of encoding a letter or a whole stem that no paradigm explains.
_LETTER_COST = 2.5
_STEM_COST = MIN_STEM * _LETTER_COST


class Paradigm(NamedTuple):
    """A set of ``endings``, the number of ``stems`` sharing it, their relative frequencies and the lemma ending."""

    normal_ending: str
    stems: int
    endings: Sequence[str]
    shares: Sequence[float]

    @property
    def strength(self) -> int:
        """The number of word pairs related by this paradigm."""
        return self.stems * math.comb(len(self.endings), 2)

    def odds(self, ending: str) -> float:
        """Return the log score of a word with this ending under the paradigm, independent of other words."""
        return math.log(
            self.stems * self.shares[self.endings.index(ending)]
        ) + _LETTER_COST * len(ending)


@dataclass(frozen=True)
class Paradigms:
    """The paradigms of a language, in descending order of strength."""

    members: tuple[Paradigm, ...]

    @classmethod
    def learn(cls, words: DataFrame) -> Paradigms:
        """Learn paradigms from distinct ``word`` rows with ``occurrences`` and an ``is_lemma`` flag for known lemmas.

        A paradigm's normal ending is the one with the most known lemmas. Ties are broken by occurrence count.
        """
        splits = _explode_stem_splits(words)
        top_endings = (
            splits.groupBy("ending")
            .count()
            .orderBy(desc("count"), "ending")
            .take(MAX_ENDINGS)
        )
        signatures = _strongest_signatures(
            splits.filter(col("ending").isin([row.ending for row in top_endings]))
        )
        return cls(tuple(_filter_independent_signatures(signatures)))

    def save(self, spark: SparkSession, location: str) -> DataFrame:
        """Write the paradigms to a table for manual review and correction, and return it."""
        return store_table(
            literal_table(spark, _SCHEMA, self.members).coalesce(1), location
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Paradigms:
        """Load saved paradigms."""
        rows = collect_settings(
            spark.read.schema(_SCHEMA).parquet(location), "paradigm", MAX_SIGNATURES
        )
        return cls(tuple(map(Paradigm._make, rows)))

    def lemmatize(self, words: DataFrame) -> DataFrame:
        """Return each distinct ``word`` with its ``occurrences``, ``lemma`` and number of observed paradigm ``forms``.

        Each observed related form raises a candidate's score. The penalty for missing forms grows with the frequency of
        the observed ones, so a frequent word that only looks inflected is left unchanged. A word that matches no
        paradigm is its own lemma with 0 forms. Ties go to the lemma that sorts first.
        """
        ending_rows = [
            (ending, paradigm_id, paradigm.normal_ending, share, paradigm.odds(ending))
            for paradigm_id, paradigm in enumerate(self.members)
            for ending, share in zip(paradigm.endings, paradigm.shares)
        ]
        schema = "ending string, paradigm int, normal_ending string, share double, odds double"
        candidates = _explode_stem_splits(words).join(
            broadcast(literal_table(words.sparkSession, schema, ending_rows)), "ending"
        )
        stem_groups = candidates.groupBy("stem", "paradigm", "normal_ending").agg(
            collect_list(struct("word", "odds")).alias("members"),
            (
                ln(F.sum(col("share").cast("decimal(19, 18)")))
                * ln(F.sum("occurrences"))
            ).alias("completeness"),
        )
        scored = stem_groups.select(
            concat("stem", "normal_ending").alias("lemma"),
            size("members").alias("forms"),
            "completeness",
            inline("members"),
        )
        score = col("odds") + _STEM_COST * col("forms") + col("completeness")
        best = scored.groupBy("word").agg(
            F.min(struct(-score, "lemma", "forms")).alias("best")
        )
        return words.join(best, "word", "left").select(
            "word",
            "occurrences",
            coalesce("best.lemma", "word").alias("lemma"),
            coalesce("best.forms", lit(0)).alias("forms"),
        )

    def load_analyser(self) -> Analyser:
        """Build an analyser that returns a single word's most likely lemma based only on its ending."""
        candidates = [
            (member.odds(end), end, member.normal_ending)
            for member in self.members
            for end in member.endings
        ]
        best_by_ending = {
            ending: (odds, normal_ending)
            for odds, ending, normal_ending in sorted(candidates)
        }

        def analyse(word: str) -> str | None:
            splits = range(max(MIN_STEM, len(word) - MAX_ENDING), len(word) + 1)
            valid_splits = [split for split in splits if word[split:] in best_by_ending]
            split = max(
                valid_splits,
                key=lambda split: best_by_ending[word[split:]],
                default=None,
            )
            return (
                None
                if split is None
                else word[:split] + best_by_ending[word[split:]][1]
            )

        return analyse


def _explode_stem_splits(words: DataFrame) -> DataFrame:
    """Return one row per split of each word into a ``stem`` and a possibly empty ``ending``."""
    word, split = col("word"), col("cut")
    splits = words.withColumn(
        "cut", explode(sequence(length(word) - MAX_ENDING, length(word)))
    )
    return splits.filter(split >= MIN_STEM).withColumns(
        {"stem": left(word, split), "ending": substr(word, split + 1)}
    )


def _strongest_signatures(splits: DataFrame) -> list[Paradigm]:
    """Return the top signatures by strength. Those whose endings share a prefix imply a longer stem and are skipped."""
    forms = sort_array(collect_list(struct("ending", "occurrences", "is_lemma")))
    initial = left("ending", lit(1))
    stems = splits.groupBy("stem").agg(
        forms.alias("forms"), (F.min(initial) < F.max(initial)).alias("branches")
    )
    ending_stats = (
        stems.filter(col("branches") & size("forms").between(_MIN_FORMS, _MAX_FORMS))
        .select(col("forms.ending").alias("endings"), inline("forms"))
        .groupBy("endings", "ending")
        .agg(
            F.count("*").alias("stems"),
            F.sum("occurrences").alias("uses"),
            count_if("is_lemma").alias("lemmas"),
        )
    )
    signatures = (
        ending_stats.filter(col("stems") >= _MIN_STEMS)
        .groupBy("endings", "stems")
        .agg(
            F.max(struct("lemmas", "uses", "ending"))["ending"].alias("normal_ending"),
            sort_array(collect_list(struct("ending", "uses")))["uses"].alias("uses"),
        )
    )
    strength = col("stems") * size("endings") * (size("endings") - 1)
    return [
        Paradigm(
            row.normal_ending,
            row.stems,
            row.endings,
            [count / sum(row.uses) for count in row.uses],
        )
        for row in signatures.orderBy(strength.desc(), "endings").take(MAX_SIGNATURES)
    ]


def _filter_independent_signatures(signatures: Sequence[Paradigm]) -> list[Paradigm]:
    """Keep signatures with at least two endings that are not explained by a stronger paradigm's alternations.

    The rest are partially observed paradigms, or two paradigms that share a stem by chance. In a small corpus a subset
    can outrank its full paradigm, so a superset signature with enough stems replaces it.
    """
    selected: dict[frozenset, Paradigm] = {}
    for signature in signatures:
        if signature.strength < _MIN_STRENGTH * signatures[0].strength:
            break
        pairs = {
            pair: _alternation(pair) for pair in combinations(signature.endings, 2)
        }
        alternations = frozenset(pairs.values())
        for subset in [
            key
            for key in selected
            if key < alternations
            and _is_significant_extension(signature, selected[key])
        ]:
            del selected[subset]
        known = frozenset().union(*(alternations & other for other in selected))
        explained = {
            ending
            for pair, alternation in pairs.items()
            if alternation in known
            for ending in pair
        }
        if len(signature.endings) - len(explained) >= 2:
            selected[alternations] = signature
    return list(selected.values())


def _is_significant_extension(superset: Paradigm, subset: Paradigm) -> bool:
    """Check whether enough stems support the extra endings. A subset split later also counts the superset's stems."""
    is_same_split = {*subset.endings} <= {*superset.endings}
    return superset.stems >= _MIN_SUPERSET_SHARE * (
        subset.stems if is_same_split else subset.stems - superset.stems
    )


def _alternation(endings: tuple[str, str]) -> tuple[str, ...]:
    """Strip the common prefix from two endings, so the result is independent of the stem boundary."""
    prefix_length = len(commonprefix(endings))
    return tuple(ending[prefix_length:] for ending in endings)
