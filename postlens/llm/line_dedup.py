"""Remove boilerplate lines by template mining, using only built-in Spark functions.

Lines are parsed as in the Drain log parser (He, Zhu, Zheng and Lyu, 2017). Tokens containing digits are masked. The
token count and leading tokens route each line to a **leaf** of a fixed-depth tree, and lines are only compared within a
leaf. Each remaining token is a **field**. Drain updates templates line by line; this uses counts instead, so the result
is order-independent. A field's **support** is how often its token occurs at that position in the leaf, and a field with
much lower support than the rest of its line is treated as a variable.

In a large corpus, unrelated lines can share a few common words at the same positions. A template is therefore accepted
only if it is much more frequent than its word frequencies would predict.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_prepend,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    get,
    inline,
    length,
    lit,
    ln,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_replace,
    repeat,
    replace,
    rpad,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from postlens.functions.arrays import bind_once
from postlens.llm.frames import DOC_KEY_COLUMNS, identity, with_lookup_fields
from postlens.llm.hot_keys import salted_join
from postlens.operators.history import union_tables
from postlens.sources.workspace import Workspace, materialize

WILDCARD = "<*>"
# Template thresholds: minimum ratio of observed to expected frequency, and maximum probability of arising by chance.
MIN_LIFT, MAX_COINCIDENCE = 10, 1e-9
# Floor on relative word frequency. It errs toward keeping lines and bounds the size of the frequency table.
MIN_RATE = 1e-4
# Smoothing term added to the total word count, so words in a tiny input are not mistaken for common ones.
UNSEEN_WORDS = 1000

_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
_TOKEN_WITHOUT_DIGIT = r"(?<!\S)[^\s0-9]++(?!\S)"
_DROPPED_LINES = "array<struct<line_no: int, template: string, documents: long>>"
# Flags in a template mask, which has one character per field.
_CONSTANT, _VARIABLE = "c", "v"


@dataclass(frozen=True)
class LineDedup:
    """Drop lines that occur, exactly or by template, in at least ``min_documents`` distinct texts.

    ``depth`` is the number of leading tokens in the parse tree. ``similarity`` is the minimum fraction of fields that
    must be constant. At most ``max_variable_run`` consecutive fields may be variables, so a line containing a unique
    passage forms no template. The same rule applies regardless of line length.

    Near-duplicate pages share most of their lines, and all of them would lose those lines. With ``keep_first``, each
    template is retained in the document with the smallest ID and its exact duplicates, so one copy always remains.
    """

    min_documents: int = 5
    depth: int = 2
    similarity: float = 0.5
    max_variable_run: int = 4
    keep_first: bool = False

    def __post_init__(self) -> None:
        if (
            self.min_documents < 2
            or self.depth < 1
            or self.max_variable_run < 0
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                "Need min_documents >= 2, depth >= 1, max_variable_run >= 0 and a similarity in (0, 1]"
            )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Clean ``text`` in every row and add ``dropped_lines``: ``(line_no, template, documents)``, indexed from 0.

        Duplicate documents and rows count once, so they do not cause each other's lines to be dropped. Blank and fully
        masked lines are kept. Texts and lines are never truncated. Null text stays null, and a text that loses all its
        lines becomes empty. IDs may be null or duplicated, and empty input returns no rows.
        """
        return with_lookup_fields(
            docs,
            self.recurring_lines(docs),
            lambda match: self._cleaned(match["lines"]),
        )

    def recurring_lines(self, docs: DataFrame) -> DataFrame:
        """Return the key of each document with boilerplate, and its ``lines``: ``(line_no, mask, documents)``."""
        with Workspace(docs.sparkSession, "line-templates") as workspace:
            parsed = workspace.store(self._parsed_lines(docs))
            large_leaves = workspace.store(
                parsed.groupBy("leaf")
                .count()
                .filter(col("count") >= self.min_documents)
            )
            candidate_lines = salted_join(
                parsed, large_leaves, "leaf", workspace, "semi"
            )
            lines = workspace.store(
                candidate_lines.withColumn("shape", xxhash64("line"))
            )
            occurrences = lines.select(*DOC_KEY_COLUMNS, "line_no", "shape")

            shapes = workspace.store(_document_frequencies(lines, "shape", "leaf"))
            templated = self._recurring_templates(lines, shapes, workspace)
            matches = union_tables(
                templated,
                shapes.filter(col("documents") >= self.min_documents).drop("leaf"),
            )
            most_frequent = F.max(struct("documents", "mask", "first_text")).alias(
                "widest"
            )
            recurring = workspace.store(
                matches.groupBy("shape").agg(most_frequent).select("shape", "widest.*")
            )

            is_retained = (col("version") == col("first_text")) & lit(self.keep_first)
            dropped = salted_join(occurrences, recurring, "shape", workspace).filter(
                ~is_retained
            )
            line_structs = sort_array(
                collect_set(struct("line_no", "mask", "documents"))
            )
            return materialize(
                dropped.groupBy(*DOC_KEY_COLUMNS).agg(line_structs.alias("lines")),
                "recurring-lines",
            )

    def _parsed_lines(self, docs: DataFrame) -> DataFrame:
        """Explode documents into one row per masked ``line``, with its ``leaf`` hash."""
        lines = docs.select(*identity(), split("text", "\n").alias("lines")).select(
            *DOC_KEY_COLUMNS, posexplode_outer("lines").alias("line_no", "line")
        )
        line = col("line")
        space_count = octet_length(line) - octet_length(replace(line, lit(" ")))
        masked = lines.filter(line.rlike(_TOKEN_WITHOUT_DIGIT)).withColumn(
            "line", _mask_digit_tokens(line)
        )
        return masked.withColumn(
            "leaf", xxhash64(space_count, substring_index(line, " ", self.depth))
        )

    def _recurring_templates(
        self, lines: DataFrame, shapes: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Return distinct lines whose template recurs, with their ``mask`` and the template's document frequency."""
        sizes = shapes.groupBy("leaf").agg(
            count("*").alias("leaf_size"), F.sum("documents").alias("holders")
        )
        mixed_leaves = workspace.store(
            sizes.filter(
                (col("leaf_size") > 1) & (col("holders") >= self.min_documents)
            )
        )
        candidates = salted_join(
            shapes, mixed_leaves.drop("holders"), "leaf", workspace
        )
        texts = lines.select("shape", "line").dropDuplicates(["shape"])
        templates = self._templates(
            self._with_a_constant_opening(candidates.join(texts, "shape"), workspace),
            workspace,
        )

        matched = salted_join(
            lines.select(*DOC_KEY_COLUMNS, "shape"), templates, "shape", workspace
        )
        other_doc_count = col("documents") - 1
        log_expected = col("log_expected")
        # Chernoff bound on the probability that this many other lines match a line's template by chance.
        log_p_value = other_doc_count * (1 + log_expected - ln(other_doc_count))
        recurring = _document_frequencies(matched, "template", "log_expected").filter(
            (col("documents") >= self.min_documents)
            & (ln("documents") - log_expected >= math.log(MIN_LIFT))
            & (log_p_value <= math.log(MAX_COINCIDENCE))
        )
        result = salted_join(
            templates.drop("log_expected"),
            workspace.store(recurring),
            "template",
            workspace,
        )
        return result.select("shape", "documents", "mask", "first_text")

    def _with_a_constant_opening(
        self, shapes: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Filter out lines that start with too many consecutive variables to form a template.

        Most lines share a leaf by chance. This prunes them by checking only a few fields, regardless of line length.
        """
        shapes = workspace.store(shapes)
        prefixes = self._values(shapes, lit(self.max_variable_run + 1))
        matches = salted_join(
            prefixes, self._supported(prefixes, workspace), "value", workspace, "semi"
        ).select("shape")
        return workspace.store(shapes.join(matches, "shape", "semi"))

    def _values(self, shapes: DataFrame, max_fields: Column) -> DataFrame:
        """Explode the first ``max_fields`` fields of each line into rows with ``value`` and ``word`` hashes."""
        fields = shapes.withColumn(
            "fields", F.slice(split("line", " "), self.depth + 1, max_fields)
        ).select(
            "*",
            size("fields").alias("width"),
            posexplode("fields").alias("place", "token"),
        )
        hashes = xxhash64("leaf", "place", "token").alias("value"), xxhash64(
            "token"
        ).alias("word")
        return fields.select(
            "shape", "leaf_size", "width", "documents", "place", *hashes
        )

    def _supported(self, values: DataFrame, workspace: Workspace) -> DataFrame:
        support_counts = values.groupBy("value").agg(
            F.sum("documents").alias("support")
        )
        return workspace.store(
            support_counts.filter(col("support") >= self.min_documents)
        )

    def _templates(self, shapes: DataFrame, workspace: Workspace) -> DataFrame:
        """Return ``template``, ``mask`` and the log of expected chance matches per distinct line with a template."""
        values = self._values(shapes, length("line"))
        frequent_values = self._supported(values, workspace)

        log_rate = ln(coalesce("rate", lit(MIN_RATE))).alias("log_rate")
        min_constants = ceil(col("width") * self.similarity).cast("int")
        baseline_support = get(
            sort_array("supported.support", asc=False), min_constants - 1
        )
        constants = bind_once(
            baseline_support,
            lambda base: F.filter("supported", lambda f: f["support"] * 2 >= base),
        )
        return workspace.store(
            salted_join(values.drop("documents"), frequent_values, "value", workspace)
            .join(broadcast(_common_words(values, workspace)), "word", "left")
            .groupBy("shape", "leaf_size", "width")
            .agg(
                sort_array(
                    collect_list(struct("place", "support", "value", log_rate))
                ).alias("supported")
            )
            .filter(size("supported") >= min_constants)
            .select("shape", inline(transform(array(constants), _template_struct)))
            .filter(~col("mask").contains(_VARIABLE * (self.max_variable_run + 1)))
        )

    def _cleaned(self, recurring: Column) -> Column:
        def drop_recurring(lines: Column) -> Column:
            def describe_dropped_line(line: Column) -> Column:
                template = self._template_text(
                    _mask_digit_tokens(get(lines, line["line_no"])), line["mask"]
                )
                return struct(line["line_no"], template, line["documents"])

            retained_line_nos = array_except(
                sequence(lit(0), size(lines) - 1), recurring["line_no"]
            )
            text = array_join(
                transform(retained_line_nos, lambda line_no: get(lines, line_no)), "\n"
            )
            return _result_struct(text, transform(recurring, describe_dropped_line))

        cleaned = bind_once(split("text", "\n"), drop_recurring)
        return when(recurring.isNull(), _result_struct(col("text"), array())).otherwise(
            cleaned
        )

    def _template_text(self, line: Column, mask: Column) -> Column:
        def render_token(token: Column, flag: Column) -> Column:
            return when(flag == _VARIABLE, WILDCARD).otherwise(token)

        flags = split(concat(lit(_CONSTANT * self.depth), mask), "")
        template = array_join(zip_with(split(line, " "), flags, render_token), " ")
        return when(mask.contains(_VARIABLE), template).otherwise(line)


def _mask_digit_tokens(line: Column) -> Column:
    """Replace tokens that contain a digit with a wildcard and normalize whitespace."""
    masked = when(
        line.rlike("[0-9]"), regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD)
    ).otherwise(line)
    return trim(regexp_replace(masked, r"\s{2,}|[\t-\r]", " "))


def _document_frequencies(lines: DataFrame, *key_cols: str) -> DataFrame:
    """Count distinct texts per key as ``documents``, with the hash of the lowest-ID text as ``first_text``."""
    texts = lines.groupBy(*key_cols, "version").agg(F.min("doc_id").alias("doc_id"))
    first_text = F.min(struct(*DOC_KEY_COLUMNS))["version"]
    return texts.groupBy(*key_cols).agg(
        count("*").alias("documents"), first_text.alias("first_text")
    )


def _common_words(values: DataFrame, workspace: Workspace) -> DataFrame:
    """Return words whose relative frequency in ``values`` exceeds ``MIN_RATE`` (fewer than ``1 / MIN_RATE`` rows)."""
    rates = values.groupBy("word").agg(
        (count("*") / (values.count() + UNSEEN_WORDS)).alias("rate")
    )
    return workspace.store(rates.filter(col("rate") > MIN_RATE))


def _template_struct(constants: Column) -> Column:
    def build_mask_segment(position: Column, prev_position: Column) -> Column:
        return concat(
            repeat(lit(_VARIABLE), position - prev_position - 1), lit(_CONSTANT)
        )

    positions = constants["place"]
    mask = array_join(
        zip_with(positions, array_prepend(positions, -1), build_mask_segment), ""
    )
    return struct(
        xxhash64(constants["value"]).alias("template"),
        rpad(mask, col("width"), _VARIABLE).alias("mask"),
        aggregate(constants["log_rate"], ln("leaf_size"), lambda acc, x: acc + x).alias(
            "log_expected"
        ),
    )


def _result_struct(text: Column, dropped_lines: Column) -> Column:
    return struct(
        text.alias("text"), dropped_lines.cast(_DROPPED_LINES).alias("dropped_lines")
    )
