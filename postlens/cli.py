"""The command line: one command per job."""

import argparse
import datetime as dt
import logging
import sys
from collections.abc import Callable, Collection, Sequence
from dataclasses import fields, replace
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from postlens.functions.files import EXPORT_NAMING, PREPARED_NAMING, FileNaming
from postlens.functions.sentiment import DEFAULT_BLEND, LABELS, Blend
from postlens.insights.engagement import engagement
from postlens.insights.quality import corrected_shares
from postlens.insights.search_index import SearchIndex
from postlens.insights.summary import Summary
from postlens.learning.inflection import InflectionModel
from postlens.learning.negation import HeadModel
from postlens.learning.sentiment import BayesClassifier, held_out_accuracy
from postlens.models.linear import MODEL_INPUT_LIMIT, LinearModel
from postlens.models.morphology import load_ending_rules
from postlens.models.transformer import onnx_transformer
from postlens.operators.normalize import with_combined_text
from postlens.operators.partitioning import repartition_if_small
from postlens.operators.scoring import SentimentModel, explain_scores
from postlens.operators.selection import Selection, is_valid_pattern
from postlens.plans.enrich import Enrichment, ResumableRun
from postlens.plans.lemmas import complete_dictionary, induce_dictionary
from postlens.plans.negation import learn_heads
from postlens.plans.preprocess import REJECTS_PATH, Preprocessor, run_preprocess
from postlens.plans.promotion import run_promotion
from postlens.plans.publish import run_publish
from postlens.plans.report import Report, run_report, run_summary_report
from postlens.plans.score import run_score
from postlens.plans.stories import merge_scrape, story_table
from postlens.plans.workflow import STAGES, run_workflow
from postlens.queries.catalog import CATALOG
from postlens.session import build_session
from postlens.sources.drop_folder import DropFolder
from postlens.sources.exports import ExportFormat
from postlens.sources.folders import qualify_path, require_no_path_overlap
from postlens.sources.retail_lists import build_retail_word_lists
from postlens.sources.store import (
    compact,
    read_sidecar_table,
    read_for_selection,
    read_posts,
    read_prepared_posts,
)
from postlens.sources.tables import require_unique, store_table
from postlens.sources.versions import VersionedTable
from postlens.sources.wordlists import WordLists
from postlens.streaming import monitors
from postlens.streaming.ingest import ExportWatcher, start_summary_stream
from postlens.streaming.runner import ParquetInbox, StreamRun

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser

_MONITORS = {
    "daily_sentiment": monitors.daily_sentiment,
    "brand_kpis": monitors.brand_kpis,
    "topic_windows": monitors.topic_windows,
    "negative_alerts": monitors.negative_alerts,
    "complaint_bursts": monitors.complaint_bursts,
}
_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="postlens: %(message)s")
    logging.getLogger("postlens").setLevel(logging.INFO)
    try:
        args.command(build_session(dict(args.setting)), args)
    except (FileNotFoundError, ValueError) as error:
        print(f"postlens: {error}", file=sys.stderr)
        return 1
    return 0


def _validate(spark: SparkSession, args: Arguments) -> None:
    """Check every file of a drop folder and put what cannot be read in a quarantine."""
    require_no_path_overlap(spark, args.quarantine, args.drop)
    with _build_drop_folder(spark, args).read_all().parsed_once() as exports:
        exports.quarantine(args.quarantine)
        _write_or_show(exports.file_report(), args.output)


def _preprocess(spark: SparkSession, args: Arguments) -> None:
    """Turn the CSV exports of a drop folder into analysed posts, replacing their brands in the output."""
    stored = run_preprocess(
        _build_drop_folder(spark, args),
        args.preprocessed,
        _build_preprocessor(spark, args),
    )
    _print_post_count(stored, args.preprocessed)
    print(
        f"{read_sidecar_table(spark, args.preprocessed, REJECTS_PATH).count():,} rejected records are beside them"
    )


def _rejects(spark: SparkSession, args: Arguments) -> None:
    """Show the records and files that preprocessing has set aside, with the reason for each."""
    if (rejects := read_sidecar_table(spark, args.preprocessed, REJECTS_PATH)) is None:
        raise FileNotFoundError(
            f"No exports were preprocessed into {args.preprocessed}"
        )
    _write_or_show(rejects, args.output)


def _score(spark: SparkSession, args: Arguments) -> None:
    """Give every preprocessed post a sentiment, replacing the scored table."""
    stored = run_score(
        spark,
        args.preprocessed,
        args.scored,
        _model(spark, args),
        _build_blend(args),
        _build_prepared_naming(args),
    )
    _print_post_count(stored, args.scored)


def _promote(spark: SparkSession, args: Arguments) -> None:
    """Learn new term weights from people's judgements, and replace the scored table using the better model."""
    locations = args.preprocessed, args.labels, args.weights, args.trial, args.scored
    _print_post_count(
        run_promotion(
            spark,
            *locations,
            _build_prepared_naming(args),
            _build_blend(args),
            args.max_terms or None,
        ),
        args.scored,
    )
    _write_or_show(spark.read.parquet(f"{args.trial}/decision"), None)


def _engagement(spark: SparkSession, args: Arguments) -> None:
    """Show the votes and comments per brand, topic and sentiment of a scored table that has them as numbers."""
    _write_or_show(engagement(read_posts(spark, args.scored)), args.output)


def _report(spark: SparkSession, args: Arguments) -> None:
    """Report on a selection of the scored table."""
    _write_or_show_report(
        run_report(spark, args.scored, _build_selection(spark, args), args.version),
        args.output,
    )


def _summarize(spark: SparkSession, args: Arguments) -> None:
    """Add scored posts to a summary: as one numbered batch, or all that has arrived in their folder as a stream."""
    require_no_path_overlap(spark, args.summary, args.scored)
    posts = read_posts(spark, args.scored)
    summary = Summary.create(spark, args.summary)
    if args.checkpoint:
        feed = ParquetInbox(spark, args.scored, posts.schema).watch()
        start_summary_stream(
            feed, summary, StreamRun(args.checkpoint, args.interval)
        ).awaitTermination()
    else:
        _print_batch_status(args.batch, summary.add(posts, args.batch))


def _summary_report(spark: SparkSession, args: Arguments) -> None:
    """Report on a selection from a summary, without reading posts."""
    posts = read_for_selection(spark, args.posts) if args.posts else None
    _write_or_show_report(
        run_summary_report(spark, args.summary, _build_selection(spark, args), posts),
        args.output,
    )


def _index(spark: SparkSession, args: Arguments) -> None:
    """Add a numbered batch of scored posts to a search index."""
    require_no_path_overlap(spark, args.index, args.scored)
    posts = repartition_if_small(read_posts(spark, args.scored))
    _print_batch_status(
        args.batch, SearchIndex.create(spark, args.index).add(posts, args.batch)
    )


def _search(spark: SparkSession, args: Arguments) -> None:
    """Find the posts of a selection through a search index."""
    _write_or_show(
        SearchIndex(VersionedTable(spark, args.index)).select(
            _build_selection(spark, args)
        ),
        args.output,
    )


def _shares(spark: SparkSession, args: Arguments) -> None:
    """Show each brand's sentiment shares, corrected by people's judgements, with their margins of error."""
    posts = read_prepared_posts(spark, args.preprocessed, _build_prepared_naming(args))
    texts = posts.select("post_id", "brand", "processed_text", "tags")
    explained = explain_scores(texts, _model(spark, args), _build_blend(args))
    _write_or_show(
        corrected_shares(explained, spark.read.parquet(args.labels)), args.output
    )


def _run(spark: SparkSession, args: Arguments) -> None:
    """Preprocess, score and report in a row, keeping the tables in a folder."""
    report = run_workflow(
        _build_drop_folder(spark, args),
        args.folder,
        _build_preprocessor(spark, args),
        _model(spark, args),
        _build_blend(args),
        _build_selection(spark, args),
        args.start_at,
    )
    _write_or_show_report(report, args.output)


def _enrich(spark: SparkSession, args: Arguments) -> None:
    """Preprocess and score a table of loaded posts in one go."""
    require_no_path_overlap(spark, args.scored, args.raw_posts)
    enrichment = Enrichment(
        _build_preprocessor(spark, args), _model(spark, args), _build_blend(args)
    )
    raw_posts = spark.read.parquet(args.raw_posts)
    if args.steps:
        _print_post_count(
            ResumableRun(enrichment, raw_posts, args.scored, args.steps).finish(),
            args.scored,
        )
    else:
        _print_post_count(enrichment.run(raw_posts, args.scored), args.scored)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Preprocess and score the brands that changed since the last run, and publish all brands as a new version."""
    enrichment = Enrichment(
        _build_preprocessor(spark, args), _model(spark, args), _build_blend(args)
    )
    run = run_publish(spark, args.raw_posts, args.scored, enrichment, args.keep)
    print(
        f"Version {run.version}: {len(run.redone)} brands redone, {len(run.reused)} reused, {len(run.removed)} gone"
    )


def _versions(spark: SparkSession, args: Arguments) -> None:
    """Show a table's versions and the folders that none of them uses. With --keep, begin such a table."""
    if args.keep is not None:
        VersionedTable.create(spark, args.table, args.keep)
    if not (table := VersionedTable.at(spark, args.table)):
        raise FileNotFoundError(f"{args.table} is not a versioned table")
    current = table.current()
    print(
        f"Versions {current.oldest_kept} to {current.number} are kept"
        if current.number
        else "No version yet"
    )
    for folder in table.unused_folders():
        print(f"unused: {folder}")


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite a table of posts as files that each hold one stretch of a brand's dates."""
    _print_post_count(compact(spark, args.table), args.table)


def _learn_lemmas(spark: SparkSession, args: Arguments) -> None:
    """Learn inflection from the dictionary, complete it for the posts, and show the held-out accuracy."""
    require_no_path_overlap(
        spark, args.folder, *filter(None, [args.word_lists, args.lemmas])
    )
    complete_dictionary(
        _read_training_texts(spark, args), _load_word_lists(spark, args), args.folder
    )
    _write_or_show(spark.read.parquet(f"{args.folder}/accuracy"), None)


def _induce_lemmas(spark: SparkSession, args: Arguments) -> None:
    """Make a lemma dictionary from the posts alone, and show the paradigms that were found."""
    require_no_path_overlap(
        spark, args.folder, *filter(None, [args.word_lists, args.lemmas])
    )
    induce_dictionary(
        _read_training_texts(spark, args), _load_word_lists(spark, args), args.folder
    )
    _write_or_show(spark.read.parquet(f"{args.folder}/paradigms").drop("shares"), None)
    _write_or_show(spark.read.parquet(f"{args.folder}/agreement"), None)


def _learn_negation(spark: SparkSession, args: Arguments) -> None:
    """Learn from dependency trees which word a negator governs, and show the accuracy beside the next word's."""
    learn_heads(
        _read_training_texts(spark, args), spark.read.parquet(args.parses), args.folder
    )
    _write_or_show(spark.read.parquet(f"{args.folder}/accuracy"), None)


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge a scrape of loaded posts into the table of each story's latest version."""
    stories = story_table(spark, args.stories)
    merge_scrape(
        stories, spark.read.parquet(args.raw_posts), _build_preprocessor(spark, args)
    )
    _print_post_count(stories.read(), args.stories)


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Preprocess each export of a drop folder once as it arrives, skipping those that a batch run has read."""
    watcher = ExportWatcher(
        _build_drop_folder(spark, args),
        args.preprocessed,
        _build_preprocessor(spark, args),
        args.checkpoint,
    )
    if args.pause is None:
        watcher.catch_up()
    else:
        watcher.keep_watching(args.pause)


def _monitor(spark: SparkSession, args: Arguments) -> None:
    """Keep live figures over the scored posts that arrive in a folder as Parquet files."""
    monitor = _MONITORS[args.name]()
    feed = ParquetInbox(spark, args.inbox, read_posts(spark, args.inbox).schema).watch()
    monitor.start(
        feed, args.figures, StreamRun(args.checkpoint, args.interval)
    ).awaitTermination()
    _write_or_show(monitor.read(spark, args.figures), None)


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train a classifier on people's judgements, save it for scoring, and show its held-out accuracy."""
    require_no_path_overlap(spark, args.classifier, args.preprocessed, args.labels)
    posts = read_prepared_posts(spark, args.preprocessed)
    labels = spark.read.parquet(args.labels)
    BayesClassifier.train(posts, labels).save(args.classifier)
    held_out = posts.join(labels.filter("held_out"), "post_id", "left_semi")
    _write_or_show(
        held_out_accuracy(
            BayesClassifier.load(spark, args.classifier).predict(held_out), labels
        ),
        None,
    )


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query over a folder of tables."""
    _write_or_show(CATALOG[args.name](spark, args.tables), args.output)


def _build_drop_folder(spark: SparkSession, args: Arguments) -> DropFolder:
    naming = FileNaming(args.file_prefix, EXPORT_NAMING.extension)
    return DropFolder(
        spark, args.drop, ExportFormat(naming, typed_columns=dict(args.column))
    )


def _build_prepared_naming(args: Arguments) -> FileNaming:
    return FileNaming(args.file_prefix, PREPARED_NAMING.extension)


def _loader(name: str) -> Callable:
    try:
        return load_ending_rules if name == "endings" else resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def _read_training_texts(spark: SparkSession, args: Arguments) -> DataFrame:
    require_no_path_overlap(spark, args.folder, args.raw_posts)
    return repartition_if_small(
        with_combined_text(spark.read.parquet(args.raw_posts)).select(
            "post_id", "combined_text"
        )
    )


def _load_word_lists(spark: SparkSession, args: Arguments) -> WordLists:
    lists = (
        WordLists.read(spark, args.word_lists)
        if args.word_lists
        else build_retail_word_lists(spark)
    )
    if args.lemmas:
        lists = replace(
            lists, lemmas=spark.read.parquet(args.lemmas).select("word", "lemma")
        )
    lists.validate()
    return lists


def _build_preprocessor(spark: SparkSession, args: Arguments) -> Preprocessor:
    return Preprocessor(
        _load_word_lists(spark, args),
        args.date_formats,
        args.analyser,
        args.parser,
        InflectionModel.load(spark, args.inflections) if args.inflections else None,
        (
            spark.read.parquet(args.parses).select("post_id", "heads")
            if args.parses
            else None
        ),
        HeadModel.load(spark, args.head_model) if args.head_model else None,
    )


def _model(spark: SparkSession, args: Arguments) -> SentimentModel:
    if args.weights:
        model = LinearModel.read(spark, args.weights, args.max_terms or None)
        require_unique(model.weights, "token")
        return model
    if args.classifier:
        return BayesClassifier.load(spark, args.classifier)
    return onnx_transformer(qualify_path(spark, args.onnx), args.label_order)


def _build_blend(args: Arguments) -> Blend:
    return Blend(args.model_weight, args.boost_weight)


def _build_selection(spark: SparkSession, args: Arguments) -> Selection:
    if args.search_pattern and not is_valid_pattern(spark, args.search_pattern):
        raise ValueError(f"{args.search_pattern!r} is not a valid regular expression")
    return Selection(
        **{field.name: getattr(args, field.name) for field in fields(Selection)}
    )


def _print_post_count(stored: DataFrame, location: str) -> None:
    print(f"{stored.count():,} posts are in {location}")


def _print_batch_status(batch_id: int, was_new: bool) -> None:
    print(f"Batch {batch_id} {'is added' if was_new else 'was added before'}")


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        store_table(result, output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=80)


def _write_or_show_report(report: Report, output: str | None) -> None:
    if output:
        report.save(output)
        return
    for name, table in report.tables().items():
        print(name)
        _write_or_show(table, None)


def _build_parser() -> Parser:
    parser = Parser(
        prog="postlens", description="Brand, topic and sentiment analytics over posts."
    )
    parser.add_argument(
        "--setting",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="for Spark",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable,
        locations: str,
        *option_groups: Callable,
        names: Collection[str] = (),
    ) -> Parser:
        name = command.__name__.lstrip("_").replace("_", "-")
        options = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        if names:
            options.add_argument(
                "name", choices=names, metavar="NAME", help=", ".join(names)
            )
        for location in locations.split():
            options.add_argument(location, metavar=location.upper())
        for add_group in option_groups:
            add_group(options)
        return options

    add(_validate, "drop quarantine", _drop_options, _output_options)
    add(_preprocess, "drop preprocessed", _drop_options, _text_options)
    add(_rejects, "preprocessed", _output_options)
    add(_score, "preprocessed scored", _prepared_options, _model_options)
    add(
        _promote,
        "preprocessed labels weights trial scored",
        _prepared_options,
        _scoring_options,
    )
    add(_engagement, "scored", _output_options)
    add(
        _shares,
        "preprocessed labels",
        _prepared_options,
        _model_options,
        _output_options,
    )
    report = add(_report, "scored", _selection_options, _output_options)
    report.add_argument(
        "--version", type=int, help="of a versioned table; default: the newest"
    )
    batch = {
        "type": int,
        "metavar": "NUMBER",
        "help": "a batch of this number is added only once",
    }
    feeds = add(
        _summarize, "scored summary", _stream_options
    ).add_mutually_exclusive_group(required=True)
    feeds.add_argument("--batch", **batch)
    feeds.add_argument("--checkpoint", help="where the stream keeps its progress")
    summary_report = add(
        _summary_report, "summary", _selection_options, _output_options
    )
    summary_report.add_argument(
        "--posts",
        metavar="SCORED",
        help="the summarised posts, for a search or a preview",
    )
    add(_index, "scored index").add_argument("--batch", required=True, **batch)
    add(_search, "index", _selection_options, _output_options)
    run = add(
        _run,
        "drop folder",
        _drop_options,
        _text_options,
        _model_options,
        _selection_options,
        _output_options,
    )
    run.add_argument(
        "--start-at",
        choices=STAGES,
        default=STAGES[0],
        help="reuse the tables of the stages before",
    )
    enrich = add(_enrich, "raw_posts scored", _text_options, _model_options)
    enrich.add_argument(
        "--steps",
        type=int,
        help="store brands in this many groups, and resume a stopped run",
    )
    keep = {
        "type": int,
        "metavar": "VERSIONS",
        "help": "retire all but this many of the newest versions",
    }
    add(_publish, "raw_posts scored", _text_options, _model_options).add_argument(
        "--keep", required=True, **keep
    )
    add(_versions, "table").add_argument("--keep", **keep)
    add(_compact, "table")
    add(_merge, "raw_posts stories", _text_options)
    watch = add(_watch, "drop preprocessed checkpoint", _drop_options, _text_options)
    watch.add_argument(
        "--pause",
        type=float,
        metavar="SECONDS",
        help="keep running, and wait this long between looks",
    )
    add(_monitor, "inbox figures checkpoint", _stream_options, names=_MONITORS)
    add(_train, "preprocessed labels classifier")
    add(_learn_lemmas, "raw_posts folder", _word_list_options)
    add(_induce_lemmas, "raw_posts folder", _word_list_options)
    add(_learn_negation, "raw_posts parses folder")
    add(_query, "tables", _output_options, names=CATALOG)
    return parser


def _drop_options(parser: Parser) -> None:
    parser.add_argument(
        "--file-prefix",
        default=EXPORT_NAMING.prefix,
        help="what precedes the brand in a file's name",
    )
    typed = "store this column with a Spark type, such as: rating int"
    parser.add_argument(
        "--column",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "TYPE"),
        help=typed,
    )


def _prepared_options(parser: Parser) -> None:
    parser.add_argument(
        "--file-prefix",
        default=PREPARED_NAMING.prefix,
        help="what precedes the brand in a file name",
    )


def _output_options(parser: Parser) -> None:
    parser.add_argument(
        "--output",
        help=f"store the whole result here instead of showing {_MAX_DISPLAY_ROWS} rows",
    )


def _stream_options(parser: Parser) -> None:
    parser.add_argument(
        "--interval", help='keep running and look this often, such as "1 minute"'
    )


def _word_list_options(parser: Parser) -> None:
    parser.add_argument(
        "--word-lists",
        metavar="FOLDER",
        help="the four word-list tables; default: built-in lists",
    )
    parser.add_argument(
        "--lemmas",
        metavar="TABLE",
        help="a dictionary to use instead of that of the word lists",
    )


def _text_options(parser: Parser) -> None:
    group = parser.add_argument_group("text analysis")
    _word_list_options(group)
    group.add_argument(
        "--analyser",
        type=_loader,
        help='for words without a lemma: "endings", or module:loader',
    )
    group.add_argument(
        "--inflections",
        metavar="MODEL",
        help="for words without a lemma: a model from learn-lemmas",
    )
    group.add_argument(
        "--parser",
        type=_loader,
        help="take negation from dependency trees: module:loader",
    )
    group.add_argument(
        "--parses",
        metavar="TABLE",
        help="take negation from these stored trees where a post has one",
    )
    group.add_argument(
        "--head-model",
        metavar="MODEL",
        help="for posts without a tree: a model from learn-negation",
    )
    group.add_argument(
        "--date-formats",
        nargs="+",
        default=(),
        metavar="PATTERN",
        help="more Spark datetime patterns",
    )


def _model_options(parser: Parser) -> None:
    group = parser.add_argument_group("sentiment model")
    kinds = group.add_mutually_exclusive_group(required=True)
    kinds.add_argument(
        "--weights", metavar="TABLE", help="a linear model's table of term weights"
    )
    kinds.add_argument(
        "--classifier", metavar="TABLE", help="a saved naive Bayes classifier"
    )
    kinds.add_argument(
        "--onnx",
        metavar="FOLDER",
        help="a transformer as model.onnx and tokenizer.json",
    )
    group.add_argument(
        "--label-order",
        nargs=3,
        choices=LABELS,
        default=(),
        help="a transformer's output classes",
    )
    _scoring_options(parser)


def _scoring_options(parser: Parser) -> None:
    group = parser.add_argument_group("scoring")
    group.add_argument(
        "--max-terms",
        type=int,
        default=MODEL_INPUT_LIMIT,
        help="that term weights read; 0 for all",
    )
    group.add_argument("--model-weight", type=float, default=DEFAULT_BLEND.model_weight)
    group.add_argument(
        "--boost-weight",
        type=float,
        default=DEFAULT_BLEND.boost_weight,
        help="0 ignores the tags",
    )


def _selection_options(parser: Parser) -> None:
    group = parser.add_argument_group("selection")
    group.add_argument("--sentiments", nargs="*", choices=LABELS)
    group.add_argument("--sources", nargs="*", metavar="SOURCE")
    group.add_argument("--brands", nargs="*", metavar="BRAND")
    group.add_argument(
        "--topics",
        nargs="*",
        metavar="TOPIC",
        type=str.upper,
        help="such as TOPIC_PRICING",
    )
    group.add_argument(
        "--search",
        dest="search_pattern",
        metavar="REGEX",
        help="searched for in the posts' terms",
    )
    group.add_argument(
        "--from",
        dest="date_from",
        type=dt.date.fromisoformat,
        metavar="DATE",
        help="needs --to",
    )
    group.add_argument(
        "--to",
        dest="date_to",
        type=dt.date.fromisoformat,
        metavar="DATE",
        help="up to its 00:00",
    )
    group.add_argument(
        "--whole-end-day", action="store_true", help="include all of the last day"
    )
