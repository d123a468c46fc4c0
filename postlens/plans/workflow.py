"""Single entry point for the preprocessing, scoring and reporting jobs."""

from postlens.functions.sentiment import DEFAULT_BLEND, Blend
from postlens.operators.scoring import SentimentModel
from postlens.operators.selection import SELECT_ALL, Selection
from postlens.plans.preprocess import Preprocessor, run_preprocess
from postlens.plans.report import Report, run_report
from postlens.plans.score import store_scores
from postlens.sources.drop_folder import DropFolder
from postlens.sources.store import read_prepared_posts

STAGES = ("preprocess", "score", "report")


def run_workflow(
    drop_folder: DropFolder,
    output_dir: str,
    preprocessor: Preprocessor,
    model: SentimentModel,
    blend: Blend = DEFAULT_BLEND,
    selection: Selection = SELECT_ALL,
    start_at: str = "preprocess",
) -> Report:
    """Run the pipeline from drop folder to report, writing ``preprocessed`` and ``scored`` tables to ``output_dir``.

    Stages share data only through those tables, so a run can start at any stage: at ``score`` after a model change,
    or at ``report`` for a different selection.
    """
    if start_at not in STAGES:
        raise ValueError(
            f"start_at must be one of {', '.join(STAGES)}, not {start_at!r}"
        )
    preprocessed_path = f"{output_dir}/preprocessed"
    scored_path = f"{output_dir}/scored"
    if start_at == "report":
        return run_report(drop_folder.spark, scored_path, selection)
    if start_at == "score":
        preprocessed_posts = read_prepared_posts(drop_folder.spark, preprocessed_path)
    else:
        preprocessed_posts = run_preprocess(
            drop_folder, preprocessed_path, preprocessor
        )
    return Report(
        store_scores(preprocessed_posts, scored_path, model, blend), selection
    )
