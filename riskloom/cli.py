"""Credit-risk features, training and scoring as Spark jobs."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.models import families
from riskloom.models.scorecard import Scorecard
from riskloom.operators.resampling import SAMPLERS
from riskloom.plans import (
    cleaning,
    decisions,
    deliveries,
    dictionary,
    explanations,
    feature_matrix,
    handover,
    leaderboard,
    loading,
    model_reports,
    portfolio,
    selection,
    service,
)
from riskloom.plans.refresh import IncrementalPosCashFeatures
from riskloom.sources.tables import read_table, write_table
from riskloom.streaming import calls, outcomes, payments

logger = logging.getLogger(__name__)

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

SHOWN_ROWS = 20

Arguments = argparse.Namespace


def load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the eight CSV sources in INPUT as typed tables, quarantining malformed lines."""
    report = loading.load_sources(spark, args.input, args.output)
    return report.select("table_name", "loaded_rows", "rejected_lines").distinct()


def build_features(spark: SparkSession, args: Arguments) -> None:
    """Build the labelled and unlabelled feature tables from the eight sources in INPUT."""
    feature_matrix.build_feature_tables(
        spark, args.input, args.output, trial_rows=args.trial_rows
    )


def clean(spark: SparkSession, args: Arguments) -> None:
    """Export the labelled feature table in INPUT as CSV, imputing missing values with medians."""
    cleaning.write_cleaned_table(spark, args.input, args.output)


def drift(spark: SparkSession, args: Arguments) -> DataFrame:
    """Measure drift between the labelled and unlabelled feature tables in INPUT."""
    return handover.write_drift_report(spark, args.input, args.output).orderBy(
        "drift", ascending=False
    )


def export(spark: SparkSession, args: Arguments) -> None:
    """Export the feature tables in INPUT and a scaled copy of the labelled table as CSV with headers."""
    handover.export_tables(spark, args.input, args.output)


def rank(spark: SparkSession, args: Arguments) -> DataFrame:
    """Scale the labelled feature table in INPUT and rank its features."""
    return selection.rank_features(spark, args.input, args.output, args.recall)


def train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Select ten features of the labelled feature table in INPUT and compare seven classifiers."""
    return leaderboard.train_models(spark, args.input, args.output, recall=args.recall)


def train_one(spark: SparkSession, args: Arguments) -> DataFrame:
    """Tune one model family with one sampler on the rank job's output in INPUT, and save it there."""
    scores_df = leaderboard.train_one(spark, args.input, args.family, args.sampler)
    return scores_df.select("model", "train_score", "test_score").limit(1)


def decide(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build and select features from the sources in INPUT, train, and score all unlabelled applications."""
    decisions_df = decisions.decide(spark, args.input, args.output, args.from_stage)
    return decisions_df.groupBy("predicted").count()


def report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score the labelled applications in INPUT with saved models and write outcome breakdowns."""
    paths = args.models or [args.input]
    paths_by_name = {path.rstrip("/").rpartition("/")[2]: path for path in paths}
    if len(paths_by_name) < len(paths):
        raise ValueError(
            "Reports are named after the models' folders, so those names must differ"
        )
    return model_reports.write_model_reports(
        read_table(spark, args.input, args.table), paths_by_name, args.output
    )


def explain(spark: SparkSession, args: Arguments) -> None:
    """Write feature contributions to the saved model's scores for the test applications in INPUT."""
    write_table(
        explanations.explain_new_decisions(spark, args.input),
        args.output,
        "decision_reasons",
    )


def threshold(spark: SparkSession, args: Arguments) -> DataFrame:
    """Find the decision threshold that maximises the saved model's F2 on the applications in INPUT."""
    return portfolio.choose_decision_threshold(spark, args.input)


def answer(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write responses to the scoring requests logged in INPUT."""
    requests_df = read_table(spark, args.input, "scoring_calls")
    responses_df = service.write_responses(
        requests_df, _load_scorecard(spark, args), args.output
    )
    return responses_df.groupBy("error").count()


def ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest the application CSV files in INPUT, quarantining malformed lines."""
    records_df = deliveries.ingest_files(
        spark, args.input, args.output, args.trial_rows
    )
    return records_df.groupBy("accepted").count()


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Merge the loan statements in INPUT into the feature block stored in OUTPUT."""
    statements_df = read_table(spark, args.input, "pos_cash_balance")
    if not IncrementalPosCashFeatures(spark, args.output).merge(
        statements_df, args.delivery
    ):
        logger.info("Delivery %d was merged before", args.delivery)


def audit_dictionary(spark: SparkSession, args: Arguments) -> DataFrame:
    """List duplicate entries in the Windows-1252 data dictionary INPUT."""
    entries_df = dictionary.read_dictionary(spark, args.input)
    return (
        dictionary.audit_dictionary(entries_df).filter("is_repeat").orderBy("entry_id")
    )


def stream_requests(spark: SparkSession, args: Arguments) -> None:
    """Score requests as they arrive in INPUT."""
    stream_df = calls.read_calls(spark, args.input)
    calls.start_request_scoring(
        stream_df, _load_scorecard(spark, args), args.output, args.every
    ).result()


def stream_responses(spark: SparkSession, args: Arguments) -> None:
    """Count the scoring service's failures and decisions per day as its log arrives in INPUT."""
    calls.start_daily_counts(
        calls.read_calls(spark, args.input), args.output, args.every
    ).result()


def stream_payments(spark: SparkSession, args: Arguments) -> None:
    """Update repayment features as payments arrive in INPUT."""
    stream_df = payments.read_payments(spark, args.input)
    payments.start_installment_features(stream_df, args.output, args.every).result()


def stream_outcomes(spark: SparkSession, args: Arguments) -> None:
    """Update the saved model's confusion matrix counts as labelled applications arrive in INPUT."""
    stream_df = outcomes.read_applications(spark, args.input)
    scorecard = _load_scorecard(spark, args)
    outcomes.start_outcome_counts(
        stream_df, scorecard, args.output, args.every
    ).result()


_ARGUMENT_SPECS = {
    "output": {"metavar": "OUTPUT", "help": "folder for the job's tables"},
    "--trial-rows": {"type": int, "help": "read only this many rows of each input"},
    "--from-stage": {
        "choices": decisions.STAGES,
        "default": "build",
        "help": "resume here",
    },
    "--model": {"help": "folder that holds the saved model (default: INPUT)"},
    "--models": {
        "nargs": "+",
        "help": "folders of saved models of any family (default: INPUT)",
    },
    "--family": {
        "choices": families.TUNED_FAMILIES,
        "required": True,
        "help": "kind of classifier",
    },
    "--sampler": {
        "choices": SAMPLERS,
        "default": "SMOTE",
        "help": "how to rebalance the classes",
    },
    "--recall": {
        "type": float,
        "default": selection.WIDE_RECALL,
        "help": "share of true neighbours to find",
    },
    "--table": {
        "default": "application_train",
        "help": "table to score (default: %(default)s)",
    },
    "--delivery": {
        "type": int,
        "required": True,
        "help": "number of this delivery, from 0",
    },
    "--every": {
        "help": "keep running, looking for files this often, such as '1 minute'"
    },
}

_JOB_ARGUMENTS: dict[Callable, Sequence[str]] = {
    load: ["output"],
    build_features: ["output", "--trial-rows"],
    clean: ["output"],
    drift: ["output"],
    export: ["output"],
    rank: ["output", "--recall"],
    train: ["output", "--recall"],
    train_one: ["--family", "--sampler"],
    decide: ["output", "--from-stage"],
    report: ["output", "--models", "--table"],
    explain: ["output"],
    threshold: [],
    answer: ["output", "--model"],
    ingest: ["output", "--trial-rows"],
    refresh: ["output", "--delivery"],
    audit_dictionary: [],
    stream_requests: ["output", "--model", "--every"],
    stream_responses: ["output", "--every"],
    stream_payments: ["output", "--every"],
    stream_outcomes: ["output", "--model", "--every"],
}


def parse_arguments(argv: Sequence[str] | None = None) -> Arguments:
    """Parse command-line arguments; ``job`` in the result is the function to run."""
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, arg_names in _JOB_ARGUMENTS.items():
        command_name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            command_name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("input", metavar="INPUT")
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENT_SPECS[arg_name])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its summary, if it returns one."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    settings = SESSION_SETTINGS | dict(setting.split("=", 1) for setting in args.conf)
    with SparkSession.builder.appName("riskloom").config(
        map=settings
    ).getOrCreate() as spark:
        try:
            summary_df = args.job(spark, args)
        except (FileExistsError, FileNotFoundError, ValueError) as error:
            raise SystemExit(f"riskloom: {error}") from error
        if summary_df is not None:
            summary_df.show(SHOWN_ROWS, truncate=60)


def _load_scorecard(spark: SparkSession, args: Arguments) -> Scorecard:
    return portfolio.load_scorecard(spark, args.model or args.input)
