"""Score applications with the saved scorecard and evaluate its predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.functions.outcomes import outcome_columns
from riskloom.functions.sql_text import text_literal
from riskloom.models.deployable import DeployableModel
from riskloom.models.scorecard import Scorecard
from riskloom.operators import metrics
from riskloom.plans.applications import RATIOS, filter_labelled, with_payment_rate
from riskloom.plans.catalog import KEY, LABEL
from riskloom.sources.tables import read_table, write_table
from riskloom.workspace import scratch_path

SCORECARD_TABLE = "saved_model"
SCORED_TABLE = "portfolio_scored"
DEFAULTERS_TABLE = "predicted_defaulters"

ROWS_TO_REVIEW = 5
SPOT_CHECK_IDS = (100002, 100099)


def load_scorecard(spark: SparkSession, folder: str) -> Scorecard:
    """Load the saved model with its feature list."""
    return Scorecard.from_table(read_table(spark, folder, SCORECARD_TABLE))


def save_scorecard(spark: SparkSession, scorecard: Scorecard, folder: str) -> DataFrame:
    """Write a scorecard to the table that ``load_scorecard`` reads."""
    return write_table(scorecard.to_table(spark).coalesce(1), folder, SCORECARD_TABLE)


def score_applications(
    applications: DataFrame, model: Scorecard | DeployableModel
) -> DataFrame:
    """Score raw applications or rows of a feature table."""
    has_payment_rate_inputs = set(RATIOS["payment_rate"]) <= set(applications.columns)
    return model.score(
        with_payment_rate(applications) if has_payment_rate_inputs else applications
    )


def evaluate_predictions(
    applications: DataFrame, model: Scorecard | DeployableModel
) -> DataFrame:
    """Score the labelled applications and add each prediction's outcome (TP, FP, TN or FN)."""
    scored = score_applications(filter_labelled(applications), model)
    return scored.withColumns(outcome_columns(LABEL, "predicted"))


def filter_predicted_defaults(scored: DataFrame) -> DataFrame:
    """Return the scored applications that are predicted to default, with their true label."""
    return scored.filter("predicted = 1").select(KEY, LABEL, "predicted")


def summarise_outcomes(evaluated: DataFrame) -> DataFrame:
    """Return the application count, default count and share of the total per observed outcome."""
    outcome_counts = evaluated.groupBy("result", "outcome_code").agg(
        F.expr("count(1) AS applications"), F.expr(f"sum({LABEL}) AS target_sum")
    )
    return outcome_counts.selectExpr(
        "*", "applications / sum(applications) OVER () AS share"
    )


def write_portfolio_report(
    applications: DataFrame, model: Scorecard | DeployableModel, output_folder: str
) -> DataFrame:
    """Write the scored portfolio and its predicted defaulters; return the outcome breakdown."""
    portfolio = write_table(
        evaluate_predictions(applications, model), output_folder, SCORED_TABLE
    )
    write_table(filter_predicted_defaults(portfolio), output_folder, DEFAULTERS_TABLE)
    return summarise_outcomes(portfolio)


def portfolio_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the reporting job, writing its output to a scratch folder."""
    applications = read_table(spark, folder, "application_train")
    scorecard = load_scorecard(spark, folder)
    return write_portfolio_report(
        applications, scorecard, scratch_path(spark, "portfolio")
    )


def score_new_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted class and both class probabilities for every test application."""
    scored = _read_and_score(spark, folder, "application_test")
    return scored.select(KEY, "predicted", "probability_0", "probability_1")


def score_applicant_range(
    spark: SparkSession, folder: str, ids: int | tuple[int, int] = SPOT_CHECK_IDS
) -> DataFrame:
    """Return each scaled feature and the predicted class for one id or an inclusive id range."""
    min_id, max_id = (ids, ids) if isinstance(ids, int) else ids
    scorecard = load_scorecard(spark, folder)
    applications = read_table(spark, folder, "application_train").filter(
        col(KEY).between(min_id, max_id)
    )
    applications = with_payment_rate(applications)
    map_entries = ", ".join(
        f"{text_literal(name)}, {expr}"
        for name, expr in scorecard.scaled_inputs(applications).items()
    )
    unpivot_expr = f"explode(CAST(map({map_entries}) AS map<string, double>)) AS (feature, scaled_value)"
    return scorecard.score(applications).selectExpr(KEY, unpivot_expr, "predicted")


def predicted_defaulters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training applications, labelled or not, that the saved model predicts will default."""
    return filter_predicted_defaults(
        _read_and_score(spark, folder, "application_train")
    )


def scored_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every labelled application as a true or false positive or negative."""
    evaluated = _read_and_evaluate(spark, folder)
    return evaluated.select(
        KEY, LABEL, "predicted", "outcome_code", "result", "result_label"
    )


def first_rows_per_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ``ROWS_TO_REVIEW`` labelled applications by id for each predicted class.

    Spark applies the limit within each partition before it shuffles, so no task gets a whole class.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY predicted ORDER BY {KEY}) AS position"
    )
    ranked = _read_and_evaluate(spark, folder).selectExpr(
        "predicted", row_number_expr, KEY, LABEL
    )
    return ranked.filter(f"position <= {ROWS_TO_REVIEW}")


def saved_model_f2(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved model's confusion matrix and F2 score, which weights false negatives by four."""
    counts = metrics.confusion(_read_and_evaluate(spark, folder), LABEL, "predicted")
    return counts.withColumnRenamed("f_beta", "f2")


def choose_decision_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Return the threshold that maximises the saved model's F2, and the metrics at that threshold."""
    best_threshold = metrics.best_cut_off(
        _read_and_evaluate(spark, folder), LABEL, "log_odds"
    )
    return best_threshold.selectExpr(
        "level AS threshold_z",
        "1 / (1 + exp(-level)) AS threshold_probability",
        *("tp", "fp", "fn", "tn"),
        "f_beta AS f2",
        "(tp + fp) / (tp + fp + fn + tn) AS flagged_share",
    )


def saved_model_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the saved model's exact ROC AUC."""
    return metrics.roc_auc(_read_and_evaluate(spark, folder), LABEL, "log_odds")


def approximate_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the saved model's ROC AUC to within 0.001, without ranking the portfolio."""
    return metrics.approximate_roc_auc(
        _read_and_evaluate(spark, folder), LABEL, "log_odds"
    )


def _read_and_score(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return score_applications(
        read_table(spark, folder, table_name), load_scorecard(spark, folder)
    )


def _read_and_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    applications = read_table(spark, folder, "application_train")
    return evaluate_predictions(applications, load_scorecard(spark, folder))
