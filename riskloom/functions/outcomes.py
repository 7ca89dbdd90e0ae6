"""Confusion matrix outcomes for binary classification."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from riskloom.functions.sql_text import quoted

# Maps each outcome code (2 * label - prediction) to its short and long name.
OUTCOMES = {
    -1: ("FP", "False Positive"),
    0: ("TN", "True Negative"),
    1: ("TP", "True Positive"),
    2: ("FN", "False Negative"),
}


def outcome_columns(label_col: str, prediction_col: str) -> dict[str, Column]:
    """Build the ``outcome_code``, ``result`` (short name) and ``result_label`` (long name) columns."""
    code = f"int(2 * {quoted(label_col)} - {quoted(prediction_col)})"
    short_names = ", ".join(
        f"{value}, '{name}'" for value, (name, _) in OUTCOMES.items()
    )
    long_names = ", ".join(
        f"{value}, '{name}'" for value, (_, name) in OUTCOMES.items()
    )
    return {
        "outcome_code": expr(code),
        "result": expr(f"decode({code}, {short_names})"),
        "result_label": expr(f"decode({code}, {long_names})"),
    }
