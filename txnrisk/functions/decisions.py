"""Convert fraud probabilities to predictions, classification metrics and service responses."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, rint, when

from txnrisk.schema import LABEL

THRESHOLD = 0.5
CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
METRIC_COLUMNS = ("precision", "recall", "f1")
# The only key in a response. Clients of the scoring service depend on this exact name.
RESPONSE_KEY = "Probability of fraud"


def _flagged_sql(probability_col: str, threshold: float) -> str:
    value = f"`{probability_col}`"
    return f"({value} IS NOT NULL AND {value} > {float(threshold)!r}D AND NOT isnan({value}))"


def is_flagged(
    probability_col: str = "probability", threshold: float = THRESHOLD
) -> Column:
    """Check whether the probability is strictly above the threshold; false for null or NaN."""
    return expr(_flagged_sql(probability_col, threshold))


def confusion_counts(
    probability_col: str = "probability", threshold: float = THRESHOLD
) -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates over rows labelled 0 or 1."""
    flagged = _flagged_sql(probability_col, threshold)
    return [
        expr(f"count_if({flagged} AND {LABEL} = 1) AS tp"),
        expr(f"count_if({flagged} AND {LABEL} = 0) AS fp"),
        expr(f"count_if(NOT {flagged} AND {LABEL} = 1) AS fn"),
        expr(f"count_if(NOT {flagged} AND {LABEL} = 0) AS tn"),
    ]


def classification_metrics() -> dict[str, Column]:
    """Compute fraud-class precision, recall and F1 from the confusion counts; 0 if undefined."""
    return {
        "precision": expr("coalesce(try_divide(tp, tp + fp), 0)"),
        "recall": expr("coalesce(try_divide(tp, tp + fn), 0)"),
        "f1": expr("coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0)"),
    }


def percent_text(probability: Column) -> Column:
    """Format a probability as a percentage, e.g. ``% 12.5`` or ``% 97.31``; null outside [0, 1]."""
    basis_points = rint(probability * 100 * 100).cast("bigint")
    text = concat(lit("% "), (basis_points / 100).cast("string"))
    return when(probability.between(0, 1), text)


def response_json(probability: Column) -> Column:
    """Build the scoring service's JSON response; null unless the probability is in [0, 1]."""
    return concat(lit(f'{{"{RESPONSE_KEY}":"'), percent_text(probability), lit('"}'))
