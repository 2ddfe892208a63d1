"""Alert reports for analysts, built from scored transactions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, row_number, when

from txnrisk.functions.decisions import is_flagged
from txnrisk.functions.numbers import finite_sum
from txnrisk.functions.transactions import day_number


def daily_top_alerts(scored_df: DataFrame, max_per_day: int = 20) -> DataFrame:
    """Return each day's top flagged transactions by probability, breaking ties by earliest line.

    Spark applies the rank limit in every task before the shuffle, so a busy day causes no skew.
    """
    rank_window = Window.partitionBy("day_no").orderBy(desc("probability"), "line_no")
    return (
        scored_df.filter(is_flagged() & (col("step") >= 1))
        .withColumn("day_no", day_number())
        .withColumn("alert_rank", row_number().over(rank_window))
        .filter(col("alert_rank") <= max_per_day)
        .select("day_no", "alert_rank", "line_no", "probability", "amount", "nameDest")
    )


def alerts_by_account(scored_df: DataFrame) -> DataFrame:
    """Aggregate total and flagged activity for each receiving account with a flagged transaction.

    Pre-aggregating by sender reduces skew by spreading a high-volume account over many tasks.
    """
    flagged = is_flagged()
    per_sender_df = (
        scored_df.dropna(subset=["nameDest"])
        .groupBy("nameDest", when(flagged, col("nameOrig")).alias("flagged_sender"))
        .agg(
            count("*").alias("rows"),
            F.sum("probability").alias("probabilities"),
            count_if(flagged).alias("flagged"),
            finite_sum(when(flagged, col("amount"))).alias("amounts"),
        )
    )
    return (
        per_sender_df.groupBy("nameDest")
        .agg(
            F.sum("rows").alias("n_rows"),
            (F.sum("probabilities") / F.sum("rows")).alias("mean_probability"),
            F.sum("flagged").alias("n_flagged"),
            F.sum("amounts").alias("flagged_amount"),
            count("flagged_sender").alias("flagged_senders"),
        )
        .filter(col("n_flagged") > 0)
    )
