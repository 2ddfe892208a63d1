"""Queries for feature engineering and categorical encoding."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from txnrisk.models.recipes import Recipe
from txnrisk.models.steps import (
    DestinationBalances,
    FeatureStep,
    OriginBalances,
    SelectFeatures,
)
from txnrisk.operators import encoding
from txnrisk.operators.evaluation import separate_labels
from txnrisk.operators.extracts import to_canonical
from txnrisk.operators.frames import nans_to_nulls
from txnrisk.queries import shared_sql as sql
from txnrisk.schema import FEATURES, TEXT_COLUMNS
from txnrisk.session import new_scratch_path
from txnrisk.sources.snapshot import Snapshot
from txnrisk.sources.tables import overwrite_table

KEEP_FEATURES_SQL = f"SELECT id, {', '.join(FEATURES)} FROM {sql.SETS}"


def keep_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the id and feature columns from the stored sets, in model input order."""
    sets_df = Snapshot(spark, data_dir).table("stored_sets")
    return SelectFeatures(FEATURES, carry=["id"]).transform(sets_df)


DROP_COLUMNS_SQL = f"""
    SELECT * EXCLUDE (split, isFraud, isFlaggedFraud) FROM {sql.SETS} WHERE split = 'test'"""


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test set without the label and ``isFlaggedFraud``, for blind scoring."""
    unlabelled_df, _ = separate_labels(Snapshot(spark, data_dir).stored_set("test"))
    return nans_to_nulls(unlabelled_df)


def _with_balance_features(relation: str) -> str:
    mask_exprs = ", ".join(
        f"if({side}_masked, {mask_value}, {prefix}Balance{side}) AS {prefix}Balance{side}"
        for side, mask_value in (("Orig", "NULL"), ("Dest", "-1"))
        for prefix in ("old", "new")
    )
    return f"""(
    SELECT *, {sql.nan_to_null("newBalanceOrig + amount - oldBalanceOrig")} AS errorBalanceOrig,
              {sql.nan_to_null("oldBalanceDest + amount - newBalanceDest")} AS errorBalanceDest
    FROM (SELECT * REPLACE ({mask_exprs})
          FROM (SELECT *, {sql.is_untracked("Orig")} AS orig_masked,
                          {sql.is_untracked("Dest")} AS dest_masked FROM {relation})))"""


DEST_BALANCE_FEATURES_SQL = f"""
    SELECT line_no, amount, oldBalanceDest, newBalanceDest, errorBalanceDest
    FROM {_with_balance_features(sql.EXTRACT)}"""


def dest_balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set untracked destination balances to -1 and compute the balance error."""
    transactions_df = to_canonical(Snapshot(spark, data_dir).table("raw_txns"))
    columns = (
        "line_no",
        "amount",
        "oldBalanceDest",
        "newBalanceDest",
        "errorBalanceDest",
    )
    return DestinationBalances().transform(transactions_df).select(*columns)


ORIG_BALANCE_FEATURES_SQL = f"""
    SELECT line_no, amount, oldBalanceOrig, newBalanceOrig, errorBalanceOrig
    FROM {_with_balance_features(sql.EXTRACT)}"""


def orig_balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set untracked origin balances to null and compute the balance error."""
    transactions_df = to_canonical(Snapshot(spark, data_dir).table("raw_txns"))
    columns = (
        "line_no",
        "amount",
        "oldBalanceOrig",
        "newBalanceOrig",
        "errorBalanceOrig",
    )
    return OriginBalances().transform(transactions_df).select(*columns)


def _category_codes_sql(relation: str, input_col: str, output_col: str) -> str:
    return f"""(
    SELECT {input_col}, row_number() OVER (ORDER BY {input_col}) - 1 AS {output_col}
    FROM (SELECT DISTINCT {input_col} FROM {relation}) WHERE {input_col} IS NOT NULL)"""


_TRAIN = "stored_sets WHERE split = 'train'"

CATEGORY_DICTIONARY_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {name} AS value, code FROM {_category_codes_sql('raw_txns', name, 'code')}"
    for name in TEXT_COLUMNS
)


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the encoding dictionary for the extract's type and account columns."""
    return encoding.build_dictionary(
        Snapshot(spark, data_dir).table("raw_txns"), TEXT_COLUMNS
    )


def dictionary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each text column, to decide which are worth encoding."""
    extract_df = Snapshot(spark, data_dir).table("raw_txns")
    return encoding.estimate_dictionary_sizes(extract_df, TEXT_COLUMNS)


LABEL_ENCODE_SQL = f"""
    SELECT line_no, type_code, dest_code, type_code IS NULL AS unseen_type
    FROM raw_txns LEFT JOIN {_category_codes_sql(_TRAIN, "type", "type_code")} USING (type)
    LEFT JOIN {_category_codes_sql(_TRAIN, "nameDest", "dest_code")} USING (nameDest)"""


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit type and account encodings on the training set, save them and encode the extract."""
    snapshot = Snapshot(spark, data_dir)
    output_cols = {"type": "type_code", "nameDest": "dest_code"}
    train_codes_df = encoding.build_dictionary(
        snapshot.stored_set("train"), list(output_cols)
    )
    dictionary_df = overwrite_table(
        train_codes_df, new_scratch_path(spark, "dictionary")
    )
    return encoding.apply_dictionary(
        snapshot.table("raw_txns"), dictionary_df, output_cols
    ).select(
        "line_no", *output_cols.values(), col("type_code").isNull().alias("unseen_type")
    )


LABEL_ENCODE_BATCH_SQL = """
    SELECT staged_id, batch_id, type,
           if(type IS NULL, NULL, dense_rank() OVER in_batch - 1) AS batch_code,
           if(type IS NULL, NULL, dense_rank() OVER (ORDER BY type NULLS LAST) - 1) AS overall_code,
           batch_code IS DISTINCT FROM overall_code AS differs
    FROM staged_rows WINDOW in_batch AS (PARTITION BY batch_id ORDER BY type NULLS LAST)"""


def label_encode_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each staged row's per-batch type code with its code across all batches."""
    codes_df = encoding.compare_batch_codes(
        Snapshot(spark, data_dir).table("staged_rows"), "type"
    )
    return codes_df.select(
        "staged_id", "batch_id", "type", "batch_code", "overall_code", "differs"
    )


FEATURE_MATRIX_SQL = f"""
    SELECT id, isFraud, step::DOUBLE AS step, type_code::DOUBLE AS type_code, amount,
           oldBalanceOrig, newBalanceOrig, oldBalanceDest, newBalanceDest,
           errorBalanceOrig, errorBalanceDest
    FROM {_with_balance_features(sql.SETS)}
    LEFT JOIN {_category_codes_sql(_TRAIN, "type", "type_code")} USING (type)"""


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the numeric feature matrix for all stored rows, with balance features enabled."""
    snapshot = Snapshot(spark, data_dir)
    pipeline = Pipeline(stages=Recipe(balance_features=True).feature_steps())
    matrix_df = pipeline.fit(snapshot.stored_set("train")).transform(
        snapshot.table("stored_sets")
    )
    numeric_df = matrix_df.withColumn("step", col("step").cast("double"))
    return numeric_df.withColumnRenamed("type", "type_code")


class PassThrough(FeatureStep):
    """Minimal example of a custom feature step that returns its input unchanged."""


class EmptiedAccount(FeatureStep):
    """Example step that sets ``emptied`` to 1 if a positive amount equals the origin balance."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        amount = col("amount")
        balance = col("oldBalanceOrig")
        is_emptied = when(balance.isNotNull(), (amount > 0) & (amount == balance))
        return dataset.withColumn("emptied", is_emptied.cast("int"))


CUSTOM_STAGE_SQL = f"""
    SELECT *, if(amount IS NULL OR oldBalanceOrig IS NULL, NULL,
                 amount > 0 AND amount = oldBalanceOrig)::INT AS emptied
    FROM ({KEEP_FEATURES_SQL})"""


def custom_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a pipeline with custom stages, then apply it to all stored sets."""
    snapshot = Snapshot(spark, data_dir)
    pipeline = Pipeline(
        stages=[SelectFeatures(carry=["id"]), PassThrough(), EmptiedAccount()]
    )
    path = new_scratch_path(spark, "chain")
    pipeline.fit(snapshot.stored_set("train")).save(path)
    return PipelineModel.load(path).transform(snapshot.table("stored_sets"))
