"""Shared ML workflow: hold out races, train, save, score with the saved model and report evaluation metrics."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.sinks.tables import save_table

HOLDOUT_INTERVAL = 4
PROBABILITY_STEPS = 10_000

log = logging.getLogger(__name__)


def is_holdout() -> Column:
    """Return whether a row is in the holdout set. Splitting by race prevents leakage between laps of the same race."""
    return F.col("round") % HOLDOUT_INTERVAL == 0


def select_features(
    df: DataFrame, features: Mapping[str, Column], *passthrough_cols: Column | str
) -> DataFrame:
    """Select `passthrough_cols` and each feature, cast to double with nulls replaced by zero."""
    feature_cols = [
        F.coalesce(expr.cast("double"), F.lit(0.0)).alias(f"x_{name}")
        for name, expr in features.items()
    ]
    return df.select(*passthrough_cols, *feature_cols)


def clip(value: Column, limit: float) -> Column:
    """Clip `value` to [-limit, limit] so that one extreme lap cannot dominate a fit. Nulls are preserved."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def constant_model(column: str, sql_expr: str) -> PipelineModel:
    """Build a model that sets `column` to `sql_expr` for every row. It can be saved and loaded like any other."""
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {sql_expr} AS {column} FROM __THIS__")]
    )


@dataclass(frozen=True)
class SavedModel:
    """A model and its evaluation metrics, stored in a folder. Expects the columns produced by `select_features`."""

    folder: str

    def train_and_score(
        self, estimator: Estimator, train_df: DataFrame, df: DataFrame, default: float
    ) -> DataFrame:
        """Train on `train_df` to predict `label`, then score `df`. If `train_df` is empty, predict `default`."""
        if train_df.isEmpty():
            log.warning(
                "no training examples for %s; predicting %s throughout",
                self.folder,
                default,
            )
            model = constant_model("prediction", f"double({default!r})")
        else:
            features = [name for name in df.columns if name.startswith("x_")]
            model = Pipeline(
                stages=[
                    VectorAssembler(inputCols=features, outputCol="features"),
                    estimator,
                ]
            ).fit(train_df)
        model.write().overwrite().save(f"{self.folder}/model")
        return self.score(df)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the saved model's `prediction`. For a classifier, this is the probability of label 1."""
        scored = PipelineModel.load(f"{self.folder}/model").transform(df)
        prediction = (
            vector_to_array("probability")[1]
            if "probability" in scored.columns
            else F.col("prediction")
        )
        return scored.select(*df.columns, prediction.alias("prediction"))

    def report_errors(
        self, scored: DataFrame, label_col: str, prediction_col: str, baseline: Column
    ) -> None:
        """Save the mean absolute error of the predictions and of a naive `baseline`."""
        metrics = scored.agg(
            F.count("*").alias("examples_n"),
            F.avg(F.abs(F.col(prediction_col) - F.col(label_col))).alias(
                "mean_absolute_error"
            ),
            F.avg(F.abs(baseline - F.col(label_col))).alias(
                "baseline_mean_absolute_error"
            ),
        )
        save_table(metrics, self.folder, "quality")

    def report_ranking(
        self, scored: DataFrame, label_col: str, probability_col: str
    ) -> None:
        """Save ROC AUC and calibration metrics for the rows with a non-null label.

        Probabilities are aggregated into a fixed number of bins, so only the bins need to be sorted.
        """
        bin_idx = F.floor(F.col(probability_col) * PROBABILITY_STEPS).alias("step")
        counts = [
            F.count_if(label_col).alias("yes"),
            F.count_if(~F.col(label_col)).alias("no"),
        ]
        bins = (
            scored.dropna(subset=label_col)
            .groupBy(bin_idx)
            .agg(*counts, F.sum(probability_col).alias("expected"))
        )

        def accumulate_bin(acc: Column, x: Column) -> Column:
            return F.array(acc[0] + x["yes"] * (acc[1] + x["no"] / 2), acc[1] + x["no"])

        sorted_bins = F.sort_array(F.collect_list(F.struct("step", "yes", "no")))
        concordant_pairs = F.aggregate(sorted_bins, F.lit([0.0, 0.0]), accumulate_bin)[
            0
        ]
        positives, negatives = F.sum("yes"), F.sum("no")
        metrics = bins.agg(
            F.coalesce(positives + negatives, F.lit(0)).alias("examples_n"),
            F.try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
                "area_under_roc"
            ),
            (F.sum("expected") / (positives + negatives)).alias("mean_probability"),
            (positives / (positives + negatives)).alias("observed_share"),
        )
        save_table(metrics, self.folder, "quality")
