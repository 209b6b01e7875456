"""Linear models over column features, trained with MLlib and saved for scoring later loads."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expm1, lit, log1p, when

from shiftline.functions.columns import alias_columns
from shiftline.functions.numbers import clamp_min, clamp, is_finite
from shiftline.operators.stacking import union_all
from shiftline.sources.scratch import materialize

_NUM_HASH_BUCKETS = 256
_MAX_PREDICTION = 1e12
_BLANK_WEIGHT = 1e-9


@dataclass(frozen=True)
class Features:
    """Numeric and categorical input features of a model.

    Null and non-finite numbers are imputed with 0. Categories are hashed, which handles null and
    unseen values without a growing vocabulary. If ``cells`` (binned numeric features) are given,
    rows with the same bins and categories are aggregated into one weighted training example.
    """

    numbers: Sequence[Column]
    categories: Sequence[Column]
    cells: Sequence[Column] = ()

    def assemble(self, df: DataFrame) -> DataFrame:
        """Add the vector column ``features``."""
        return self._vectorize(df.withColumns(self._numbers | self._kinds))

    def examples(
        self, df: DataFrame, label: Column, *extra_group_keys: Column
    ) -> DataFrame:
        """Return (features, label, weight) per row, or per-bin means weighted by row count.

        With binning, the input is scanned only once regardless of the number of training iterations.
        Two placeholder examples of negligible weight allow fitting when the input is empty.
        """
        values = self._numbers | {"label": label}
        if self.cells:
            means = {name: avg(value) for name, value in values.items()}
            groups = df.groupBy(
                *alias_columns(self._kinds), *self.cells, *extra_group_keys
            )
            training_df = groups.agg(
                *alias_columns(means), count("*").cast("double").alias("weight")
            )
            training_df = materialize(
                training_df.select(*self._kinds, *values, "weight")
            )
        else:
            training_df = df.select(
                *alias_columns(self._kinds | values), lit(1.0).alias("weight")
            )
        placeholder_df = df.sparkSession.range(2, numPartitions=1).select(
            col("id").cast("double").alias("label"), lit(_BLANK_WEIGHT).alias("weight")
        )
        return self._vectorize(union_all(training_df, placeholder_df)).select(
            "features", "label", "weight"
        )

    @cached_property
    def _numbers(self) -> dict[str, Column]:
        doubles = enumerate(value.cast("double") for value in self.numbers)
        return {
            f"_number_{i}": when(is_finite(x), x).otherwise(0.0) for i, x in doubles
        }

    @cached_property
    def _kinds(self) -> dict[str, Column]:
        return {
            f"_kind_{i}": value.cast("string")
            for i, value in enumerate(self.categories)
        }

    def _vectorize(self, df: DataFrame) -> DataFrame:
        categorical_cols = [*self._kinds]
        numeric_cols = [*self._numbers]
        hasher = FeatureHasher(
            inputCols=categorical_cols,
            outputCol="_kinds",
            numFeatures=_NUM_HASH_BUCKETS,
        )
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, "_kinds"], outputCol="features"
        )
        return assembler.transform(hasher.transform(df.fillna(0.0, numeric_cols)))


@dataclass(frozen=True)
class Predictor:
    """Base class for models that predict ``target`` as ``output`` on rows returned by ``prepare``."""

    prepare: Callable[[DataFrame], DataFrame]
    features: Features
    target: str
    output: str


@dataclass(frozen=True)
class AmountRegressor(Predictor):
    """Predicts an amount with lower bound ``least``. The target is log-transformed to dampen outliers."""

    least: float = 0.0
    ridge: float = 0.002

    def train(self, df: DataFrame, path: str) -> LinearRegressionModel:
        """Fit the model on rows with a finite target and save it to ``path``, which must not exist."""
        labeled_df = df.filter(is_finite(self.target))
        estimator = LinearRegression(
            solver="normal", regParam=self.ridge, weightCol="weight"
        )
        model = estimator.fit(
            self.features.examples(labeled_df, log1p(clamp_min(self.target, 0)))
        )
        model.save(path)
        return model

    def predict(self, df: DataFrame, model: LinearRegressionModel | str) -> DataFrame:
        """Add the ``output`` column using a fitted model or the path to a saved one."""
        if isinstance(model, str):
            model = LinearRegressionModel.load(model)
        log_prediction = clamp(
            "prediction", math.log1p(self.least), math.log(_MAX_PREDICTION)
        )
        scored_df = model.transform(self.features.assemble(df))
        return scored_df.select(*df.columns, expm1(log_prediction).alias(self.output))


@dataclass(frozen=True)
class BinaryClassifier(Predictor):
    """Predicts the probability of the positive class using logistic regression."""

    ridge: float = 0.01

    def train(self, df: DataFrame, path: str) -> LogisticRegressionModel:
        """Fit the model on ``df`` and save it to ``path``, which must not exist."""
        estimator = LogisticRegression(
            regParam=self.ridge, maxIter=30, tol=1e-4, weightCol="weight"
        )
        label = col(self.target)
        model = estimator.fit(self.features.examples(df, label.cast("double"), label))
        model.save(path)
        return model

    def predict(self, df: DataFrame, model: LogisticRegressionModel | str) -> DataFrame:
        """Add the ``output`` column using a fitted model or the path to a saved one."""
        if isinstance(model, str):
            model = LogisticRegressionModel.load(model)
        scored_df = model.transform(self.features.assemble(df))
        return scored_df.select(
            *df.columns, vector_to_array("probability")[1].alias(self.output)
        )
