"""Additive models fitted to cells: groups of trips with identical feature values.

Each cell is weighted by its `trips` count, so every trip contributes while the size of the solver's input depends
on feature cardinality rather than on the number of trips.

Trips in a cell also share unobserved factors, so each cell gets its own shrunken effect on top of the main effects.
A high-volume cell is then predicted from its own trips without biasing the other cells.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import BROADCAST_ROWS, broadcast_if_small, join_null_safe
from farelake.sources.workspace import create_local_dataframe

# Prior strength: a cell with this many trips has its cell effect shrunk by half.
CELL_PRIOR_TRIPS = 50.0

# The maximum vocabulary size Spark accepts. The default would keep only the most frequent terms.
_ALL_TERMS = 2**31 - 1


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept, a slope per numeric column, and an effect per value of each categorical column."""

    intercept: float
    slopes: Mapping[str, float]
    effects: Mapping[str, Mapping[int | None, float]]

    def with_sum(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the linear predictor as `output_column`. Categories not seen in training contribute zero.

        Joining the effects keeps scoring in whole-stage codegen, whereas Spark ML models would allocate a vector
        object for every row.
        """
        linear_terms = sum(
            (F.col(column) * slope for column, slope in self.slopes.items()),
            F.lit(self.intercept),
        )
        scored = df.withColumn(output_column, linear_terms)
        for column, effects in self.effects.items():
            lookup = create_local_dataframe(
                df.sparkSession, effects.items(), f"{column} int, _effect double"
            )
            lookup = F.broadcast(lookup) if len(effects) <= BROADCAST_ROWS else lookup
            joined = join_null_safe(scored, lookup, [column], "left")
            scored = joined.withColumn(
                output_column, F.col(output_column) + F.coalesce("_effect", F.lit(0.0))
            ).drop("_effect")
        return scored


def log_bucket(column: str, width: float) -> Column:
    """Return the bucket index of a positive column, using buckets of size `width` on a log scale."""
    return F.rint(F.ln(column) / width).cast("int")


def add_cell_effects(
    df: DataFrame, cells: DataFrame, cell_keys: Sequence[str], prediction_column: str
) -> DataFrame:
    """Add each row's cell effect to `prediction_column`. `cells` must contain both that column and `outcome`."""
    effect = _cell_shrinkage_weight() * (F.col("outcome") - F.col(prediction_column))
    effects = broadcast_if_small(cells.select(*cell_keys, effect.alias("_effect")))
    joined = join_null_safe(df, effects, cell_keys, "left")
    return joined.withColumn(
        prediction_column, F.col(prediction_column) + F.coalesce("_effect", F.lit(0.0))
    ).drop("_effect")


def fit_additive_model(
    estimator: LinearRegression | LogisticRegression,
    cells: DataFrame,
    categorical_columns: Sequence[str],
    numeric_columns: Sequence[str] = (),
) -> AdditiveModel:
    """Regress the cells' `label` on integer-coded `categorical_columns` and on `numeric_columns`.

    Cell effects have a closed form: at the optimum, each absorbs a known fraction of its cell's residual. The main
    effects are fitted to the remaining residual, weighted by `trips`. A cell may have one row per label, in which
    case `part` is the fraction of its trips with that label.
    """
    terms = F.array(
        *(F.concat_ws("=", F.lit(column), column) for column in categorical_columns)
    )
    training = cells.withColumns(
        {
            "terms": terms,
            "weight": F.col("trips") * F.col("part") * (1 - _cell_shrinkage_weight()),
        }
    )
    encoder = CountVectorizer(
        inputCol="terms", outputCol="flags", vocabSize=_ALL_TERMS
    ).fit(training)
    vocabulary = encoder.vocabulary
    assembler = VectorAssembler(
        inputCols=["flags", *numeric_columns], outputCol="features"
    )
    fitted = estimator.setWeightCol("weight").fit(
        assembler.transform(encoder.transform(training))
    )

    coefficients = fitted.coefficients.toArray().tolist()
    effects = {column: {} for column in categorical_columns}
    for term, effect in zip(vocabulary, coefficients):
        column, _, value = term.partition("=")
        effects[column][int(value) if value else None] = effect
    return AdditiveModel(
        fitted.intercept,
        dict(zip(numeric_columns, coefficients[len(vocabulary) :])),
        effects,
    )


def _cell_shrinkage_weight() -> Column:
    return F.col("trips") / (F.col("trips") + CELL_PRIOR_TRIPS)
