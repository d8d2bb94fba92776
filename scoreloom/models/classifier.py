"""Binary classification with logistic regression, which fits the same model regardless of row order."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, count, count_if, exp, lit

RIDGE_PENALTY = 0.01


def fit_probability(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a model for the boolean `label_col` and return its probability as an expression over `feature_cols`.

    Missing features are imputed with their training mean. If the examples do not contain both classes,
    no model is fitted and the smoothed positive rate is returned.
    """
    mean_exprs = (coalesce(avg(name), lit(0.0)) for name in feature_cols)
    n_rows, n_positive, *means = examples.agg(
        count("*"), count_if(label_col), *mean_exprs
    ).first()
    if n_positive in (0, n_rows):
        return lit((n_positive + 1) / (n_rows + 2))

    inputs = [
        coalesce(col(name) - mean, lit(0.0)) for name, mean in zip(feature_cols, means)
    ]
    train_df = examples.select(
        array_to_vector(array(*inputs)), col(label_col).cast("int")
    ).toDF("features", "label")
    model = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-9).fit(train_df)
    log_odds = sum(
        (value * float(weight) for value, weight in zip(inputs, model.coefficients)),
        lit(model.intercept),
    )
    return 1 / (1 + exp(-log_odds))


def area_under_roc(
    predictions: DataFrame, probability_col: str, label_col: str
) -> float | None:
    """Return the ROC AUC, with ties counting as half, or None unless both classes are present."""
    n_rows, n_positive = predictions.agg(count("*"), count_if(label_col)).first()
    if n_positive in (0, n_rows):
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=probability_col, labelCol=label_col, numBins=0
    )
    return evaluator.evaluate(
        predictions.select(probability_col, col(label_col).cast("int"))
    )
