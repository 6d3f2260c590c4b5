"""The probability that a customer buys again, to find those about to be lost."""

from collections import Counter
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log1p,
    pmod,
    when,
    xxhash64,
)

from tillroll.functions.measures import total
from tillroll.functions.times import day_interval, elapsed_days
from tillroll.operators.customers import get_customer_orders
from tillroll.operators.frames import filter_not_null
from tillroll.parallel import run_concurrently
from tillroll.sources.scratch import materialize


def backtest_repurchase(
    lines: DataFrame, horizon_days: int = 90, folds: int = 3
) -> DataFrame:
    """Predict the last ``horizon_days`` from the sales before them, next to whether each customer ``bought_again``.

    The customers are split into folds, and each fold is scored by a model trained on the others, so no prediction
    has seen its own outcome.
    """
    examples = _build_examples(_get_orders_with_reference_date(lines), horizon_days)
    examples = materialize(
        examples.withColumn("fold", pmod(xxhash64("customerid"), lit(folds))),
        "examples",
    )
    models = run_concurrently(
        lines.sparkSession,
        *(
            partial(_fit_logistic_regression, examples.filter(col("fold") != fold))
            for fold in range(folds)
        )
    )
    probability = coalesce(
        *(when(col("fold") == fold, model) for fold, model in enumerate(models))
    )
    return examples.select(
        "customerid", "recency", "bought_again", probability.alias("probability")
    )


def predict_repurchase(lines: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Every customer's probability of buying in the coming ``horizon_days``, learned from the last such period."""
    orders = _get_orders_with_reference_date(lines)
    model = _fit_logistic_regression(
        materialize(_build_examples(orders, horizon_days), "examples")
    )
    return _build_examples(orders, 0).select(
        "customerid", "recency", model.alias("probability")
    )


def _get_orders_with_reference_date(lines: DataFrame) -> DataFrame:
    orders = materialize(
        get_customer_orders(lines).select("customerid", "invoicedate", "value"),
        "orders",
    )
    return orders.withColumn("latest", orders.agg(F.max("invoicedate")).scalar())


def _build_examples(orders: DataFrame, days_ago: int) -> DataFrame:
    """Each customer as they looked ``days_ago`` before the latest sale, and whether they have bought since."""
    cutoff = col("latest") - day_interval(days_ago)
    aged = orders.withColumn(
        "age",
        when(col("invoicedate") <= cutoff, elapsed_days(col("invoicedate"), cutoff)),
    )
    age = col("age")
    customers = aged.groupBy("customerid").agg(
        F.min(age).alias("recency"),
        F.max(age).alias("tenure"),
        count(age).alias("orders"),
        count_if(age < 90).alias("orders_in_quarter"),
        count_if(age < 365).alias("orders_in_year"),
        total("value", age.isNotNull()).cast("double").alias("spend"),
        bool_or(age.isNull()).alias("bought_again"),
    )
    return filter_not_null(customers, "recency")


def _feature_columns() -> list[Column]:
    # A long silence means more for someone who used to order often.
    orders_missed = (
        col("recency") * col("orders") / (col("tenure") - col("recency") + 90)
    )
    plain = (
        "recency",
        "tenure",
        "orders",
        "orders_in_quarter",
        "orders_in_year",
        "spend",
    )
    return [*map(log1p, plain), log1p(orders_missed), col("recency") / 365]


def _fit_logistic_regression(examples: DataFrame) -> Column:
    """A logistic regression as a column expression, so that scoring stays in generated code."""
    outcomes = Counter(dict(examples.groupBy("bought_again").count().collect()))
    if len(outcomes) < 2:
        return lit((outcomes[True] + 1) / (outcomes.total() + 2))
    features = _feature_columns()
    training = examples.select(
        array_to_vector(array(*features)).alias("features"),
        col("bought_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=5 / outcomes.total(), tol=1e-4).fit(training)
    margin = model.intercept + sum(
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + exp(-margin))
