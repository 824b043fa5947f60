"""Early-warning model for the probability that a borrower reports a net loss the following year."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, exp, lit, try_subtract

from ratedbooks.functions.conditions import first_matching_label
from ratedbooks.models.features import clamp, current_annual_statements, share
from ratedbooks.operators.ranking import get_latest_per_key
from ratedbooks.sources.scratch import materialize
from ratedbooks.sources.warehouse import Source, open_warehouse

# Each feature is a measure divided by total assets, clamped so that outliers cannot dominate.
LOSS_FEATURES = {
    "netprofit": (-0.3, 0.3),
    "ebit": (-0.3, 0.3),
    "dcfcffrmoperact": (-0.5, 0.5),
    "totalliabilities": (0.0, 1.5),
    "cashandequivalents": (0.0, 0.5),
    "salesrevenues": (0.0, 4.0),
}

# Divided by the training row count, so regularization weakens as the training set grows.
L2_PENALTY = 2.0

_BORROWER_YEAR_KEYS = ["entityid", "financialid", "statementyear"]


def label_next_loss(statements: DataFrame, last_training_year: int) -> DataFrame:
    """Build the features, ``next_loss`` label and ``subset`` per borrower, financial set and year.

    Later years are held out as the test set, since the model is only used to predict future years.
    """
    features = [
        clamp(share(name, "totalassets"), *bounds).alias(name)
        for name, bounds in LOSS_FEATURES.items()
    ]
    is_loss = (col("netprofit") < 0).cast("int").alias("is_loss")
    valid_df = statements.dropna(subset=[*_BORROWER_YEAR_KEYS, "netprofit"])
    borrower_years = materialize(
        get_latest_per_key(
            valid_df.select("pkid_", *_BORROWER_YEAR_KEYS, is_loss, *features),
            _BORROWER_YEAR_KEYS,
            ["pkid_"],
        )
    )
    labels = borrower_years.select(
        "entityid",
        "financialid",
        try_subtract("statementyear", lit(1)).alias("statementyear"),
        col("is_loss").alias("next_loss"),
    )
    subset = first_matching_label(
        {
            "score": col("next_loss").isNull(),
            "train": col("statementyear") <= last_training_year,
        },
        "test",
    )
    return borrower_years.join(labels, _BORROWER_YEAR_KEYS, "left").withColumn(
        "subset", subset
    )


def fit_loss_probability(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Missing features are imputed with their training mean.
    """
    mean_exprs = [coalesce(avg(name), lit(0.0)) for name in LOSS_FEATURES]
    count, loss_rate, *means = train_df.agg(
        F.count("*"), avg("next_loss"), *mean_exprs
    ).first()
    if loss_rate in (None, 0.0, 1.0):
        return lit(loss_rate).cast("double")
    features = [
        coalesce(name, lit(mean))
        for name, mean in zip(LOSS_FEATURES, means, strict=True)
    ]
    examples = train_df.select(
        "next_loss", array_to_vector(array(*features)).alias("features")
    )
    regression = LogisticRegression(
        labelCol="next_loss", regParam=L2_PENALTY / count, tol=1e-5
    )
    model = regression.fit(examples)
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    return 1 / (
        1 + exp(-(sum(value * weight for value, weight in terms) + model.intercept))
    )


def next_year_loss_model(
    spark: SparkSession, source: Source, last_training_year: int = 2019
) -> DataFrame:
    """Train on the earlier years and predict next-year loss probability for each borrower year."""
    statements = current_annual_statements(
        open_warehouse(spark, source), list(LOSS_FEATURES)
    )
    labelled_df = label_next_loss(statements, last_training_year)
    probability = fit_loss_probability(labelled_df.where(col("subset") == "train"))
    return labelled_df.select(
        "pkid_",
        *_BORROWER_YEAR_KEYS,
        "next_loss",
        "subset",
        probability.alias("loss_probability"),
    )
