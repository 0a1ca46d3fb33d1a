"""Models trained on the quote history: fair value and next-day price direction."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    ln,
    try_divide,
)

from quotesieve.functions.numbers import (
    clip_to_unit_range,
    finite_or_null,
    zero_if_null,
)
from quotesieve.functions.ratios import equity
from quotesieve.operators.quotes import (
    join_daily,
    standing_quotes,
    with_adjacent_prices,
)
from quotesieve.operators.regression import fit_least_squares
from quotesieve.session import materialized

_MIN_PROBABILITY = 1e-12


def estimate_fair_values(quotes: DataFrame) -> DataFrame:
    """Estimate each firm's fair PBR from its profitability and leverage.

    Fits a separate least-squares regression of log PBR for each day. ``relative_price`` is the actual PBR divided by
    the fair PBR, so a value below 1 indicates undervaluation.
    """
    book_equity = equity(col("total_assets"), col("total_debt"))
    features = {
        "return_on_equity": zero_if_null("net_income") / book_equity,
        "margin": zero_if_null("operating_profit") / col("revenue"),
        "leverage": zero_if_null("total_debt") / col("total_assets"),
    }
    eligible_df = standing_quotes(quotes).filter("revenue > 0 and total_assets > 0")
    features_df = materialized(
        eligible_df.filter((finite_or_null(col("pbr")) > 0) & (book_equity > 0)).select(
            "snapshot_date",
            "code",
            "pbr",
            *[
                clip_to_unit_range(value).alias(name)
                for name, value in features.items()
            ],
        )
    )
    coefficients_df = fit_least_squares(
        features_df.withColumn("log_pbr", ln("pbr")),
        ["snapshot_date"],
        list(features),
        "log_pbr",
    )
    prediction_sql = " + ".join(
        ["intercept", *(f"{name} * {name}_weight" for name in features)]
    )
    predictions_df = join_daily(features_df, coefficients_df).selectExpr(
        "snapshot_date", "code", "pbr", f"exp({prediction_sql}) as fair_pbr"
    )
    return predictions_df.withColumn("relative_price", try_divide("pbr", "fair_pbr"))


def predict_next_day_direction(
    quotes: DataFrame, train_fraction: float = 0.75
) -> DataFrame:
    """Predict the probability ``p_up`` that a price rises on the next trading day, alongside the label ``went_up``.

    Trains a logistic regression on daily flows and price change over the first ``train_fraction`` of the
    trading days. Only the remaining days are returned, so all predictions are out of sample.
    """
    volume = col("volume")
    features = {
        "inst_share": zero_if_null("inst_net") / volume,
        "foreign_share": zero_if_null("foreign_net") / volume,
        "day_change": zero_if_null(finite_or_null(col("change_pct"))) / 100,
    }
    examples_df = materialized(
        with_adjacent_prices(quotes)
        .filter("price > 0 and volume > 0 and next_price > 0")
        .select(
            "snapshot_date",
            "code",
            expr("next_price > price as went_up"),
            (col("day_no") <= col("n_trading_days") * train_fraction).alias(
                "is_training"
            ),
            *[
                clip_to_unit_range(value).alias(name)
                for name, value in features.items()
            ],
        )
    )
    p_up = _fit_rise_probability(examples_df.filter("is_training"), list(features))
    return examples_df.filter("not is_training").select(
        "snapshot_date", "code", "went_up", p_up.alias("p_up")
    )


def _fit_rise_probability(train_df: DataFrame, features: list[str]) -> Column:
    """Fit a logistic regression and return its probability expression, or 0.5 unless both classes are present."""
    if not train_df.selectExpr("min(went_up) != max(went_up)").first()[0]:
        return lit(0.5)
    feature_vector = array_to_vector(array(*features)).alias("features")
    labelled_df = train_df.select(expr("double(went_up) as label"), feature_vector)
    model = LogisticRegression(family="binomial", regParam=0.0).fit(labelled_df)
    log_odds = sum(
        (
            col(name) * float(weight)
            for name, weight in zip(features, model.coefficients)
        ),
        model.intercept,
    )
    return greatest(
        lit(_MIN_PROBABILITY),
        least(lit(1 - _MIN_PROBABILITY), 1 / (1 + exp(-log_odds))),
    )
