"""Fit ordinary least squares for many groups in one aggregation, whereas Spark ML fits one model per job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def fit_least_squares(
    df: DataFrame, group_cols: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Return one row per group with the fitted ``intercept`` and a ``<feature>_weight`` for each feature.

    The normal equations are built from covariances and solved by Gauss-Jordan elimination on each group's
    aggregated row. A feature that is constant or collinear with earlier features gets a weight of 0, which
    leaves the fitted values unchanged.
    """
    variables = [*features, target]
    rows = range(len(features))
    columns = range(len(variables))
    moments = [f"avg({name}) as mean{i}" for i, name in enumerate(variables)] + [
        f"covar_pop({variables[i]}, {variables[j]}) as c{i}_{j}"
        for i in rows
        for j in columns
    ]
    system = df.groupBy(*group_cols).agg(*map(expr, moments))
    # Pivot tolerance: a feature's residual variance must exceed floating-point rounding error.
    system = system.selectExpr(
        "*",
        *[f"1e-12 * c{i}_{i} + 1e-28 * mean{i} * mean{i} as noise{i}" for i in rows],
    )

    for pivot in rows:
        pivot_row = [
            f"if(c{pivot}_{pivot} > noise{pivot}, c{pivot}_{j} / c{pivot}_{pivot}, 0)"
            for j in columns
        ]
        system = system.withColumns(
            {
                f"c{i}_{j}": expr(
                    pivot_row[j]
                    if i == pivot
                    else f"c{i}_{j} - c{i}_{pivot} * {pivot_row[j]}"
                )
                for i in rows
                for j in columns[pivot + 1 :]
            }
        )

    target_index = len(features)
    weighted_sum = " + ".join(f"c{i}_{target_index} * mean{i}" for i in rows)
    weights = [f"c{i}_{target_index} as {features[i]}_weight" for i in rows]
    return system.selectExpr(
        *group_cols, f"mean{target_index} - ({weighted_sum}) as intercept", *weights
    )
