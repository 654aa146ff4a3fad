"""Panel regressions with county and year fixed effects and standard errors clustered by county."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ginigrid.operators.fixed_effects import two_way_residuals
from ginigrid.workspace import materialize

RENT_OUTCOMES = ("pct_burdened_renters", "pct_poor_burdened", "med_rent_2br")

# A sum of products below this is rounding error: the fixed effects absorbed all the variation.
_MIN_DENOMINATOR = 1e-18


def fit_iv_regressions(
    panel: DataFrame, models: Mapping[str, tuple[str, str, str]]
) -> DataFrame:
    """Estimate ``ols_slope``, ``iv_slope`` and ``iv_std_error`` for each model.

    ``models`` maps names to (outcome, regressor, instrument) columns. Each ``model`` uses the rows
    where all three are present, with sample sizes reported in ``n_obs`` and ``n_counties``. All
    models are fitted in one pass, with no small-sample correction.
    """
    stack_args = ", ".join(
        f"'{name}', {', '.join(columns)}" for name, columns in models.items()
    )
    stacked_df = panel.selectExpr(
        "fips", "year", f"stack({len(models)}, {stack_args}) AS (model, y, x, z)"
    )
    residuals_df = two_way_residuals(
        stacked_df.dropna(), ["model"], "fips", "year", ["y", "x", "z"]
    )

    cross_products = ["xy", "xx", "zy", "zx", "zz"]
    county_sums_df = materialize(
        residuals_df.groupBy("model", "fips").agg(
            F.count("*").alias("n"),
            *[
                F.expr(f"sum({a}_residual * {b}_residual) AS {a}{b}")
                for a, b in cross_products
            ],
        )
    )
    has_variation = F.least(F.sum("xx"), F.sum("zz")) >= _MIN_DENOMINATOR
    slopes_df = county_sums_df.groupBy("model").agg(
        _safe_divide(F.sum("xy"), F.sum("xx")).alias("ols_slope"),
        F.when(has_variation, _safe_divide(F.sum("zy"), F.sum("zx"))).alias("iv_slope"),
    )
    score = F.col("zy") - F.col("iv_slope") * F.col("zx")
    model_names_df = panel.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(models))).alias("model")
    )
    return (
        county_sums_df.join(F.broadcast(slopes_df), "model")
        .unionByName(model_names_df, allowMissingColumns=True)
        .groupBy("model")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_obs"),
            F.count("fips").alias("n_counties"),
            F.max("ols_slope").alias("ols_slope"),
            F.max("iv_slope").alias("iv_slope"),
            _safe_divide(F.sqrt(F.sum(score * score)), F.abs(F.sum("zx"))).alias(
                "iv_std_error"
            ),
        )
    )


def fit_first_stage(ginis: DataFrame) -> DataFrame:
    """Regress each observed Gini on its instrument. ``f_stat`` < 10 indicates a weak instrument."""
    models = {
        variant: (f"gini_{variant}", f"iv_gini_{variant}", f"iv_gini_{variant}")
        for variant in ("uw", "w")
    }
    return fit_iv_regressions(ginis, models).selectExpr(
        "model AS variant",
        "n_obs",
        "n_counties",
        "iv_slope AS slope",
        "iv_std_error AS std_error",
        "pow(try_divide(iv_slope, iv_std_error), 2) AS f_stat",
    )


def estimate_inequality_effects(
    panel: DataFrame, outcomes: Sequence[str] = RENT_OUTCOMES
) -> DataFrame:
    """Regress each outcome on ``gini_w`` by OLS and by IV, with ``iv_gini_w`` as the instrument."""
    models = {outcome: (outcome, "gini_w", "iv_gini_w") for outcome in outcomes}
    return fit_iv_regressions(panel, models).selectExpr(
        "model AS outcome", "n_obs", "ols_slope", "iv_slope", "iv_std_error"
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.when(
        F.abs(denominator) >= _MIN_DENOMINATOR, F.try_divide(numerator, denominator)
    )
