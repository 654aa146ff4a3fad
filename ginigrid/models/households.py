"""Impute missing survey responses from other household characteristics.

Households whose serial number is divisible by 5 are held out of training with the ``role``
'test', so model accuracy can be evaluated directly from each result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ginigrid.analysis.housing import BURDEN_MULTIPLE, OWNS, RENTS
from ginigrid.definitions import BASE_YEAR, INCOME_NOT_APPLICABLE
from ginigrid.models.linear import (
    feature_vector,
    with_linear_prediction,
    with_probability,
)
from ginigrid.sources import survey
from ginigrid.sources.survey import HOUSEHOLD_FIELDS, HOUSEHOLD_KEY, Vintages
from ginigrid.workspace import materialize

_HOLDOUT_MODULUS = 5
_MAX_LOG_VALUE = 700.0
_MEMBER_FIELDS = ("age", "educ", "empstat")
_EMPLOYED, _UNEMPLOYED, _ADULT_AGE = 1, 2, 18

_REQUIRED_FEATURES = (
    f"year - {BASE_YEAR}",
    "ln(size)",
    "least(n_employed, 3)",
    "n_employed > 0",
    "n_unemployed > 0",
    "least(n_children, 3)",
    f"head_empstat = {_EMPLOYED}",
)
_OPTIONAL_FEATURES = (
    "ln(rooms)",
    "adult_educ",
    "head_educ",
    "head_age",
    "pow(head_age - 50D, 2)",
)


def household_traits(persons: DataFrame) -> DataFrame:
    """Return each household's first-row fields and aggregates over its deduplicated members."""
    members_df = persons.select(
        *survey.PERSON_KEY, "row_no", *HOUSEHOLD_FIELDS, *_MEMBER_FIELDS
    )
    return (
        survey.distinct_persons(members_df, packed=True)
        .groupBy(*HOUSEHOLD_KEY)
        .agg(
            *[F.expr(f"min_by({name}, row_no) AS {name}") for name in HOUSEHOLD_FIELDS],
            *[
                F.expr(f"min_by({name}, pernum) AS head_{name}")
                for name in _MEMBER_FIELDS
            ],
            F.count("*").alias("size"),
            F.expr(f"count_if(empstat = {_EMPLOYED}) AS n_employed"),
            F.expr(f"count_if(empstat = {_UNEMPLOYED}) AS n_unemployed"),
            F.expr(f"count_if(age < {_ADULT_AGE}) AS n_children"),
            F.expr(f"avg(if(age >= {_ADULT_AGE}, educ, null)) AS adult_educ"),
        )
    )


def impute_incomes(persons: DataFrame) -> DataFrame:
    """Compute ``predicted_income`` for each household whose income is positive or missing.

    Log income is regressed on housing, education, employment and age. The prediction is a
    geometric mean income, clipped only to prevent double overflow or underflow to zero.
    """
    income = F.col("hhincome")
    has_valid_income = (income > 0) & (income != INCOME_NOT_APPLICABLE)
    households_df = materialize(
        household_traits(persons)
        .filter(income.isNull() | has_valid_income)
        .withColumn("role", _assign_split(income, "missing"))
    )
    features = feature_vector(
        [*_REQUIRED_FEATURES, f"ownershp = {OWNS}"],
        [
            *_OPTIONAL_FEATURES,
            "ln(housing_cost)",
            f"if(ownershp = {OWNS}, ln(housing_cost), null)",
        ],
    )
    predictions_df = with_linear_prediction(
        households_df, features, _training_target(F.log(income))
    )
    predicted_income = F.exp(
        F.signum("prediction") * F.least(F.abs("prediction"), F.lit(_MAX_LOG_VALUE))
    )
    return predictions_df.select(
        *HOUSEHOLD_KEY, "role", income, predicted_income.alias("predicted_income")
    )


def predict_rent_burden(vintages: Vintages) -> DataFrame:
    """Predict the ``probability`` of rent burden for each renter with a positive income.

    A renter is burdened if rent is at least 30% of income. ``burdened`` is the observed label, or
    null if the household reported no housing cost.
    """
    is_burdened = F.col("housing_cost").cast("bigint") * BURDEN_MULTIPLE >= F.col(
        "hhincome"
    )
    renters_df = materialize(
        survey.map_and_union_vintages(vintages, household_traits)
        .filter((F.col("ownershp") == RENTS) & (survey.reported_income() > 0))
        .withColumns(
            {"burdened": is_burdened, "role": _assign_split(is_burdened, "unknown")}
        )
    )
    features = feature_vector(
        [*_REQUIRED_FEATURES, "ln(hhincome)"], ["ln(rooms)", "adult_educ"]
    )
    predictions_df = with_probability(
        renters_df, features, _training_target(F.col("burdened"))
    )
    return predictions_df.select(
        "source", *HOUSEHOLD_KEY, "role", "burdened", "probability"
    )


def _assign_split(target: Column, missing_role: str) -> Column:
    is_holdout = F.col("serial") % _HOLDOUT_MODULUS == 0
    return (
        F.when(target.isNull(), missing_role)
        .when(is_holdout, "test")
        .otherwise("train")
    )


def _training_target(target: Column) -> Column:
    return F.when(F.col("role") == "train", target)
