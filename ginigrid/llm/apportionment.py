"""Distributed proportional allocation: capped shares and Sainte-Laguë seat apportionment.

Each party is a row with integer ``votes``, so sums are exact regardless of aggregation order. Only
these aggregates are collected to the driver. They determine a divisor, and the result is a column
expression that computes each party's allocation from its own row.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ginigrid.llm.columns import array_literal
from ginigrid.operators.sequences import sort_with_positions
from ginigrid.workspace import materialize

_VOTE_BITS = 52
# Budget of candidate divisors per pass over the parties, split across all house sizes.
_DIVISORS_PER_PASS = 1024
_DIVISORS_PER_HOUSE = 32


class CappedShares(NamedTuple):
    """Per-party ``share`` and ``is_capped`` columns, with the capped and uncapped totals."""

    share: Column
    is_capped: Column
    capped_total: int
    open_total: Fraction


def with_votes(parties: DataFrame) -> DataFrame:
    """Add ``votes``: ``weight`` (0 if null) scaled by a power of two and rounded up."""
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    min_weight, max_weight = parties.agg(F.min(weight), F.max(weight)).first()
    if not 0 <= (min_weight or 0) <= (max_weight or 0) < math.inf:
        raise ValueError("weights must be finite and not negative")
    weight_unit = math.ldexp(0.5, math.frexp(max_weight or 1)[1])
    return parties.withColumn(
        "votes", F.ceil(weight / weight_unit * float(1 << _VOTE_BITS))
    )


def compute_capped_shares(parties: DataFrame, amount: Fraction) -> CappedShares:
    """Allocate ``amount`` in proportion to ``votes``, redistributing any excess over ``cap``."""
    rate_per_vote = 0.0
    while True:
        raw_share = F.col("votes") * rate_per_vote
        is_capped = (F.col("votes") > 0) & (raw_share >= F.col("cap"))
        sums = F.sum(F.when(is_capped, F.col("cap"))), F.sum(
            F.when(~is_capped, _votes_as_decimal())
        )
        capped_total, uncapped_votes = (
            int(value or 0) for value in parties.agg(*sums).first()
        )
        uncapped_total = (
            max(amount - capped_total, Fraction(0)) if uncapped_votes else Fraction(0)
        )
        next_rate = float(uncapped_total / max(uncapped_votes, 1))
        if next_rate <= rate_per_vote:
            return CappedShares(
                F.least(raw_share, "cap"), is_capped, capped_total, uncapped_total
            )
        rate_per_vote = next_rate


def allocate_sainte_lague(parties: DataFrame, house_sizes: Sequence[int]) -> Column:
    """Return an array column of a party's seat count for each total in ``house_sizes``.

    Each seat goes to the highest quotient ``votes / (2 * seats + 1)``. Ties go to the lowest
    ``position``, which must be unique. The allocation is house-monotone: increasing the house size
    never reduces a party's seats. If there are no votes, no seats are allocated. The cost depends
    on the number of parties and house sizes, not on the number of seats.
    """
    vote_histogram = materialize(parties.groupBy("votes").count())
    n_parties, total_votes = vote_histogram.agg(
        F.sum("count"), F.sum(_votes_as_decimal() * F.col("count"))
    ).first()
    if not total_votes:
        return F.array_repeat(F.lit(0).cast("long"), len(house_sizes))
    house_params = _search_max_scales(
        vote_histogram, total_votes, n_parties, house_sizes
    )
    for house_index, quotient, position in _find_remainder_cutoffs(
        parties, total_votes, house_params
    ):
        house_params[house_index] |= {"quotient": quotient, "position": position}

    def count_seats(params: Column) -> Column:
        base_seats, quotient = _seats_and_next_quotient(params["scale"], total_votes)
        wins_tie = (quotient == params["quotient"]) & (
            F.col("position") <= params["position"]
        )
        return base_seats + F.when(
            (quotient > params["quotient"]) | wins_tie, 1
        ).otherwise(0)

    params_array = array_literal(
        house_params, "struct<scale: bigint, quotient: double, position: bigint>"
    )
    return F.transform(params_array, count_seats)


def _search_max_scales(
    vote_histogram: DataFrame,
    total_votes: Decimal,
    n_parties: int,
    house_sizes: Sequence[int],
) -> list[dict]:
    """Find the largest ``scale`` whose rounded shares fit each house, and its ``spare`` seats."""
    # Rounding changes each party's share by at most half a seat.
    margin = n_parties // 2 + 1
    brackets = [(max(n_seats - margin, 0), n_seats + margin) for n_seats in house_sizes]
    n_steps = min(max(_DIVISORS_PER_PASS // len(house_sizes), 2), _DIVISORS_PER_HOUSE)
    while True:
        scales = sorted(
            {
                a + (b - a) * n // n_steps
                for a, b in brackets
                for n in range(n_steps + 1)
            }
        )
        candidates = vote_histogram.withColumn(
            "scale", F.explode(array_literal(scales, "bigint"))
        )
        total_seats = F.sum(
            _rounded_share(F.col("scale"), total_votes) * F.col("count")
        )
        seats_by_scale = dict(candidates.groupBy("scale").agg(total_seats).collect())
        upper_indices = [
            bisect_right(scales, n_seats, key=seats_by_scale.get)
            for n_seats in house_sizes
        ]
        brackets = [(scales[i - 1], scales[i]) for i in upper_indices]
        if all(high - low == 1 for low, high in brackets):
            house_brackets = zip(house_sizes, brackets)
            return [
                {"scale": low, "spare": n_seats - seats_by_scale[low]}
                for n_seats, (low, _) in house_brackets
            ]


def _find_remainder_cutoffs(
    parties: DataFrame, total_votes: Decimal, house_params: list[dict]
) -> list[tuple]:
    """Return (house index, quotient, position) of the last party to win a spare seat per house.

    Houses without spare seats are omitted.
    """
    if not any(params["spare"] for params in house_params):
        return []
    params_array = array_literal(house_params, "struct<scale: bigint, spare: bigint>")
    party_houses = parties.select(
        "votes", "position", F.posexplode(params_array).alias("house", "outcome")
    )
    _, quotient = _seats_and_next_quotient(F.col("outcome.scale"), total_votes)
    candidates = party_houses.select("house", quotient, "position", "outcome.spare")
    candidates = candidates.toDF("house", "quotient", "party", "spare").filter(
        "spare > 0 AND quotient > 0"
    )
    ranked = sort_with_positions(candidates, ["house"], F.desc("quotient"), "party")
    return (
        ranked.filter("position = spare").select("house", "quotient", "party").collect()
    )


def _seats_and_next_quotient(
    scale: Column, total_votes: Decimal
) -> tuple[Column, Column]:
    """Return a party's seats at ``scale``, and its quotient if ``scale + 1`` would add a seat."""
    seats = _rounded_share(scale, total_votes)
    return seats, F.when(
        _rounded_share(scale + 1, total_votes) > seats, F.col("votes") / (2 * seats + 1)
    )


def _rounded_share(scale: Column, total_votes: Decimal) -> Column:
    """Return the seats at divisor ``total_votes / scale``, rounded half up in exact arithmetic."""
    numerator = _votes_as_decimal() * (2 * scale) + F.lit(total_votes)
    return F.call_function("div", numerator, F.lit(total_votes) * 2)


def _votes_as_decimal() -> Column:
    return F.col("votes").cast("decimal(19, 0)")
