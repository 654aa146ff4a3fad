"""Configuration options for building the panel."""

from collections.abc import Sequence
from dataclasses import dataclass

from ginigrid.bin_schemes import BinScheme
from ginigrid.definitions import (
    BAND_BREAKS,
    BASE_YEAR,
    BIN_EDGES,
    INCOME_NOT_APPLICABLE,
)
from ginigrid.errors import SetupError
from ginigrid.sources.survey import SCREENED_VINTAGES, VINTAGES


@dataclass(frozen=True)
class PanelOptions:
    """Panel build options. The defaults reproduce the published series.

    ``screened`` lists the survey vintages that exclude households with unknown or negative income.
    ``base_year`` is the year whose county counts the instrument fixes; only later years are kept.
    ``breaks`` are the inner boundaries of the percentile bands. None derives them from the base
    year, falling back to the fixed breaks with a warning if any bin would have no band.
    ``fix_severe_burden`` includes severely burdened owners without a mortgage and avoids double
    counting.
    ``edges`` are the published bin edges to keep; bins and bands are merged across the others.
    ``not_applicable`` is the survey's sentinel value for not-applicable income.
    """

    screened: Sequence[str] = SCREENED_VINTAGES
    base_year: int = BASE_YEAR
    breaks: Sequence[float] | None = BAND_BREAKS
    fix_severe_burden: bool = False
    edges: Sequence[int] = BIN_EDGES
    not_applicable: int = INCOME_NOT_APPLICABLE

    def __post_init__(self) -> None:
        if not set(self.screened) <= set(VINTAGES):
            raise SetupError(
                f"the vintages are {' and '.join(VINTAGES)}, not {self.screened}"
            )
        object.__setattr__(self, "screened", tuple(sorted(set(self.screened))))
        if self.breaks is not None:
            object.__setattr__(self, "breaks", tuple(map(float, self.breaks)))
        object.__setattr__(self, "edges", self.scheme.edges)

    @property
    def scheme(self) -> BinScheme:
        """The bins and bands used to compute the Ginis."""
        breaks = BAND_BREAKS if self.breaks is None else self.breaks
        return BinScheme(BIN_EDGES, breaks, not_applicable=self.not_applicable).keeping(
            self.edges
        )


DEFAULT_OPTIONS = PanelOptions()
