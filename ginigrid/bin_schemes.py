"""Configurable income bin schemes, for publications that do not use the default 16 bins."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from ginigrid.definitions import (
    BAND_BREAKS,
    BIN_EDGES,
    BIN_LABELS,
    INCOME_NOT_APPLICABLE,
)
from ginigrid.errors import SetupError


@dataclass(frozen=True)
class BinScheme:
    """Two or more whole-dollar income bins, numbered from 1, each with a percentile band.

    ``edges`` are the inclusive lower bounds of all bins but the first, and ``breaks`` the highest
    percent ranks of all bands but the last. ``labels`` name the bins and default to their dollar
    ranges. ``not_applicable`` is the survey's sentinel income code, which belongs to no bin.
    """

    edges: Sequence[int]
    breaks: Sequence[float]
    labels: Sequence[str] = ()
    not_applicable: int = INCOME_NOT_APPLICABLE

    def __post_init__(self) -> None:
        edges = tuple(map(int, self.edges))
        if (
            not edges
            or edges != tuple(self.edges)
            or not _is_strictly_increasing(edges)
        ):
            raise SetupError(f"bin edges are rising whole dollars, not {self.edges}")
        if len(self.breaks) != len(edges) or not _is_strictly_increasing(
            [0, *self.breaks, 1]
        ):
            raise SetupError(f"breaks are {len(edges)} rising numbers between 0 and 1")
        labels = tuple(self.labels) or _format_bin_labels(edges)
        if not len(set(labels)) == len(labels) == len(edges) + 1:
            raise SetupError(f"{len(edges) + 1} bins need as many different labels")
        object.__setattr__(self, "edges", edges)
        object.__setattr__(self, "breaks", tuple(map(float, self.breaks)))
        object.__setattr__(self, "labels", labels)

    @property
    def n_bins(self) -> int:
        """The number of bins, excluding the total."""
        return len(self.edges) + 1

    def keeping(self, edges: Iterable[int]) -> "BinScheme":
        """Return a scheme with only the given edges, merging bins and bands across the others."""
        retained_edges = tuple(sorted(set(edges)))
        if retained_edges == self.edges:
            return self
        breaks = [self.breaks[index] for index in self._places_of(retained_edges)]
        return BinScheme(retained_edges, breaks, not_applicable=self.not_applicable)

    def parts_in(self, finer_scheme: "BinScheme") -> list[range]:
        """Return, for each bin, the range of bin IDs that it covers in a finer scheme."""
        start_ids = [
            1,
            *(index + 2 for index in finer_scheme._places_of(self.edges)),
            finer_scheme.n_bins + 1,
        ]
        return [range(start, stop) for start, stop in pairwise(start_ids)]

    def _places_of(self, edges: Sequence[int]) -> list[int]:
        if unknown_edges := [edge for edge in edges if edge not in self.edges]:
            raise SetupError(
                f"a count cannot be split, and {unknown_edges[0]} lies inside a bin"
            )
        return [self.edges.index(edge) for edge in edges]


def find_common_scheme(schemes: Sequence[BinScheme]) -> BinScheme:
    """Return the finest scheme that all ``schemes`` can merge into, using the first one's bands."""
    common_edges = set.intersection(*(set(scheme.edges) for scheme in schemes))
    if not common_edges:
        raise SetupError("the bin schemes have no edge in common")
    return schemes[0].keeping(common_edges)


def _is_strictly_increasing(values: Sequence[float]) -> bool:
    return all(low < high for low, high in pairwise(values))


def _format_bin_labels(edges: Sequence[int]) -> tuple[str, ...]:
    inner_labels = [f"${low:,} to ${high - 1:,}" for low, high in pairwise(edges)]
    return (f"< ${edges[0]:,}", *inner_labels, f"${edges[-1]:,} or more")


DEFAULT_BIN_SCHEME = BinScheme(BIN_EDGES, BAND_BREAKS, BIN_LABELS[1:])
