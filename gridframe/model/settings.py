"""Model-wide settings. Individual countries, commodities and technologies are configured in ``model_config``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from itertools import chain
from typing import Any, NamedTuple

from gridframe.horizon import WEATHER_YEARS

# In order of precedence: if two sectors conflict on a non-additive value, the earlier one wins.
SECTORS = (
    "power",
    "hydro",
    "vre",
    "demand",
    "industry",
    "biomass",
    "gas",
    "transport",
    "heat",
)
# Industry is built as these two parts, in this order, if either has a resolution override.
INDUSTRY_PARTS = FINE_INDUSTRY, COARSE_INDUSTRY = "industry_fine", "industry_coarse"
NETWORKS = ("transmission", "gas_grid", "cargo")
# Scale factor for capacities. It also applies to costs per capacity, since GW models use millions of euros.
UNIT_FACTORS = {"MW": 1.0, "GW": 0.001}


def with_industry_parts(sectors: Iterable[str]) -> tuple[str, ...]:
    """Return ``sectors`` with the two industry parts inserted directly after industry."""
    return tuple(
        chain.from_iterable(
            (name, *INDUSTRY_PARTS) if name == "industry" else [name]
            for name in sectors
        )
    )


def dataset_of(part: str) -> str:
    """Return the name of the source dataset for a sector or sector part."""
    return "industry" if part in INDUSTRY_PARTS else part


class Resolution(NamedTuple):
    """The geographic levels of a sector's input data (``source``) and of the model (``target``)."""

    source: str = "zone"
    target: str = "market"
    sea_source: str = "sea_zone"
    sea_target: str = "sea_basin"


class Period(NamedTuple):
    """A planning period with its start time, number of years represented and annual CO2 budget in tonnes."""

    name: str
    start_time: str
    years_represented: float
    co2_budget: float


# The second period starts in 2041 because 2040 is a leap year.
PERIODS = (
    Period("y2030", "2030-01-01T00:00:00", 10.0, 2_200_000_000.0),
    Period("y2040", "2041-01-01T00:00:00", 10.0, 550_000_000.0),
    Period("y2050", "2050-01-01T00:00:00", 10.0, 0.0),
)


@dataclass(frozen=True)
class ModelSettings:
    """The sectors and networks to build, with their resolutions and units.

    ``sector_resolutions`` is keyed by sector or by one of ``INDUSTRY_PARTS``. Stored lines connect regions at
    ``network_level`` and are aggregated to the model's target level unless ``network_resolutions`` overrides it.
    """

    sectors: tuple[str, ...] = SECTORS
    networks: tuple[str, ...] = NETWORKS
    resolution: Resolution = Resolution()
    sector_resolutions: Mapping[str, Resolution] = field(default_factory=dict)
    network_level: str = "market"
    network_resolutions: Mapping[str, str] = field(default_factory=dict)
    power_unit: str = "GW"
    periods: tuple[Period, ...] = PERIODS
    weather_years: tuple[int, ...] = WEATHER_YEARS
    time_resolution: str = "1h"
    solve_duration: str = "365D"
    co2_sequestration: float = 200_000_000.0

    def __post_init__(self) -> None:
        unknown = {*self.sectors, *map(dataset_of, self.sector_resolutions)} - set(
            SECTORS
        )
        unknown |= {*self.networks, *self.network_resolutions} - set(NETWORKS)
        if unknown:
            raise ValueError(f"Unknown sectors or networks: {sorted(unknown)}")
        if not self.sectors:
            raise ValueError("A model needs at least one sector")
        if self.power_unit not in UNIT_FACTORS:
            raise ValueError(f"power_unit must be one of {sorted(UNIT_FACTORS)}")

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> ModelSettings:
        """Build settings from plain lists and dictionaries, such as parsed JSON."""
        values = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in config.items()
        }
        values["resolution"] = Resolution(**config.get("resolution", {}))
        values["sector_resolutions"] = {
            s: Resolution(**r) for s, r in config.get("sector_resolutions", {}).items()
        }
        values["periods"] = (
            tuple(Period(**period) for period in config.get("periods", ())) or PERIODS
        )
        return cls(**values)

    def resolution_of(self, sector: str) -> Resolution:
        """Return the resolution of a sector or part, falling back to its parent sector's and then the model's."""
        return self.sector_resolutions.get(sector) or self.sector_resolutions.get(
            dataset_of(sector), self.resolution
        )

    def level_of(self, network: str) -> str:
        """Return the network's geographic level, defaulting to the model's target level."""
        return self.network_resolutions.get(network, self.resolution.target)

    @property
    def parts(self) -> tuple[str, ...]:
        """The separately built parts: the selected sectors, with industry split if either part has an override."""
        if self.sector_resolutions.keys().isdisjoint(INDUSTRY_PARTS):
            return self.sectors
        return tuple(
            name for name in with_industry_parts(self.sectors) if name != "industry"
        )

    @property
    def active_networks(self) -> tuple[str, ...]:
        """The selected networks, excluding the gas grid unless the gas sector is also selected."""
        return tuple(
            name
            for name in self.networks
            if name != "gas_grid" or "gas" in self.sectors
        )
