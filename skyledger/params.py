"""Parameters shared by the warehouse build and the reports built on it."""

from __future__ import annotations

from dataclasses import dataclass

# Defaults of the single-city build: listings in Reno, Nevada whose categories
# mention restaurants or food, judged by the weather of station ST10001.
DEFAULT_STATE = "NV"
DEFAULT_CITY = "Reno"
DEFAULT_PATTERN = "Restaurant|Food"
DEFAULT_STATION = "ST10001"


@dataclass(frozen=True)
class WarehouseParams:
    """Which listings and which weather station a warehouse build covers.

    ``pattern`` is a regular expression searched case-insensitively anywhere in
    the flattened categories; ``None`` skips the category test.
    """

    state: str = DEFAULT_STATE
    city: str = DEFAULT_CITY
    pattern: str | None = DEFAULT_PATTERN
    station: str = DEFAULT_STATION
