"""Deployment and run settings: geographic scope, season and reference time."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from datetime import UTC, date, datetime


@dataclass(frozen=True)
class Settings:
    """Parameters shared by the jobs.

    Jobs read the time from `now` (UTC) instead of the system clock, so that runs are
    reproducible. The CLI sets it to the current time.
    """

    province: str = "Lakemark"
    country: str = "Borealia"
    region: str = "Wrenmoor"
    network: str = "Wrenmoor Healthcare"
    towns: tuple[str, ...] = ("Aldermoss", "Brindlemere", "Corvale")
    unit_ids: tuple[str, ...] = ("9001",)
    unit_names: tuple[str, ...] = ("Wrenmoor Region",)
    abbreviations: tuple[tuple[str, str], ...] = (("Corvale Memorial", "CM"),)
    trend_first_year: int = 2024
    season_year: int = 2025
    season_first_week: int = 35
    chart_first_week: int = 48
    now: datetime = datetime(2025, 12, 28)

    @property
    def today(self) -> date:
        return self.now.date()

    @classmethod
    def from_toml(cls, path: str) -> Settings:
        """Load settings from a TOML file keyed by field name. Missing keys use the defaults."""
        with open(path, "rb") as file:
            return cls(
                **{
                    key: _lists_to_tuples(value)
                    for key, value in tomllib.load(file).items()
                }
            )


DEFAULTS = Settings()


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def _lists_to_tuples(value: object) -> object:
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value
