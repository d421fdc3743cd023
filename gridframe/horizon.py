"""Time horizon constants: base, planning and weather years."""

BASE_YEAR = 2020
PLAN_YEARS = (2030, 2040, 2050)
WEATHER_YEARS = (1995, 2008, 2009)

HOURS_PER_YEAR = 8760
HOURS_PER_WEEK = 168


def period(year: int) -> str:
    """Return the period label of a planning year, such as ``y2030``."""
    return f"y{year}"
