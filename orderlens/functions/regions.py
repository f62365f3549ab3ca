"""State to region lookup as a column expression (no join, stays in codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five regions and their state codes, as used by every delivery report.
REGION_STATES: dict[str, list[str]] = {
    "Southeast": ["SP", "RJ", "MG", "ES"],
    "South": ["PR", "SC", "RS"],
    "Central-West": ["DF", "GO", "MT", "MS"],
    "Northeast": ["BA", "CE", "PE", "MA", "PB", "RN", "AL", "PI", "SE"],
    "North": ["PA", "AM", "RO", "AC", "RR", "AP", "TO"],
}

# Region order used by dashboards and the risk model (Southeast is the reference level).
REGIONS: list[str] = ["Southeast", "South", "Central-West", "Northeast", "North"]

OTHER_REGION = "Other"


def region_of(state: Column | str, default: str | None = None) -> Column:
    """Region of an exact state code; ``default`` (null unless given) otherwise."""
    col = F.col(state) if isinstance(state, str) else state
    expr = None
    for region in REGIONS:
        cond = col.isin(REGION_STATES[region])
        expr = F.when(cond, F.lit(region)) if expr is None else expr.when(cond, F.lit(region))
    return expr.otherwise(F.lit(default).cast("string"))
