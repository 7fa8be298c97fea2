"""Column expressions used across operators; all are JVM-side built-ins."""

from vireo.functions.columns import (
    day_of_year,
    finite,
    hash_key,
    is_missing,
    sale_day,
    sale_year,
)
from vireo.functions.poly import horner, powers, scaled_day

__all__ = [
    "day_of_year",
    "finite",
    "hash_key",
    "horner",
    "is_missing",
    "powers",
    "sale_day",
    "sale_year",
    "scaled_day",
]
