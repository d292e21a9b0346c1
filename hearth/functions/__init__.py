"""Column -> Column building blocks, all built-in Spark expressions."""

from hearth.functions.columns import (
    coordinates_invalid,
    facility_count,
    population_density,
    price_per_m2,
    safe_divide,
    total_tax_rate,
)
