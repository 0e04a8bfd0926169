"""Column expressions: rounding, ratios, flags, bins and recodes."""

from martkit.functions.scalar import (
    clipped_spread,
    fixed_bins,
    freemium_flag,
    log_scale,
    map_values,
    nan_to_null,
    round_half_even,
    safe_ratio,
    tier_from_edges,
)

__all__ = [
    "clipped_spread",
    "fixed_bins",
    "freemium_flag",
    "log_scale",
    "map_values",
    "nan_to_null",
    "round_half_even",
    "safe_ratio",
    "tier_from_edges",
]
