"""Column expressions shared by the operators (safe division, clipping, ...)."""

from spendlens.functions.expr import (
    clip, d0, d1, exact_quantiles, guarded_corr, quantiles_by_name, range_slices,
    ranks_overall, ranks_within,
)

__all__ = ["clip", "d0", "d1", "exact_quantiles", "guarded_corr", "quantiles_by_name",
           "range_slices", "ranks_overall", "ranks_within"]
