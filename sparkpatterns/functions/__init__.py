"""Column-expression helpers shared by the queries."""

from sparkpatterns.functions.numeric import half_up_ratio, exact_compare
from sparkpatterns.functions.dates import month_label, year_bounds, in_year
from sparkpatterns.functions.text import capitalize_first

__all__ = [
    "capitalize_first",
    "exact_compare",
    "half_up_ratio",
    "in_year",
    "month_label",
    "year_bounds",
]
