"""Column functions: text keys and cleaning, dates, and safe arithmetic."""

from tollworks.functions.dates import (
    as_date, date_lit, day_boundaries, day_window, epoch_day, epoch_seconds, month_boundaries,
    month_start, ts_lit, year_boundaries,
)
from tollworks.functions.numeric import ratio, safe_pct
from tollworks.functions.text import (
    blank_to_null, matches_any, norm_lower, norm_upper, slugify, strip_accents, tax_digits, tax_is_person, tax_key,
    text_between_first_and_last,
)

__all__ = [
    "as_date", "date_lit", "day_boundaries", "day_window", "epoch_day", "epoch_seconds",
    "month_boundaries", "month_start", "ts_lit", "year_boundaries", "ratio", "safe_pct",
    "blank_to_null", "matches_any", "norm_lower", "norm_upper", "slugify", "strip_accents", "tax_digits",
    "tax_is_person", "tax_key", "text_between_first_and_last",
]
