"""Column expressions: alert grammar, number syntax, exact rounding, market caps and UTC times."""

from walletflow.functions.numbers import is_number, is_zero_number, r2, ratio_r2, to_decimal, with_ratios
from walletflow.functions.times import utc_date, utc_wall_clock

__all__ = ["is_number", "is_zero_number", "r2", "ratio_r2", "to_decimal", "with_ratios", "utc_date",
           "utc_wall_clock"]
