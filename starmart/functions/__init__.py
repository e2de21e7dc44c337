"""Column expressions: calendar parts, code labels, money and strict timestamp text."""

from starmart.functions.calendar import (
    calendar_parts,
    minutes_between,
    month_number,
    month_text,
    truncate_hour,
    weekday_monday0,
)
from starmart.functions.codes import decode_codes, null_tokens
from starmart.functions.money import money, money_sum
from starmart.functions.timestamps import parse_wallclock_text, wallclock_text_readable

__all__ = [
    "calendar_parts",
    "minutes_between",
    "month_number",
    "month_text",
    "truncate_hour",
    "weekday_monday0",
    "decode_codes",
    "null_tokens",
    "money",
    "money_sum",
    "parse_wallclock_text",
    "wallclock_text_readable",
]
