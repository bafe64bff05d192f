"""Column expressions shared by the reports: exact rounding, calendar helpers,
churn status, email keys and seeded random draws."""

from cartwheel.functions.calendar import days_between, month_label, month_start
from cartwheel.functions.money import round_div
from cartwheel.functions.status import churn_status
from cartwheel.functions.text import email_key

__all__ = [
    "churn_status",
    "days_between",
    "email_key",
    "month_label",
    "month_start",
    "round_div",
]
