"""Default business settings shared across jobs. Callers can override each one."""

from datetime import date

# Default value for "today". Jobs never read the system clock, so that reruns are
# deterministic.
BUSINESS_DATE = date(2023, 12, 31)
REPORTING_YEAR = BUSINESS_DATE.year

# SLA threshold in days. Service requests that take longer are considered slow.
SERVICE_STANDARD_DAYS = 20
