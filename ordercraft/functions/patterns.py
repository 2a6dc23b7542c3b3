"""Text patterns that decide how raw order-line fields are read.

All patterns are Java regular expressions anchored with ``\\z`` so that a
trailing newline is never silently accepted (``$`` would match before it).
"""

# Order time starting with an ISO date and 'T', e.g. 2026-03-05T14:07:31
ISO_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T"
# Day-first order time without seconds, e.g. 07/05/2026 09:15
DAY_FIRST = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z"
# Only ASCII digits: epoch seconds for order times, plain ids for customers
DIGITS = r"^[0-9]+\z"
# Signed integer quantity
INTEGER = r"^-?[0-9]+\z"
# Plain decimal price, no exponent and no decimal comma
DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
# Rate reference date, shape only
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Price text the source uses as a placeholder for "unknown"
SENTINEL_PRICE = 999999
