"""Default parameters for the named queries.

The CLI uses the current time instead of NOW.
"""

from datetime import date

from saleroom.functions.times import utc

NOW = utc(2021, 10, 13)

BACKFILL_START = utc(2021, 10, 1)
BACKFILL_END = utc(2021, 10, 6, 23, 59, 59)

DASHBOARD_START = date(2021, 9, 1)
DASHBOARD_END = date(2021, 10, 12)
SELECTED_PAGE_START = date(2021, 1, 1)
SELECTED_PAGE_END = date(2021, 9, 30)

FIRST_NIGHTLY_RUN = utc(2021, 10, 14)
LAST_NIGHTLY_RUN = utc(2021, 10, 20)
ROLLED_UP_UNTIL = date(2021, 10, 12)
STREAMED_UNTIL = date(2021, 10, 17)

FEATURED_DAY = date(2021, 10, 6)
FEATURED_NAME = "Moss Lanterns"
FEATURED_SLUG = "moss-lanterns"
COMPARISON_SLUG = "tin-herons"
SELECTED_SLUG = "paper-tides"
FEATURED_ADDRESS = "0xabababababababababababababababababab0001"
