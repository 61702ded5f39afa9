"""Defaults shared by the jobs."""

from __future__ import annotations

from datetime import datetime, timezone

# Snapshot time of the bundled replay tables. Jobs take ``as_of`` as a
# parameter; this is only the default used when none is given.
DEFAULT_AS_OF = datetime(2026, 3, 1, 0, 0, 0, tzinfo=timezone.utc)

# Enrichment results older than this are checked again.
RECHECK_INTERVAL_HOURS = 24

# Rule table re-read interval for streaming jobs.
RULE_REFRESH_SECONDS = 300

# Structuring band: withdrawals with band_low <= amount < band_high.
STRUCTURING_BAND = (9000.0, 10000.0)

# Accounts younger than this many days count as new for IP newness.
NEW_ACCOUNT_DAYS = 60
