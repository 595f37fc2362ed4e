"""Shared SQL expressions and constants for the bet and market tables."""

from __future__ import annotations

# Ordering a user's bets requires both a user ID and a timestamp.
IS_DATED_BET = "userId IS NOT NULL AND createdTime IS NOT NULL"

# Legacy rows do not record redemptions, so a null flag means a regular trade.
IS_REDEMPTION = "(isRedemption IS TRUE)"

# A winning share pays one unit. The comparison is exact and null-safe: a null outcome matches a null resolution.
BET_PAYOUT = "IF(outcome <=> resolution, shares, 0D)"

IS_BINARY = "upper(outcomeType) = 'BINARY'"

# Resolved to YES or NO. Excludes markets that are open, cancelled or resolved to a probability.
IS_SETTLED = "isResolved AND resolution IN ('YES', 'NO')"

UNRESOLVED_TIME = -1
RESOLVE_TIME = f"coalesce(IF(isResolved, resolutionTime, NULL), {UNRESOLVED_TIME}L)"

# Tags are deduplicated per market by exact match.
DISTINCT_TAGS = "array_distinct(array_compact(groupSlugs))"

# Money and share amounts within this tolerance of zero are treated as rounding error.
MONEY_DECIMALS = 6
MONEY_EPSILON = f"1e-{MONEY_DECIMALS}D"
