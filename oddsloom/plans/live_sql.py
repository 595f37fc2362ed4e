"""DuckDB reference queries that compute the final state of each live table in a single batch."""

from oddsloom.plans.activity_sql import BETTING_STREAKS, DATED_BETS_CTE
from oddsloom.plans.churn_sql import DAY_MS
from oddsloom.plans.profit_sql import PROFITS
from oddsloom.plans.updates_sql import UPDATED_CTES

STREAM_INGEST_BETS = f"""
WITH {UPDATED_CTES} SELECT * EXCLUDE (id), epoch_ms(createdTime)::DATE AS bet_date FROM typed_bets"""

STREAM_DEDUP_BETS = f"""
WITH {UPDATED_CTES} SELECT id, * EXCLUDE (id, line_id) FROM new_bets WHERE id IS NOT NULL"""

STREAM_POSITION_PROFITS = PROFITS

STREAM_MARKET_HOURLY_VOLUME = """
SELECT contractId, date_trunc('hour', epoch_ms(createdTime)) AS hour_start, count(*) AS num_bets,
       coalesce(sum(amount) FILTER (amount > 0), 0) AS bought,
       coalesce(sum(abs(amount)) FILTER (amount < 0), 0) AS sold
FROM bets WHERE contractId IS NOT NULL AND createdTime IS NOT NULL AND isRedemption IS NOT TRUE
GROUP BY ALL"""

STREAM_USER_ACTIVITY = f"""
WITH {DATED_BETS_CTE},
placed AS (
    SELECT userId, createdTime, epoch_ms(createdTime)::DATE AS bet_date,
           max(createdTime) OVER (PARTITION BY userId) - createdTime AS ago
    FROM dated)
SELECT userId, min(createdTime) AS firstBetTime, max(createdTime) AS lastBetTime, count(*) AS numBets,
       count(*) FILTER (ago <= 7 * {DAY_MS}) AS numBetsLast7Days,
       count(DISTINCT bet_date) FILTER (ago <= 7 * {DAY_MS}) AS bettingDaysLast7Days,
       count(*) FILTER (ago <= 30 * {DAY_MS}) AS numBetsLast30Days,
       count(DISTINCT bet_date) FILTER (ago <= 30 * {DAY_MS}) AS bettingDaysLast30Days
FROM placed GROUP BY userId"""

STREAM_STREAKS = f"SELECT * EXCLUDE (streak_no, is_latest) FROM ({BETTING_STREAKS})"

STREAM_INACTIVITY_ALERTS = f"""
WITH {DATED_BETS_CTE},
pauses AS (
    SELECT userId, createdTime AS last_bet_time, createdTime + 31 * {DAY_MS} AS alert_time,
           lead(createdTime) OVER (PARTITION BY userId ORDER BY createdTime) AS return_time,
           (coalesce(return_time, max(createdTime) OVER ()) - createdTime) // {DAY_MS} AS idle_days
    FROM (SELECT DISTINCT userId, createdTime FROM dated))
FROM pauses WHERE idle_days > 30"""

STREAM_COMMENTS_AFTER_BETS = """
SELECT c.*, count(b.userId) AS num_bets, coalesce(sum(amount), 0) AS net_amount,
       max(b.createdTime) AS last_bet_time
FROM (SELECT DISTINCT id, userId, contractId, createdTime FROM market_comments) c
LEFT JOIN bets b ON b.userId = c.userId AND b.contractId = c.contractId
                AND b.createdTime BETWEEN c.createdTime - 3600000 AND c.createdTime
GROUP BY ALL"""
