"""DuckDB reference queries for the activity jobs."""

from oddsloom.plans.churn_sql import AS_OF, DAY_MS, FEATURE_CTES

DATED_BETS_CTE = (
    "dated AS (FROM bets WHERE userId IS NOT NULL AND createdTime IS NOT NULL)"
)

USER_TIMELINE = f"""
WITH {DATED_BETS_CTE}
SELECT userId, row_number() OVER w AS bet_no, b.createdTime, contractId, outcome, amount, shares,
       b.createdTime - lag(b.createdTime) OVER w AS gap_ms,
       b.createdTime - c.createdTime AS market_age_ms
FROM dated b LEFT JOIN contracts c ON id = contractId
WINDOW w AS (PARTITION BY userId ORDER BY b.createdTime, contractId NULLS FIRST,
             outcome NULLS FIRST, amount NULLS FIRST, shares)"""

BETTING_STREAKS = f"""
WITH {DATED_BETS_CTE},
gaps AS (
    SELECT userId, createdTime,
           createdTime - lag(createdTime) OVER (PARTITION BY userId ORDER BY createdTime) AS gap
    FROM dated),
numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > {DAY_MS})
              OVER (PARTITION BY userId ORDER BY createdTime) AS streak_no
    FROM gaps)
SELECT userId, streak_no, min(createdTime) AS start_time, max(createdTime) AS end_time,
       count(*) AS num_bets, (end_time - start_time) // {DAY_MS} AS streak_days,
       streak_no = max(streak_no) OVER (PARTITION BY userId) AS is_latest
FROM numbered GROUP BY userId, streak_no"""

TRADER_PACE = f"""
WITH {DATED_BETS_CTE},
trades AS (
    SELECT userId, createdTime, createdTime - lag(createdTime) OVER w AS gap,
           count(*) OVER (w RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING) AS minute_bets
    FROM dated WHERE isRedemption IS NOT TRUE WINDOW w AS (PARTITION BY userId ORDER BY createdTime))
SELECT userId, count(*) AS num_bets, count(*) / (SELECT count(*) FROM trades) AS bet_share,
       median(gap) AS median_gap_ms, max(minute_bets) AS peak_minute_bets,
       count(DISTINCT hour(epoch_ms(createdTime))) AS active_hours
FROM trades GROUP BY userId"""


def _window_aggregate_sql(
    aggregate: str, table: str, user_col: str, window_days: int
) -> str:
    return f"""(SELECT {aggregate} FROM {table} WHERE {user_col} = d.userId
        AND createdTime BETWEEN anchor_time - {window_days} * {DAY_MS} AND anchor_time)"""


HISTORY_EXAMPLES = f"""
WITH past AS (FROM bets WHERE userId IS NOT NULL AND createdTime < {AS_OF}),
betting_days AS (
    SELECT userId, epoch_ms(createdTime)::DATE AS bet_date, max(createdTime) AS anchor_time
    FROM past WHERE userId IN (SELECT userId FROM past WHERE ({AS_OF} - createdTime) // {DAY_MS} > 30)
    GROUP BY ALL),
followed AS (
    SELECT d.*, p.createdTime AS next_time
    FROM betting_days d ASOF LEFT JOIN past p ON p.userId = d.userId AND anchor_time < p.createdTime)
SELECT userId, bet_date, anchor_time,
       {_window_aggregate_sql("count(*)", "past", "userId", 7)} AS bets_7,
       {_window_aggregate_sql("count(*)", "past", "userId", 30)} AS bets_30,
       {_window_aggregate_sql("count(DISTINCT epoch_ms(createdTime)::DATE)", "past", "userId", 30)}
           AS betting_days_30,
       {_window_aggregate_sql("count(*)", "market_comments", "userId", 30)} AS comments_30,
       {_window_aggregate_sql("count(*)", "contracts", "creatorId", 30)} AS markets_created_30,
       (coalesce(next_time, {AS_OF}) - anchor_time) // {DAY_MS} AS idle_days,
       next_time IS NULL AS censored,
       CASE WHEN idle_days > 30 THEN 1 WHEN censored THEN NULL ELSE 0 END::TINYINT AS inactive
FROM followed d"""

CHURN_RATE_BACKFILL = f"""
WITH {DATED_BETS_CTE},
standings AS (
    SELECT instant::DATE AS as_of_date, userId,
           (epoch_ms(instant) - min(createdTime)) // {DAY_MS} AS tenure,
           (epoch_ms(instant) - max(createdTime)) // {DAY_MS} AS idle
    FROM generate_series(TIMESTAMP '2022-02-01', TIMESTAMP '2024-07-01', INTERVAL 1 MONTH) m(instant)
    LEFT JOIN dated ON createdTime < epoch_ms(instant) GROUP BY instant, userId)
SELECT as_of_date, count(userId) AS num_users,
       count(*) FILTER (tenure > 30 AND idle < 30) AS num_active,
       count(*) FILTER (idle > 30 AND idle < 120) AS num_inactive,
       num_inactive / nullif(num_active + num_inactive, 0) AS inactive_rate
FROM standings GROUP BY as_of_date"""

ACTIVE_USERS_DAILY = f"""
WITH {DATED_BETS_CTE},
visits AS (
    SELECT userId, epoch_ms(createdTime)::DATE AS bet_date, count(*) AS n,
           bet_date - lag(bet_date) OVER (PARTITION BY userId ORDER BY bet_date) AS away
    FROM dated GROUP BY userId, bet_date)
SELECT bet_date, sum(n)::BIGINT AS num_bets, count(*) AS users_1,
       (SELECT count(DISTINCT userId) FROM visits
        WHERE bet_date BETWEEN v.bet_date - 6 AND v.bet_date) AS users_7,
       (SELECT count(DISTINCT userId) FROM visits
        WHERE bet_date BETWEEN v.bet_date - 29 AND v.bet_date) AS users_30,
       count(*) - count(away) AS new_users, count(*) FILTER (away > 30) AS returning_users
FROM visits v GROUP BY bet_date"""

RETENTION_COHORTS = f"""
WITH {DATED_BETS_CTE},
visits AS (SELECT DISTINCT userId, date_trunc('month', epoch_ms(createdTime))::DATE AS month FROM dated),
members AS (SELECT userId, min(month) AS cohort_month FROM visits GROUP BY userId),
grid AS (
    SELECT cohort_month, cohort_size, unnest(generate_series(
               0, date_diff('month', cohort_month, (SELECT max(month) FROM visits))))::INTEGER
           AS months_since
    FROM (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY cohort_month)),
counted AS (
    SELECT cohort_month, months_since, cohort_size,
           (SELECT count(*) FROM visits JOIN members USING (userId)
            WHERE cohort_month = g.cohort_month
              AND date_diff('month', cohort_month, month) = g.months_since) AS num_active
    FROM grid g)
SELECT *, num_active / cohort_size AS retention FROM counted"""

SURVIVAL_CURVE = f"""
WITH {FEATURE_CTES},
lives AS (
    SELECT (epoch_ms(lastBetTime) - epoch_ms(firstBetTime)) // {DAY_MS} AS lifetime_days,
           daysSinceLastBet > 30 AS churned
    FROM lifespans),
steps AS (
    SELECT lifetime_days,
           (SELECT count(*) FROM lives WHERE lifetime_days >= l.lifetime_days) AS num_at_risk,
           count(*) FILTER (churned) AS num_churned, count(*) FILTER (NOT churned) AS num_censored
    FROM lives l GROUP BY lifetime_days)
SELECT *, product(1 - num_churned / num_at_risk) OVER (ORDER BY lifetime_days) AS survival FROM steps"""

PAUSE_RETURN_RATES = f"""
WITH {DATED_BETS_CTE},
pauses AS (
    SELECT lead(createdTime) OVER (PARTITION BY userId ORDER BY createdTime) AS next_time,
           (coalesce(next_time, {AS_OF}) - createdTime) // {DAY_MS} AS pause_days,
           ({AS_OF} - createdTime) // {DAY_MS} AS known_days
    FROM dated WHERE createdTime < {AS_OF}),
steps AS (
    SELECT pause_days, (SELECT count(*) FROM pauses WHERE pause_days >= p.pause_days) AS num_at_risk,
           count(next_time) AS num_returned, count(*) - count(next_time) AS num_censored
    FROM pauses p WHERE pause_days > 0 GROUP BY pause_days)
SELECT s.*, count(p.pause_days) AS num_followed,
       avg((p.next_time IS NOT NULL AND p.pause_days < s.pause_days + 30)::INT)
           FILTER (p.pause_days IS NOT NULL) AS return_chance
FROM steps s LEFT JOIN pauses p ON least(p.pause_days, p.known_days - 30) >= s.pause_days
GROUP BY ALL"""
