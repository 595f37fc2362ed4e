"""DuckDB SQL reference queries for the churn feature jobs."""

from oddsloom.plans.profit_sql import POSITION_CTES

DAY_MS = "86400000::BIGINT"
AS_OF = "epoch_ms(TIMESTAMP '2024-07-06')"


def _to_days(duration_ms: str) -> str:
    return f"floor(({duration_ms}) / {DAY_MS})"


def _window_ctes(days: int) -> str:
    window_start = f"a.anchor - {days} * {DAY_MS}"
    return f"""
bets_{days} AS (SELECT k.* FROM kept k JOIN anchors a USING (userId) WHERE createdTime >= {window_start}),
window_{days} AS (
    FROM (SELECT userId,
                 (SELECT count(*) FROM contracts WHERE creatorId = a.userId
                  AND createdTime >= {window_start}) AS numContractsCreatedLast{days}Days,
                 (SELECT coalesce(sum(likes), 0)::BIGINT FROM market_comments WHERE userId = a.userId
                  AND createdTime >= {window_start}) AS numCommentLikesLast{days}Days,
                 (SELECT count(*) FROM market_comments WHERE userId = a.userId
                  AND createdTime >= {window_start}) AS numCommentsLast{days}Days
          FROM anchors a)
    JOIN (SELECT userId, count(DISTINCT epoch_ms(createdTime)::DATE) AS bettingDaysLast{days}Days,
                 count(*) AS numBetsLast{days}Days,
                 {_to_days("median(age)")} AS medianMarketAgeLast{days}Days,
                 {_to_days("stddev_samp(age)")} AS stdMarketAgeLast{days}Days,
                 {_to_days("min(age)")} AS minMarketAgeLast{days}Days,
                 {_to_days("max(age)")} AS maxMarketAgeLast{days}Days
          FROM bets_{days} GROUP BY userId) USING (userId)
    JOIN (SELECT userId, count(*) AS numMarkets{days}Days, median(n) AS medianBetsPerMarket{days}Days,
                 stddev_samp(n) AS stdBetsPerMarket{days}Days, min(n) AS minBetsPerMarket{days}Days,
                 max(n) AS maxBetsPerMarket{days}Days
          FROM (SELECT userId, count(*) AS n FROM bets_{days} GROUP BY userId, contractId)
          GROUP BY userId) USING (userId))"""


_IN_COHORT = """(daysSinceFirstBet > 30 AND daysSinceLastBet < 30
                 OR daysSinceLastBet > 30 AND daysSinceLastBet < 120)"""


def feature_ctes_as_of(as_of: str) -> str:
    """Build the CTEs from ``lifespans`` to ``features`` for the given as-of timestamp."""
    return f"""
dated AS (FROM bets WHERE userId IS NOT NULL AND createdTime IS NOT NULL),
lifespans AS (
    SELECT userId, count(*) AS numBets, epoch_ms(min(createdTime)) AS firstBetTime,
           epoch_ms(max(createdTime)) AS lastBetTime,
           {_to_days(f"{as_of} - min(createdTime)")}::BIGINT AS daysSinceFirstBet,
           {_to_days(f"{as_of} - max(createdTime)")}::BIGINT AS daysSinceLastBet,
           {_IN_COHORT} AS inCohort
    FROM dated GROUP BY userId),
kept AS (
    SELECT b.*, b.createdTime - c.createdTime AS age
    FROM dated b JOIN contracts c ON c.id = b.contractId
    WHERE userId IN (SELECT userId FROM lifespans WHERE inCohort)),
anchors AS (SELECT userId, max(createdTime) AS anchor FROM kept GROUP BY userId),
streak_starts AS (
    SELECT k.userId, max(k.createdTime) AS started
    FROM kept k ASOF LEFT JOIN kept e ON e.userId = k.userId AND k.createdTime > e.createdTime
    WHERE e.createdTime IS NULL OR k.createdTime - e.createdTime > {DAY_MS} GROUP BY k.userId),
{_window_ctes(7)}, {_window_ctes(30)},
features AS (
    SELECT userId, {_to_days(f"{as_of} - anchor")}::BIGINT AS daysSinceLastBet,
           COLUMNS('^numContractsCreated'), COLUMNS('^numCommentLikes'), COLUMNS('^numCommentsLast'),
           COLUMNS('^(bettingDays|numBets)Last'), {_to_days("anchor - started")} AS dailyStreak,
           COLUMNS('^numMarkets|BetsPerMarket'), COLUMNS('MarketAge')
    FROM anchors JOIN streak_starts USING (userId)
    JOIN window_7 USING (userId) JOIN window_30 USING (userId))"""


FEATURE_CTES = feature_ctes_as_of(AS_OF)

TRIMMED_COLUMNS = [
    f"{metric}Last{days}Days"
    for metric in ("numBets", "numContractsCreated", "numComments")
    for days in (7, 30)
]

STAGE_CTES = f"""{FEATURE_CTES},
joined AS (SELECT f.*, firstBetTime, daysSinceFirstBet FROM features f JOIN lifespans USING (userId)),
cohort AS (
    SELECT *, (daysSinceLastBet > 30)::TINYINT AS inactive,
           (dailyStreak > 7)::TINYINT AS Streak7DayPlus
    FROM joined WHERE {_IN_COHORT}),
frame AS (
    FROM cohort
    WHERE {" AND ".join(f"{c} < (SELECT avg({c}) + 3 * stddev_samp({c}) FROM joined)" for c in TRIMMED_COLUMNS)})"""

USER_LIFESPAN = f"WITH {FEATURE_CTES} FROM lifespans"

CHURN_FEATURES = f"WITH {FEATURE_CTES} FROM features"

MODEL_FRAME = f"WITH {STAGE_CTES} FROM frame"


def _capped_features_sql(days: int) -> str:
    in_window = f"createdTime BETWEEN anchor - {days} * {DAY_MS} AND anchor"
    return f"""
    (SELECT count(*) FROM contracts WHERE creatorId = f.userId AND {in_window})
        AS numContractsCreatedLast{days}Days,
    (SELECT coalesce(sum(likes), 0)::BIGINT FROM market_comments WHERE userId = f.userId AND {in_window})
        AS numCommentLikesLast{days}Days,
    (SELECT count(*) FROM market_comments WHERE userId = f.userId AND {in_window})
        AS numCommentsLast{days}Days"""


CHURN_FEATURES_CAPPED = f"""
WITH {FEATURE_CTES}
SELECT f.* REPLACE ({_capped_features_sql(7)}, {_capped_features_sql(30)}),
       (SELECT count(*) FROM market_comments WHERE userId = f.userId AND createdTime > anchor)
           AS numCommentsAfterLastBet,
       (SELECT count(*) FROM contracts WHERE creatorId = f.userId AND createdTime > anchor)
           AS numContractsCreatedAfterLastBet
FROM features f JOIN anchors USING (userId)"""

FEATURE_CHECKS = f"""
WITH {FEATURE_CTES},
checks(check_name, num_checked, num_failed) AS (
    SELECT 'bet_null_key', count(*),
           count(*) FILTER (userId IS NULL OR contractId IS NULL OR createdTime IS NULL) FROM bets
    UNION ALL SELECT 'bet_null_amount', count(*), count(*) - count(amount) FROM bets
    UNION ALL SELECT 'bet_unknown_market', count(*), count(contractId) - count(id)
              FROM bets LEFT JOIN contracts ON id = contractId
    UNION ALL SELECT 'bet_before_market', count(*), count(*) FILTER (b.createdTime < c.createdTime)
              FROM bets b LEFT JOIN contracts c ON id = contractId
    UNION ALL SELECT 'bet_repeated', count(*),
                     count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bets)) FROM bets
    UNION ALL SELECT 'market_repeated_id', count(*), count(*) - count(DISTINCT id) FROM contracts
    UNION ALL SELECT 'market_resolved_without_time', count(*),
                     count(*) FILTER (isResolved AND resolutionTime IS NULL) FROM contracts
    UNION ALL SELECT 'comment_repeated_id', count(*), count(*) - count(DISTINCT id)
              FROM market_comments
    UNION ALL SELECT 'user_window_7', count(*), count(*) - count(medianMarketAgeLast7Days)
              FROM features
    UNION ALL SELECT 'user_window_30', count(*), count(*) - count(medianMarketAgeLast30Days)
              FROM features)
SELECT *, num_failed = 0 AS passed FROM checks"""

ORPHAN_BETS = """
SELECT contractId, count(*) AS num_bets, count(DISTINCT userId) AS num_users,
       coalesce(sum(abs(amount)), 0) AS turnover, min(createdTime) AS first_time,
       max(createdTime) AS last_time
FROM bets WHERE contractId IS NOT NULL AND contractId NOT IN (SELECT id FROM contracts)
GROUP BY contractId"""

COHORT_FUNNEL = f"""
WITH {STAGE_CTES},
statuses AS (
    SELECT numBets,
           CASE WHEN daysSinceLastBet = 30 THEN 'idle_30'
                WHEN daysSinceLastBet >= 120 THEN 'long_gone'
                WHEN NOT inCohort THEN 'too_new'
                WHEN userId NOT IN (SELECT userId FROM features) THEN 'no_known_market'
                WHEN userId NOT IN (SELECT userId FROM cohort) THEN 'left_cohort'
                WHEN userId NOT IN (SELECT userId FROM frame) THEN 'outlier'
                ELSE 'kept' END AS status
    FROM lifespans)
SELECT status, count(numBets) AS num_users, coalesce(sum(numBets), 0)::BIGINT AS num_bets
FROM unnest(['idle_30', 'long_gone', 'too_new', 'no_known_market', 'left_cohort', 'outlier', 'kept'])
     AS steps(status)
LEFT JOIN statuses USING (status) GROUP BY status"""

MARKET_OUTCOME_FEATURES = f"""
WITH {FEATURE_CTES},
resolved AS (
    SELECT userId, contractId, resolution,
           CASE WHEN upper(outcomeType) = 'BINARY' AND resolution IN ('YES', 'NO')
                THEN (coalesce(sum(shares) FILTER (outcome = 'YES'), 0)
                      - coalesce(sum(shares) FILTER (outcome = 'NO'), 0))
                     * (CASE resolution WHEN 'YES' THEN 1 ELSE -1 END) END AS edge
    FROM kept JOIN anchors USING (userId) JOIN contracts ON id = contractId
    WHERE isResolved AND resolutionTime BETWEEN anchor - 30 * {DAY_MS} AND anchor
    GROUP BY userId, contractId, resolution, outcomeType)
SELECT userId, count(contractId) AS num_resolved,
       count(*) FILTER (resolution = 'CANCEL') AS num_cancelled,
       count(*) FILTER (edge > 1e-6) AS num_as_predicted,
       count(*) FILTER (edge < -1e-6) AS num_against
FROM anchors LEFT JOIN resolved USING (userId) GROUP BY userId"""

REALISED_PROFIT_CTES = f"""{POSITION_CTES},
realised AS (
    SELECT userId, round(sum(profit), 6) AS profit
    FROM settled JOIN anchors USING (userId) WHERE resolveTime BETWEEN 0 AND anchor GROUP BY userId)"""

CHURN_BY_PROFIT = f"""
WITH {STAGE_CTES}, {REALISED_PROFIT_CTES},
ranked AS (
    SELECT inactive, profit,
           CASE WHEN profit IS NULL THEN 0
                ELSE 1 + 10 * (rank() OVER (ORDER BY profit NULLS LAST) - 1) // count(profit) OVER ()
           END::INTEGER AS decile
    FROM frame LEFT JOIN realised USING (userId))
SELECT decile, count(*) AS num_users, sum(inactive)::BIGINT AS num_inactive,
       avg(inactive) AS inactive_rate, min(profit) AS min_profit, max(profit) AS max_profit
FROM ranked GROUP BY decile"""
