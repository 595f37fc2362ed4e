"""DuckDB reference queries for the profit jobs."""

_PAYOUT = "coalesce(sum(shares) FILTER (outcome IS NOT DISTINCT FROM resolution), 0)"
_HAS_ALL_AMOUNTS = "bool_and(amount IS NOT NULL)"
_BINARY_BETS = """bets b JOIN contracts c ON c.id = b.contractId
    WHERE upper(outcomeType) = 'BINARY' AND userId IS NOT NULL"""

POSITION_CTES = f"""
positions AS (
    SELECT userId, contractId, CASE WHEN {_HAS_ALL_AMOUNTS} THEN {_PAYOUT} - sum(amount) END AS profit,
           groupSlugs, max(b.createdTime) AS lastBetTime,
           CASE WHEN isResolved AND resolutionTime IS NOT NULL THEN resolutionTime ELSE -1 END
               AS resolveTime,
           upper(outcomeType) AS market_type, isResolved, resolution
    FROM bets b JOIN contracts c ON c.id = b.contractId WHERE userId IS NOT NULL GROUP BY ALL),
settled AS (
    FROM positions
    WHERE market_type = 'BINARY' AND profit IS NOT NULL AND isResolved AND resolution IN ('YES', 'NO'))"""

PROFITS = f"""
WITH {POSITION_CTES}
SELECT userId, contractId, profit, groupSlugs, lastBetTime, resolveTime
FROM positions WHERE market_type = 'BINARY'"""

MULTIPLE_CHOICE_PROFITS = f"""
WITH {POSITION_CTES}
SELECT * EXCLUDE (isResolved, resolution),
       CASE WHEN isResolved AND resolution = 'CANCEL' THEN 'cancelled'
            WHEN isResolved AND resolution = 'MKT' THEN 'split'
            WHEN isResolved AND resolution <> '' THEN 'decided'
            ELSE 'open' END AS settlement,
       CASE settlement WHEN 'decided' THEN profit WHEN 'cancelled' THEN 0 END AS realised_profit
FROM positions WHERE market_type IN ('BINARY', 'MULTIPLE_CHOICE', 'FREE_RESPONSE')"""

POSITION_CASH_FLOWS = f"""
SELECT userId, contractId, count(*) AS num_bets,
       coalesce(sum(amount) FILTER (isRedemption IS NOT TRUE AND amount > 0), 0) AS invested,
       coalesce(sum(-amount) FILTER (isRedemption IS NOT TRUE AND amount <= 0), 0) AS sale_value,
       coalesce(sum(-amount) FILTER (isRedemption), 0) AS redeemed,
       {_PAYOUT} AS payout,
       CASE WHEN {_HAS_ALL_AMOUNTS} THEN payout + sale_value + redeemed - invested END AS profit
FROM {_BINARY_BETS} GROUP BY userId, contractId"""

PROFITS_INTEGER_MONEY = f"""
SELECT userId, contractId,
       CASE WHEN {_HAS_ALL_AMOUNTS} THEN {_PAYOUT} - sum(trunc(amount)) END AS profit,
       profit - ({_PAYOUT} - sum(amount)) AS profit_shift,
       count(*) FILTER (amount <> trunc(amount)) AS num_cut
FROM {_BINARY_BETS} GROUP BY userId, contractId"""

USER_PROFIT_RANKING = f"""
WITH {POSITION_CTES}
SELECT userId, count(*) AS num_positions, count(*) FILTER (profit > 1e-6) AS num_wins,
       count(*) FILTER (profit < -1e-6) AS num_losses, sum(profit) AS total_profit,
       max(profit) AS best_profit, min(profit) AS worst_profit,
       rank() OVER (ORDER BY round(sum(profit), 6) DESC) AS profit_rank
FROM settled GROUP BY userId"""

MARKET_PROFIT_SUMMARY = f"""
WITH {POSITION_CTES}
SELECT contractId, count(*) AS num_traders, count(*) FILTER (profit > 1e-6) AS num_winners,
       coalesce(sum(profit) FILTER (profit > 1e-6), 0) AS total_gain, sum(profit) AS net_profit,
       median(profit) AS median_profit,
       first(userId ORDER BY round(profit, 6) DESC, userId) FILTER (profit > 1e-6) AS top_user,
       first(profit ORDER BY round(profit, 6) DESC, userId) FILTER (profit > 1e-6) / total_gain
           AS top_share
FROM settled GROUP BY contractId"""

TAG_PROFIT_BY_MONTH = f"""
WITH {POSITION_CTES}
SELECT tag, date_trunc('month', epoch_ms(resolveTime))::DATE AS resolve_month,
       count(*) AS num_positions, count(DISTINCT contractId) AS num_markets,
       count(DISTINCT userId) AS num_users, sum(profit) AS total_profit
FROM (SELECT *, unnest(list_distinct(groupSlugs)) AS tag FROM settled WHERE resolveTime <> -1)
GROUP BY ALL"""

REALISED_PROFIT_CURVE = f"""
WITH {POSITION_CTES},
daily AS (
    SELECT userId, epoch_ms(resolveTime)::DATE AS resolve_date, sum(profit) AS day_profit
    FROM settled WHERE resolveTime <> -1 GROUP BY ALL),
running AS (
    SELECT *, (SELECT sum(day_profit) FROM daily WHERE userId = d.userId
               AND resolve_date <= d.resolve_date) AS running_profit
    FROM daily d),
peaks AS (
    SELECT *, (SELECT greatest(0, max(running_profit)) FROM running WHERE userId = r.userId
               AND resolve_date <= r.resolve_date) AS peak_profit
    FROM running r)
SELECT *, peak_profit - running_profit AS drawdown FROM peaks"""
