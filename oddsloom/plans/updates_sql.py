"""DuckDB SQL equivalents of the update jobs, written as full rebuilds."""

from oddsloom.plans.churn_sql import CHURN_FEATURES, feature_ctes_as_of
from oddsloom.plans.ingestion_sql import TYPED_EXPORT_CTES
from oddsloom.plans.profit_sql import PROFITS


def _upsert_sql(target_table: str, source_table: str) -> str:
    return f"""
    SELECT DISTINCT * FROM {target_table} WHERE id NOT IN (SELECT id FROM {source_table} WHERE id IS NOT NULL)
    UNION ALL
    SELECT * EXCLUDE (line_id, shard) FROM {source_table} e
    WHERE (shard, line_id) = (SELECT max((shard, line_id)) FROM {source_table} WHERE id = e.id)"""


UPDATED_CTES = f"""{TYPED_EXPORT_CTES},
new_bets AS (
    FROM typed_bets e
    WHERE NOT EXISTS (FROM typed_bets WHERE id = e.id AND (shard, line_id) < (e.shard, e.line_id))),
appended_bets AS (
    SELECT *, false AS added FROM bets
    UNION ALL BY NAME SELECT * EXCLUDE (line_id, shard, id), true AS added FROM new_bets),
merged_contracts AS ({_upsert_sql("contracts", "typed_contracts")}),
merged_comments AS ({_upsert_sql("market_comments", "typed_comments")})"""

# Shadow the history table names so that downstream queries read the updated tables.
_UPDATED_AS_HISTORY_CTES = """
bets AS (FROM appended_bets), contracts AS (FROM merged_contracts),
market_comments AS (FROM merged_comments)"""

CONTRACTS_UPSERT = f"""
WITH {UPDATED_CTES}
SELECT m.*, CASE WHEN c.id IS NULL THEN 'inserted'
                 WHEN m IS DISTINCT FROM c THEN 'updated' ELSE 'unchanged' END AS change_type
FROM merged_contracts m LEFT JOIN contracts c ON c.id = m.id"""

COMMENTS_UPSERT = f"""
WITH {UPDATED_CTES}
SELECT m.*, c.id IS NULL AS is_new, coalesce(m.likes, 0) - coalesce(c.likes, 0) AS likes_change
FROM merged_comments m LEFT JOIN (SELECT DISTINCT id, likes FROM market_comments) c ON c.id = m.id"""

BETS_APPEND = f"""
WITH {UPDATED_CTES}
SELECT coalesce(strftime(epoch_ms(createdTime), '%Y-%m'), 'unknown') AS bet_month,
       count(*) AS num_bets, count(*) FILTER (added) AS num_added,
       count(DISTINCT userId) AS num_users, coalesce(sum(abs(amount)), 0) AS turnover
FROM appended_bets GROUP BY bet_month"""

PROFITS_REFRESH = (
    f"WITH {UPDATED_CTES} FROM (WITH {_UPDATED_AS_HISTORY_CTES} FROM ({PROFITS}))"
)

CHURN_FEATURES_REFRESH = f"""
WITH {UPDATED_CTES}
SELECT later.*, earlier.daysSinceLastBet AS previousDaysSinceLastBet
FROM (WITH {_UPDATED_AS_HISTORY_CTES}, {feature_ctes_as_of("epoch_ms(TIMESTAMP '2024-07-13')")}
      FROM features) later
LEFT JOIN ({CHURN_FEATURES}) earlier USING (userId)"""
