"""DuckDB SQL reference query for the dump-to-profits pipeline."""

from oddsloom.plans.ingestion_sql import TYPED_DUMP_CTES
from oddsloom.plans.profit_sql import PROFITS

# Shadow the stored history tables with same-named CTEs that read from the dump.
DUMP_AS_HISTORY_CTES = f"""{TYPED_DUMP_CTES},
bets AS (SELECT * EXCLUDE (line_id, shard, id) FROM typed_bets),
contracts AS (SELECT * EXCLUDE (line_id, shard) FROM typed_contracts),
market_comments AS (SELECT * EXCLUDE (line_id, shard) FROM typed_comments)"""

DUMPS_TO_PROFITS = f"WITH {DUMP_AS_HISTORY_CTES} FROM ({PROFITS})"
