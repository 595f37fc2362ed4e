"""DuckDB SQL reference queries for the exploration jobs."""

from oddsloom.plans.churn_sql import STAGE_CTES, TRIMMED_COLUMNS

_PAIR_COLUMNS = """daysSinceLastBet, numContractsCreatedLast30Days, Streak7DayPlus, bettingDaysLast7Days,
    bettingDaysLast30Days, numBetsLast7Days, numBetsLast30Days, numCommentsLast7Days,
    numCommentsLast30Days"""


def _unpivot_sql(table: str, columns: str) -> str:
    return f"(SELECT userId, feature, v FROM {table} UNPIVOT (v FOR feature IN ({columns})))"


def _unpivot_all_sql(table: str) -> str:
    return f"""(
    FROM (SELECT COLUMNS(* EXCLUDE (userId))::DOUBLE
          FROM (SELECT * REPLACE (epoch_ms(firstBetTime) AS firstBetTime) FROM {table}))
    UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(*))))"""


FEATURE_PREVIEW = f"WITH {STAGE_CTES} FROM joined ORDER BY userId LIMIT 5"

FEATURE_SUMMARY = f"""
WITH {STAGE_CTES},
padded_joined AS (FROM joined UNION ALL BY NAME SELECT '' AS userId),
padded_frame AS (FROM frame UNION ALL BY NAME SELECT '' AS userId)
SELECT stage, feature, count(v) AS n, avg(v) AS mean,
       stddev_samp(v) FILTER (feature <> 'firstBetTime') AS std, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max_value
FROM (SELECT 'joined' AS stage, * FROM {_unpivot_all_sql("padded_joined")}
      UNION ALL SELECT 'final', * FROM {_unpivot_all_sql("padded_frame")})
GROUP BY stage, feature"""

OUTLIER_REPORT = f"WITH {STAGE_CTES} " + " UNION ALL ".join(
    f"""
SELECT '{column}' AS feature, j AS joined_threshold, c AS cohort_threshold,
       (SELECT count(*) FROM cohort WHERE {column} > j) AS above_joined,
       (SELECT count(*) FROM cohort WHERE {column} > c) AS above_cohort,
       (SELECT count(*) FROM cohort WHERE ({column} < j) IS NOT TRUE) AS num_dropped
FROM (SELECT (SELECT avg({column}) + 3 * stddev_samp({column}) FROM joined) AS j,
             (SELECT avg({column}) + 3 * stddev_samp({column}) FROM cohort) AS c)"""
    for column in TRIMMED_COLUMNS
)

CLASS_BALANCE = f"""
WITH {STAGE_CTES}
SELECT 'cohort' AS stage, inactive, count(*) AS num_users,
       count(*) / (SELECT count(*) FROM cohort) AS share
FROM cohort GROUP BY inactive
UNION ALL
SELECT 'final', inactive, count(*), count(*) / (SELECT count(*) FROM frame)
FROM frame GROUP BY inactive"""

COMMENT_VALUE_FREQUENCIES = f"""
WITH {STAGE_CTES}
SELECT feature, v AS feature_value, count(*) AS num_users,
       row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, v) AS frequency_rank
FROM {_unpivot_sql("frame", "COLUMNS('^numComment')")} GROUP BY feature, v"""

RECENCY_CURVE = f"""
WITH {STAGE_CTES}
SELECT daysSinceLastBet, count(*) AS num_users, rank() OVER (ORDER BY daysSinceLastBet) AS point_no
FROM frame GROUP BY daysSinceLastBet"""

FEATURE_HISTOGRAMS = f"""
WITH {STAGE_CTES},
series AS (
    SELECT 'daysSinceFirstBet' AS feature, daysSinceFirstBet AS v FROM joined
    UNION ALL SELECT 'dailyStreak', dailyStreak::BIGINT FROM frame WHERE dailyStreak > 0
    UNION ALL SELECT feature, v FROM {_unpivot_sql("frame", "numBetsLast7Days, numBetsLast30Days")}),
shapes AS (
    SELECT feature, count(*) AS n, min(v) AS m, max(v) - min(v) AS r,
           quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS q,
           CASE WHEN r = 0 THEN 1 ELSE ceil(greatest(log2(n) + 1, least(
               2 * sqrt(n), CASE WHEN q = 0 THEN 'inf'::DOUBLE ELSE r * cbrt(n) / (2 * q) END)))
           END::BIGINT AS k
    FROM series GROUP BY feature)
SELECT feature, bin::INTEGER AS bin,
       CASE WHEN r = 0 THEN m - 0.5 ELSE m + bin * r / k END AS bin_low,
       CASE WHEN r = 0 THEN m + 0.5 ELSE m + (bin + 1) * r / k END AS bin_high,
       (SELECT count(*) FROM series WHERE feature = s.feature
        AND (r = 0 OR least(k - 1, (v - m) * k // r) = s.bin)) AS num_users
FROM (SELECT *, unnest(range(k)) AS bin FROM shapes) s"""

IDLE_DAYS_BOX_STATS = f"""
WITH {STAGE_CTES},
boxes AS (
    SELECT inactive, count(*) AS n, quantile_cont(daysSinceLastBet, 0.25) AS q25,
           quantile_cont(daysSinceLastBet, 0.5) AS q50, quantile_cont(daysSinceLastBet, 0.75) AS q75
    FROM frame GROUP BY inactive),
fenced AS (
    SELECT boxes.*, daysSinceLastBet AS v,
           v BETWEEN q25 - 1.5 * (q75 - q25) AND q75 + 1.5 * (q75 - q25) AS inside
    FROM frame JOIN boxes USING (inactive))
SELECT inactive, n, q25, q50, q75, min(v) FILTER (inside) AS whisker_low,
       max(v) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS num_outliers
FROM fenced GROUP BY ALL"""

FEATURE_CORRELATIONS = f"""
WITH {STAGE_CTES},
cells AS (
    FROM (FROM frame UNION ALL BY NAME SELECT NULL AS userId)
    UNPIVOT INCLUDE NULLS (v FOR feature IN ({_PAIR_COLUMNS})))
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.v) AS n,
       covar_samp(a.v, b.v) AS covariance,
       CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation
FROM cells a JOIN cells b ON a.userId IS NOT DISTINCT FROM b.userId AND a.feature < b.feature
GROUP BY ALL"""

FEATURE_PAIR_BINS = f"""
WITH {STAGE_CTES},
cells AS (
    SELECT userId, feature,
           least(9, (v - min(v) OVER w) * 10 // greatest(1, max(v) OVER w - min(v) OVER w))::INTEGER
               AS bin
    FROM {_unpivot_sql("frame", _PAIR_COLUMNS)} WINDOW w AS (PARTITION BY feature))
SELECT a.feature AS feature_a, b.feature AS feature_b, a.bin AS bin_a, b.bin AS bin_b,
       count(*) AS num_users
FROM cells a JOIN cells b ON a.userId = b.userId AND a.feature < b.feature GROUP BY ALL"""

LONG_TAIL_TRANSFORMS = f"""
WITH {STAGE_CTES}
SELECT userId, feature, v AS raw_value, ln(1 + v) AS log_value,
       CASE WHEN min(v) OVER w < max(v) OVER w
            THEN (ln(1 + v) - avg(ln(1 + v)) OVER w) / stddev_samp(ln(1 + v)) OVER w END AS log_z,
       least(v, quantile_cont(v, 0.99) OVER w) AS capped_value,
       percent_rank() OVER (PARTITION BY feature ORDER BY v) AS rank_share
FROM {_unpivot_sql("cohort", ", ".join(TRIMMED_COLUMNS))} WINDOW w AS (PARTITION BY feature)"""

ITERATIVE_OUTLIER_TRIM = f"""
WITH RECURSIVE {STAGE_CTES},
passes(pass, userId, short, long, moving) AS (
    SELECT 1, userId, numBetsLast7Days, numBetsLast30Days, true FROM cohort
    UNION ALL
    SELECT pass + 1, userId, short, long, any_above
    FROM (SELECT *, bool_or(above) OVER () AS any_above
          FROM (SELECT *, coalesce(short > avg(short) OVER () + 3 * stddev_samp(short) OVER ()
                                   OR long > avg(long) OVER () + 3 * stddev_samp(long) OVER (),
                                   false) AS above
                FROM passes WHERE moving))
    WHERE NOT above)
SELECT userId, short AS numBetsLast7Days, long AS numBetsLast30Days,
       CASE WHEN bool_and(moving) THEN max(pass) END AS dropped_round
FROM passes GROUP BY ALL"""
