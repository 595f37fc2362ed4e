"""DuckDB reference queries for the topic jobs."""

from oddsloom.plans.churn_sql import DAY_MS, FEATURE_CTES

TAGGED_MARKETS_CTE = (
    "tagged AS (SELECT *, unnest(list_distinct(groupSlugs)) AS tag FROM contracts)"
)

_PROFILE_CTES = f"""{FEATURE_CTES}, {TAGGED_MARKETS_CTE},
weights AS (
    SELECT userId, tag, count(DISTINCT id) AS weight, weight / sum(weight) OVER (PARTITION BY userId) AS p
    FROM bets_30 JOIN tagged ON id = contractId GROUP BY userId, tag),
profiles AS (
    SELECT userId, numMarkets30Days AS num_markets, count(tag) AS num_tags,
           coalesce(sum(p * ln(1 / p)), 0) AS tag_entropy,
           first(tag ORDER BY weight DESC, tag) AS top_tag,
           max(weight) / numMarkets30Days AS top_tag_share
    FROM features LEFT JOIN weights USING (userId) GROUP BY userId, numMarkets30Days)"""

TOPIC_DIVERSITY = f"WITH {_PROFILE_CTES} FROM profiles"

PREFERRED_TOPIC_SUPPLY = f"""
WITH {_PROFILE_CTES}
SELECT userId, top_tag,
       count(id) FILTER ((closeTime <= anchor OR isResolved AND resolutionTime <= anchor) IS NOT TRUE)
           AS num_open,
       count(id) FILTER (createdTime >= anchor - 30 * {DAY_MS}) AS num_new,
       (anchor - max(createdTime)) // {DAY_MS} AS days_since_newest
FROM profiles JOIN anchors USING (userId) LEFT JOIN tagged ON tag = top_tag AND createdTime <= anchor
WHERE top_tag IS NOT NULL GROUP BY userId, top_tag, anchor"""

_TAG_PAIR_CTES = f"""{TAGGED_MARKETS_CTE},
sizes AS (SELECT tag, count(*) AS num_markets FROM tagged GROUP BY tag),
pairs AS (
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS num_shared,
           (SELECT num_markets FROM sizes WHERE tag = a.tag) AS num_a,
           (SELECT num_markets FROM sizes WHERE tag = b.tag) AS num_b
    FROM tagged a JOIN tagged b ON a.id = b.id AND a.tag < b.tag
    GROUP BY a.tag, b.tag HAVING count(*) > 1)"""

TAG_COOCCURRENCE = f"""
WITH {_TAG_PAIR_CTES}
SELECT *, num_shared / (num_a + num_b - num_shared) AS jaccard,
       num_shared * (SELECT count(*) FROM contracts) / (num_a * num_b) AS lift
FROM pairs"""

TAG_CLUSTERS = f"""
WITH RECURSIVE {_TAG_PAIR_CTES},
links AS (
    SELECT unnest([tag_a, tag_b]) AS here, unnest([tag_b, tag_a]) AS there
    FROM pairs WHERE 20 * num_shared >= num_a + num_b - num_shared),
reached(tag, other) AS (
    SELECT tag, tag FROM sizes UNION SELECT tag, there FROM reached JOIN links ON here = other)
SELECT tag, min(other) AS cluster_tag, count(*) AS cluster_size, num_markets
FROM reached JOIN sizes USING (tag) GROUP BY tag, num_markets"""
