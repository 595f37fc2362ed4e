"""DuckDB reference queries for the corpus jobs that can be expressed in plain SQL."""

# Only A-Z are lowercased.
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TERMS_SQL = rf"unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

BENCHMARK_SEARCH = f"""
WITH terms AS (SELECT doc_id, {_TERMS_SQL} AS term FROM documents),
corpus AS (SELECT count(DISTINCT doc_id) AS num_documents, count(*) AS num_terms FROM terms),
counts AS (
    SELECT doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
           sum(count(*)) OVER (PARTITION BY doc_id) AS length
    FROM terms GROUP BY doc_id, term),
scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * num_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * length * num_documents // num_terms))))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {_TERMS_SQL} AS term FROM benchmark) JOIN counts USING (term), corpus
    GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

TOP_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang, regexp_split_to_table({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]') AS piece
          FROM documents)),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
tails AS (SELECT lang, unnest([words[i:i + 4] FOR i IN range(1, len(words) + 1)]) AS words FROM pieces),
counts AS (
    SELECT lang, words[:size] AS words, count(*) AS f
    FROM tails, range(1, 6) sizes(size) WHERE size <= len(tails.words) GROUP BY ALL),
candidates AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a FROM counts WHERE len(words) > 1 AND f >= 100),
cuts AS (
    SELECT c.lang, phrase, a, head.f AS l, tail.f AS r, n, k,
           (1000 * a::HUGEINT * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    JOIN totals ON totals.lang = c.lang
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM cuts
WHERE NOT EXISTS (
    FROM candidates longer
    WHERE longer.lang = cuts.lang AND longer.a >= cuts.a AND longer.phrase <> cuts.phrase
      AND contains(' ' || longer.phrase || ' ', ' ' || cuts.phrase || ' '))
QUALIFY rank <= 2000
"""
