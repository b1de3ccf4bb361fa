"""DuckDB SQL stating the results of the corpus jobs that SQL can express, over the same tables."""

SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents),
words AS (
    SELECT id, lang, source, unnest(regexp_extract_all(body, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY lang, term HAVING count(DISTINCT id) >= 3),
langs AS (SELECT lang, count(*) AS v, sum(n) AS total FROM kept GROUP BY lang),
found AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
totals AS (SELECT lang, source, sum(n) AS total FROM found GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM docs),
shares AS (
    SELECT g.lang, g.source, k.term, coalesce(f.n, 0) AS n,
           1 + (1000000000::HUGEINT * (coalesce(f.n, 0) + 1)) // (coalesce(t.total, 0) + l.v)::HUGEINT AS p,
           1 + (1000000000::HUGEINT * (k.n + 1)) // (l.total + l.v)::HUGEINT AS q
    FROM groups g JOIN kept k USING (lang) JOIN langs l USING (lang)
    LEFT JOIN totals t ON t.lang = g.lang AND t.source = g.source
    LEFT JOIN found f ON f.lang = g.lang AND f.source = g.source AND f.term = k.term),
pairs AS (
    SELECT g.lang, g.source, o.source AS item, coalesce(d.value, 0) AS value
    FROM groups g JOIN groups o ON o.lang = g.lang AND o.source <> g.source
    LEFT JOIN (SELECT a.lang, a.source, b.source AS item, sum(((a.p - b.p) * (a.p - b.p)) // b.p) AS value
               FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source
               GROUP BY ALL) d ON d.lang = g.lang AND d.source = g.source AND d.item = o.source),
terms AS (SELECT lang, source, term AS item, ((p - q) * (p - q)) // q AS value FROM shares WHERE n > 0 AND p > q),
ranked AS (
    SELECT lang, source, 'pair' AS part, item, value FROM pairs
    UNION ALL SELECT lang, source, 'term', item, value FROM terms)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM ranked QUALIFY part = 'pair' OR rank <= 200
"""

FILTER_INTERACTIONS_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
failing AS (
    SELECT doc_id, part,
           [len(words) < 200,
            100 * len(list_distinct(words)) < 50 * len(words),
            100 * length(regexp_replace(body, '[^A-Z]', '', 'g')) > 3 * length(body),
            regexp_matches(body, '[#$%&*|]'),
            doc_id > min(doc_id) OVER (PARTITION BY body)] AS fails
    FROM docs),
marked AS (
    SELECT f.*, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic
    FROM failing f LEFT JOIN labels l USING (doc_id)),
letter AS (SELECT unnest([1, 2, 3, 4, 5]) AS k),
orders AS (
    SELECT [a.k, b.k, c.k, d.k, e.k] AS ks
    FROM letter a, letter b, letter c, letter d, letter e
    WHERE len(list_distinct([a.k, b.k, c.k, d.k, e.k])) = 5),
masks AS (
    SELECT part, fails, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
    FROM marked GROUP BY part, fails),
steps AS (
    SELECT m.*, o.ks, s.k AS step, o.ks[s.k] AS f,
           len(list_filter(o.ks[1:s.k - 1], lambda x: m.fails[x])) > 0 AS gone
    FROM masks m, orders o, letter s),
sums AS (
    SELECT part, ks, step, f,
           sum(CASE WHEN NOT gone AND NOT fails[f] THEN n ELSE 0 END) AS kept,
           sum(CASE WHEN NOT gone AND fails[f] THEN n ELSE 0 END) AS removed,
           sum(CASE WHEN gone AND fails[f] THEN n ELSE 0 END) AS redundant,
           sum(CASE WHEN fails[f] AND len(list_filter(fails, lambda x: x)) = 1 THEN n ELSE 0 END) AS unique_fails,
           sum(CASE WHEN NOT gone AND fails[f] THEN good ELSE 0 END) AS good_lost,
           sum(CASE WHEN NOT gone AND fails[f] THEN toxic ELSE 0 END) AS toxic_lost
    FROM steps GROUP BY part, ks, step, f)
SELECT part, array_to_string(list_transform(ks, lambda x: substr('ABCDE', x, 1)), '') AS filter_order, step::INT AS step,
       kept::BIGINT, removed::BIGINT, redundant::BIGINT, unique_fails::BIGINT,
       good_lost::BIGINT, toxic_lost::BIGINT, (sum(removed) OVER (PARTITION BY part, f))::BIGINT AS shapley
FROM sums
"""
