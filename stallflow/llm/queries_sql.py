"""Brute-force DuckDB SQL reference implementations of the audits in :mod:`stallflow.llm.queries`."""

SOURCE_DIVERGENCE_AUDIT = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
occurrences AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
vocabulary AS (SELECT lang, term, count(*) AS n FROM occurrences GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT lang, source, term, coalesce(own.n, 0)::HUGEINT AS n, vocabulary.n::HUGEINT AS lang_n
    FROM sources JOIN vocabulary USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM occurrences GROUP BY ALL) own USING (lang, source, term)),
shares AS (
    SELECT *, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER own AS p,
           1 + 1000000000 * (lang_n + 2) // sum(lang_n + 2) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)),
distances AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN distances USING (lang, source, item) WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10"""

FILTER_INTERACTION_AUDIT = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)),
docs AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS (
    SELECT part,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
           list_filter([
               if(len(words) < 50, 'A', ''),
               if(100 * list_unique(words) < 65 * len(words), 'B', ''),
               if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
               if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
               if(rank() OVER (PARTITION BY body ORDER BY doc_id NULLS LAST) > 1, 'E', '')
           ], lambda letter: letter <> '') AS failed
    FROM docs),
outcomes AS (
    SELECT *, list_contains(failed, filter_order[step]) AS fails,
           coalesce(list_min(list_transform(failed, lambda letter: strpos(filter_order, letter))), 6) AS removed_at
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), orders, range(1, 6) steps(step)
    WHERE length(filter_order) = 5),
counted AS (
    SELECT part, filter_order, step::INT AS step,
           sum(if(removed_at > step, n, 0))::BIGINT AS kept,
           sum(if(removed_at = step, n, 0))::BIGINT AS removed,
           sum(if(fails AND removed_at < step, n, 0))::BIGINT AS redundant,
           sum(if(fails AND len(failed) = 1, n, 0))::BIGINT AS unique_fails,
           sum(if(removed_at = step AND good, n, 0))::BIGINT AS good_lost,
           sum(if(removed_at = step AND toxic, n, 0))::BIGINT AS toxic_lost
    FROM outcomes GROUP BY ALL)
SELECT *, sum(removed) OVER (PARTITION BY part, filter_order[step])::BIGINT AS shapley, filter_order[step] AS "filter"
FROM counted"""
