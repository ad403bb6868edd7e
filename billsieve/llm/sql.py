"""DuckDB reference queries that tests use to verify the output of two corpus jobs."""

from billsieve.llm.jobs import NUM_NEIGHBOURS, QUERY_ID_STRIDE, SITE_RULES
from billsieve.llm.url_filter import BLOCKLIST_RULES

NEAREST_VECTORS = f"""
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % {QUERY_ID_STRIDE} = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= {NUM_NEIGHBOURS}
"""

_RULE_ROWS = ", ".join(
    f"({tier}, '{rule.verdict}', '{rule.host}', '{rule.path}')"
    for tier, rules in enumerate((SITE_RULES, SITE_RULES, BLOCKLIST_RULES))
    for rule in rules
)

URL_VERDICTS = f"""
WITH rules(tier, decision, rule_host, rule_path) AS (VALUES {_RULE_ROWS}), urls AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), unescaped AS (
    SELECT *, coalesce(array_to_string([
        CASE WHEN length(part) = 3 AND regexp_matches(chr(('0x' || part[2:])::INT), '[A-Za-z0-9._~-]')
            THEN url_decode(part) ELSE part END
        FOR part IN regexp_extract_all(path, '(?s)%[0-9A-Fa-f][0-9A-Fa-f]|.')
    ], ''), '') AS plain_path
    FROM urls
), canonical AS (
    SELECT
        *,
        rtrim(regexp_replace(regexp_extract(host, '[^@]*$'), ':[0-9]*$', ''), '.') AS canonical_host,
        list_reduce(string_split(plain_path, '/'), lambda kept, step: CASE
            WHEN step = '..' THEN regexp_replace(kept, '/[^/]*$', '')
            WHEN step IN ('', '.') THEN kept
            ELSE kept || '/' || step
        END) || CASE WHEN split_part(plain_path, '/', -1) IN ('', '.', '..') THEN '/' ELSE '' END AS canonical_path
    FROM unescaped
)
SELECT
    page_id,
    host,
    path,
    CASE WHEN tier = 0 THEN rule_host || rule_path END AS rule,
    coalesce(decision, 'allow') AS verdict,
    CASE WHEN tier > 0 THEN rule_host || rule_path END AS fallback
FROM canonical LEFT JOIN rules
    ON ('.' || if(tier = 0, host, canonical_host)) GLOB ('*.' || rule_host)
    AND if(tier = 0, path, canonical_path) GLOB (rule_path || '*')
QUALIFY 1 = row_number() OVER (
    PARTITION BY page_id
    ORDER BY tier, length(rule_host || rule_path) DESC, decision DESC, rule_host || rule_path
)
"""
