"""DuckDB reference queries for the jobs whose results can be expressed in SQL."""

_SHA1_BITS = "unhex(sha1(payload))::BIT::VARCHAR"
_FIVE_BITS = f"('0b' || substr({_SHA1_BITS}, 5 * place + 1, 5))::INT"

ARCHIVED_PAGES = f"""
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda place: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[{_FIVE_BITS} + 1]), '')
        AS payload_digest,
    if(page_id = first, 'response', 'revisit') AS record_type, nullif(first, page_id) AS refers_to, true AS intact
FROM (
    SELECT *, min(page_id) OVER (PARTITION BY payload) AS first
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
"""


def _terms_sql(table: str, key_col: str) -> str:
    lowercased = (
        "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    return f"(SELECT {key_col}, unnest(regexp_extract_all({lowercased}, '{pattern}')) AS term FROM {table})"


BENCHMARK_RANKING = f"""
WITH postings AS (SELECT doc_id, term, count(*) AS tf FROM {_terms_sql("documents", "doc_id")} GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM postings GROUP BY doc_id),
norms AS (SELECT doc_id, 75 + 25 * n * count(*) OVER () // (sum(n) OVER ())::BIGINT AS m FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings GROUP BY term),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM {_terms_sql("benchmark", "item_id")} JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
