"""Naive DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

FILTER_INTERACTIONS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 100, 'A', ''),
        if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails
    FROM texts LEFT JOIN labels USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order,
        step::INTEGER AS step, filter_order[step] AS letter
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS numbers(step)
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), fates AS (
    SELECT *, contains(fails, letter) AS fails_here,
        translate(fails, left(filter_order, step - 1), '') != fails AS is_gone
    FROM judged, steps
), counted AS (
    SELECT part, filter_order, step, letter,
        count(*) FILTER (NOT is_gone AND NOT fails_here) AS kept,
        count(*) FILTER (NOT is_gone AND fails_here) AS removed,
        count(*) FILTER (is_gone AND fails_here) AS redundant,
        count(*) FILTER (fails = letter) AS unique_fails,
        count(*) FILTER (NOT is_gone AND fails_here AND quality = 1) AS good_lost,
        count(*) FILTER (NOT is_gone AND fails_here AND toxic = 1) AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
    letter AS "filter"
FROM counted
"""

HIGHEST_PRODUCTS = """
WITH coded AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS codes
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, coalesce(list_sum(list_transform(
        list_zip(asked.codes, other.codes), lambda pair: pair[1] * pair[2])), 0) AS score
    FROM coded asked, coded other
    WHERE asked.vec_id % 20 = 0 AND asked.vec_id != other.vec_id
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score::BIGINT AS score
FROM scored QUALIFY rank <= 20
"""
