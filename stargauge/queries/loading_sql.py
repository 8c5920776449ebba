"""DuckDB SQL equivalents of the queries in :mod:`stargauge.queries.loading`."""

from stargauge.queries.shared_sql import FACTS, PARSED_ITEMS, PARSED_RATINGS

_LATEST = f"""{PARSED_RATINGS},
versions AS (
    SELECT user_id, item_id, rating, rated_at, false AS is_new FROM ratings WHERE isfinite(rating)
    UNION ALL SELECT *, true FROM delivered),
earlier AS (
    SELECT * FROM versions WHERE NOT is_new QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC)),
later AS (
    SELECT * FROM versions QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, item_id
        ORDER BY rated_at DESC NULLS LAST, is_new DESC, rating DESC))"""

CAST_ITEMS = (
    f"WITH {PARSED_ITEMS} SELECT id_text, item_id, title, genres FROM parsed_items"
)

PROJECT_COLUMNS = "SELECT user_id, item_id, rating FROM ratings WHERE isfinite(rating)"

ENRICH_RATINGS = """
SELECT user_id, item_id, rating, rated_at, title, genres
FROM ratings LEFT JOIN movies USING (item_id)"""

BUILD_FACTS = f"WITH {FACTS} SELECT * FROM facts"

MERGE_RATINGS = f"""WITH {_LATEST}
SELECT user_id, item_id, later.rating, later.rated_at,
    CASE WHEN earlier.rating IS NULL THEN 'inserted'
        WHEN earlier.rating <> later.rating OR earlier.rated_at IS DISTINCT FROM later.rated_at
        THEN 'updated' ELSE 'unchanged' END AS action
FROM later LEFT JOIN earlier USING (user_id, item_id)"""

MERGE_CATALOGUE = f"""WITH {PARSED_ITEMS}
SELECT d.item_id, d.title, d.genres,
    CASE WHEN m.item_id IS NULL THEN 'inserted'
        WHEN m.title = d.title AND m.genres = d.genres THEN 'unchanged' ELSE 'updated' END AS action
FROM delivered_items AS d LEFT JOIN movies AS m ON d.item_id = m.item_id
UNION ALL
SELECT item_id, title, genres, 'unchanged' FROM movies ANTI JOIN delivered_items USING (item_id)"""

REFRESH_ITEM_EFFECTS = f"""WITH {_LATEST}
SELECT item_id, coalesce(n_before, 0) AS n_before, b_i_before, n_after, b_i_after
FROM (
    SELECT item_id, count(*) AS n_after,
        sum(rating - (SELECT avg(rating) FROM later)) / (count(*) + 3) AS b_i_after
    FROM later GROUP BY item_id)
LEFT JOIN (
    SELECT item_id, count(*) AS n_before,
        sum(rating - (SELECT avg(rating) FROM earlier)) / (count(*) + 3) AS b_i_before
    FROM earlier GROUP BY item_id) USING (item_id)"""
