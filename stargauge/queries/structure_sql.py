"""DuckDB SQL equivalents of the queries in :mod:`stargauge.queries.structure`."""

from stargauge.queries.shared_sql import USER_ITEM_PAIRS, SIMILARITIES

ITEM_SIMILARITY = f"""WITH {SIMILARITIES}
SELECT item_id, row_number() OVER (
        PARTITION BY item_id ORDER BY round(similarity, 9) DESC, other_id)::INT AS rank,
    other_id, n_common, similarity
FROM similarities WHERE round(similarity, 9) > 0 QUALIFY rank <= 10"""

DENSE_CORE = f"""WITH RECURSIVE {USER_ITEM_PAIRS},
peeled(user_id, item_id, settled) AS (
    SELECT user_id, item_id, false FROM links
    UNION ALL
    SELECT user_id, item_id, bool_and(stays) OVER ()
    FROM (
        SELECT *, least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY item_id))
            >= 5 AS stays
        FROM peeled WHERE NOT settled)
    QUALIFY stays),
marked AS (FROM links LEFT JOIN (FROM peeled WHERE settled) USING (user_id, item_id))
SELECT 'user' AS subject, user_id AS id, count(settled) AS n_links, count(*) AS n_all
FROM marked GROUP BY user_id HAVING n_links > 0
UNION ALL
SELECT 'item', item_id, count(settled) AS n_links, count(*)
FROM marked GROUP BY item_id HAVING n_links > 0"""

RATING_GRAPH_COMPONENTS = f"""WITH RECURSIVE {USER_ITEM_PAIRS},
spread(item_id, lowest, settled) AS (
    SELECT DISTINCT item_id, item_id, false FROM links
    UNION ALL
    SELECT item_id, min(of_user), bool_and(min(of_user) = lowest) OVER ()
    FROM (
        SELECT item_id, lowest, min(lowest) OVER (PARTITION BY user_id) AS of_user
        FROM spread JOIN links USING (item_id) WHERE NOT settled)
    GROUP BY item_id, lowest)
SELECT lowest AS component_id, count(DISTINCT user_id) AS n_users,
    count(DISTINCT item_id) AS n_items, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM ratings JOIN spread USING (item_id) WHERE isfinite(rating) AND settled GROUP BY lowest"""

LIKING_RULES = """WITH RECURSIVE
likes AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE isfinite(rating) AND rating >= 4),
crowd AS (
    SELECT count(DISTINCT user_id) AS n_users, greatest(20, n_users / 1000) AS few FROM likes),
singles AS (
    SELECT item_id, list(user_id) AS fans FROM likes
    GROUP BY item_id HAVING count(*) >= (SELECT few FROM crowd)),
frequent(items, fans) AS (
    SELECT [item_id], fans FROM singles
    UNION ALL
    SELECT list_append(items, item_id), list_intersect(frequent.fans, singles.fans) AS shared
    FROM frequent JOIN singles ON item_id > items[-1] WHERE len(shared) >= (SELECT few FROM crowd)),
members AS (SELECT items, unnest(items) AS item_id, len(fans) AS n_both FROM frequent)
SELECT array_to_string(others.items, ',') AS if_liked, item_id, len(others.fans) AS n_if, n_both,
    n_both / n_if AS confidence, confidence * n_users / len(singles.fans) AS lift
FROM members JOIN singles USING (item_id)
JOIN frequent others ON others.items = list_filter(members.items, lambda it: it != item_id), crowd
WHERE confidence >= 0.5"""
