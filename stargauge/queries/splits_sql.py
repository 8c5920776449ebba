"""DuckDB SQL equivalents of the queries in :mod:`stargauge.queries.splits`."""

from stargauge.queries.shared_sql import SPLITS, USABLE_RATINGS, drawn

_FLAGGED_FEED = f"""{USABLE_RATINGS},
flagged AS (
    SELECT event_id, user_id, item_id, rating, genres,
        user_id NOT IN (SELECT user_id FROM usable) AS new_user,
        item_id NOT IN (SELECT item_id FROM usable) AS new_item,
        NOT EXISTS (SELECT 1 FROM usable WHERE usable.genres IS NOT DISTINCT FROM movies.genres)
            AS new_genres
    FROM rating_feed LEFT JOIN movies USING (item_id))"""

STRATIFIED_SAMPLE = f"""WITH {SPLITS}
SELECT user_id, item_id, rating, rated_at, band, drawn FROM outer_draw"""

PARTITION_ROWS = f"""WITH {USABLE_RATINGS}, {drawn("fifth", "usable", 1986, 5)}
SELECT if(drawn, 'sample', 'complement') AS part, user_id, item_id, rating, rated_at FROM fifth"""

RETURN_COLD_ROWS = f"""WITH {SPLITS}
SELECT drawn AS returned, user_id, item_id, rating, rated_at FROM outer_draw WHERE NOT warm"""

HOLDOUT_VALIDATION = f"""WITH {SPLITS}
SELECT if(warm, 'validation', 'dev') AS subset, drawn AND NOT warm AS returned,
    user_id, item_id, rating, rated_at, title, genres
FROM outer_draw"""

HOLDOUT_TEST = f"""WITH {SPLITS}
SELECT CASE WHEN warm THEN 'test' WHEN drawn THEN 'dropped' ELSE 'train' END AS subset,
    user_id, item_id, rating, rated_at, title, genres
FROM inner_draw"""

WARM_ROWS = f"""WITH {_FLAGGED_FEED}
SELECT event_id, user_id, item_id, rating, genres
FROM flagged WHERE NOT (new_user OR new_item OR new_genres)"""

COLD_ROWS = f"WITH {_FLAGGED_FEED} SELECT * FROM flagged WHERE new_user OR new_item OR new_genres"
