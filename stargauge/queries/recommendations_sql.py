"""DuckDB SQL equivalents of the queries in :mod:`stargauge.queries.recommendations`."""

from stargauge.queries.shared_sql import (
    DEFAULT_MODEL,
    EVENTS,
    USER_ITEM_PAIRS,
    SIMILARITIES,
    join_effects_sql,
)

RECOMMEND_UNSEEN = f"""WITH {DEFAULT_MODEL}, {USER_ITEM_PAIRS},
chart AS (
    SELECT item_id, max(mu) AS mu, max(b_i + b_g) AS score,
        row_number() OVER (ORDER BY round(score, 9) DESC, item_id) AS place
    FROM {join_effects_sql("usable")} GROUP BY item_id)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place)::INT AS rank, item_id,
    mu + score + b_u AS prediction
FROM (SELECT user_id, b_u, unnest(generate_series(1, n_user + 10)) AS place FROM model_users)
JOIN chart USING (place) ANTI JOIN links USING (user_id, item_id)
QUALIFY rank <= 10"""

NEIGHBOUR_PREDICTIONS = f"""WITH {SIMILARITIES},
requests AS (SELECT * FROM score_requests LEFT JOIN movies USING (item_id)),
rated AS MATERIALIZED (
    SELECT request_id, r.item_id, cells.item_id AS other_id, e
    FROM score_requests AS r JOIN cells ON cells.user_id = r.user_id),
neighbours AS (
    SELECT request_id, similarity, e
    FROM rated JOIN similarities USING (item_id, other_id) WHERE similarity > 1e-9)
SELECT request_id, count(e) AS n_neighbours, max(mu + b_i + b_u) AS baseline,
    baseline + coalesce(sum(similarity * e) / (sum(similarity) + 3), 0) AS prediction
FROM {join_effects_sql("requests")} LEFT JOIN neighbours USING (request_id) GROUP BY request_id"""

# Events that trained models must score, with the bias model baseline they must outperform.
SCORED_BASELINE = f"""WITH {DEFAULT_MODEL}, {EVENTS}
SELECT event_id, rating, mu + b_i + b_u AS baseline FROM {join_effects_sql("feed_events")}"""
