"""DuckDB SQL equivalents of the queries in :mod:`stargauge.queries.effects`."""

from stargauge.queries.shared_sql import (
    DEFAULT_MODEL,
    ITEM_LABELS,
    RAW_MODEL,
    SPLITS,
    join_effects_sql,
    ends,
    fitted,
)

_USER_EFFECTS = "SELECT user_id, n_user AS n, b_u FROM model_users"
_GENRE_EFFECTS = "SELECT genres, n_genres AS n, b_g FROM model_genres"
_EXTREME_ITEMS = f"""SELECT side, rank, item_id, title, b_i, n_item AS n
FROM {ends("model_items", "item_id", "b_i")} LEFT JOIN movies USING (item_id)"""

RESIDUAL_STATS = (
    f"WITH {RAW_MODEL} SELECT item_id, n_item AS n, residual_sum FROM model_items"
)
ITEM_BIAS = (
    f"WITH {RAW_MODEL} SELECT item_id, n_item AS n, residual_sum, b_i FROM model_items"
)
ITEM_BIAS_REGULARIZED = (
    f"WITH {DEFAULT_MODEL} SELECT item_id, n_item AS n, b_i FROM model_items"
)
USER_BIAS = f"WITH {RAW_MODEL} {_USER_EFFECTS}"
USER_BIAS_REGULARIZED = f"WITH {DEFAULT_MODEL} {_USER_EFFECTS}"
GENRE_BIAS = f"WITH {RAW_MODEL} {_GENRE_EFFECTS}"
GENRE_BIAS_REGULARIZED = f"WITH {DEFAULT_MODEL} {_GENRE_EFFECTS}"

SHRINKAGE_COMPARISON = f"""WITH {DEFAULT_MODEL}
SELECT item_id, n_item AS n, sqrt(n_item) AS sqrt_n, residual_sum / n_item AS b_i_raw,
    b_i AS b_i_regularized
FROM model_items"""

JOIN_SUPPORT = f"""WITH {RAW_MODEL}
SELECT item_id, n_rows, n_item AS n, b_i
FROM (SELECT item_id, count(*) AS n_rows FROM ratings GROUP BY item_id)
LEFT JOIN model_items USING (item_id)"""

ATTACH_EFFECTS = f"""WITH {DEFAULT_MODEL}
SELECT user_id, item_id, rating, b_i, b_u, b_g FROM {join_effects_sql("usable")}"""

DERIVE_COLUMNS = f"""WITH {DEFAULT_MODEL}
SELECT user_id, item_id, rating, mu + b_i AS prediction, rating - mu - b_i AS error,
    pow(rating - mu - b_i, 2) AS squared_error
FROM {join_effects_sql("usable")}"""

EXTREME_ITEMS = f"WITH {RAW_MODEL} {_EXTREME_ITEMS}"
EXTREME_ITEMS_SUPPORT = f"WITH {SPLITS}, {fitted('train', 0)} {_EXTREME_ITEMS}"
EXTREME_ITEMS_REGULARIZED = f"WITH {DEFAULT_MODEL} {_EXTREME_ITEMS}"

EXTREME_USERS = f"""WITH {RAW_MODEL}
SELECT side, rank, user_id, b_u, n_user AS n FROM {ends("model_users", "user_id", "b_u")}"""

EXTREME_GENRES = f"""WITH {RAW_MODEL}
SELECT side, rank, genres, b_g, n_genres AS n FROM {ends("model_genres", "genres", "b_g")}"""

TOP_ITEMS_PER_GENRE = f"""WITH {DEFAULT_MODEL}, {ITEM_LABELS}
SELECT label,
    row_number() OVER (PARTITION BY label ORDER BY round(b_i, 9) DESC, item_id)::INT AS rank,
    item_id, title, b_i, n_item AS n
FROM model_items JOIN item_labels USING (item_id) JOIN movies USING (item_id)
QUALIFY rank <= 10"""

USER_GENRE_AFFINITY = f"""WITH {DEFAULT_MODEL}, {ITEM_LABELS}
SELECT user_id, label, count(*) AS n, sum(rating - mu - b_i - b_u) / (count(*) + 3) AS affinity
FROM {join_effects_sql("usable")} JOIN item_labels USING (item_id) GROUP BY user_id, label"""
