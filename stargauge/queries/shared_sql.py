"""Shared DuckDB common table expressions (CTEs) and helpers for building the SQL queries."""

USABLE_RATINGS = """usable AS (
    SELECT user_id, item_id, rating, rated_at, title, genres
    FROM ratings LEFT JOIN movies USING (item_id) WHERE isfinite(rating))"""

EVENTS = """feed_events AS (
    SELECT DISTINCT event_id, user_id, item_id, rating, rated_at, received_at, title, genres
    FROM rating_feed LEFT JOIN movies USING (item_id) WHERE isfinite(rating))"""

USER_ITEM_PAIRS = (
    "links AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE isfinite(rating))"
)

ITEM_LABELS = """item_labels AS (
    SELECT DISTINCT item_id, translate(trim(part, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS label
    FROM (SELECT item_id, unnest(string_split(genres, '|')) AS part FROM movies)
    WHERE trim(part, ' ') <> '')"""

PARSED_RATINGS = r"""parsed_ratings AS (
    SELECT file_name, line, trim(line, ' ') = '' AS blank, fields IS NOT NULL AS accepted,
        fields[1]::BIGINT AS user_id, fields[2]::BIGINT AS item_id, fields[3]::DOUBLE AS rating,
        to_timestamp(fields[4]::BIGINT) AS rated_at
    FROM (
        SELECT *, CASE WHEN regexp_full_match(trim(line, ' '),
                '[0-9]{1,18}::[0-9]{1,18}::[0-9]{1,2}(\.[0-9]+)?::[0-9]{1,10}')
            THEN string_split(trim(line, ' '), '::') END AS fields
        FROM rating_lines)),
delivered AS (SELECT user_id, item_id, rating, rated_at FROM parsed_ratings WHERE accepted)"""

PARSED_ITEMS = """parsed_items AS (
    SELECT file_name, line_no, fields[1] AS id_text,
        CASE WHEN regexp_full_match(trim(fields[1], ' '), '[0-9]{1,18}')
            THEN trim(fields[1], ' ')::BIGINT END AS item_id,
        coalesce(fields[2], '') AS title, coalesce(array_to_string(fields[3:], '::'), '') AS genres
    FROM (SELECT *, string_split(line, '::') AS fields FROM movie_lines)),
delivered_items AS (
    SELECT item_id, title, genres FROM parsed_items WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY file_name DESC, line_no DESC) = 1)"""

FACTS = f"""{PARSED_RATINGS}, {PARSED_ITEMS},
facts AS (
    SELECT user_id, item_id, rating, rated_at, title, genres
    FROM delivered LEFT JOIN delivered_items USING (item_id))"""

STRENGTH_GRID = "SELECT range / 4 FROM range(41)"


def rms_sql(error_expr: str) -> str:
    """Build SQL for the root mean square of an expression."""
    return f"sqrt(avg(pow({error_expr}, 2)))"


def drawn(name: str, source: str, seed: int, sample_denominator: int) -> str:
    """Build the sampling CTE ``name``, adding ``band``, ``drawn`` and ``warm`` to ``source``."""
    return f"""{name}_cuts AS (
    SELECT DISTINCT unnest(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS cut FROM {source}),
{name}_banded AS (
    SELECT *, (SELECT count(*) FROM {name}_cuts
        WHERE cut < rating AND cut > (SELECT min(cut) FROM {name}_cuts))::INT AS band
    FROM {source}),
{name}_flagged AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY band ORDER BY
            md5('{seed}:' || user_id || ':' || item_id), rating, rated_at NULLS FIRST)
        <= (count(*) OVER (PARTITION BY band) + {sample_denominator} - 1) // {sample_denominator} AS drawn
    FROM {name}_banded),
{name} AS MATERIALIZED (
    SELECT *, drawn AND user_id IN (SELECT user_id FROM {name}_flagged WHERE NOT drawn)
        AND item_id IN (SELECT item_id FROM {name}_flagged WHERE NOT drawn) AS warm
    FROM {name}_flagged)"""


def split(source: str) -> str:
    """Build CTEs that split ``source`` into ``dev``, ``validation``, ``train`` and ``test``."""
    return f"""{drawn("outer_draw", source, 1, 10)},
dev AS (SELECT * EXCLUDE (band, drawn, warm) FROM outer_draw WHERE NOT warm),
validation AS (SELECT * EXCLUDE (band, drawn, warm) FROM outer_draw WHERE warm),
{drawn("inner_draw", "dev", 1986, 5)},
train AS (SELECT * EXCLUDE (band, drawn, warm) FROM inner_draw WHERE NOT drawn),
test AS (SELECT * EXCLUDE (band, drawn, warm) FROM inner_draw WHERE warm)"""


def fitted(source: str, strengths: str | int, model: str = "model") -> str:
    """Build CTEs that fit ``<model>_mean``, ``_items``, ``_users`` and ``_genres`` per strength."""
    strengths_sql = (
        strengths if isinstance(strengths, str) else f"SELECT {strengths}::DOUBLE"
    )
    return f"""{model}_mean AS (
    SELECT strength, (SELECT avg(rating) FROM {source}) AS mu FROM ({strengths_sql}) AS listed(strength)),
{model}_items AS (
    SELECT strength, item_id, count(*) AS n_item, sum(rating - mu) AS residual_sum,
        sum(rating - mu) / (count(*) + strength) AS b_i
    FROM {_explode_strengths_sql(source, model)} GROUP BY strength, item_id),
{model}_users AS (
    SELECT strength, user_id, count(*) AS n_user,
        sum(rating - mu - b_i) / (count(*) + strength) AS b_u
    FROM {_explode_strengths_sql(source, model)} JOIN {model}_items USING (strength, item_id)
    GROUP BY strength, user_id),
{model}_genres AS (
    SELECT strength, genres, count(*) AS n_genres,
        sum(rating - mu - b_i - b_u) / (count(*) + strength) AS b_g
    FROM {_explode_strengths_sql(source, model)}
    JOIN {model}_items USING (strength, item_id) JOIN {model}_users USING (strength, user_id)
    GROUP BY strength, genres)"""


def join_effects_sql(source: str, model: str = "model", how: str = "INNER") -> str:
    """Build a subquery joining ``source`` to ``mu``, effects and support counts per strength."""
    return f"""(
    SELECT known.*, n_genres, b_g
    FROM (SELECT * FROM {_explode_strengths_sql(source, model)}
        {how} JOIN {model}_items USING (strength, item_id)
        {how} JOIN {model}_users USING (strength, user_id)) AS known
    {how} JOIN {model}_genres AS g
        ON known.strength = g.strength AND known.genres IS NOT DISTINCT FROM g.genres)"""


def error_curves_sql(name: str, train_table: str, holdout_table: str) -> str:
    """Build the CTE ``name`` with ``n_scored`` and the RMSE of all four models per strength."""
    return f"""{fitted(train_table, STRENGTH_GRID, name)},
{name} AS (
    SELECT strength, count(rating) AS n_scored, {rms_sql("rating - scored.mu")} AS mean,
        {rms_sql("rating - scored.mu - b_i")} AS item,
        {rms_sql("rating - scored.mu - b_i - b_u")} AS item_user,
        {rms_sql("rating - scored.mu - b_i - b_u - b_g")} AS item_user_genre
    FROM {name}_mean LEFT JOIN {join_effects_sql(holdout_table, name)} AS scored USING (strength)
    GROUP BY strength)"""


def best_strength(curve_table: str, error_col: str) -> str:
    """Build a subquery selecting the smallest strength that minimizes ``error_col``."""
    return f"""(SELECT strength FROM {curve_table} WHERE {error_col} IS NOT NULL
        ORDER BY round({error_col}, 9), strength LIMIT 1)"""


def score(
    method: str, curve_table: str, error_col: str, strength: int | None = None
) -> str:
    """Build SQL for one ``method, lambda, rmse`` row at ``strength``, by default the best one."""
    selected_strength = (
        best_strength(curve_table, error_col) if strength is None else strength
    )
    reported_strength = "NULL" if error_col == "mean" else selected_strength
    return f"""SELECT '{method}' AS method, {reported_strength}::DOUBLE AS "lambda",
        (SELECT {error_col} FROM {curve_table} WHERE strength = {selected_strength}) AS rmse"""


def ends(table: str, key: str, effect_col: str) -> str:
    """Build a subquery for the top and bottom ten rows by effect, with ``side`` and ``rank``."""
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY side ORDER BY
        round({effect_col}, 9) * if(side = 'highest', -1, 1), {key} NULLS LAST)::INT AS rank
    FROM (SELECT *, unnest(['highest', 'lowest']) AS side FROM {table}) QUALIFY rank <= 10)"""


def _explode_strengths_sql(source: str, model: str) -> str:
    return f"""(SELECT *, unnest((SELECT list(strength) FROM {model}_mean)) AS strength FROM {source})
        JOIN {model}_mean USING (strength)"""


RAW_MODEL = f"{USABLE_RATINGS}, {fitted('usable', 0)}"
DEFAULT_MODEL = f"{USABLE_RATINGS}, {fitted('usable', 3)}"
SPLITS = f"{USABLE_RATINGS}, {split('usable')}"

RESIDUAL_CELLS = f"""{DEFAULT_MODEL},
cells AS MATERIALIZED (
    SELECT user_id, item_id, avg(rating - mu - b_i - b_u) AS e
    FROM {join_effects_sql("usable")} GROUP BY user_id, item_id)"""

SIMILARITIES = f"""{RESIDUAL_CELLS},
similarities AS (
    SELECT a.item_id, b.item_id AS other_id, count(*) AS n_common,
        sum(a.e * b.e) / sqrt(sum(a.e * a.e) * sum(b.e * b.e)) AS similarity
    FROM cells AS a JOIN cells AS b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id
    HAVING n_common >= 5 AND least(sum(a.e * a.e), sum(b.e * b.e)) >= 1e-12)"""
