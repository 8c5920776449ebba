"""Explicit schemas for all input tables."""

RATINGS = "user_id bigint, item_id bigint, rating double, rated_at timestamp"
CATALOGUE = "item_id bigint, title string, genres string"
LINES = "file_name string, line_no bigint, line string"
ARCHIVES = "archive_name string, content binary"
FEED = f"event_id bigint, {RATINGS}, received_at timestamp"
REQUESTS = "request_id bigint, user_id bigint, item_id bigint, requested_at timestamp"
FACTS = f"{RATINGS}, title string, genres string"

PAIR = ("user_id", "item_id")
RATING_COLUMNS = (*PAIR, "rating", "rated_at")
FACT_COLUMNS = (*RATING_COLUMNS, "title", "genres")
