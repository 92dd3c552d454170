"""Table schemas, readers and writers."""

from reelrank.sources.sinks import write_json_record, write_table
from reelrank.sources.tables import (
    FACTORS_SCHEMA,
    MOVIES_SCHEMA,
    RATINGS_SCHEMA,
    REQUESTS_SCHEMA,
    RUNS_SCHEMA,
    read_item_factors,
    read_movies,
    read_movies_csv,
    read_ratings,
    read_ratings_csv,
    read_requests,
    read_runs,
    read_table,
    read_tags,
    read_user_factors,
    table_path,
)

__all__ = [
    "FACTORS_SCHEMA", "MOVIES_SCHEMA", "RATINGS_SCHEMA", "REQUESTS_SCHEMA", "RUNS_SCHEMA",
    "read_item_factors", "read_movies", "read_movies_csv", "read_ratings", "read_ratings_csv",
    "read_requests", "read_runs", "read_table", "read_tags", "read_user_factors", "table_path",
    "write_json_record", "write_table",
]
