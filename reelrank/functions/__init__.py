"""Column expressions (documents, years, dot products, cosine, ...)."""

from reelrank.functions.columns import (
    PIPE,
    all_finite,
    cosine,
    dot,
    explode_genres,
    flatten_recommendations,
    hour_start,
    item_document,
    l2_norm,
    placeholder_title,
    rank_score,
    rating_year,
    release_year,
    split_genres,
)

__all__ = [
    "PIPE", "all_finite", "cosine", "dot", "explode_genres", "flatten_recommendations", "hour_start", "item_document", "l2_norm",
    "placeholder_title", "rank_score", "rating_year", "release_year", "split_genres",
]
