"""Reusable DataFrame operators."""

from lakeloom.operators.ranking import rank_within, top_k, keep_max
from lakeloom.operators.aggregates import mean_of, count_where, share
from lakeloom.operators.cleaning import fill_strings, blank_to_null, null_tokens, split_valid, drop_leading
from lakeloom.operators.upsert import latest_per_key, upsert
from lakeloom.operators.quantiles import exact_median
from lakeloom.operators.timeline import held_spans, running_totals

__all__ = [
    "rank_within", "top_k", "keep_max", "mean_of", "count_where", "share", "fill_strings",
    "blank_to_null", "null_tokens", "split_valid", "drop_leading", "latest_per_key", "upsert", "exact_median",
    "running_totals", "held_spans",
]
