"""Native Spark column expressions used across the library."""

from linkwise.functions.scoring import linear_term, logistic, prediction, rounded_score
from linkwise.functions.text import is_blank, normalize_text, tokenize
from linkwise.functions.vectors import squared_distance, vector_terms, vector_tokens, year_gap

__all__ = [
    "is_blank",
    "linear_term",
    "logistic",
    "normalize_text",
    "prediction",
    "rounded_score",
    "squared_distance",
    "tokenize",
    "vector_terms",
    "vector_tokens",
    "year_gap",
]
