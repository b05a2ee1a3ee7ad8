"""Canonical status vocabularies.

Orders and courier events use two different vocabularies; a token that is not
listed maps to ``unknown``. Tokens are compared after ``normalize_token``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelflow.functions.text import normalize_token

# Order-table status synonyms: canonical value -> accepted tokens.
ORDER_STATUS_SYNONYMS = {
    "delivered": ["delivered", "complete"],
    "cancelled": ["cancelled", "canceled"],
    "pending": ["pending", "in progress", "processing"],
}

# Courier-event status synonyms: canonical value -> accepted tokens.
EVENT_STATUS_SYNONYMS = {
    "picked_up": ["picked_up", "pickup", "collected"],
    "delivered": ["delivered", "completed"],
    "cancelled": ["cancelled", "canceled"],
    "in_transit": ["in_transit", "on_the_way", "shipped"],
}

# Stage order used to break ties between events at the same time (later wins).
EVENT_STAGE_ORDER = ["picked_up", "in_transit", "unknown", "delivered", "cancelled"]

UNKNOWN = "unknown"


def _canonical(c: Column | str, synonyms: dict[str, list[str]]) -> Column:
    token = normalize_token(c)
    expr = None
    for canonical, tokens in synonyms.items():
        cond = token.isin(tokens)
        expr = F.when(cond, F.lit(canonical)) if expr is None else expr.when(cond, F.lit(canonical))
    return expr.otherwise(F.lit(UNKNOWN))


def canonical_order_status(c: Column | str) -> Column:
    """Order status: delivered, cancelled, pending or unknown (NULL included)."""
    return _canonical(c, ORDER_STATUS_SYNONYMS)


def canonical_event_status(c: Column | str) -> Column:
    """Event status: picked_up, delivered, cancelled, in_transit or unknown."""
    return _canonical(c, EVENT_STATUS_SYNONYMS)


def is_test_order(c: Column | str) -> Column:
    """True for test markers and NULL status; such orders are not real."""
    token = normalize_token(c)
    return token.isNull() | (token == F.lit("test"))


def event_stage_rank(c: Column | str) -> Column:
    """Position of a canonical event status in ``EVENT_STAGE_ORDER`` (0-based)."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for i, stage in enumerate(EVENT_STAGE_ORDER):
        expr = F.when(col == stage, F.lit(i)) if expr is None else expr.when(col == stage, F.lit(i))
    return expr.otherwise(F.lit(EVENT_STAGE_ORDER.index(UNKNOWN)))
