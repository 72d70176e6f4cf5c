"""Route rules: stops, arrow paths, hub placement, EU status, visa and belts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runway.config import DEFAULT_RULES, FeedRules
from runway.functions.states import is_arriving, is_cancelled, is_departing
from runway.functions.text import list_text, map_value


def route_stops(route: Column) -> Column:
    """Ordered airport codes under ``destinations``; NULL when absent or unreadable."""
    return list_text(map_value(route, "destinations"))


def route_path(stops: Column) -> Column:
    """Stops joined with ``' -> '``; NULL or no stops give the empty string."""
    return F.concat_ws(" -> ", stops)


def directed_route(direction: Column, states: Column, path: Column, rules: FeedRules = DEFAULT_RULES) -> Column:
    """Place the hub before or after the path.

    First match wins: departing and not cancelled -> ``hub -> path``; arriving
    and not cancelled -> ``path -> hub``; otherwise ``hub -> path``. So every
    cancelled poll reads outbound. With ``rules.trust_direction`` only
    direction ``A`` reads inbound.
    """
    outbound = F.concat(F.lit(f"{rules.hub} -> "), path)
    inbound = F.concat(path, F.lit(f" -> {rules.hub}"))
    if rules.trust_direction:
        return F.when(direction == F.lit("A"), inbound).otherwise(outbound)
    cancelled = is_cancelled(states, rules)
    return (
        F.when(is_departing(direction, states, rules) & ~cancelled, outbound)
        .when(is_arriving(direction, states, rules) & ~cancelled, inbound)
        .otherwise(outbound)
    )


def eu_status(route: Column, rules: FeedRules = DEFAULT_RULES) -> Column:
    """Describe the route's ``eu`` code; unknown, missing or NULL -> the unknown label."""
    code = map_value(route, "eu")
    expr = None
    for value, label in rules.eu_labels:
        expr = (F.when if expr is None else expr.when)(code == F.lit(value), F.lit(label))
    return expr.otherwise(F.lit(rules.eu_unknown))


def visa_required(route: Column) -> Column:
    """True for the exact text ``true``, false for other text, NULL when missing."""
    return map_value(route, "visa") == F.lit("true")


def belt_list(baggage_claim: Column) -> Column:
    """The belts under ``belts``; NULL when absent or unreadable."""
    return list_text(map_value(baggage_claim, "belts"))


def baggage_belt(baggage_claim: Column) -> Column:
    """``Belt `` + the belts joined with ``', '``.

    No map or no ``belts`` key -> NULL; an empty list -> ``'Belt '``; an
    unreadable list -> NULL.
    """
    return F.concat(F.lit("Belt "), F.array_join(belt_list(baggage_claim), ", "))
