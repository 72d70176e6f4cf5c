"""Flight state rules: known codes, labels and direction signals.

Membership is tested with ``array_contains`` on the parsed state list, and
the code and label texts are built with ``concat_ws`` (which skips NULLs), so
no higher-order lambda is needed and the projection stays code-generated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runway.config import DEFAULT_RULES, FeedRules
from runway.functions.text import list_text, map_value


def raw_states(public_flight_state: Column) -> Column:
    """The state list under ``flightStates``; NULL when absent or unreadable."""
    return list_text(map_value(public_flight_state, "flightStates"))


def has_state(states: Column, code: str) -> Column:
    """True when ``code`` is in the raw state list; never NULL."""
    return F.coalesce(F.array_contains(states, F.lit(code)), F.lit(False))


def has_any_state(states: Column, codes: tuple[str, ...]) -> Column:
    """True when any of ``codes`` is in the raw state list; never NULL."""
    expr = F.lit(False)
    for code in codes:
        expr = expr | has_state(states, code)
    return expr


def state_codes(states: Column, rules: FeedRules = DEFAULT_RULES) -> Column:
    """Vocabulary codes present in ``states``, once each, in vocabulary order,
    joined with ``', '``; the empty string when none."""
    return F.concat_ws(", ", *[F.when(has_state(states, c), F.lit(c)) for c, _ in rules.state_vocabulary])


def state_labels(states: Column, rules: FeedRules = DEFAULT_RULES) -> Column:
    """Labels of the known codes, in the same order, joined with ``', '``."""
    return F.concat_ws(", ", *[F.when(has_state(states, c), F.lit(lbl)) for c, lbl in rules.state_vocabulary])


def _known(code: str, rules: FeedRules) -> bool:
    return code in {c for c, _ in rules.state_vocabulary}


def is_departing(direction: Column, states: Column, rules: FeedRules = DEFAULT_RULES) -> Column:
    """Outbound by direction exactly ``D`` or by any known departing state; never NULL."""
    wanted = tuple(c for c in rules.departing_states if _known(c, rules))
    return F.coalesce(direction == F.lit("D"), F.lit(False)) | has_any_state(states, wanted)


def is_arriving(direction: Column, states: Column, rules: FeedRules = DEFAULT_RULES) -> Column:
    """Inbound by direction exactly ``A`` or by a known arrival state; never NULL."""
    wanted = tuple(c for c in rules.arriving_states if _known(c, rules))
    return F.coalesce(direction == F.lit("A"), F.lit(False)) | has_any_state(states, wanted)


def is_cancelled(states: Column, rules: FeedRules = DEFAULT_RULES) -> Column:
    """The cancelled code is among the known states; never NULL."""
    if not _known(rules.cancelled_state, rules):
        return F.lit(False)
    return has_state(states, rules.cancelled_state)


def abbrev_has(abbrev: Column, code: str) -> Column:
    """True when a code text lists ``code``; never NULL."""
    return F.coalesce(F.contains(F.concat(F.lit(", "), abbrev, F.lit(", ")), F.lit(f", {code}, ")), F.lit(False))
