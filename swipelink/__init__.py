"""Link lounge entries to card swipes by time and name, on Spark."""

from swipelink.config import Band, LinkConfig, MatchRule, Weights
from swipelink.operators.columns import MissingColumnError
from swipelink.operators.matching import best_match_join
from swipelink.operators.prepare import prepare_entries, prepare_visits
from swipelink.plans.linkage import link_records, publish, run_linkage
from swipelink.plans.validation import NoCommonYearError
from swipelink.session import build_session
from swipelink.sources.outputs import Outputs

__all__ = [
    "Band",
    "LinkConfig",
    "MatchRule",
    "MissingColumnError",
    "NoCommonYearError",
    "Outputs",
    "Weights",
    "best_match_join",
    "build_session",
    "link_records",
    "prepare_entries",
    "prepare_visits",
    "publish",
    "run_linkage",
]
