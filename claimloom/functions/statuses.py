"""Business rules for classifying status categories, labels and payout statuses.

Matching is case-insensitive and does not trim whitespace. Keyword rules match substrings, so
"Not approved" counts as approved; ``quality.status_log.status_vocabulary_audit`` lists such cases.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.functions.columns import ColumnOrName

# Status categories that end the workflow.
TERMINAL_CATEGORIES = (
    "closed",
    "declined",
    "settled",
    "withdrawn",
    "invalid",
    "duplicate complaint",
)
# Status categories for claims awaiting a decision and claims in payment, respectively.
UNDECIDED_CATEGORIES = (
    "submitted",
    "under assessment",
    "action required",
    "processing",
)
PAYING_CATEGORIES = ("payment processing", "payment complete")

# An open claim counts as stuck after more than this many days without a transition.
STUCK_AFTER_DAYS = 14
# A step counts as slow if it takes at least this many days.
SLOW_STEP_DAYS = 7


def _contains_keyword(text: ColumnOrName, keyword: str) -> Column:
    return F.coalesce(F.lower(text).contains(keyword), F.lit(False))


def in_categories(category: ColumnOrName, *names: str) -> Column:
    """Check whether a category matches one of the given lowercase names; false for null."""
    return F.coalesce(F.lower(category).isin(*names), F.lit(False))


def is_terminal(category: ColumnOrName = "status_category") -> Column:
    """Check whether a category ends the workflow; false for null."""
    return in_categories(category, *TERMINAL_CATEGORIES)


def is_settlement(category: ColumnOrName = "status_category") -> Column:
    """Check whether a category marks the settlement milestone; false for null."""
    return _contains_keyword(category, "settled")


def step_flags() -> dict[str, Column]:
    """Return non-null boolean flags for a log row's milestones, required actions and document issues."""
    category = "status_category"
    label = "status_label"
    return {
        "marks_approved": _contains_keyword(label, "approve"),
        "marks_settled": is_settlement(category),
        "marks_paid": _contains_keyword(category, "payment complete")
        | _contains_keyword(label, "paid"),
        "marks_action": in_categories(category, "action required"),
        "marks_document": _contains_keyword(label, "document")
        | _contains_keyword(label, "missing"),
    }


def is_completed(payout_status: ColumnOrName = "payout_status") -> Column:
    """Check whether a payment transaction completed and so counts as paid; false for null."""
    return _contains_keyword(payout_status, "completed")


def is_failed(payout_status: ColumnOrName = "payout_status") -> Column:
    """Check whether a payment transaction failed; false for null."""
    return _contains_keyword(payout_status, "failed")
