"""Factories for single rows of the source feeds. All rows are synthetic test data."""

from __future__ import annotations

from datetime import date

from tests.support import parse_utc


def day(text: str | None) -> date | None:
    """Parse an ISO date string, passing ``None`` through."""
    return text and date.fromisoformat(text)


def _keys(claim_number: int | None) -> tuple[str | None, str | None]:
    return (
        (None, None)
        if claim_number is None
        else (f"C{claim_number}", f"R{claim_number}")
    )


def claim(
    claim_number: int | None,
    vertical: str | None = "Motor",
    reported: str | None = "2024-01-10",
    loss: str | None = "2024-01-05",
    cover: tuple[str | None, str | None] = ("2024-01-01", "2024-12-31"),
    kind: str | None = "Theft",
    quote: str | None = "Q1",
) -> tuple:
    """Build a claim record with ID ``C<claim_number>`` and reference ``R<claim_number>``."""
    return (
        *_keys(claim_number),
        quote,
        vertical,
        "Open",
        kind,
        *map(day, (reported, loss, *cover)),
    )


def step(
    claim_number: int | None,
    event_time: str | None,
    category: str | None = "Processing",
    label: str | None = None,
    received: str | None = None,
    kind: str | None = "AUTO",
) -> tuple:
    """Build an event log row for a claim. ``received`` defaults to the event time."""
    received_at = parse_utc(received or event_time or "2024-01-01")
    return (
        *_keys(claim_number),
        event_time and parse_utc(event_time),
        kind,
        category,
        label,
        received_at,
    )


def payout(
    claim_number: int | None,
    event_time: str | None,
    payment_id: str | None = "P1",
    status: str | None = "Completed",
    amount: float | None = 100.0,
    received: str | None = None,
) -> tuple:
    """Build a payment transaction row for a claim."""
    received_at = parse_utc(received or event_time or "2024-01-01")
    return (
        _keys(claim_number)[1],
        "Q1",
        event_time and parse_utc(event_time),
        payment_id,
        status,
        amount,
        received_at,
    )
