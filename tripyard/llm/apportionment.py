"""Budget allocation across a recipe's sources: capped shares, and whole blocks by Sainte-Laguë."""

import numpy as np


def allocate_capped_shares(
    budget: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate a budget by weight, redistributing any excess over a cap to the other sources.

    If every source with a positive weight reaches its cap, the remaining budget is unallocated.
    """
    shares = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        remaining = budget - shares[~is_active].sum()
        shares[is_active] = remaining * weights[is_active] / weights[is_active].sum()
        exceeds_cap = is_active & (shares > caps)
        if not exceeds_cap.any():
            break
        shares[exceeds_cap] = caps[exceeds_cap]
        is_active &= ~exceeds_cap
    return shares


def sainte_lague(votes: np.ndarray, seats: int) -> np.ndarray:
    """Allocate each seat to the party with the highest quotient ``votes / (2 * seats held + 1)``.

    Ties go to the earlier party, and increasing ``seats`` never reduces a party's allocation. All
    but the last few seats are allocated at once by rounding the exact shares of a slightly smaller
    total, so the cost does not grow with the number of seats.
    """
    if not seats:
        return np.zeros(len(votes), np.int64)
    shares = votes / votes.sum()
    base_seats = np.floor(shares * max(seats - len(votes), 0) + 0.5).astype(np.int64)
    max_extra = (
        np.floor(shares * (seats + len(votes)) + 0.5).astype(np.int64) - base_seats
    )
    party = np.repeat(np.arange(len(votes)), max_extra)
    seats_held = (
        base_seats[party]
        + np.arange(len(party))
        - (np.cumsum(max_extra) - max_extra)[party]
    )
    ranking = np.argsort(-votes[party] / (2 * seats_held + 1), kind="stable")
    return base_seats + np.bincount(
        party[ranking[: seats - base_seats.sum()]], minlength=len(votes)
    )
