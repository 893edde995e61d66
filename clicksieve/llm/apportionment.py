"""Allocate a token budget across sources, first as fractional targets, then as whole blocks, in exact arithmetic."""

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction


def compute_capped_shares(
    budget: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate a budget by weight, redistributing any excess over a cap until no share exceeds its cap."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    active_sources = [source for source, weight in enumerate(weights) if weight]
    for source in sorted(
        active_sources, key=lambda source: caps[source] / weights[source]
    ):
        shares[source] = min(
            Fraction(caps[source]), budget * weights[source] / remaining_weight
        )
        budget -= shares[source]
        remaining_weight -= weights[source]
    return shares


def allocate_sainte_lague(
    votes: Sequence[Fraction], caps: Sequence[int], total_seats: int
) -> list[int]:
    """Allocate ``total_seats`` by highest Sainte-Laguë quotient, ``votes / (2 * seats + 1)``.

    Ties go to the earlier party. No party exceeds its cap or loses a seat when ``total_seats`` increases.
    """
    if not any(votes):
        return [0] * len(votes)
    # Rounding at this scale awards exactly the quotients above a threshold, leaving about one seat per party to assign.
    scale = max(0, total_seats - Fraction(len(votes), 2)) / sum(votes)
    seats = [
        min(cap, math.floor(vote * scale + Fraction(1, 2)))
        for vote, cap in zip(votes, caps)
    ]

    def make_heap_entry(party: int) -> tuple[Fraction, int]:
        return -votes[party] / (2 * seats[party] + 1), party

    heap = [
        make_heap_entry(party)
        for party, vote in enumerate(votes)
        if vote and seats[party] < caps[party]
    ]
    heapq.heapify(heap)
    remaining_seats = total_seats - sum(seats)
    while remaining_seats and heap:
        _, party = heapq.heappop(heap)
        seats[party] += 1
        remaining_seats -= 1
        if seats[party] < caps[party]:
            heapq.heappush(heap, make_heap_entry(party))
    return seats
