"""Seat projection and coalitions against one-seat-at-a-time and all-subsets versions."""

import datetime
from fractions import Fraction
from itertools import combinations

import pytest

from pollstar.operators.elections import coalition_majorities, seat_forecast, seat_projection, swing_since_election
from pollstar.plans import queries
from pollstar.sources.entries import read_election_results, read_parliament_seats

STANDINGS = "parliament_id long, party_id long, party_name string, avg_percent double, as_of_date date"
SEATS = "parliament_id long, seats int, threshold_percent double, seat_method string"


def seats_by_hand(votes, seats, threshold, method):
    """``{party: seats}`` for ``{party: percent}``, giving out one seat at a time."""
    exact = {p: Fraction(round(v * 10**6), 10**6) for p, v in votes.items()}
    sharing = {p: v for p, v in exact.items() if p != 0 and v > 0 and v >= Fraction(str(threshold))}
    won = dict.fromkeys(votes, 0)
    if not sharing:
        return won
    if method == "hare":
        quotas = {p: seats * v / sum(sharing.values()) for p, v in sharing.items()}
        won |= {p: int(q) for p, q in quotas.items()}
        order = sorted(sharing, key=lambda p: (int(quotas[p]) - quotas[p], -sharing[p], p))
        for p in order[: seats - sum(won.values())]:
            won[p] += 1
        return won
    step = 2 if method == "sainte_lague" else 1
    for _ in range(seats):
        winner = min(sharing, key=lambda p: (-sharing[p] / (step * won[p] + 1), -sharing[p], p))
        won[winner] += 1
    return won


def majorities_by_hand(won, size):
    """``{coalition: (parties, seats, minimal)}`` over all subsets."""
    seated = sorted(p for p, s in won.items() if s)
    found = {}
    for k in range(1, len(seated) + 1):
        for chosen in combinations(seated, k):
            total = sum(won[p] for p in chosen)
            if 2 * total > size:
                minimal = all(2 * (total - won[p]) <= size for p in chosen)
                found["+".join(map(str, chosen))] = (k, total, minimal)
    return found


def check(standings, parliament_seats):
    rules = {r.parliament_id: r for r in parliament_seats.collect()}
    votes = {}
    for r in standings.collect():
        if r.parliament_id in rules:
            votes.setdefault(r.parliament_id, {})[r.party_id] = r.avg_percent
    expected = {
        k: seats_by_hand(v, rules[k].seats, rules[k].threshold_percent, rules[k].seat_method) for k, v in votes.items()
    }
    projection = seat_projection(standings, parliament_seats)
    assert {(r.parliament_id, r.party_id): r.seats for r in projection.collect()} == {
        (k, p): s for k, won in expected.items() for p, s in won.items()
    }
    coalitions = coalition_majorities(projection, parliament_seats).collect()
    assert {(r.parliament_id, r.coalition): (r.parties, r.seats, r.minimal) for r in coalitions} == {
        (k, c): v for k, won in expected.items() for c, v in majorities_by_hand(won, rules[k].seats).items()
    }


@pytest.mark.parametrize("method", ["sainte_lague", "dhondt", "hare"])
def test_ties_thresholds_and_others(spark, method):
    day = datetime.date(2026, 5, 1)
    percents = {
        1: {0: 40.0, 3: 30.0, 10: 30.0, 2: 15.0, 7: 5.0, 8: 4.999999},  # ties, at and below the threshold
        2: {0: 90.0, 1: 2.0},  # nobody shares
        3: {5: 100.0},
        4: {p: 7.0 for p in range(1, 15)},  # more coalitions than one block holds
        9: {1: 50.0},  # no seats known
    }
    rows = [(k, p, None, v, day) for k, votes in percents.items() for p, v in votes.items()]
    rules = [(1, 10, 5.0, method), (2, 5, 3.0, method), (3, 7, 3.0, method), (4, 31, 5.0, method)]
    check(spark.createDataFrame(rows, STANDINGS), spark.createDataFrame(rules, SEATS))


def test_stored_polls(spark, data_root):
    source = f"{data_root}/sf0.001"
    check(queries.current_standings(spark, source).cache(), read_parliament_seats(spark, source))


def test_swing_takes_the_last_election_before_the_standings(spark):
    day = datetime.date
    standings = spark.createDataFrame(
        [(1, 1, "A", 30.0, day(2026, 5, 1)), (1, 2, "B", 20.0, day(2026, 5, 1)), (2, 1, "A", 10.0, day(2026, 5, 1))],
        STANDINGS,
    )
    results = spark.createDataFrame(
        [
            (1, day(2020, 1, 1), 1, 50.0),
            (1, day(2026, 5, 1), 1, 25.0),
            (1, day(2026, 5, 1), 3, 75.0),
            (1, day(2026, 5, 2), 1, 99.0),
            (3, day(2020, 1, 1), 1, 99.0),
        ],
        "parliament_id long, election_date date, party_id long, percent double",
    )
    parties = spark.createDataFrame([(1, "A"), (3, "C")], "party_id long, party_name string")
    rows = {tuple(r) for r in swing_since_election(standings, results, parties).collect()}
    assert rows == {
        (1, 1, "A", day(2026, 5, 1), 30.0, 25.0, 5.0),
        (1, 2, None, day(2026, 5, 1), 20.0, None, None),
        (1, 3, "C", day(2026, 5, 1), None, 75.0, None),
        (2, 1, "A", None, 10.0, None, None),
    }


def forecast_by_hand(standings, daily, results, parliament_seats):
    """``{(parliament, party): row}``, one scenario and parliament at a time."""
    polled, held = {}, {}
    for r in daily:
        polled.setdefault((r.parliament_id, r.day + datetime.timedelta(1)), {})[r.party_id] = r.avg_percent
    for r in results:
        held.setdefault((r.parliament_id, r.election_date), {})[r.party_id] = r.percent
    scenarios = [{p: v - polled[k][p] for p, v in held[k].items() if p in polled[k]} for k in held if k in polled]
    votes = {}
    for r in standings:
        votes.setdefault(r.parliament_id, {})[r.party_id] = r.avg_percent
    out = {}
    for rules in parliament_seats:
        own, k = votes.get(rules.parliament_id, {}), rules.parliament_id
        law = rules.seats, rules.threshold_percent, rules.seat_method
        won = [seats_by_hand({p: max(v + e.get(p, 0.0), 0.0) for p, v in own.items()}, *law) for e in scenarios]
        for p, seats in seats_by_hand(own, *law).items():
            n = [w[p] for w in won]
            if n:
                chances = sum(x > 0 for x in n) / len(n), sum(2 * x > rules.seats for x in n) / len(n)
                out[k, p] = (seats, len(n), min(n), pytest.approx(sum(n) / len(n)), max(n), *map(pytest.approx, chances))
    return out


def check_forecast(*tables):
    found = {(r.parliament_id, r.party_id): tuple(r)[3:] for r in seat_forecast(*tables).collect()}
    assert found == forecast_by_hand(*(t.collect() for t in tables))
    return found


def test_forecast_by_past_errors(spark):
    day = datetime.date
    standings = spark.createDataFrame(
        [(1, 1, "A", 48.0, day(2026, 5, 1)), (1, 2, None, 47.0, day(2026, 5, 1)), (1, 0, "others", 5.0, day(2026, 5, 1)), (2, 1, "A", 4.0, day(2026, 5, 1))],
        STANDINGS,
    )
    daily = spark.createDataFrame(
        [(1, day(2020, 1, 4), 1, 30.0), (1, day(2020, 1, 4), 9, 5.0), (3, day(2021, 1, 4), 1, 30.0), (3, day(2021, 1, 4), 2, 50.0), (1, day(2022, 1, 1), 1, 1.0)],
        "parliament_id long, day date, party_id long, avg_percent double",
    )
    results = spark.createDataFrame(
        [(1, day(2020, 1, 5), 1, 35.0), (1, day(2020, 1, 5), 2, 9.0), (3, day(2021, 1, 5), 2, 0.0), (3, day(2021, 1, 5), 2, 0.0), (1, day(2022, 2, 2), 1, 90.0)],
        "parliament_id long, election_date date, party_id long, percent double",
    )
    seats = spark.createDataFrame([(1, 9, 5.0, "dhondt"), (2, 5, 5.0, "hare")], SEATS)
    found = check_forecast(standings, daily, results, seats)
    assert found[1, 2][2] == 0 and len(found) == 4
    assert seat_forecast(standings, daily, results.limit(0), seats).count() == 0


def test_forecast_of_stored_polls(spark, data_root):
    source = f"{data_root}/sf0.001"
    tables = queries.current_standings(spark, source).cache(), queries.poll_of_polls_daily(spark, source).cache()
    assert check_forecast(*tables, read_election_results(spark, source), read_parliament_seats(spark, source))
