"""Open tickets per hour against a plain version that looks at every ticket and hour."""

import datetime as dt
import random

from larder.operators.backlog import open_tickets

START = dt.datetime(2026, 3, 2)


def test_open_tickets_with_late_and_simultaneous_events(spark):
    """Made-up events in no order, some at one time and some exactly on the hour."""
    rng = random.Random(4)
    states = ["Open", "InProgress", "Resolved", "Reopened", "Closed"]
    events = [(f"t{rng.randrange(40)}", f"e{i:04d}", rng.choice(states), rng.choice([1, 2, None]),
               START + dt.timedelta(seconds=rng.choice([0, 1, 3599, 3600]) + 3600 * rng.randrange(60)))
              for i in range(300)]
    hours = [START + dt.timedelta(hours=h) for h in range(1, 70, 3)]
    expected = {}
    for hour in hours:
        known = {}
        for e in sorted((e for e in events if e[4] <= hour), key=lambda e: (e[4], e[1])):
            known.setdefault(e[0], []).append(e)
        for ticket in known.values():
            if ticket[-1][2] not in ("Resolved", "Closed"):
                n, again, first = expected.get((hour, ticket[-1][3]), (0, 0, hour))
                expected[hour, ticket[-1][3]] = (n + 1, again + any(e[2] == "Reopened" for e in ticket),
                                                 min(first, ticket[0][4]))
    got = open_tickets(
        spark.createDataFrame(events, "ticket_id string, event_id string, new_status string, team_id int, "
                                      "event_time timestamp_ntz"),
        spark.createDataFrame([(h,) for h in hours], "hour_end timestamp_ntz")).collect()
    assert {(r["hour_end"], r["team_id"]): (r["open_tickets"], r["reopened_tickets"], r["oldest"])
            for r in got} == expected
