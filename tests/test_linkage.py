"""Linking customers registered twice: precision and recall on planted misspellings."""

from __future__ import annotations

import random

from tillroll.plans.linkage import compared_pairs, link_customers, random_pairs, registrations
from tillroll.sources.tables import SCHEMAS

SYLLABLES = "bel dun fen kar lo mi nax or pa quen ris sel tor ul va wen zor".split()


def made_up_customers(draw, n):
    """Invented people; every fifth address is shared by the next person, as in a household."""
    word = lambda k: "".join(draw.choice(SYLLABLES) for _ in range(k)).capitalize()
    people = []
    for k in range(n):
        at = people[-1][3:] if k % 5 == 1 else (f"{draw.randrange(1, 9999)} {word(2)} St", "Town", f"{draw.randrange(10000, 99999)}", "Ohio", f"{draw.randrange(200, 999)} 555 {draw.randrange(10000):04d}")
        people.append((k, f"{word(2)} {word(3)}", f"{draw.randrange(1, 13)}/{draw.randrange(1, 29)}/{draw.randrange(1940, 2000)}", *at))
    return people


def misspelt(draw, name):
    at = draw.randrange(1, len(name) - 1)
    return draw.choice([name[:at] + name[at + 1 :], name[:at] + "x" + name[at + 1 :], name[:at] + name[at + 1] + name[at] + name[at + 2 :], f" {name.upper()} "])


def test_planted_registrations_are_found(spark):
    draw = random.Random(8)
    people = made_up_customers(draw, 1500)
    again = []
    for k, p in enumerate(draw.sample(people, 150)):
        moved = ("1 New Rd", "Other", f"{draw.randrange(10000, 99999)}", "Iowa", None) if k % 2 else p[3:]
        again.append((10_000 + p[0], misspelt(draw, p[1]), p[2] if k % 7 or k % 2 else None, *moved))
    odd = [(None, "Nobody", None, None, None, None, None, None), (20_000, None, "1/1/1980", None, None, None, None, None), (20_001, "", "1/1/1980", None, None, None, None, None)]
    found = {(r.customer_id, r.other_id) for r in link_customers(spark.createDataFrame(people + again + again[:9] + odd, SCHEMAS["customers"])).collect()}
    planted = {(r[0] - 10_000, r[0]) for r in again}
    assert len(found & planted) / len(planted) >= 0.95
    assert len(found & planted) / len(found) >= 0.95


def test_no_customers(spark):
    assert link_customers(spark.createDataFrame([], SCHEMAS["customers"])).count() == 0


def test_compared_rows_are_not_gathered_at_the_driver(spark):
    rows = registrations(spark.createDataFrame(made_up_customers(random.Random(2), 50), SCHEMAS["customers"]))
    for pairs in (compared_pairs(rows), random_pairs(rows, 50)):
        assert "BroadcastExchange" not in pairs._jdf.queryExecution().executedPlan().toString()
