"""Teams in hierarchies of any depth, with circles and missing superiors."""

from decimal import Decimal

from snapmart.plans.teams import team_totals


def test_teams_follow_every_chain_and_circle(spark):
    superiors = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 1, 7: 99, 10: 11, 11: 12, 12: 13, 13: 14, 14: 10, 15: 12, 16: 15, 20: 20, 21: 20}
    staff = spark.createDataFrame(list(superiors.items()), "employee_number long, reports_to long")
    sales = spark.createDataFrame([(i, Decimal(i)) for i in superiors if i != 6], "employee_number long, own_sales decimal(31,2)")
    want = {}
    for head in superiors:
        team, size = {head}, 0
        while len(team) > size:
            size = len(team)
            team |= {i for i, above in superiors.items() if above in team}
        want[head] = (len(team), head if head != 6 else 0, sum(i for i in team if i != 6))
    got = {r.employee_number: (r.team_size, r.own_sales, r.team_sales) for r in team_totals(spark, staff, sales).collect()}
    assert got == want
    assert want[10][0] == 7 and want[1][0] == 6
    assert team_totals(spark, staff.limit(0), sales).count() == 0
