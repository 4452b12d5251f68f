"""Reports over months agree with plain versions that go day by day or row by row, on stored and odd tables."""

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from billbook import jobs
from billbook.operators import earnings, timeline
from tests.conftest import data_root

AS_OF = dt.datetime(2024, 1, 31, 12)
TODAY = AS_OF.date()
CENT = Decimal("0.01")


def month(day):
    return f"{day:%Y-%m}"


def following(text):
    year, number = map(int, text.split("-"))
    return f"{year + number // 12}-{number % 12 + 1:02d}"


def months(first, last):
    found = []
    while first <= last:
        found.append(first)
        first = following(first)
    return found


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(params=["sf0.001", "odd"])
def t(spark, request):
    return jobs.tables_for(spark, os.path.join(data_root(), request.param))


def logged(t, until=AS_OF):
    """Log rows by subscription, in order, each id once."""
    found = defaultdict(list)
    for r in {r.id: r for r in t.subscription_history.collect() if r.created_at and r.created_at <= until}.values():
        found[r.subscription_id].append((r.created_at, r.id, r.action, r.new_status, r.new_plan_id))
    return {k: sorted(v) for k, v in found.items()}


def state_before(log, moment):
    status = plan = None
    for at, _, _, new_status, new_plan in log:
        if at < moment:
            status, plan = new_status or status, new_plan or plan
    return status, plan


def month_starts(log):
    first = min(month(r[0][0]) for r in log.values())
    return [dt.datetime(*map(int, m.split("-")), 1) for m in months(first, following(month(TODAY)))]


def test_recurring_revenue_equals_states_at_month_starts(t):
    plans = {p.id: p for p in t.plans.collect()}

    def mrr(state):
        status, plan = state
        if status not in ("active", "trial") or plan not in plans:
            return Decimal(0)
        cycle, price = plans[plan].billing_cycle, plans[plan].price
        return {"monthly": price, "yearly": (price / 12).quantize(CENT, ROUND_HALF_UP)}.get(cycle, Decimal(0))

    log = logged(t)
    starts = month_starts(log)
    expected = []
    for start, end in zip(starts, starts[1:]):
        new = up = down = lost = opening = Decimal(0)
        for history in log.values():
            before, after = mrr(state_before(history, start)), mrr(state_before(history, end))
            opening += before
            if before == 0:
                new += after
            elif after == 0:
                lost += before
            else:
                up, down = up + max(after - before, 0), down + max(before - after, 0)
        expected.append((month(start), opening, new, up, down, lost, opening + new + up - down - lost))
    found = rows(timeline.mrr_movements(t, AS_OF))
    assert found == expected
    assert [r[6] for r in found[:-1]] == [r[1] for r in found[1:]]


def test_churn_rates_equal_states_at_month_starts(t):
    names = {p.id: p.name for p in t.plans.collect()}
    log = logged(t)
    starts = month_starts(log)
    expected = []
    for start, end in zip(starts, starts[1:]):
        live, ended = Counter(), Counter()
        for history in log.values():
            status, plan = state_before(history, start)
            if status in ("active", "trial"):
                live[plan] += 1
                ended[plan] += any(start <= at < end and action in ("cancelled", "expired") for at, _, action, *_ in history)
        expected += [(month(start), p, names.get(p), n, ended[p], ended[p] / n) for p, n in live.items()]
    assert rows(timeline.churn_rate_by_plan(t, AS_OF)) == sorted(expected, key=repr)


def test_timeline_equals_a_walk_through_the_log(t):
    expected = []
    for subscription, history in logged(t, dt.datetime.max).items():
        periods, state = [], (None, None)
        for k, (at, _, _, status, plan) in enumerate(history):
            state = (status or state[0], plan or state[1])
            if k + 1 == len(history) or history[k + 1][0] != at:
                if not periods or periods[-1][1] != state:
                    periods.append((at, state))
        ends = [at for at, _ in periods[1:]] + [None]
        expected += [(subscription, at, end, *state) for (at, state), end in zip(periods, ends)]
    assert rows(timeline.subscription_timeline(t)) == sorted(expected, key=repr)


def test_revenue_is_earned_day_by_day(t):
    collected, earned, firsts = Counter(), Counter(), []
    last = month(TODAY)
    for r in t.invoices.where("status = 'paid'").collect():
        paid = r.paid_at.date() if r.paid_at else r.due_date
        start, end = r.period_start, r.period_end
        if start is None or end is None or end <= start:
            start, end = paid, paid + dt.timedelta(1)
        collected[month(paid)] += r.total
        firsts += [month(paid), month(start)]
        before = Decimal(0)
        for m in months(month(start), min(last, month(end - dt.timedelta(1)))):
            until = dt.date(*map(int, following(m).split("-")), 1)
            share = (r.total * min((until - start).days, (end - start).days) / (end - start).days).quantize(CENT, ROUND_HALF_UP)
            earned[m] += share - before
            before = share
        if month(end - dt.timedelta(1)) <= last:
            assert before == r.total
    expected, deferred = [], Decimal(0)
    for m in months(min(firsts), last):
        deferred += collected[m] - earned[m]
        expected.append((m, collected[m], earned[m], deferred))
    assert rows(earnings.revenue_recognition(t, AS_OF)) == expected


def test_shares_of_a_cent_go_to_some_month(spark, t):
    """Invoices made up for the test: odd amounts over unequal months, negative ones, and a period of a century."""
    day = dt.date
    made = [
        (Decimal("0.01"), day(2023, 11, 20), day(2024, 1, 10)), (Decimal("-100.01"), day(2023, 11, 1), day(2024, 2, 1)),
        (Decimal("99999999.99"), day(2023, 12, 31), day(2123, 12, 31)), (Decimal("5.00"), day(2024, 1, 5), day(2024, 1, 5)),
    ]
    schema = "total decimal(10,2), period_start date, period_end date, status string, paid_at timestamp, due_date date"
    invoices = spark.createDataFrame([(*m, "paid", None, day(2023, 10, 3)) for m in made], schema)
    found = rows(earnings.revenue_recognition(t.replace(invoices=invoices), AS_OF))
    assert [r[0] for r in found] == ["2023-10", "2023-11", "2023-12", "2024-01"]
    century = (day(2123, 12, 31) - day(2023, 12, 31)).days
    of_century = (Decimal("99999999.99") * 32 / century).quantize(CENT, ROUND_HALF_UP)
    january_first = (Decimal("-100.01") * 61 / 92).quantize(CENT, ROUND_HALF_UP)
    assert sum(r[2] for r in found) == Decimal("0.01") + Decimal("-100.01") + of_century + 5
    assert found[1][2] == (Decimal("-100.01") * 30 / 92).quantize(CENT, ROUND_HALF_UP) + Decimal("0.00")
    assert found[1][2] + found[2][2] == january_first + Decimal("0.01") + (Decimal("99999999.99") / century).quantize(CENT, ROUND_HALF_UP)


def test_cohorts_equal_payments_counted_one_by_one(t):
    paid = [r for r in t.invoices.where("status = 'paid' and total > 0").collect() if r.paid_at and r.paid_at <= AS_OF]
    cohort = {}
    for r in sorted(paid, key=lambda r: r.paid_at):
        cohort.setdefault(r.user_id, month(r.paid_at))
    expected = []
    for first, size in Counter(cohort.values()).items():
        so_far = Decimal(0)
        for k, m in enumerate(months(first, month(TODAY))):
            now = [r for r in paid if month(r.paid_at) == m and cohort[r.user_id] == first]
            revenue = sum((r.total for r in now), Decimal(0))
            so_far += revenue
            each = (so_far / size).quantize(CENT, ROUND_HALF_UP)
            expected.append((first, k, size, len({r.user_id for r in now}), revenue, so_far, each))
    assert rows(earnings.cohort_revenue(t, AS_OF)) == sorted(expected, key=repr)


def test_statements_carry_balances_over_quiet_months(t):
    billed, paid = defaultdict(Counter), defaultdict(Counter)
    for r in t.invoices.where("status in ('sent', 'overdue', 'paid')").collect():
        day = r.created_at.date() if r.created_at else r.due_date
        if day <= TODAY:
            billed[r.user_id][month(day)] += r.total
        if r.status == "paid":
            day = r.paid_at.date() if r.paid_at else day
            if day <= TODAY:
                paid[r.user_id][month(day)] += r.total
    expected = []
    for user in {*billed, *paid}:
        balance = Decimal(0)
        active = {*billed[user], *paid[user]}
        for m in months(min(active), month(TODAY)):
            if balance or m in active:
                after = balance + billed[user][m] - paid[user][m]
                expected.append((user, m, balance, Decimal(billed[user][m]), Decimal(paid[user][m]), after))
                balance = after
    assert [tuple(map(str, r[:2])) + r[2:] for r in rows(earnings.account_statements(t, AS_OF))] == sorted(
        expected, key=lambda r: repr((r[0], r[1]))
    )


def plain_gaps(subscriptions, invoices):
    covered = defaultdict(set)
    for r in invoices:
        if r.status != "cancelled" and r.period_start and r.period_end and r.subscription_id:
            end = min(r.period_end, TODAY)
            covered[r.subscription_id] |= {r.period_start + dt.timedelta(k) for k in range((end - r.period_start).days)}
    found = []
    for s in subscriptions:
        begin = s.started_at.date() if s.started_at else s.current_period_start
        end = TODAY
        if s.status in ("cancelled", "expired", "suspended"):
            at = s[f"{s.status}_at"]
            end = min(TODAY, at.date() if at else s.current_period_end)
        start = None
        for k in range((end - begin).days + 1):
            day = begin + dt.timedelta(k)
            free = day < end and day not in covered[s.id]
            if free and start is None:
                start = day
            if not free and start is not None:
                found.append((s.id, s.user_id, start, day, (day - start).days))
                start = None
    return sorted(found, key=repr)


def test_gaps_in_billing_equal_those_found_day_by_day(t):
    assert rows(earnings.unbilled_service(t, AS_OF)) == plain_gaps(t.subscriptions.collect(), t.invoices.collect())


def test_overlapping_and_touching_invoices_leave_only_true_gaps(spark, t):
    """Periods made up for the test: nested, overlapping, touching, outside of the service, without dates, cancelled."""
    periods = [(1, 5), (2, 3), (4, 8), (8, 10), (12, 12), (12, 13), (-9, -5), (25, 60), (14, None), (None, 20)]

    def day(n):
        return None if n is None else dt.date(2024, 1, 1) + dt.timedelta(n)

    made = [("s", day(a), day(b), status) for (a, b), status in zip(periods, [None, "paid", *["sent"] * 8])]
    made += [("s", day(0), day(30), "cancelled"), (None, day(0), day(30), "paid")]
    invoices = spark.createDataFrame(made, "subscription_id string, period_start date, period_end date, status string")
    one = t.subscriptions.limit(1).selectExpr(
        "'s' as id", "'u' as user_id", "'active' as status", "timestamp'2024-01-01 10:00:00' as started_at",
        "current_period_start", "current_period_end", "cancelled_at", "expired_at", "suspended_at",
    )
    found = rows(earnings.unbilled_service(t.replace(subscriptions=one, invoices=invoices), AS_OF))
    assert [(r[2].day - 1, r[3].day - 1, r[4]) for r in found] == [(0, 1, 1), (10, 12, 2), (13, 25, 12)]
    assert found == plain_gaps(one.collect(), invoices.collect())


def test_forecast_equals_daily_renewals(t):
    plans, users = {p.id: p for p in t.plans.collect()}, {u.id for u in t.users.select("id").collect()}
    renewals, who = Counter(), defaultdict(set)
    for s in t.subscriptions.where("status = 'active' and auto_renew").collect():
        if s.user_id not in users or s.plan_id not in plans:
            continue
        ends, day = s.current_period_end, TODAY + dt.timedelta(1)
        while day <= dt.date(2025, 1, 31):
            if ends <= day:
                renewals[month(day), s.plan_id] += 1
                who[month(day), s.plan_id].add(s.id)
                cycle = {"monthly": 1, "yearly": 12}.get(plans[s.plan_id].billing_cycle, 0)
                first = ends.year * 12 + ends.month - 1 + cycle
                ends = dt.date(first // 12, first % 12 + 1, 1) + dt.timedelta(ends.day - 1)
            day += dt.timedelta(1)
    expected = []
    for (m, plan), n in renewals.items():
        price = plans[plan].price
        tax = Decimal(int(float(price) * 0.11 * 100 + 0.5)) / 100
        expected.append((m, plan, plans[plan].name, n, len(who[m, plan]), n * (price + tax)))
    assert rows(earnings.billing_forecast(t, AS_OF)) == sorted(expected, key=repr)


def test_tables_without_rows_give_empty_reports(t):
    none = t.replace(**{name: t.table(name).limit(0) for name in ("subscription_history", "invoices", "subscriptions", "users")})
    for report in (
        timeline.mrr_movements, timeline.churn_rate_by_plan, earnings.revenue_recognition, earnings.cohort_revenue,
        earnings.account_statements, earnings.unbilled_service, earnings.billing_forecast,
    ):
        assert report(none, AS_OF).collect() == []
    assert timeline.subscription_timeline(none).collect() == []
