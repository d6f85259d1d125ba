"""Budget alerts, trace summaries, portfolio sums and stated figures against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import telemetry
from ledgerline.operators.alerts import budget_alerts
from ledgerline.operators.grounding import insight_grounding, stated_figures
from ledgerline.plans import jobs
from ledgerline.sources import Ledger
from tests.builders import account, budget, frame, golden, txn


def plain_alerts(src: dict) -> set[tuple]:
    owner = {a.account_id: a.user_id for a in src["accounts"].collect()}
    parents = {c.category_id: c.parent_category_id or c.category_id for c in src["categories"].where("kind = 'expense'").collect()}
    spent = defaultdict(list)
    for t in {t.transaction_id: t for t in src["transactions"].collect()}.values():
        if t.direction.strip().lower() == "debit" and t.account_id in owner and t.category_id in parents:
            spent[owner[t.account_id], parents[t.category_id], t.txn_ts.date().replace(day=1)].append((t.txn_ts, t.transaction_id, t.amount))
    found = set()
    for b in src["budgets"].collect():
        total, near, over = Decimal(0), None, (None, None)
        for when, key, amount in sorted(spent[b.user_id, b.category_id, b.period_month]):
            total += amount
            if near is None and (total > b.limit_amount or total >= b.limit_amount * Decimal("0.9")):
                near = when
            if over[0] is None and total > b.limit_amount:
                over = (when, key)
        if near is not None:
            found.add((b.budget_id, b.user_id, b.category_id, b.period_month, b.limit_amount, near, *over))
    return found


def test_budget_alerts_equal_a_plain_loop(spark, odd):
    src = Ledger(spark, odd)
    expected = plain_alerts({t: src.table(t) for t in ("accounts", "categories", "transactions", "budgets")})
    assert len(expected) > 100
    assert {tuple(r) for r in jobs.budget_alerts(spark, odd).collect()} == expected


def test_alerts_with_ties_refunds_and_repeats(spark):
    src = golden(spark)
    rows = [txn(102, 11, "2026-05-03 10:00:00", "60.00", "debit", 201), txn(101, 11, "2026-05-03 10:00:00", "35.00", "debit", 201)]
    rows += [txn(103, 11, "2026-05-03 11:00:00", "-50.00", "debit", 201), txn(104, 11, "2026-05-09 11:00:00", "60.00", "debit", 2)] * 2
    src |= {"transactions": frame(spark, "transactions", rows), "accounts": frame(spark, "accounts", [account(11, 1)])}
    src["budgets"] = frame(spark, "budgets", [budget(i, 1, 2, "2026-05-01", limit) for i, limit in enumerate(["94.00", "95.00", "100.00", "105.00", "110.00", "200.00"])])
    found = {tuple(r) for r in budget_alerts(src["budgets"], src["transactions"], src["accounts"], src["categories"]).collect()}
    assert found == plain_alerts(src)
    assert {r[0]: r[-1] for r in found} == {0: 102, 1: 104, 2: 104, 3: None, 4: None}


def plain_traces(rows) -> dict:
    traces = defaultdict(list)
    for r in {r.span_id: r for r in rows}.values():
        traces[r.trace_id].append(r)
    found = {}
    for key, spans in traces.items():
        start = min(r.ts for r in spans)
        ends = [(r.ts - start) / dt.timedelta(milliseconds=1) + max(r.duration_ms, 0) for r in spans]
        failed = [r.service_name for r in spans if r.status_code == "STATUS_CODE_ERROR"]
        found[key] = (start, round(max(ends), 3), len(spans), sorted({r.service_name for r in spans}), len(failed), sorted(set(failed)))
    return found


def as_traces(df) -> dict:
    return {r.trace_id: (r.started_at, round(r.duration_ms, 3), r.span_count, r.services, r.error_count, r.failed_services) for r in df.collect()}


def test_traces_equal_plain_python_in_any_split(spark, odd):
    spans = Ledger(spark, odd).spans
    expected = plain_traces(spans.collect())
    assert as_traces(jobs.trace_summary(spark, odd)) == expected
    late = F.pmod(F.xxhash64("span_id"), F.lit(3)) == 0
    early = telemetry.trace_summary(spans.where(~late))
    assert as_traces(telemetry.add_late_spans(early, spans.where(~late), spans.where(late))) == expected


def test_portfolio_sums_equal_plain_python(spark, odd):
    src = Ledger(spark, odd)
    owner = {a.account_id: a.user_id for a in src.accounts.collect()}
    sums, whole = defaultdict(lambda: [Decimal(0), Decimal(0)]), defaultdict(Decimal)
    for h in src.holdings.collect():
        if h.account_id in owner:
            key = (owner[h.account_id], h.as_of_date, h.asset_class)
            sums[key][0] += h.market_value
            sums[key][1] += h.cost_basis
            whole[key[:2]] += h.market_value

    def pct(part, of):
        return None if not of else (part * 100 / of).quantize(Decimal("0.1"), "ROUND_HALF_UP")

    expected = {(*k, m, c, m - c, pct(m - c, c), pct(m, whole[k[:2]])) for k, (m, c) in sums.items()}
    assert {tuple(r) for r in jobs.portfolio_performance(spark, odd).collect()} == expected


def test_figures_are_found_in_text(spark):
    # Made-up insight text.
    text = "In 2026 you spent $1,234.50 in 3 shops, about 1.2k or 45% of income; 17 visits, 950 points, 12.5 %."
    (row,) = spark.createDataFrame([(text,)], "t string").select(stated_figures(F.col("t")).alias("f")).collect()
    assert [(f.said, float(f.value), f.is_percent) for f in row.f] == [
        ("$1,234.50", 1234.5, False), ("1.2k", 1200.0, False), ("45%", 45.0, True), ("950", 950.0, False), ("12.5 %", 12.5, True)
    ]


def test_only_invented_figures_are_reported(spark, sf0001):
    context = jobs.user_context(spark, sf0001).where("last_month_spend > 100 and last_month_income > 0")
    c = context.orderBy("user_id").first()
    share = round(float(c.last_month_spend) * 100 / float(c.last_month_income), 1)
    rounded = f"{int(round(c.last_month_spend, -1)):,}"
    # Made-up insight texts: the first three state true figures, the others invented ones.
    bodies = [f"You spent ${c.last_month_spend:,}.", f"Spend was about ${rounded}, {share}% of income.", "Nothing to report in 2026 for 3 budgets."]
    bodies += [f"You spent ${c.last_month_spend * 3:,} this month.", f"Spend was ${c.last_month_spend:,}, {share + 31.7:.1f}% of income."]
    rows = [(i, c.user_id, "monthly", c.latest_month, "Made up", body, "stub", dt.datetime(2026, 7, 1)) for i, body in enumerate(bodies)]
    found = {r.insight_id: r.unsupported for r in insight_grounding(frame(spark, "insights", rows), context).collect()}
    assert found == {3: [f"${c.last_month_spend * 3:,}"], 4: [f"{share + 31.7:.1f}%"]}
