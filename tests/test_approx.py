"""Approximate reports stay within their stated error bounds."""

from __future__ import annotations

import bisect

from martkit.plans import build, web
from tests.compare import duck

ORDER_FACT = """
with stg_payments as (
    select * from (
        select id as payment_id, orderid as order_id, status, cast(amount as decimal(20,0)) * 0.01 as amount, created
        from payments
        qualify row_number() over (partition by id order by batched_at desc nulls last, amount desc nulls last,
                                   status desc nulls last) = 1
    ) where created > timestamp '1900-01-01 00:00:00'
),
paid as (select order_id, sum(case when status = 'success' then amount end) as amount from stg_payments group by 1)
select o.id, o.user_id, o.order_date, o.status, coalesce(p.amount, 0) as amount
from shop_orders o left join paid p on o.id = p.order_id
"""


def test_unique_customers_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.quarter: (r.total_orders, r.unique_customers_est)
           for r in build.approx_quarterly_unique_customers(spark, root).collect()}
    exact = duck(root).execute(f"""
        select cast(date_trunc('quarter', order_date) as date), count(*), count(distinct user_id)
        from ({ORDER_FACT}) where status = 'completed' and order_date is not null group by 1""").fetchall()
    assert len(got) == len(exact)
    for quarter, n, distinct in exact:
        est_n, est = got[quarter]
        assert est_n == n
        assert abs(est - distinct) <= 0.05 * distinct


def test_quantiles_within_one_percent_rank(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.order_year: r for r in build.approx_order_amount_quantiles(spark, root).collect()}
    amounts = duck(root).execute(f"""
        select year(order_date), list(cast(amount as double) order by amount)
        from ({ORDER_FACT}) where order_date > date '1900-01-01' group by 1""").fetchall()
    assert len(got) == len(amounts)
    for year, values in amounts:
        n = len(values)
        for q, est in ((0.25, got[year].p25), (0.5, got[year].p50), (0.75, got[year].p75), (0.99, got[year].p99)):
            lo, hi = bisect.bisect_left(values, est), bisect.bisect_right(values, est)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_landing_pages_cover_heavy_pairs(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {(r.url_host, r.url_path): r.n_views_est for r in web.approx_top_landing_urls(spark, root).collect()}
    parts = web.page_view_url_parts(spark, root)
    total = parts.count()
    exact = {(r.url_host, r.url_path): r["count"] for r in parts.groupBy("url_host", "url_path").count().collect()}
    ranked = sorted(exact.items(), key=lambda kv: -kv[1])
    assert len(got) >= min(20, len(exact))
    assert all(pair in got for pair, n in ranked[:20] if n > ranked[min(19, len(ranked) - 1)][1])
    for pair, n in exact.items():
        if n > 0.01 * total:
            assert pair in got
    for pair, est in got.items():
        assert abs(est - exact[pair]) <= 0.01 * total
