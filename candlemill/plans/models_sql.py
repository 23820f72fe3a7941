"""DuckDB reference SQL for the queries in :mod:`candlemill.plans.models` that have a uniquely defined result."""

from candlemill.plans.common_sql import RETURNS
from candlemill.plans.defaults import CUTOFF_DAY

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE {RETURNS},
members AS (
    SELECT ticker, sqrt(sum(daily_return * daily_return)) AS norm FROM daily_moves
    GROUP BY ticker HAVING count(*) >= 30 AND norm > 0),
weights AS (SELECT ticker, bar_date, daily_return / norm AS weight FROM daily_moves JOIN members USING (ticker)),
linked AS MATERIALIZED (
    SELECT a.ticker, b.ticker AS partner FROM weights a JOIN weights b USING (bar_date)
    WHERE a.ticker <> b.ticker GROUP BY 1, 2 HAVING round(sum(a.weight * b.weight), 9) >= 0.8),
reach AS (
    SELECT ticker, ticker AS reached FROM members
    UNION
    SELECT reach.ticker, partner FROM reach JOIN linked ON linked.ticker = reached)
SELECT ticker, min(reached) AS group_ticker, count(*) AS group_size,
       (SELECT count(*) FROM linked WHERE linked.ticker = reach.ticker) AS links
FROM reach GROUP BY ticker"""

RETURN_AUTOREGRESSION = f"""
WITH {RETURNS},
pairs AS (
    SELECT ticker, bar_date, lag(daily_return) OVER (PARTITION BY ticker ORDER BY bar_date) AS x, daily_return AS y,
           bar_date >= DATE '{CUTOFF_DAY}' AS held_out
    FROM daily_moves QUALIFY x IS NOT NULL),
fits AS (
    SELECT ticker, count(*) AS train_pairs, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM pairs WHERE NOT held_out GROUP BY ticker HAVING count(*) >= 20 AND min(x) < max(x))
SELECT ticker, train_pairs, count(*) FILTER (held_out) AS test_pairs, intercept, slope,
       sqrt(avg(pow(y - intercept - slope * x, 2)) FILTER (held_out)) AS test_rmse,
       intercept + slope * arg_max(y, bar_date) AS next_return
FROM fits JOIN pairs USING (ticker) GROUP BY ticker, train_pairs, intercept, slope"""
