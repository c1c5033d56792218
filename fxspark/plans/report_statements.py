"""DuckDB statements that state what the reports over stored facts return."""

from fxspark.functions.decimals import sql_exact_div_round
from fxspark.operators.view import CHANGE_VIEW_CTE, DISTINCT_FACTS_CTE

MONTHLY_RATES_SQL = f"""
WITH {CHANGE_VIEW_CTE}, m AS (
    SELECT board_id, currency_code, CAST(date_trunc('month', rate_date) AS DATE) AS month, any_value(name_en) AS name_en,
           count(*) AS observations, arg_min(rate_per_unit, rate_date) AS first_rate,
           arg_max(rate_per_unit, rate_date) AS last_rate, min(rate_per_unit) AS low_rate,
           max(rate_per_unit) AS high_rate, sum(rate_per_unit) AS total
    FROM v GROUP BY ALL),
p AS (SELECT *, lag(last_rate) OVER (PARTITION BY board_id, currency_code ORDER BY month) AS previous FROM m)
SELECT board_id, currency_code, month, name_en, observations, first_rate, last_rate, low_rate, high_rate,
       {sql_exact_div_round("total", "observations", 6, 18)}, {sql_exact_div_round("(last_rate - previous) * 100", "previous", 4, 28)}
FROM p
"""
RATES_IN_FORCE_SQL = f"""
WITH {DISTINCT_FACTS_CTE},
b AS (SELECT board_id, max(rate_date) AS newest FROM f GROUP BY board_id),
s AS (SELECT board_id, currency_code, min(rate_date) AS oldest FROM f GROUP BY ALL),
d AS (SELECT s.board_id, s.currency_code, CAST(unnest(generate_series(oldest, newest, INTERVAL 1 DAY)) AS DATE) AS day
      FROM s JOIN b USING (board_id))
SELECT d.board_id, d.currency_code, d.day, f.rate_per_unit, f.rate_date, d.day - f.rate_date
FROM d ASOF JOIN f ON d.board_id = f.board_id AND d.currency_code = f.currency_code AND d.day >= f.rate_date
"""
PUBLISHED_DIFF_CHECK_SQL = f"""
WITH {DISTINCT_FACTS_CTE}, l AS (
    SELECT *, lag(rate_date) OVER w AS prev_date, lag(rate) OVER w AS prev_rate
    FROM f WINDOW w AS (PARTITION BY board_id, currency_code ORDER BY rate_date))
SELECT board_id, rate_date, currency_code, rate, diff, prev_date, prev_rate, rate - prev_rate
FROM l WHERE diff <> rate - prev_rate
"""
CROSS_RATES_SQL = f"""
WITH {DISTINCT_FACTS_CTE}
SELECT a.board_id, a.rate_date, a.currency_code, b.currency_code,
       CAST(a.rate_per_unit AS DOUBLE) / nullif(CAST(b.rate_per_unit AS DOUBLE), 0)
FROM f a JOIN f b ON a.board_id = b.board_id AND a.rate_date = b.rate_date AND a.currency_code <> b.currency_code
"""
BOARD_CONSENSUS_SQL = f"""
WITH {DISTINCT_FACTS_CTE}, p AS (
    SELECT f.board_id, f.rate_date, f.currency_code,
           CAST(f.rate_per_unit AS DOUBLE) / CAST(u.rate_per_unit AS DOUBLE) AS usd_price
    FROM f JOIN f u ON u.board_id = f.board_id AND u.rate_date = f.rate_date AND u.currency_code = 'USD'
    WHERE f.currency_code <> 'USD' AND u.rate_per_unit <> 0),
m AS (SELECT rate_date, currency_code, count(*) AS boards, median(usd_price) AS median_price FROM p GROUP BY ALL)
SELECT board_id, rate_date, currency_code, usd_price, boards, median_price,
       (usd_price - median_price) / nullif(median_price, 0) * 100
FROM p JOIN m USING (rate_date, currency_code)
"""
BOARD_PUBLICATION_COVERAGE_SQL = """
WITH d AS (
    SELECT board_id, opened_on, closed_on,
           CAST(unnest(generate_series(DATE '2023-01-01', DATE '2026-11-30', INTERVAL 1 DAY)) AS DATE) AS day
    FROM rate_boards),
t AS (SELECT board_id, day, EXISTS (SELECT 1 FROM rate_facts f WHERE f.board_id = d.board_id AND f.rate_date = d.day) AS stored
      FROM d WHERE isodow(day) < 6 AND opened_on <= day AND (closed_on IS NULL OR closed_on >= day)
      AND NOT EXISTS (SELECT 1 FROM board_holidays h WHERE h.board_id = d.board_id AND h.holiday = d.day))
SELECT board_id, CAST(date_trunc('month', day) AS DATE) AS month, count(*), count(*) FILTER (stored),
       count(*) FILTER (stored) / count(*)
FROM t GROUP BY ALL
"""
