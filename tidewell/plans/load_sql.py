"""DuckDB reference queries for the electric load jobs."""

DELIVERED_DAILY_MEANS = r"""
SELECT zone_id, day, count(load_mw) AS n_readings, avg(load_mw) AS mean_mw, max(delivered_on) AS last_delivered_on
FROM (
    SELECT zone_id, try_strptime(read_at, '%Y-%m-%d %H:%M:%S')::DATE AS day, delivered_on,
           CASE WHEN NOT isnan(load_mw) THEN load_mw END AS load_mw
    FROM load_readings
    WHERE regexp_full_match(read_at, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
)
WHERE year(day) >= 1 GROUP BY ALL
"""

DAILY_MEANS = f"SELECT * EXCLUDE (last_delivered_on) FROM ({DELIVERED_DAILY_MEANS})"

WEEKLY_MEANS = f"""
WITH days AS (SELECT *, date_trunc('week', day)::DATE + 6 AS week_end FROM ({DAILY_MEANS})),
calendar AS (
    SELECT zone_id, unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM days GROUP BY zone_id
)
SELECT zone_id, week_end, count(mean_mw)::INT AS n_days, avg(mean_mw) AS mean_mw
FROM calendar LEFT JOIN days USING (zone_id, week_end) GROUP BY ALL
"""

OBSERVED_WEEKS = f"SELECT * FROM ({WEEKLY_MEANS}) WHERE n_days > 0"

_SERIES = f"""
SELECT zone_id, week_end, mean_mw AS y, row_number() OVER (PARTITION BY zone_id ORDER BY week_end) - 1 AS i,
       count(*) OVER (PARTITION BY zone_id) AS n
FROM ({OBSERVED_WEEKS})
"""

SEASONAL_DECOMPOSITION = f"""
WITH series AS (FROM ({_SERIES}) WHERE n >= 104),
trends AS (
    SELECT a.zone_id, a.week_end, a.y, a.i % 52 AS phase,
           CASE WHEN count(*) = 53 THEN sum(b.y / if(abs(a.i - b.i) = 26, 104, 52)) END AS trend
    FROM series a JOIN series b ON a.zone_id = b.zone_id AND abs(a.i - b.i) <= 26 GROUP BY ALL
),
phases AS (
    SELECT zone_id, phase, avg(y - trend) AS mean, avg(avg(y - trend)) OVER (PARTITION BY zone_id) AS centre
    FROM trends GROUP BY zone_id, phase
)
SELECT zone_id, week_end, y AS observed, trend, if(abs(mean - centre) < 1e-6, 0, mean - centre) AS seasonal,
       if(abs(y - trend - mean + centre) < 1e-6, 0, y - trend - mean + centre) AS residual
FROM trends JOIN phases USING (zone_id, phase)
"""

RESIDUAL_DIAGNOSTICS = f"""
WITH centred AS (
    SELECT zone_id, residual, residual - avg(residual) OVER (PARTITION BY zone_id) AS x,
           row_number() OVER (PARTITION BY zone_id ORDER BY week_end) AS i
    FROM ({SEASONAL_DECOMPOSITION}) WHERE residual IS NOT NULL
),
moments AS (
    SELECT zone_id, count(*)::INT AS n, avg(x ^ 2) AS m2, avg(x ^ 3) / m2 ^ 1.5 AS skewness,
           avg(x ^ 4) / m2 ^ 2 AS kurtosis, quantile_cont(residual, [0.25, 0.5, 0.75]) AS q
    FROM centred GROUP BY zone_id HAVING min(residual) < max(residual)
),
products AS (
    SELECT a.zone_id, a.i - b.i AS k, sum(a.x * b.x) AS total
    FROM centred a JOIN centred b ON a.zone_id = b.zone_id AND a.i - b.i BETWEEN 1 AND 10 GROUP BY ALL
)
SELECT zone_id, n, sqrt(m2) AS deviation, skewness, kurtosis,
       n / 6 * (skewness ^ 2 + (kurtosis - 3) ^ 2 / 4) AS jarque_bera,
       sum(n * (n + 2) * (total / (n * m2)) ^ 2 / (n - k)) AS ljung_box, q[1] AS q25, q[2] AS q50, q[3] AS q75
FROM moments JOIN products USING (zone_id) GROUP BY ALL
"""

BASELINE_BACKTEST = f"""
WITH series AS (SELECT *, 4 * n // 5 AS n_train FROM ({_SERIES}) WHERE n >= 65),
errors AS (
    SELECT a.zone_id, a.n_train::INT AS n_train, a.y, a.y - b.y AS e
    FROM series a JOIN series b ON a.zone_id = b.zone_id AND b.i = a.n_train - 52 + (a.i - a.n_train) % 52
    WHERE a.i >= a.n_train
)
SELECT zone_id, n_train, count(*)::INT AS n_test, avg(abs(e)) AS mae,
       CASE WHEN bool_and(y <> 0) THEN 100 * avg(abs(e / nullif(y, 0))) END AS mape,
       sqrt(sum(e * e) / count(*)) AS rmse, sqrt(sum(e * e) / (count(*) - 1)) AS rse,
       CASE WHEN min(y) < max(y) THEN 1 - sum(e * e) / (count(*) * var_pop(y)) END AS r2
FROM errors GROUP BY ALL
"""

READING_SERIES = r"""
SELECT zone_id, try_strptime(read_at, '%Y-%m-%d %H:%M:%S') AS read_time,
       if(min(load_mw) = max(load_mw), min(load_mw), avg(load_mw)) AS mean_mw
FROM load_readings
WHERE regexp_full_match(read_at, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') AND NOT isnan(load_mw)
GROUP BY zone_id, read_time HAVING year(read_time) >= 1
"""

READING_AUTOCORRELATIONS = f"""
WITH changes AS (
    SELECT zone_id, row_number() OVER in_order AS i, mean_mw - lag(mean_mw) OVER in_order AS change
    FROM ({READING_SERIES}) WINDOW in_order AS (PARTITION BY zone_id ORDER BY read_time) QUALIFY i > 1
), centred AS (
    SELECT zone_id, i, change - avg(change) OVER zone AS x, count(*) OVER zone * var_pop(change) OVER zone AS squares
    FROM changes WINDOW zone AS (PARTITION BY zone_id)
    QUALIFY count(*) OVER zone > 40 AND min(change) OVER zone < max(change) OVER zone
), shifted AS (
    SELECT zone_id, lag::INT AS lag, i + lag AS i, x AS earlier FROM centred, range(1, 21) lags(lag)
)
SELECT zone_id, lag, sum(x * earlier / squares) AS acf FROM centred JOIN shifted USING (zone_id, i) GROUP BY ALL
"""
