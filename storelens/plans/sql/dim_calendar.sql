-- One row per day from 2020-01-01 to 2030-12-31; ISO weeks, Sunday is day 1.
SELECT
    CAST(d AS DATE) AS date,
    CAST(year(d) AS INTEGER) AS year,
    CAST(quarter(d) AS INTEGER) AS quarter,
    CAST(month(d) AS INTEGER) AS month,
    monthname(d) AS month_name,
    strftime(d, '%b') AS month_short_name,
    CAST(weekofyear(d) AS INTEGER) AS week_of_year,
    CAST(dayofmonth(d) AS INTEGER) AS day_of_month,
    CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
    dayname(d) AS day_of_week_name,
    strftime(d, '%a') AS day_of_week_short_name,
    CAST(dayofyear(d) AS INTEGER) AS day_of_year,
    dayofweek(d) IN (0, 6) AS is_weekend,
    dayofweek(d) NOT IN (0, 6) AS is_weekday,
    CAST(year(d) AS VARCHAR) || '-Q' || CAST(quarter(d) AS VARCHAR) AS year_quarter,
    strftime(d, '%Y-%m') AS year_month,
    last_day(CAST(d AS DATE)) AS last_day_of_month,
    CAST(d AS DATE) = last_day(CAST(d AS DATE)) AS is_last_day_of_month,
    CAST(d AS DATE) = CAST(date_trunc('month', d) AS DATE) AS is_first_day_of_month
FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2031-01-01', INTERVAL 1 DAY) t(d)
