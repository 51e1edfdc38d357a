WITH v AS (SELECT INCOME AS x FROM bank_customers WHERE GENDER = 'F' AND INCOME IS NOT NULL),
s AS (SELECT count(x) AS n, min(x) AS lo, max(x) AS hi,
             quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr, stddev_samp(x) AS sd FROM v),
r AS (SELECT *, hi - lo AS rng,
             3.49 * sd / pow(n, 1.0 / 3) AS scott_w, 2 * iqr / pow(n, 1.0 / 3) AS fd_w FROM s)
SELECT n, lo AS min_value, hi AS max_value, rng AS value_range, iqr, sd AS std_value,
       CASE WHEN n > 0 THEN CAST(ceil(log2(n) + 1) AS BIGINT) END AS sturges,
       CAST(ceil(sqrt(n)) AS BIGINT) AS sqrt_bins,
       CASE WHEN n > 0 THEN CASE WHEN scott_w IS NULL OR scott_w = 0 THEN 0
                                 ELSE CAST(ceil(rng / scott_w) AS BIGINT) END END AS scott_bins,
       CASE WHEN n > 0 THEN CASE WHEN fd_w IS NULL OR fd_w = 0 THEN 0
                                 ELSE CAST(ceil(rng / fd_w) AS BIGINT) END END AS fd_bins,
       CASE WHEN fd_w > 0 AND ceil(rng / fd_w) > 0 THEN CAST(ceil(rng / fd_w) AS BIGINT)
            WHEN n > 0 THEN CAST(ceil(log2(n) + 1) AS BIGINT) ELSE 30 END AS chosen_bins
FROM r
