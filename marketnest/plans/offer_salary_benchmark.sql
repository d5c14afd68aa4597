-- Exact salary quartiles of all offers by market, role of the job and currency.
SELECT o.market_id, j.primary_role_id, o.currency, count(*) AS offers, quantile_cont(o.salary::DOUBLE, 0.25) AS salary_p25,
       quantile_cont(o.salary::DOUBLE, 0.5) AS salary_median, quantile_cont(o.salary::DOUBLE, 0.75) AS salary_p75
FROM offers o LEFT JOIN jobs j ON j.id = o.job_id
WHERE o.salary IS NOT NULL
GROUP BY ALL
