SELECT band, count(DISTINCT customer_key) AS customers, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       count(*) AS lines
FROM (
    SELECT *,
           CASE WHEN c_birthdate IS NULL THEN 'unknown'
                WHEN age >= 60 THEN '60 and over' WHEN age >= 50 THEN '50-59' WHEN age >= 40 THEN '40-49'
                WHEN age >= 30 THEN '30-39' WHEN age >= 20 THEN '20-29' ELSE 'under 20' END AS band
    FROM (
        SELECT *,
               year(DATE '2026-01-01') - year(c_birthdate)
               - CASE WHEN month(c_birthdate) > 1 OR (month(c_birthdate) = 1 AND day(c_birthdate) > 1)
                      THEN 1 ELSE 0 END AS age
        FROM g_reach))
GROUP BY band
