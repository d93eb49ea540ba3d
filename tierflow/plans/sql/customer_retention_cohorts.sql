WITH active AS (
    SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month
    FROM g_reach
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
cohorts AS (
    SELECT customer_key, min(month) AS cohort_month FROM active GROUP BY customer_key)
SELECT c.cohort_month,
       CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS INTEGER)
           AS months_since,
       count(DISTINCT a.customer_key) AS active_customers
FROM active a JOIN cohorts c USING (customer_key)
GROUP BY 1, 2
