-- Every holiday of every trading location, joined to all orders at most seven days away.
WITH applying AS (
    SELECT traders.locationid, celebrated_date AS holiday_date,
        coalesce(string_agg(DISTINCT holiday_name, '; ' ORDER BY holiday_name), '') AS holiday_names,
        coalesce(bool_or(is_public), false) AS is_public
    FROM (SELECT DISTINCT locationid FROM fact_orders) traders
    JOIN holidays h ON h.locationid IS NULL OR h.locationid = traders.locationid
    GROUP BY traders.locationid, celebrated_date
), marked AS (
    SELECT o.locationid, businessdate, ordertotal, holiday_date IS NULL AS ordinary
    FROM fact_orders o LEFT JOIN applying a ON a.locationid = o.locationid AND holiday_date = businessdate
)
SELECT locationid, holiday_date, holiday_names, is_public,
    count(*) FILTER (businessdate = holiday_date) AS order_count,
    coalesce(sum(ordertotal) FILTER (businessdate = holiday_date), 0)::decimal(22,3) AS sales_total,
    count(DISTINCT businessdate) FILTER (ordinary) AS ordinary_days,
    count(*) FILTER (ordinary) AS ordinary_orders,
    coalesce(sum(ordertotal) FILTER (ordinary), 0)::decimal(22,3) AS ordinary_sales,
    sales_total::double / (nullif(ordinary_sales, 0)::double / ordinary_days) AS sales_ratio
FROM applying JOIN marked USING (locationid)
WHERE abs(businessdate - holiday_date) <= 7
GROUP BY locationid, holiday_date, holiday_names, is_public
