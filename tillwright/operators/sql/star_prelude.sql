WITH
parsed AS (
    SELECT
        r.*,
        CASE WHEN regexp_full_match(r.quantity, '-?[0-9]+') THEN TRY_CAST(r.quantity AS INTEGER) END AS p_quantity,
        CASE WHEN regexp_full_match(r.price, '-?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(TRY_CAST(r.price AS DECIMAL(38, 2)) AS DECIMAL(10, 2)) END AS p_price,
        CASE WHEN regexp_full_match(r.invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(r.invoice_date, '%Y-%m-%d %H:%M:%S')
             WHEN regexp_full_match(r.invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
             THEN try_strptime(r.invoice_date, '%m/%d/%Y %H:%M') END AS p_time,
        (r.customer_id IS NULL OR rtrim(r.customer_id) = '') AS p_missing_customer
    FROM retail_lines r
),
flagged AS (
    SELECT *,
        p_missing_customer AS missing_customer,
        (p_price IS NULL OR p_price <= 0) AS bad_price,
        (p_quantity IS NULL) AS bad_quantity,
        (p_time IS NULL) AS bad_date
    FROM parsed
),
clean AS (
    SELECT
        substr(upper(rtrim(invoice)), 1, 10) AS invoice_no,
        substr(upper(rtrim(stock_code)), 1, 20) AS stock_code,
        substr(rtrim(description), 1, 255) AS description,
        p_quantity AS quantity,
        p_time AS invoice_date,
        p_price AS unit_price,
        substr(upper(rtrim(customer_id)), 1, 10) AS customer_id,
        substr(rtrim(country), 1, 50) AS country,
        CAST(p_quantity * p_price AS DECIMAL(21, 2)) AS line_total,
        CASE WHEN substr(upper(rtrim(invoice)), 1, 1) = 'C' THEN 1 ELSE 0 END AS is_cancellation,
        source_file
    FROM flagged
    WHERE NOT (missing_customer OR bad_price OR bad_quantity OR bad_date)
),
sales AS (
    SELECT * FROM clean WHERE is_cancellation = 0
),
dim_date AS (
    SELECT
        CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
        CAST(d AS DATE) AS full_date,
        CAST(dayofmonth(d) AS INTEGER) AS day_of_month,
        strftime(d, '%A') AS day_of_week,
        CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week_num,
        CAST((dayofyear(d) + dayofweek(date_trunc('year', d)) + 1 - 2) // 7 + 1 AS INTEGER) AS week_of_year,
        strftime(d, '%B') AS month_name,
        CAST(month(d) AS INTEGER) AS month_num,
        CAST(quarter(d) AS INTEGER) AS quarter,
        CAST(year(d) AS INTEGER) AS year,
        strftime(d, '%Y-%m') AS year_month,
        CAST(year(d) AS VARCHAR) || '-Q' || CAST(quarter(d) AS VARCHAR) AS year_quarter,
        dayofweek(d) IN (0, 6) AS is_weekend
    FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2009-01-01', DATE '2013-01-01', INTERVAL 1 DAY))
),
dim_customer AS (
    SELECT
        CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key,
        customer_id, first_purchase_date, last_purchase_date, country
    FROM (
        SELECT
            customer_id,
            min(invoice_date) AS first_purchase_date,
            max(invoice_date) AS last_purchase_date,
            first(country ORDER BY upper(country), country) FILTER (WHERE country IS NOT NULL) AS country
        FROM sales
        GROUP BY customer_id
    )
),
product_groups AS (
    SELECT stock_code, upper(description) AS description_key, count(*) AS lines,
           min(description) AS spelling, sum(unit_price) AS price_sum
    FROM sales
    WHERE description IS NOT NULL AND description <> ''
    GROUP BY stock_code, upper(description)
),
product_choice AS (
    SELECT *,
        row_number() OVER (PARTITION BY stock_code ORDER BY lines DESC, description_key) AS pick,
        count(*) OVER (PARTITION BY stock_code) AS variant_count,
        sum(lines) OVER (PARTITION BY stock_code) AS described_lines
    FROM product_groups
),
dim_product AS (
    SELECT
        CAST(row_number() OVER (ORDER BY stock_code NULLS FIRST) AS BIGINT) AS product_key,
        stock_code,
        spelling AS description,
        CAST(CAST((2 * CAST(price_sum * 100 AS HUGEINT) + lines) // (2 * lines) AS DECIMAL(38, 0)) / 100
             AS DECIMAL(10, 2)) AS avg_unit_price
    FROM product_choice
    WHERE pick = 1
),
dim_geography AS (
    SELECT
        CAST(row_number() OVER (ORDER BY g.country_key) AS BIGINT) AS geography_key,
        g.country,
        coalesce(r.region, 'Other') AS region,
        g.country_key
    FROM (
        SELECT upper(country) AS country_key, min(country) AS country
        FROM clean
        WHERE country IS NOT NULL AND country <> ''
        GROUP BY upper(country)
    ) g
    LEFT JOIN (
        SELECT upper(country) AS country_key, min(region) AS region
        FROM country_regions GROUP BY upper(country)
    ) r ON g.country_key = r.country_key
),
fact_sales AS (
    SELECT
        CAST(row_number() OVER (ORDER BY s.invoice_date NULLS FIRST, s.invoice_no NULLS FIRST,
             s.stock_code NULLS FIRST, s.description NULLS FIRST, s.quantity NULLS FIRST,
             s.unit_price NULLS FIRST, s.customer_id NULLS FIRST, s.country NULLS FIRST) AS BIGINT) AS sales_key,
        CAST(strftime(s.invoice_date, '%Y%m%d') AS INTEGER) AS date_key,
        c.customer_key,
        p.product_key,
        g.geography_key,
        s.invoice_no,
        s.quantity,
        s.unit_price,
        s.line_total,
        s.is_cancellation
    FROM sales s
    LEFT JOIN dim_customer c ON s.customer_id = c.customer_id
    LEFT JOIN dim_product p ON s.stock_code = p.stock_code
    LEFT JOIN dim_geography g ON upper(s.country) = g.country_key
),
fact_dated AS (
    SELECT f.*, d.year, d.month_num, d.year_month, d.year_quarter
    FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
),
rfm_base AS (
    SELECT
        f.customer_key,
        max(f.date_key) AS last_key,
        count(DISTINCT f.invoice_no) AS frequency,
        CAST(sum(f.line_total) AS DECIMAL(31, 2)) AS monetary
    FROM fact_sales f
    GROUP BY f.customer_key
),
rfm_measured AS (
    SELECT
        b.customer_key, c.customer_id, c.country,
        CAST(date_diff('day', strptime(CAST(b.last_key AS VARCHAR), '%Y%m%d'),
             strptime(CAST((SELECT max(last_key) FROM rfm_base) AS VARCHAR), '%Y%m%d')) AS INTEGER) AS recency_days,
        b.frequency, b.monetary
    FROM rfm_base b JOIN dim_customer c ON b.customer_key = c.customer_key
),
rfm_tiled AS (
    SELECT *,
        CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_key) AS INTEGER) AS r_score,
        CAST(ntile(5) OVER (ORDER BY frequency, customer_key) AS INTEGER) AS f_score,
        CAST(ntile(5) OVER (ORDER BY monetary, customer_key) AS INTEGER) AS m_score
    FROM rfm_measured
),
rfm_scores AS (
    SELECT
        t.customer_key, t.customer_id, t.country, t.recency_days, t.frequency, t.monetary,
        t.r_score, t.f_score, t.m_score,
        CAST(t.r_score AS VARCHAR) || CAST(t.f_score AS VARCHAR) || CAST(t.m_score AS VARCHAR) AS rfm_combined,
        CAST(round((t.r_score + t.f_score + t.m_score) / 3.0, 1) AS DECIMAL(3, 1)) AS rfm_avg,
        (SELECT s.segment FROM segment_rules s
          WHERE t.r_score BETWEEN s.r_min AND s.r_max
            AND t.f_score BETWEEN s.f_min AND s.f_max
            AND t.m_score BETWEEN s.m_min AND s.m_max
          ORDER BY s.rule_order LIMIT 1) AS rfm_segment
    FROM rfm_tiled t
),
customer_month_activity AS (
    SELECT DISTINCT customer_key, CAST(date_key // 10000 AS INTEGER) * 12 + CAST(date_key // 100 % 100 AS INTEGER) - 1 AS month_idx
    FROM fact_sales
),
cohort_retention AS (
    SELECT
        cohort_month,
        months_since_signup,
        active_customers,
        first_value(active_customers) OVER (PARTITION BY cohort_month ORDER BY months_since_signup) AS cohort_size,
        CAST(active_customers AS DOUBLE)
            / first_value(active_customers) OVER (PARTITION BY cohort_month ORDER BY months_since_signup) AS retention_rate
    FROM (
        SELECT
            strftime(c.first_purchase_date, '%Y-%m') AS cohort_month,
            CAST(a.month_idx - (year(c.first_purchase_date) * 12 + month(c.first_purchase_date) - 1) AS INTEGER) AS months_since_signup,
            count(*) AS active_customers
        FROM customer_month_activity a JOIN dim_customer c ON a.customer_key = c.customer_key
        WHERE a.month_idx >= year(c.first_purchase_date) * 12 + month(c.first_purchase_date) - 1
        GROUP BY 1, 2
    )
),
product_performance AS (
    SELECT
        t.product_key, p.stock_code, p.description,
        t.total_revenue, t.total_quantity, t.order_count, t.customer_count, t.avg_price,
        CAST(row_number() OVER (ORDER BY t.total_revenue DESC, t.product_key) AS BIGINT) AS revenue_rank,
        CAST(sum(t.total_revenue) OVER (ORDER BY t.total_revenue DESC, t.product_key
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 2)) AS cumulative_revenue,
        CAST(sum(t.total_revenue) OVER () AS DECIMAL(38, 2)) AS grand_total_revenue
    FROM (
        SELECT product_key,
               CAST(sum(line_total) AS DECIMAL(31, 2)) AS total_revenue,
               CAST(sum(quantity) AS BIGINT) AS total_quantity,
               count(DISTINCT invoice_no) AS order_count,
               count(DISTINCT customer_key) AS customer_count,
               avg(CAST(unit_price AS DOUBLE)) AS avg_price
        FROM fact_sales WHERE product_key IS NOT NULL GROUP BY product_key
    ) t JOIN dim_product p ON t.product_key = p.product_key
),
product_shares AS (
    SELECT *,
        CASE WHEN grand_total_revenue <> 0 THEN CAST(sign(cumulative_revenue) * sign(grand_total_revenue) *
            ((2 * abs(CAST(cumulative_revenue * 100 AS HUGEINT)) * 10000 + abs(CAST(grand_total_revenue * 100 AS HUGEINT)))
             // (2 * abs(CAST(grand_total_revenue * 100 AS HUGEINT)))) AS DECIMAL(38, 0)) / 100 END AS cum_pct_raw,
        CASE WHEN grand_total_revenue <> 0 THEN CAST(sign(total_revenue) * sign(grand_total_revenue) *
            ((2 * abs(CAST(total_revenue * 100 AS HUGEINT)) * 10000 + abs(CAST(grand_total_revenue * 100 AS HUGEINT)))
             // (2 * abs(CAST(grand_total_revenue * 100 AS HUGEINT)))) AS DECIMAL(38, 0)) / 100 END AS share_pct_raw
    FROM product_performance
)
