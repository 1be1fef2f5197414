WITH calendar AS (
    SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS previous_as_of
    FROM (SELECT DISTINCT last_day(invoice_date) AS as_of FROM clean_invoice_lines WHERE NOT is_return)
)
SELECT
    as_of, this.customer_id, this.gross_revenue, this.recency_days, this.frequency, this.unique_products,
    this.cluster, earlier.cluster AS previous_cluster
FROM calendar
JOIN nearest_clusters this ON this.scope = as_of::VARCHAR
LEFT JOIN nearest_clusters earlier ON earlier.scope = previous_as_of::VARCHAR AND earlier.customer_id = this.customer_id
