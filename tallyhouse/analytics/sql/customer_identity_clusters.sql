-- Every id that each customer id can reach through links, reduced to the smallest and their number.
WITH RECURSIVE links AS (
    SELECT a.customer_id AS one, b.customer_id AS other FROM dim_customers a
    JOIN dim_customers b ON nullif(trim(a.customer_number, ' '), '') = trim(b.customer_number, ' ')
    UNION
    SELECT a.customer_id, b.customer_id FROM dim_customers a
    JOIN dim_customers b ON a.birthdate = b.birthdate
        AND nullif(lower(a.first_name), '') = lower(b.first_name)
        AND nullif(lower(a.last_name), '') = lower(b.last_name)
), reach AS (
    SELECT customer_id, customer_id AS reached FROM dim_customers
    UNION SELECT customer_id, other FROM reach JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS cluster_id, count(DISTINCT reached) AS cluster_size FROM reach GROUP BY ALL
