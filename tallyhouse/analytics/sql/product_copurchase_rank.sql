-- Twenty iterations of weighted PageRank over the frequent pairs.
WITH RECURSIVE arcs AS (
    SELECT unnest([product_a, product_b]) AS source, unnest([product_b, product_a]) AS target, pair_orders
    FROM product_pair_affinity
), links AS (
    SELECT *, pair_orders / sum(pair_orders) OVER (PARTITION BY source) AS part,
        count(DISTINCT source) OVER () AS nodes
    FROM arcs
), scores AS (
    SELECT 0 AS iteration, source AS product_number, count(*) AS neighbours, 1 / min(nodes) AS score
    FROM links GROUP BY source
    UNION ALL
    SELECT iteration + 1, target, count(*), 0.15 / min(nodes) + 0.85 * sum(score * part)
    FROM scores JOIN links ON source = product_number WHERE iteration < 20 GROUP BY iteration, target
)
SELECT * EXCLUDE iteration FROM scores WHERE iteration = 20
