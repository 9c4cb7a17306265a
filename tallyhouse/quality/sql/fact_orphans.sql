-- Fact rows that found no customer or no product.
SELECT * FROM described_sales WHERE customer_key IS NULL OR product_key IS NULL
