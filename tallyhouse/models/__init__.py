"""Statistical models of customers, products and orders, fitted with Spark aggregations or Spark ML."""
