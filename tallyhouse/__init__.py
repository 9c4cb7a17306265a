"""A Spark sales warehouse that builds a star schema and analytics from CRM and ERP extracts."""
