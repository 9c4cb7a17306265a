"""Silver and gold table definitions, and the jobs that load and update them."""
