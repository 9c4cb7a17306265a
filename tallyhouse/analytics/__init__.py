"""Sales, customer and product analytics.

Each analysis is a function of its input tables; ``queries`` loads those from a directory. Most aggregate the fact
table before joining a dimension, which reduces skew from hot keys. Their windows run over days, months or years,
so window size is bounded by the date range.
"""
