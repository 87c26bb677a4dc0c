"""Retail stock, sales and customer analytics as Spark DataFrame jobs."""
