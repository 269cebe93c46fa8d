"""Tillhouse: a retailer's HR, finance, IT and sales warehouse, built as Spark jobs."""
