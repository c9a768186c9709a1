"""Composite dataflows: request analytics, income scraping, the warehouse and its reports."""
