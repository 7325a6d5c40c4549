"""Retail lakehouse: bronze, silver and gold sales tables and the KPI report."""
