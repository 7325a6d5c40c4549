"""Retail star schema: dimensions, sales fact and OLAP reports."""
