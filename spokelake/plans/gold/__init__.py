"""The gold layer: analytic tables for reports and BI tools."""
