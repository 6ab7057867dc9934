"""revlens: subscription-revenue analytics on Spark DataFrames.

Recurring-revenue KPIs, cohort retention, MRR waterfalls, account health
and risk, feature adoption, support SLAs and churn breakdowns over five
tables (accounts, subscriptions, feature_usage, support_tickets,
churn_events), plus validated loading and dashboard output tables.
"""

from .tables import Tables, read_table, read_tables

__all__ = ["Tables", "read_table", "read_tables"]
