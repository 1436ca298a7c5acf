"""telemart: a Spark warehouse of monthly telecom subscriptions.

Reads landed archive members (CSV lines with per-member headers) and a nested
municipality feed, loads a dimensional warehouse with validation, first-row-wins key
handling and an audit trail, and reports operator market share, broadband technology
mix and 4G/5G penetration. Everything runs as Spark DataFrame plans.
"""

__version__ = "0.1.0"
