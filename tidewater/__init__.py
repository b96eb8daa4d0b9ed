"""tidewater: Spark-native claims-fraud and commerce analytics.

Bronze -> silver -> gold jobs, fraud scoring, a claims star schema and the
report tables behind the insurance and commerce dashboards, written as
DataFrame operators over built-in Spark expressions.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
