"""riskweave: account-risk scoring for game behaviour logs on Apache Spark.

The package turns raw registration, login, role, activity and payment logs into
a per-account feature matrix, fits an isolation forest blended with weighted
z-scores, explains each score, applies allow/deny lists and rolls the results
up by device, IP address and cohort.  Every operator is a DataFrame-to-DataFrame
function so that a whole population is processed in one distributed plan.
"""

from riskweave.config import RiskParams

__all__ = ["RiskParams"]
