"""rankwatch: rank records by a predicted binary outcome and check that the ranking can be trusted.

Every job is a Spark DataFrame plan: table loading and cleaning, profiling and data-quality
checks, exact stratified splits, feature preparation, Spark ML training, Precision@K and ROC
evaluation, per-segment fairness audits, batch and streaming scoring, and drift monitoring.
"""

__version__ = "0.1.0"
