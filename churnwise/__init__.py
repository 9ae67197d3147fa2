"""churnwise: customer-retention analytics on Spark.

Cleaning of customer snapshot extracts, churn reports, profiling, experiment
statistics, feature preparation, classifier training and tracking, batch and
streaming risk scoring, and similarity search behind written risk reports.
Every operator takes and returns Spark DataFrames; only small summaries
(levels, statistics, fitted models) ever reach the Spark driver.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
