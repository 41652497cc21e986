"""staylens: Spark jobs for short-term-rental market snapshots.

Cleaning, warehouse modelling, descriptive and temporal analysis, statistical
tests, regression, price models, segmentation and review sentiment, all as
DataFrame-in, DataFrame-out operators on Spark SQL and MLlib.
"""

__all__ = ["session"]
