"""Boosted regression trees for weekly sales: training, validation, tuning and scoring on Spark ML."""
