"""Models for cases that the fixed rules do not cover. Features are built in Spark and models are fit with MLlib.

Each model is trained on data before a cutoff date, so later rows serve as a holdout set for evaluation.
"""
