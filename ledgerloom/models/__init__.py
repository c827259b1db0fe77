"""Churn, risk, segmentation, next-product and anomaly models trained on features and ledger data.

Training is distributed with Spark ML. The fitted models have few parameters, so scoring is a plain
column expression.
"""
