"""Train, apply and evaluate churn classifiers. Examples have ``rider_id``, the nine features and ``churn_status``."""
