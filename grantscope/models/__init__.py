"""Models trained on access data: roles, group recommendations, products and access anomalies."""
