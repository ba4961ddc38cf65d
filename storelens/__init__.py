"""storelens: retail order-line analytics as Spark DataFrame jobs.

Revenue allocation and reports, a monthly revenue trend and forecast, basket mining and
recommendations, item similarity, RFM customer segmentation and K-Means clustering, plus
ingestion of raw till exports and streaming upkeep of the main aggregates.
"""
