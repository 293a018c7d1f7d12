"""Readers for the topic, the region dimension, offset stores and the KPI store."""
