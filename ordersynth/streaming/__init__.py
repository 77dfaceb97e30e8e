"""Structured Streaming jobs for product picks, orders and order deliveries."""
