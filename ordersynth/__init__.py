"""Synthesise, deliver, audit and analyse retail order datasets on Spark."""

from ordersynth.config import AffinityRule, ShopConfig

__all__ = ["AffinityRule", "ShopConfig"]
