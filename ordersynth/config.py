"""Simulated shop configuration: sizes, weights, rules and dates, with pet-supply defaults."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from fractions import Fraction
from typing import Any

# Category labels mapped to their breadcrumb keywords. The first matching label is used.
CATEGORY_RULES = {
    "food": ("food", "feed"),
    "treats": ("treats",),
    "toys": ("toys", "games"),
    "health": (
        "health",
        "vitamins",
        "supplements",
        "pharmacy",
        "pill",
        "dental",
        "healthcare",
        "pills",
        "flea",
    ),
    "accessories": ("accessories", "lighting"),
    "beds": ("beds", "blankets"),
    "scratchers": ("scratchers",),
    "cages & enclosures": ("cages", "enclosures", "habitat", "crates"),
    "grooming": ("grooming",),
    "bowls & feeding": ("bowls", "feeding", "feeder", "feeders"),
    "heaters & thermometers": ("heaters", "thermometers"),
    "collars & harnesses": ("collars", "harnesses"),
    "gift": ("gift", "gifts"),
    "litter": ("litter", "potty"),
    "fish": ("fish",),
    "farm animal": ("farm animal",),
    "horse": ("horse",),
    "bird": ("bird",),
    "reptiles": ("reptile", "reptiles"),
}
UNCATEGORIZED = "other"

# Categories in each preference pool. The pool named by FULL_POOL contains every product.
PREFERENCE_POOLS = {
    "favorites": ("food", "treats", "health"),
    "canada": ("gift", "toys", "accessories"),
    "mexico": ("grooming", "fish", "treats"),
}
FULL_POOL = "all"

# Payment method weights, payment status flags, and failure reasons (sampled uniformly).
PAYMENT_MIX = {"Card": 0.4, "Internet Banking": 0.1, "UPI": 0.4, "Wallet": 0.1}
PAID, FAILED = "Y", "N"
FAILURE_REASONS = (
    "Insufficient Funds",
    "Invalid Payment Details",
    "Transaction Timedout",
)

# Sampling weights for hours 0 to 23. Weekdays peak from 18:00 to 21:59.
WEEKDAY_HOURS = tuple(5 if 18 <= hour <= 21 else 1 for hour in range(24))
WEEKEND_HOURS = (1,) * 24

# Price multipliers by calendar month, used for the year-end discount.
SEASONAL_FACTORS = {10: 0.75, 11: 0.75, 12: 0.75}


@dataclass(frozen=True)
class AffinityRule:
    """Probability that a customer in ``country`` (any country if None) buys from ``pool``."""

    pool: str
    probability: float
    country: str | None = None


# Evaluated in order, falling back to the full pool if no rule applies to the customer.
AFFINITY_RULES = (
    AffinityRule("canada", 0.6, "Canada"),
    AffinityRule("mexico", 0.6, "Mexico"),
    AffinityRule("favorites", 0.25),
)


@dataclass(frozen=True)
class ShopConfig:
    """Data generation settings. Order dates run from ``start`` (inclusive) to ``end`` (exclusive).

    By default, sizes scale with the input: ``customer_share`` of the names become customers, who
    place ``orders_per_customer`` one-time orders on average. To override this, set ``customers``
    to an exact customer count or ``one_time_orders`` to an expected order count.
    """

    seed: int = 1
    start: date = date(2022, 1, 1)
    end: date = date(2024, 12, 31)
    site: str = "shop.example.com"

    category_rules: Mapping[str, Sequence[str]] = field(
        default_factory=CATEGORY_RULES.copy
    )
    taste_pools: Mapping[str, Sequence[str]] = field(
        default_factory=PREFERENCE_POOLS.copy
    )
    affinity_rules: Sequence[AffinityRule] = AFFINITY_RULES

    us_city_limit: int = 1400
    canada_city_limit: int = 100
    world_city_limit: int = 200
    canada_postal_prefixes: Sequence[str] = ("L", "M", "K", "N")
    world_countries: Sequence[str] = ("Australia", "United Kingdom", "Mexico")

    customers: int | None = None
    customer_share: float = 0.8
    one_time_orders: int | None = None
    orders_per_customer: float = 2.5
    repeat_buyer_share: float = 0.2
    repeat_every_days: int = 14
    repeats: int = 4

    weekday_hours: Sequence[float] = WEEKDAY_HOURS
    weekend_hours: Sequence[float] = WEEKEND_HOURS
    qty_range: Sequence[int] = (1, 5)
    payment_mix: Mapping[str, float] = field(default_factory=PAYMENT_MIX.copy)
    failure_rate: float = 0.2
    failure_reasons: Sequence[str] = FAILURE_REASONS
    seasonal_factors: Mapping[int, float] = field(default_factory=SEASONAL_FACTORS.copy)

    defect_row_share: float = 0.05
    defect_probability: float = 0.33
    defect_qty_range: Sequence[int] = (0, 99)

    def __post_init__(self) -> None:
        if errors := self._problems():
            raise ValueError("invalid shop configuration: " + "; ".join(errors))

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> ShopConfig:
        """Build a configuration from JSON-style values, using defaults for omitted fields."""
        converters = {
            "start": date.fromisoformat,
            "end": date.fromisoformat,
            "affinity_rules": lambda rules: tuple(
                AffinityRule(**rule) for rule in rules
            ),
            "seasonal_factors": lambda factors: {
                int(month): f for month, f in factors.items()
            },
        }
        if unknown_keys := sorted(set(settings) - set(cls.__dataclass_fields__)):
            raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")
        converted = {
            key: converters[key](settings[key]) for key in converters if key in settings
        }
        return cls(**{**settings, **converted})

    @property
    def countries(self) -> tuple[str, ...]:
        """Canonical names of the countries the shop serves."""
        return tuple(dict.fromkeys(("USA", "Canada", *self.world_countries)))

    @property
    def days(self) -> int:
        """The number of calendar days on which an order can be placed."""
        return (self.end - self.start).days

    def quarter_start(self, offset: int) -> date:
        """Return the first day of the period's last quarter, shifted by ``offset`` quarters."""
        last_day = self.end - timedelta(days=1)
        year, quarter = divmod(
            last_day.year * 4 + (last_day.month - 1) // 3 + offset, 4
        )
        return date(year, quarter * 3 + 1, 1)

    def customer_count(self, name_count: int) -> int:
        """Return the number of customers to generate from ``name_count`` input names."""
        if self.customers is not None:
            return self.customers
        return int(name_count * Fraction(str(self.customer_share)))

    def _problems(self) -> list[str]:
        shares = (
            "customer_share",
            "repeat_buyer_share",
            "failure_rate",
            "defect_row_share",
            "defect_probability",
        )
        limits = ("us_city_limit", "canada_city_limit", "world_city_limit")
        sizes = (
            "customers",
            "one_time_orders",
            "orders_per_customer",
            "repeats",
            *limits,
        )
        pools = {FULL_POOL, *self.taste_pools}
        valid_date_types = type(self.start) is date and type(self.end) is date
        checks = {
            "start and end must be dates, start first": valid_date_types
            and self.start < self.end,
            "repeat_every_days must be positive": self.repeat_every_days > 0,
            "hours need 24 weights": len(self.weekday_hours)
            == len(self.weekend_hours)
            == 24,
            "weights must not be negative or all zero": all(
                any(weights) and min(weights) >= 0
                for weights in (
                    self.weekday_hours,
                    self.weekend_hours,
                    self.payment_mix.values(),
                )
            ),
            "a quantity range runs from low to high": all(
                low <= high for low, high in (self.qty_range, self.defect_qty_range)
            ),
            "months must lie in 1..12": all(
                1 <= month <= 12 for month in self.seasonal_factors
            ),
            "affinity rules need a known pool and a probability": all(
                rule.pool in pools and 0 <= rule.probability <= 1
                for rule in self.affinity_rules
            ),
            **{
                f"{name} must lie in 0..1": 0 <= getattr(self, name) <= 1
                for name in shares
            },
            **{
                f"{name} must not be negative": (getattr(self, name) or 0) >= 0
                for name in sizes
            },
        }
        return [message for message, passed in checks.items() if not passed]


DEFAULT_CONFIG = ShopConfig()
