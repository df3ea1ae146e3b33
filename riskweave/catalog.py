"""The 25 features of the risk model and the kinds of fraud they point to."""

from __future__ import annotations

from typing import NamedTuple

# Codes of the nine kinds of fraud.
FRAUD_TYPES: dict[str, str] = {
    "MULTI": "multi-boxing: one person running many accounts at once",
    "FARM": "farming studio: organised accounts harvesting in-game value",
    "BULK": "bulk registration of throw-away accounts",
    "SCRIPT": "scripts or cheats automating play",
    "BOT": "bot accounts driven by software",
    "STOLEN": "payments with stolen payment details",
    "LAUNDER": "money laundering through in-game purchases",
    "TRADE": "account trading between owners",
    "BOOST": "paid boosting by another player",
}


class Feature(NamedTuple):
    """A column of the feature matrix.

    ``weight`` scales its deviation in the risk score; a deviation suggests
    ``fraud_types``, the likeliest first.
    """

    name: str
    fraud_types: tuple[str, ...]
    weight: float
    description: str


# In column order, which also decides between equal deviations.
FEATURES: tuple[Feature, ...] = (
    Feature("distinct_device_count", ("TRADE",), 1.0, "how many devices the account registered or logged in from"),
    Feature("distinct_ip_count_daily", ("TRADE", "BOOST"), 0.3, "different IPv4 addresses for each day between first and last use"),
    Feature("is_simulator_ratio", ("SCRIPT", "FARM"), 1.0, "part of registrations and logins that came from an emulator"),
    Feature("device_brand_count", ("TRADE",), 1.0, "how many makes of device were used"),
    Feature("device_model_count", ("TRADE",), 1.0, "how many models of device were used"),
    Feature("register_to_first_login_seconds", ("BULK", "BOT"), 1.0, "seconds the account lay idle before its first login"),
    Feature("login_frequency_daily", ("SCRIPT", "BOT"), 0.3, "average number of logins a day"),
    Feature("login_hour_entropy", ("SCRIPT", "BOT"), 1.0, "how widely logins spread over the hours of the day"),
    Feature("role_count", ("MULTI", "FARM"), 1.0, "how many characters the account created"),
    Feature("server_count", ("MULTI", "FARM"), 1.0, "on how many servers it created characters"),
    Feature("night_activity_ratio", ("SCRIPT", "BOT"), 1.0, "part of logins between midnight and six"),
    Feature("total_payment_daily", ("LAUNDER", "STOLEN"), 0.1, "money in orders placed, for each day"),
    Feature("avg_payment", ("STOLEN",), 0.1, "money in a typical order"),
    Feature("payment_frequency", ("STOLEN", "LAUNDER"), 0.3, "orders placed a day"),
    Feature("first_payment_time_since_register", ("STOLEN", "LAUNDER"), 0.1, "seconds until a new account placed its first order"),
    Feature("payment_per_activity", ("STOLEN",), 1.0, "money ordered for each in-game action"),
    Feature("payment_count_per_activity", ("STOLEN",), 1.0, "orders placed for each in-game action"),
    Feature("success_total_payment_daily", ("LAUNDER", "STOLEN"), 0.3, "money really paid, for each day"),
    Feature("success_avg_payment", ("STOLEN",), 1.0, "money in a typical completed payment"),
    Feature("success_payment_frequency", ("STOLEN", "LAUNDER"), 0.3, "completed payments a day"),
    Feature("success_first_payment_time_since_register", ("STOLEN", "LAUNDER"), 0.1, "seconds until a new account completed its first payment"),
    Feature("success_payment_per_activity", ("STOLEN",), 1.0, "money paid for each in-game action"),
    Feature("success_payment_count_per_activity", ("STOLEN",), 1.0, "completed payments for each in-game action"),
    Feature("accounts_per_device", ("MULTI", "BULK", "FARM"), 1.0, "accounts on the most shared of its devices"),
    Feature("accounts_per_ip", ("MULTI", "BULK", "FARM"), 1.0, "accounts on the most shared of its IPv4 addresses"),
)

FEATURE_NAMES = [f.name for f in FEATURES]
