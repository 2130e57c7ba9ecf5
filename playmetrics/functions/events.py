"""Game event codes and names.

Codes are compared as exact text, so ``"02"`` is not a login.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ADMIN_LOGIN = "0"
REGISTER = "1"
LOGIN = "2"
LOGOUT = "3"
LEVEL_UP = "4"
RECYCLE_EQUIPMENT = "6"
PK = "8"
ITEM_USE = "11"

# Event code to name, as the game server defines them.
EVENT_NAMES = {
    "0": "admin_login",
    "1": "register",
    "2": "login",
    "3": "logout",
    "4": "level_up",
    "5": "reserved",
    "6": "recycle_equipment",
    "7": "cash_out",
    "8": "pk",
    "9": "growth_quest",
    "10": "claim_reward",
    "11": "divine_protection",
    "12": "purchase",
}

# Registrations and logins make a player active for the day.
ACTIVE_TYPES = (REGISTER, LOGIN)
# Registrations, logins and logouts drive play time.
SESSION_TYPES = (REGISTER, LOGIN, LOGOUT)
# Short rows (equipment recycling and fights) carry no level.
NO_LEVEL_TYPES = (RECYCLE_EQUIPMENT, PK)

# The potion whose rapid use marks a bot.
WATCHED_ITEM = "强效太阳水"


def event_name(code: Column) -> Column:
    """Name of an event code; null for codes the game does not define."""
    mapping = F.create_map(*[F.lit(x) for kv in EVENT_NAMES.items() for x in kv])
    return F.try_element_at(mapping, code)
