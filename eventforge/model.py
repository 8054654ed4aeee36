"""Event types described once, as data.

Routing, validation, parse schemas, table DDL and acknowledgements are all
derived from these descriptions, so a new event type is one more entry here
rather than another copied landing script.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Header keys every payload carries, in table order.  The JSON key
# "User-Agent" is stored in the column User_Agent.
HEADER_KEYS = ("Accept", "Host", "User-Agent")
HEADER_COLUMNS = ("Accept", "Host", "User_Agent")

# Columns every landed table starts with, in declared order.
COMMON_COLUMNS = ("raw_event", "timestamp", "Accept", "Host", "User_Agent", "event_type")


def column_of(key: str) -> str:
    """The column that holds a JSON key: ``User-Agent`` is stored as ``User_Agent``."""
    return key.replace("-", "_")


@dataclass(frozen=True)
class EventType:
    """One kind of event: how a request produces it and where it lands."""

    name: str                      # value of event_type
    segments: tuple[str, ...] = ()  # route pattern; "{x}" is a parameter
    methods: tuple[str, ...] = ()  # accepted HTTP methods (upper case)
    fields: tuple[str, ...] = ()   # own fields, in payload and table order
    lowered: tuple[str, ...] = ()  # fields lower-cased before publishing
    table: str | None = None       # landed table, None when it lands nowhere
    outcome: str = ""              # acknowledgement of an accepted request
    item: str | None = None        # purchase kind, for purchase events
    rules: tuple[str, ...] = field(default=())  # validation rules, in order

    @property
    def columns(self) -> tuple[str, ...]:
        return COMMON_COLUMNS + tuple(map(column_of, self.fields))


DEFAULT = EventType("default", (), ("GET", "HEAD"), outcome="default")
SWORD = EventType(
    "purchase_sword", ("purchase_a_sword", "{color}", "{quantity}"), ("POST",),
    fields=("color", "quantity"), table="sword_purchases",
    outcome="sword_purchased", item="sword")
HORSE = EventType(
    "purchase_horse", ("purchase_a_horse", "{speed}", "{size}", "{quantity}"), ("POST",),
    fields=("speed", "size", "quantity"), lowered=("size",), table="horse_purchases",
    outcome="horse_purchased", item="horse",
    rules=("size", "speed", "quantity"))
GUILD = EventType(
    "guild", ("guild", "{action}"), ("POST",),
    fields=("action",), lowered=("action",), table="guild_actions",
    outcome="guild", rules=("action",))

EVENT_TYPES = (DEFAULT, SWORD, HORSE, GUILD)
LANDED_TYPES = (SWORD, HORSE, GUILD)
PURCHASE_TYPES = (SWORD, HORSE)

# Allowed values of the checked parameters.
HORSE_SIZES = ("small", "medium", "large")
GUILD_ACTIONS = ("join", "leave")

# Rejection reasons, in the order the API applies them.
REJECT_REASONS = (
    "not_found", "method_not_allowed", "bad_size", "speed_not_numeric",
    "speed_negative", "quantity_not_numeric", "quantity_negative", "bad_action",
)

# Acknowledgements of accepted guild requests, by lower-cased action.
GUILD_OUTCOMES = {"join": "guild_joined", "leave": "guild_left"}

# The player who runs load tests and sends about a tenth of all traffic.
LOAD_TEST_HOST = "u7.players.example"


def by_table(table: str) -> EventType:
    for et in LANDED_TYPES:
        if et.table == table:
            return et
    raise KeyError(table)


def payload_keys() -> tuple[str, ...]:
    """Every top-level key any landed type reads from a payload, once."""
    keys: list[str] = ["event_type", *HEADER_KEYS]
    for et in LANDED_TYPES:
        for f in et.fields:
            if f not in keys:
                keys.append(f)
    return tuple(keys)
