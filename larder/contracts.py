"""Table contracts: what each input file must hold and how the warehouse uses it.

One contract drives every operator.  A contract names the business key, the
required columns with their declared kinds, the personal (PII) columns, the
columns a dimension keeps, and, for type 2 dimensions, the tracked columns
with the decimal scale at which changes are compared.

Kinds: ``int``, ``float``, ``str``, ``bool`` and ``ts`` (a timestamp that must
parse).  Dates of master data are ``str``; business rules check them.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Contract:
    name: str  # name of the table in the delivered files, e.g. "orders"
    table: str  # name of the landed table, e.g. "order_feed"
    key: str
    columns: tuple[tuple[str, str], ...]
    pii: tuple[str, ...] = ()
    dimension_columns: tuple[str, ...] = ()
    tracked: tuple[tuple[str, int | None], ...] = ()  # (column, compare scale or None for text)
    nullable: frozenset[str] = field(default_factory=frozenset)
    file_format: str = "csv"
    master: bool = True  # daily copy (ordered by line_no) or hourly feed

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def required(self) -> list[str]:
        return [c for c, _ in self.columns if c not in self.nullable]

    def kind(self, column: str) -> str:
        return dict(self.columns)[column]

    def with_nullable(self, *columns: str) -> "Contract":
        return Contract(
            self.name, self.table, self.key, self.columns, self.pii, self.dimension_columns,
            self.tracked, frozenset(self.nullable | set(columns)), self.file_format, self.master,
        )


CITIES = Contract(
    "cities", "city_snapshot", "city_id",
    (("city_id", "int"), ("city_name", "str"), ("country", "str"), ("timezone", "str")),
    file_format="json",
)
REGIONS = Contract(
    "regions", "region_snapshot", "region_id",
    (("region_id", "int"), ("region_name", "str"), ("city_id", "int"), ("delivery_base_fee", "float")),
)
SEGMENTS = Contract(
    "segments", "segment_snapshot", "segment_id",
    (("segment_id", "int"), ("segment_name", "str"), ("discount_pct", "float"),
     ("priority_support", "bool")),
)
CATEGORIES = Contract(
    "categories", "category_snapshot", "category_id", (("category_id", "int"), ("category_name", "str")),
)
TEAMS = Contract("teams", "team_snapshot", "team_id", (("team_id", "int"), ("team_name", "str")))
REASON_CATEGORIES = Contract(
    "reason_categories", "reason_category_snapshot", "reason_category_id",
    (("reason_category_id", "int"), ("category_name", "str")),
)
CHANNELS = Contract(
    "channels", "channel_snapshot", "channel_id", (("channel_id", "int"), ("channel_name", "str")),
)
REASONS = Contract(
    "reasons", "reason_snapshot", "reason_id",
    (("reason_id", "int"), ("reason_name", "str"), ("reason_category_id", "int"),
     ("severity_level", "int"), ("typical_refund_pct", "float")),
)
PRIORITIES = Contract(
    "priorities", "priority_snapshot", "priority_id",
    (("priority_id", "int"), ("priority_code", "str"), ("priority_name", "str"),
     ("sla_first_response_min", "int"), ("sla_resolution_min", "int")),
)
CUSTOMERS = Contract(
    "customers", "customer_snapshot", "customer_id",
    (("customer_id", "int"), ("full_name", "str"), ("email", "str"), ("phone", "str"),
     ("region_id", "float"), ("segment_id", "int"), ("signup_date", "str"), ("gender", "str"),
     ("created_at", "str"), ("updated_at", "str")),
    pii=("full_name", "email", "phone"),
    dimension_columns=("customer_id", "segment_id", "gender", "signup_date"),
    tracked=(("segment_id", None),),
)
RESTAURANTS = Contract(
    "restaurants", "restaurant_snapshot", "restaurant_id",
    (("restaurant_id", "float"), ("restaurant_name", "str"), ("region_id", "int"),
     ("category_id", "int"), ("price_tier", "str"), ("rating_avg", "float"),
     ("prep_time_avg_min", "int"), ("is_active", "bool"), ("created_at", "str"),
     ("updated_at", "str")),
    dimension_columns=("restaurant_id", "restaurant_name", "category_id", "price_tier",
                       "rating_avg", "prep_time_avg_min", "is_active"),
    file_format="json",
)
DRIVERS = Contract(
    "drivers", "driver_snapshot", "driver_id",
    (("driver_id", "int"), ("driver_name", "str"), ("driver_phone", "str"), ("national_id", "str"),
     ("region_id", "int"), ("shift", "str"), ("vehicle_type", "str"), ("hire_date", "str"),
     ("rating_avg", "float"), ("on_time_rate", "float"), ("cancel_rate", "float"),
     ("is_active", "bool"), ("created_at", "str"), ("updated_at", "str")),
    pii=("driver_name", "driver_phone", "national_id"),
    dimension_columns=("driver_id", "shift", "vehicle_type", "hire_date", "rating_avg",
                       "on_time_rate", "cancel_rate", "is_active"),
    tracked=(("rating_avg", 2), ("on_time_rate", 4), ("cancel_rate", 4), ("shift", None),
             ("vehicle_type", None), ("is_active", None)),
)
AGENTS = Contract(
    "agents", "agent_snapshot", "agent_id",
    (("agent_id", "int"), ("agent_name", "str"), ("agent_email", "str"), ("agent_phone", "str"),
     ("team_id", "int"), ("skill_level", "str"), ("hire_date", "str"),
     ("avg_handle_time_min", "int"), ("resolution_rate", "float"), ("csat_score", "float"),
     ("is_active", "bool"), ("created_at", "str"), ("updated_at", "str")),
    pii=("agent_name", "agent_email", "agent_phone"),
    dimension_columns=("agent_id", "team_id", "skill_level", "hire_date", "avg_handle_time_min",
                       "resolution_rate", "csat_score", "is_active"),
    tracked=(("team_id", None), ("skill_level", None), ("avg_handle_time_min", 2),
             ("resolution_rate", 4), ("csat_score", 2), ("is_active", None)),
)
ORDERS = Contract(
    "orders", "order_feed", "order_id",
    (("order_id", "str"), ("customer_id", "int"), ("restaurant_id", "float"), ("driver_id", "int"),
     ("region_id", "int"), ("order_amount", "float"), ("delivery_fee", "float"),
     ("discount_amount", "float"), ("total_amount", "float"), ("order_status", "str"),
     ("payment_method", "str"), ("order_created_at", "ts"), ("delivered_at", "ts")),
    file_format="json", master=False,
)
TICKETS = Contract(
    "tickets", "ticket_feed", "ticket_id",
    (("ticket_id", "str"), ("order_id", "str"), ("customer_id", "int"), ("driver_id", "int"),
     ("restaurant_id", "float"), ("agent_id", "int"), ("reason_id", "int"), ("priority_id", "int"),
     ("channel_id", "int"), ("status", "str"), ("refund_amount", "float"), ("created_at", "ts"),
     ("first_response_at", "ts"), ("resolved_at", "ts"), ("sla_first_due_at", "ts"),
     ("sla_resolve_due_at", "ts")),
    file_format="csv", master=False,
)
# Opening events carry no previous status, so old_status may be null; requiring
# it would reject the first event of every ticket.
TICKET_EVENTS = Contract(
    "ticket_events", "ticket_event_feed", "event_id",
    (("event_id", "str"), ("ticket_id", "str"), ("agent_id", "int"), ("event_ts", "ts"),
     ("old_status", "str"), ("new_status", "str"), ("notes", "str")),
    nullable=frozenset({"old_status"}),
    file_format="json", master=False,
)

MASTER = (CITIES, REGIONS, SEGMENTS, CATEGORIES, CUSTOMERS, RESTAURANTS, DRIVERS, TEAMS, AGENTS,
          REASON_CATEGORIES, REASONS, PRIORITIES, CHANNELS)
FEEDS = (ORDERS, TICKETS, TICKET_EVENTS)
ALL = MASTER + FEEDS
BY_NAME = {c.name: c for c in ALL}
BY_TABLE = {c.table: c for c in ALL}

# Master tables delivered in the landed data, in the order the daily load runs them.
LANDED_MASTER = (CITIES, REGIONS, SEGMENTS, RESTAURANTS, REASONS, PRIORITIES, CUSTOMERS, DRIVERS,
                 AGENTS)
TYPE1 = (CITIES, REGIONS, SEGMENTS, RESTAURANTS, REASONS, PRIORITIES)
TYPE2 = (CUSTOMERS, DRIVERS, AGENTS)

# Lookups that rows of a master table must refer to, by column.
REFERENCES = {CUSTOMERS.name: ("segment_id", SEGMENTS), RESTAURANTS.name: ("category_id", CATEGORIES),
              AGENTS.name: ("team_id", TEAMS)}

# Categories a restaurant may reference where a load has no category lookup.
KNOWN_CATEGORY_IDS = tuple(range(1, 11))
