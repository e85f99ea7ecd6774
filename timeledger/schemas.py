"""Declared schemas of the landed feeds, the lookups and the typed tables.

Feeds are always read with these schemas, bound by column name; nothing is
inferred. Every feed value is text; ``line_id`` and ``batch_id`` identify the
delivered line and the delivery it came in.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

FEEDS = ("client", "project", "employee", "work")


@dataclass(frozen=True)
class FeedSpec:
    """What one landed feed holds and which of its values are mandatory."""

    name: str
    table: str
    text_columns: tuple[str, ...]
    mandatory_text: tuple[str, ...]
    numbers: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    aliases: dict[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField("line_id", T.LongType()), T.StructField("batch_id", T.LongType())]
            + [T.StructField(c, T.StringType()) for c in self.text_columns]
        )

    @property
    def checked_columns(self) -> tuple[str, ...]:
        """Mandatory columns in file order."""
        wanted = set(self.mandatory_text) | set(self.numbers) | set(self.dates)
        return tuple(c for c in self.text_columns if c in wanted)


CLIENT = FeedSpec(
    name="client",
    table="client_feed",
    text_columns=("client_name", "street", "address", "city", "postal_code", "country", "vat_rate_percent", "phone", "email", "nip"),
    mandatory_text=("client_name", "street", "address", "city", "postal_code", "phone", "email", "nip"),
    numbers=("vat_rate_percent",),
)
PROJECT = FeedSpec(
    name="project",
    table="project_feed",
    text_columns=("project_name", "description", "start_date", "end_date", "client_name"),
    mandatory_text=("project_name", "client_name"),
    dates=("start_date", "end_date"),
)
EMPLOYEE = FeedSpec(
    name="employee",
    table="employee_feed",
    text_columns=(
        "first_name", "last_name", "email", "phone_number", "pesel", "department",
        "position", "salary_per_hour", "start_date", "extra_field",
    ),
    mandatory_text=("first_name", "last_name", "email", "phone_number", "pesel", "department", "position"),
    numbers=("salary_per_hour",),
    dates=("start_date",),
    aliases={"employment_date": "start_date"},
)
WORK = FeedSpec(
    name="work",
    table="work_feed",
    text_columns=("date", "pesel", "project_name", "hours_worked"),
    mandatory_text=("pesel", "project_name"),
    numbers=("hours_worked",),
    dates=("date",),
)

FEED_SPECS = {s.name: s for s in (CLIENT, PROJECT, EMPLOYEE, WORK)}

MANIFEST = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("period", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("run_at", T.TimestampNTZType()),
        T.StructField("run_user", T.StringType()),
        T.StructField("run_host", T.StringType()),
    ]
)
DEPARTMENTS = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
REPORT_SCHEMAS = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("from_date", T.DateType()),
        T.StructField("sql_procedure_name", T.StringType()),
    ]
)
REPORT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("report_type", T.StringType()),
        T.StructField("wanted_date", T.DateType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("requested_by", T.StringType()),
    ]
)

LOOKUPS = {
    "feed_batches": MANIFEST,
    "departments": DEPARTMENTS,
    "report_schemas": REPORT_SCHEMAS,
    "report_requests": REPORT_REQUESTS,
}

# Typed tables: the columns every loaded row carries, in order.
CLIENTS_COLUMNS = ("id", "client_name", "street", "address", "city", "postal_code", "vat_rate_percent", "phone", "email", "nip", "batch_id")
PROJECTS_COLUMNS = ("id", "project_name", "description", "start_date", "end_date", "client_id", "client_name", "batch_id")
EMPLOYEES_COLUMNS = (
    "id", "first_name", "last_name", "email", "phone_number", "pesel", "department_id",
    "position", "salary_per_hour", "employment_date", "batch_id",
)
MONTH_WORK_COLUMNS = ("id", "employee_id", "pesel", "project_id", "project_name", "date", "hours_worked", "batch_id")
