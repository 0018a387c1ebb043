"""Payload schemas and message decoding for the JSON topics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from farelake.operators.json_text import with_json_object
from farelake.sources.inline import to_struct_type

# IDs are strings, but producers usually send them as JSON numbers.
ID_FIELDS = ("ride_id", "driver_id", "customer_id")

POSITION_COLUMNS = ("partition_no", "offset_no")
EVENT_TIME = "event_time"


@dataclass(frozen=True)
class Payload:
    """The entity type and payload schema of a topic's messages."""

    kind: str
    schema: str

    @property
    def id_field(self) -> str:
        """The name of the entity ID field."""
        return f"{self.kind}_id"

    @property
    def table(self) -> str:
        """The name of the topic's lake table."""
        return f"{self.kind}s"

    def parse(self, messages: DataFrame, *fields: str) -> DataFrame:
        """Add a ``payload`` struct of ``fields`` (default: all), null if the value is malformed."""
        full_schema = to_struct_type(self.schema)
        read_schema = (
            StructType([full_schema[name] for name in fields])
            if fields
            else full_schema
        )
        return with_json_object(messages, "value", read_schema, "payload", ID_FIELDS)

    def decode(
        self, messages: DataFrame, *fields: str, lateness: str | None = None
    ) -> DataFrame:
        """Decode each message into its partition, offset, ``event_time`` and ``fields`` (default: all).

        If ``lateness`` is given, it is used as the watermark delay. The watermark is set before
        decoding so that every message advances it, even one that a later filter or join drops.
        """
        events = messages.withColumnRenamed("timestamp", EVENT_TIME)
        if lateness:
            events = events.withWatermark(EVENT_TIME, lateness)
        return self.parse(events, *fields).select(
            *POSITION_COLUMNS, EVENT_TIME, "payload.*"
        )


RIDE = Payload(
    "ride",
    """
    ride_id string, driver_id string, customer_id string,
    start_location struct<lat: double, lon: double>, end_location struct<lat: double, lon: double>,
    start_time bigint, end_time bigint, fare double
    """,
)
CUSTOMER = Payload(
    "customer",
    "customer_id string, name string, email string, phone_number string, address string",
)
DRIVER = Payload(
    "driver", "driver_id string, name string, license_number string, rating double"
)

# Same order as the fields of ``Topics``.
PAYLOADS = (RIDE, CUSTOMER, DRIVER)


def flatten_rides(messages: DataFrame) -> DataFrame:
    """Decode ride messages and flatten the two location structs into four coordinate columns."""
    coordinates = [
        col(f"{endpoint}_location.{axis}").alias(f"{endpoint}_{axis}")
        for endpoint in ("start", "end")
        for axis in ("lat", "lon")
    ]
    return RIDE.decode(messages).select(
        *POSITION_COLUMNS,
        EVENT_TIME,
        *ID_FIELDS,
        *coordinates,
        "start_time",
        "end_time",
        "fare",
    )


def union_profiles(
    customer_messages: DataFrame, driver_messages: DataFrame
) -> DataFrame:
    """Decode and union customer and driver messages, filling missing columns with null."""

    def decode_with_kind(payload: Payload, messages: DataFrame) -> DataFrame:
        profiles = payload.decode(messages).withColumnRenamed(
            payload.id_field, "profile_id"
        )
        return profiles.select(lit(payload.kind).alias("kind"), "*")

    customers = decode_with_kind(CUSTOMER, customer_messages)
    drivers = decode_with_kind(DRIVER, driver_messages)
    return customers.unionByName(drivers, allowMissingColumns=True)
