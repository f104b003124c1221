"""CDC source table definitions and their column decoders."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column

from ridelake.functions import utc, values


class ColumnType(NamedTuple):
    """A mirror column's SQL type and the function that decodes it from a row image string."""

    sql: str
    decode: Callable[[Column], Column]


TEXT = ColumnType("string", lambda text: text)
NUMBER = ColumnType("double", values.decimal_number)
BOOLEAN = ColumnType("boolean", values.flag)
RATING = ColumnType(
    "decimal(3, 2)", partial(values.captured_decimal, precision=3, scale=2)
)
EPOCH_MICROS = ColumnType(
    "timestamp", lambda text: utc.from_epoch_micros(values.int64(text))
)


@dataclass(frozen=True)
class SourceTable:
    """A CDC source table with primary key ``id``. ``columns`` is its mirror's initial schema."""

    name: str
    log_name: str
    mirror_name: str
    columns: Mapping[str, ColumnType]

    def decode(self, image: Column, column: str) -> Column:
        """Decode one column from a row image map. Undeclared columns remain strings."""
        return self.columns.get(column, TEXT).decode(image[column]).alias(column)


# Initial schema of each mirror. created_at is kept as the raw epoch-microsecond string.
CUSTOMERS = SourceTable(
    name="customers",
    log_name="customer_log",
    mirror_name="silver_customers",
    columns={"name": TEXT, "email": TEXT, "country": TEXT, "created_at": TEXT},
)
DRIVERS = SourceTable(
    name="drivers",
    log_name="driver_log",
    mirror_name="silver_drivers",
    columns={
        "name": TEXT,
        "license_number": TEXT,
        "rating": NUMBER,
        "city": TEXT,
        "active": BOOLEAN,
        "created_at": TEXT,
    },
)
DECODED_DRIVERS = replace(
    DRIVERS,
    mirror_name="silver_drivers_decoded",
    columns={**DRIVERS.columns, "rating": RATING, "created_at": EPOCH_MICROS},
)
SOURCE_TABLES = {source.name: source for source in (CUSTOMERS, DRIVERS)}

# Current columns of the customer table; phone was added after CDC started.
CUSTOMER_COLUMNS = (*CUSTOMERS.columns, "phone")
