"""Columns, data types and constraints for the bank's eleven tables.

Parquet does not enforce constraints, so they are declared here as metadata. This module provides
the schemas for the readers and the checks for the audits, the bulk loader and the change rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

ID = LongType()
INTEGER = IntegerType()
TEXT = StringType()
DATE = DateType()
FLAG = BooleanType()
AMOUNT = DecimalType(7, 2)
BALANCE = DecimalType(10, 2)

OPEN = "Open"
CLOSED = "Closed"
FROZEN = "Frozen"

# Allowed values for the enumerated columns, spelled exactly as in the stored data.
REGIONS = (
    "Vinnytska",
    "Volynska",
    "Dnipropetrovska",
    "Donetska",
    "Zhytomyrska",
    "Zakarpatska",
    "Zaporizka",
    "Ivano-Frankivska",
    "Kyivska",
    "Kirovohradska",
    "Luhanska",
    "Lvivska",
    "Mykolaivska",
    "Odeska",
    "Poltavska",
    "Rivnenska",
    "Sumska",
    "Ternopilska",
    "Kharkivska",
    "Khersonska",
    "Khmelnytska",
    "Cherkaska",
    "Chernihivska",
    "Chernivetska",
)
SPECIALITIES = (
    "Customer Consultant",
    "Branch Manager",
    "Finansial Consultant",
    "Customer Relationship Manager",
    "Card Services Specialist",
    "Internet Banking Specialist",
    "General Analyst",
)
ACCOUNT_STATUSES = (OPEN, CLOSED, FROZEN)
CURRENCIES = ("UAH", "USD", "EUR")
CARD_TYPES = ("Visa", "Mastercard")
REQUEST_TYPES = (
    "Account Inquiry",
    "Account Opening",
    "Account Closure",
    "Card Opening",
    "Card Inquiry",
    "Card Replacement",
    "Address Change",
    "Document Change",
    "Account Freeze/Unfreeze",
    "Card Freeze/Unfreeze",
    "Change of Contact Information",
    "Financial Advice",
    "Personal meeting request",
)
REQUEST_STATUSES = (OPEN, CLOSED)

# Required prefixes for phone numbers and account numbers.
PHONE_PREFIX = "+380-"
ACCOUNT_PREFIX = "UA"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints. Nulls pass every check except ``required``."""

    name: str
    type: DataType
    required: bool = True
    width: int | None = None
    unique: bool = False
    parent: str | None = None
    listed: tuple[str, ...] = ()
    prefix: str | None = None
    length: int | None = None
    bounds: tuple[int, int] | None = None


class Table:
    """A table definition. The first field is the primary key."""

    def __init__(self, name: str, *fields: Field):
        self.name = name
        self.fields = fields
        self.key = fields[0].name
        self.columns = [field.name for field in fields]
        self.unique_columns = [field.name for field in fields if field.unique]
        self.foreign_keys = [field for field in fields if field.parent]
        self.schema = StructType(
            [StructField(field.name, field.type) for field in fields]
        )

    def __getitem__(self, column: str) -> Field:
        return self.fields[self.columns.index(column)]

    def __repr__(self) -> str:
        return f"Table({self.name!r})"


CITIES = Table(
    "cities",
    Field("city_id", ID),
    Field("city_name", TEXT, width=30),
    Field("region", TEXT, width=20, listed=REGIONS),
    Field("postal_code", TEXT, width=5, length=5),
)
BRANCHES = Table(
    "branches",
    Field("branch_id", ID),
    Field("branch_name", TEXT, width=100),
    Field("city_id", ID, parent="cities"),
    Field("address", TEXT, width=100),
)
EMPLOYEES = Table(
    "employees",
    Field("employee_id", ID),
    Field("last_name", TEXT, width=50),
    Field("first_name", TEXT, width=50),
    Field("phone_number", TEXT, width=17, unique=True, prefix=PHONE_PREFIX),
    Field("employee_email", TEXT, width=255),
    Field("speciality", TEXT, required=False, width=40, listed=SPECIALITIES),
    Field("branch_id", ID, parent="branches"),
)
TRANSACTION_TYPES = Table(
    "transaction_types",
    Field("transaction_type_id", ID),
    Field("type_name", TEXT, width=20),
    Field("is_positive", FLAG, required=False),
    Field("is_reversible", FLAG, required=False),
    Field("is_internal", FLAG, required=False),
)
CUSTOMERS = Table(
    "customers",
    Field("customer_id", ID),
    Field("last_name", TEXT, width=50),
    Field("first_name", TEXT, width=50),
    Field("phone_number", TEXT, width=17, unique=True, prefix=PHONE_PREFIX),
    Field("email", TEXT, required=False, width=255),
    Field("city_id", ID, parent="cities"),
    Field("address", TEXT, required=False, width=255),
    Field("identification_code_number", TEXT, width=10, unique=True),
    Field("passport_number", TEXT, width=20, unique=True),
)
ACCOUNTS = Table(
    "accounts",
    Field("account_id", ID),
    Field(
        "account_number",
        TEXT,
        required=False,
        width=40,
        unique=True,
        prefix=ACCOUNT_PREFIX,
    ),
    Field("account_status", TEXT, width=7, listed=ACCOUNT_STATUSES),
    Field("balance", BALANCE),
    Field("currency", TEXT, required=False, width=3, listed=CURRENCIES),
    Field("date_opened", DATE),
    Field("customer_id", ID, parent="customers"),
)
BANK_CARDS = Table(
    "bank_cards",
    Field("card_id", ID),
    Field("card_number", TEXT, required=False, width=20, unique=True),
    Field("card_type", TEXT, required=False, width=12, listed=CARD_TYPES),
    Field("expiration_date", DATE),
    Field("cvv_code", TEXT, width=4),
    Field("name_on_card", TEXT, width=80),
    Field("validity", FLAG, required=False),
    Field("account_id", ID, parent="accounts"),
)
TRANSACTION_COUNTERPARTS = Table(
    "transaction_counterparts",
    Field("counterpart_id", ID),
    Field("counterpart_card_number", TEXT, width=20),
    Field("counterpart_name", TEXT, required=False, width=255),
)
CARD_TRANSACTIONS = Table(
    "card_transactions",
    Field("transaction_id", ID),
    Field("transaction_type_id", ID, parent="transaction_types"),
    Field("bank_card_id", ID, parent="bank_cards"),
    Field("transaction_date", DATE),
    Field("amount", AMOUNT),
    Field("counterpart_id", ID, required=False, parent="transaction_counterparts"),
)
SERVICE_REQUESTS = Table(
    "service_requests",
    Field("request_id", ID),
    Field("customer_id", ID, parent="customers"),
    Field("request_type", TEXT, required=False, width=40, listed=REQUEST_TYPES),
    Field("request_status", TEXT, required=False, width=7, listed=REQUEST_STATUSES),
    Field("date_requested", DATE),
    Field("date_resolved", DATE, required=False),
    Field("branch_id", ID, parent="branches"),
    Field("employee_id", ID, required=False, parent="employees"),
)
FEEDBACK = Table(
    "feedback",
    Field("feedback_id", ID),
    Field("customer_id", ID, parent="customers"),
    Field("employee_id", ID, parent="employees"),
    Field("rating", INTEGER, bounds=(1, 5)),
    Field("date_submitted", DATE),
    Field("comments", TEXT, required=False),
)

# In dependency order: each table follows the tables that its foreign keys reference.
TABLES = {
    table.name: table
    for table in (
        CITIES,
        BRANCHES,
        EMPLOYEES,
        TRANSACTION_TYPES,
        CUSTOMERS,
        ACCOUNTS,
        BANK_CARDS,
        TRANSACTION_COUNTERPARTS,
        CARD_TRANSACTIONS,
        SERVICE_REQUESTS,
        FEEDBACK,
    )
}
