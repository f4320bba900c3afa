"""Generate random bank datasets with low-cardinality keys so that commands often conflict.

All names, numbers and malformed strings are synthetic test data.
"""

import random
from datetime import date, timedelta

from tallybank.schema import TABLES
from tests.support.banks import fill_defaults

TABLE_SIZES = {
    "cities": 4,
    "branches": 10,
    "employees": 14,
    "transaction_types": 4,
    "customers": 24,
    "accounts": 20,
    "bank_cards": 12,
    "transaction_counterparts": 6,
    "card_transactions": 300,
    "service_requests": 24,
    "feedback": 5,
}
NAMES = [
    "Ada",
    "ada",
    "Ada ",
    "Zoë",
    "Zoe\u0308",
    "Ярина",
    "O'Hara",
    "",
    "\U0001f642",
    "～",
]
AMOUNTS = ["0", "-5", "0.01", "10", "25.50", "60", "100", "99999.99"]
BALANCES = ["0", "-20", "50", "100", "100.01", "99999990", "-99999999.99"]
ACCOUNT_STATUSES = ["Open"] * 5 + ["Frozen", "Closed", "open"]
REQUEST_STATUSES = ["Open"] * 4 + ["Closed"] * 4 + ["closed", None]
BAD_TEXTS = [
    None,
    "",
    " ",
    "null",
    "4.0",
    "1e3",
    "2023-02-30",
    "2023-7-4",
    "yes",
    "x" * 300,
    "7\n",
]


class _RandomValueGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def stored_id(self, table):
        """Return an existing ID of the table, or occasionally one past its maximum."""
        return self.randint(1, TABLE_SIZES[table] + 1)

    def any_id(self, table):
        """Return an ID for a command argument: existing, not yet loaded, unknown or null."""
        return None if self.random() < 0.04 else self.randint(1, TABLE_SIZES[table] + 4)

    def day(self):
        return date(2023, 12, 31) - timedelta(
            self.pick(-3, 0, 5, 20, 31, 32, 92, 93, 184, 185, 364, 365, 400)
        )

    def maybe(self, value):
        return None if self.random() < 0.12 else value

    def number(self, prefix=""):
        return f"{prefix}{self.randint(1, 60)}"


def _generate_row(rng, table):
    """Generate a row's randomized columns. Omitted columns are filled with defaults later."""
    row = {
        field.name: rng.stored_id(field.parent) for field in TABLES[table].foreign_keys
    }
    person = {
        "first_name": rng.choice(NAMES[:2]),
        "last_name": rng.choice(NAMES),
        "phone_number": rng.number(rng.pick(*["+380-"] * 9, " +380-")),
    }
    return (
        row
        | {
            "cities": {
                "city_name": rng.pick("Ash", "Ash", "ash", "Elm"),
                "region": rng.pick("Odeska", "Odeska", "Sumska", "odeska"),
                "postal_code": rng.pick("01234", "01234", " 1234", "1234 ", "123456"),
            },
            "branches": {"branch_name": rng.choice(NAMES)},
            "employees": person
            | {
                "speciality": rng.pick(
                    *["Card Services Specialist"] * 3, "Branch Manager", "Cook", None
                )
            },
            "transaction_types": {
                "type_name": rng.pick("Withdrawal", "Withdrawal", "Fee"),
                "is_positive": rng.pick(True, False, None),
                "is_internal": rng.pick(True, False, None),
            },
            "customers": person
            | {
                "identification_code_number": rng.number(),
                "passport_number": rng.number(),
            },
            "accounts": {
                "account_number": rng.maybe(
                    rng.number(rng.pick("UA", "UA", "UA", "ua"))
                ),
                "account_status": rng.choice(ACCOUNT_STATUSES),
                "balance": rng.choice(BALANCES),
                "currency": rng.pick("UAH", "UAH", "EUR", "eur", None),
                "customer_id": rng.pick(1, 2, 3, row.get("customer_id")),
            },
            "bank_cards": _generate_card(rng),
            "transaction_counterparts": {
                "counterpart_card_number": str(rng.randint(1, 20)),
                "counterpart_name": rng.pick("Shop", "Shop", "", "N/A", None),
            },
            "card_transactions": {
                "transaction_date": rng.day(),
                "amount": rng.choice(AMOUNTS),
                "counterpart_id": rng.maybe(row.get("counterpart_id")),
            },
            "service_requests": {
                "customer_id": rng.randint(0, 12),
                "request_type": rng.pick(
                    "Card Inquiry", "Card Inquiry", "Card Opening", "Other", None
                ),
                "request_status": rng.choice(REQUEST_STATUSES),
                "date_requested": max(rng.day(), rng.day()),
                "date_resolved": rng.maybe(rng.day()),
                "employee_id": rng.pick(None, row.get("employee_id")),
            },
            "feedback": {
                "rating": rng.pick(1, 2, 3, 4, 5, 5, -7, 6),
                "comments": rng.pick(None, "", "null", ' "a",\r\nb\\ '),
                "employee_id": rng.pick(1, 2, row.get("employee_id")),
            },
        }[table]
    )


def _generate_card(rng):
    return {
        "card_number": rng.maybe(str(rng.randint(1, 20))),
        "card_type": rng.pick(*["Visa"] * 5, "Mastercard", "VISA", None),
        "validity": rng.pick(True, True, False, None),
    }


def _generate_raw_record(rng):
    table = rng.choice(
        [*TABLES, "customers", "customers", "branches", "employees", "bank_cards"]
    )
    nearby_id = rng.randint(TABLE_SIZES[table] // 2, TABLE_SIZES[table] + 4)
    distant_id = rng.randint(100, 200)
    row = _generate_row(rng, table) | {
        TABLES[table].key: rng.pick(nearby_id, nearby_id, nearby_id, distant_id)
    }
    row |= {
        field.name: 999 for field in TABLES[table].foreign_keys if rng.random() < 0.15
    }
    raw_values = [
        None if value is None else str(value)
        for value in fill_defaults(table, [row])[0].values()
    ]
    raw_values[0] = rng.pick("", " 00") + raw_values[0]
    if rng.random() < 0.2:
        raw_values[rng.randrange(len(raw_values))] = rng.choice(BAD_TEXTS)
    if rng.random() < 0.05:
        table, raw_values = rng.pick(
            (None, raw_values),
            (table.upper(), raw_values),
            (table, raw_values[1:]),
            (table, None),
        )
    return {"target_table": table, "raw_values": raw_values}


def _generate_command(rng, same_branch_pairs, identification_codes):
    customer_id = rng.any_id("customers")
    account_id = rng.any_id("accounts")
    card_id = rng.any_id("bank_cards")
    employee_id = rng.any_id("employees")
    request_id = rng.any_id("service_requests")
    branch_id = rng.any_id("branches")
    matched_request_id, matched_employee_id = rng.choice(
        same_branch_pairs or [(request_id, employee_id)]
    )
    date_range = {"date_from": rng.maybe(rng.day()), "date_to": rng.maybe(rng.day())}
    day = rng.maybe(rng.day())
    text = rng.pick("", "a", "b", None, "x" * 256)
    new_card = _generate_card(rng) | {
        "expiration_date": day,
        "cvv_code": "000",
        "name_on_card": "A",
    }
    weighted_commands = [
        (
            30,
            "post_transaction",
            {
                "card_id": card_id,
                "transaction_type_id": rng.maybe(rng.stored_id("transaction_types")),
                "counterpart_id": rng.pick(
                    None, None, rng.any_id("transaction_counterparts")
                ),
                "amount": rng.maybe(rng.choice(AMOUNTS)),
                "value_date": day,
            },
        ),
        (25, "load_row", _generate_raw_record(rng)),
        (
            6,
            "update_account",
            {
                "account_id": account_id,
                "new_status": rng.pick(None, *ACCOUNT_STATUSES),
                "balance": rng.pick(None, rng.choice(BALANCES)),
            },
        ),
        (6, "issue_card", {"account_id": account_id, "new_card": rng.maybe(new_card)}),
        (
            2,
            "open_request",
            {
                "customer_id": customer_id,
                "branch_id": branch_id,
                "request_type": rng.pick("Card Inquiry", "Other", None),
                "value_date": day,
            },
        ),
        (8, "assign_request", {"request_id": request_id, "employee_id": employee_id}),
        (
            6,
            "assign_request",
            {"request_id": matched_request_id, "employee_id": matched_employee_id},
        ),
        (
            8,
            "update_request",
            {
                "request_id": request_id,
                "new_status": rng.choice(REQUEST_STATUSES),
                "employee_id": rng.pick(None, employee_id, employee_id),
                "value_date": day,
            },
        ),
        (
            12,
            "add_feedback",
            {
                "document_number": rng.maybe(
                    rng.pick(rng.number(), *rng.choices(identification_codes, k=3))
                ),
                "rating": rng.maybe(rng.randint(0, 5)),
                "comments": text,
            },
        ),
        (
            4,
            "update_customer",
            {"customer_id": customer_id, "email": text, "address": rng.pick("c", None)},
        ),
        (4, "delete_customer", {"customer_id": customer_id}),
        (3, "delete_branch", {"branch_id": branch_id}),
        (2, "ask_statement", {"card_id": card_id, **date_range}),
        (1, "ask_balance", {"card_id": card_id}),
        (1, "ask_card_status", {"account_id": account_id}),
        (1, "ask_customer", {"customer_id": customer_id}),
        (4, "ask_sum", {"customer_id": rng.pick(1, 2, 3, customer_id), **date_range}),
        (
            3,
            "ask_count",
            {
                "customer_id": rng.pick(1, 2, 3, customer_id),
                "target_month": rng.pick(1, 11, 12, 12, 13, None),
                "target_year": rng.pick(2023, 2023, 2023, 23, None),
            },
        ),
        (3, "ask_completed", {"employee_id": employee_id, "date_from": day}),
        (2, "ask_document", {"document_number": rng.maybe(rng.number())}),
        (1, "ask_town", {"town_name": rng.pick("Ash", "Elm", "elm", None)}),
        (1, "ask_staff", {"branch_id": branch_id}),
    ]
    _, kind, arguments = rng.choices(
        weighted_commands, [weight for weight, _, _ in weighted_commands]
    )[0]
    return {"kind": kind, **arguments}


def generate_messy_bank(seed, num_commands=1200):
    """Generate table rows and a command journal for ``write_bank``.

    The journal is shuffled and contains duplicates. Its sequence numbers have gaps and start
    below zero.
    """
    rng = _RandomValueGenerator(seed)
    tables = {
        name: [_generate_row(rng, name) for _ in range(size)]
        for name, size in TABLE_SIZES.items()
    }
    same_branch_pairs = [
        (request_id, employee_id)
        for request_id, request in enumerate(tables["service_requests"], start=1)
        for employee_id, employee in enumerate(tables["employees"], start=1)
        if request["branch_id"] == employee["branch_id"]
    ]
    identification_codes = [
        customer["identification_code_number"] for customer in tables["customers"][:12]
    ]
    sequence_numbers = rng.sample(range(-100, 3 * num_commands), num_commands)
    journal = [
        _generate_command(rng, same_branch_pairs, identification_codes) | {"seq": seq}
        for seq in sequence_numbers
    ]
    journal += rng.choices(journal, k=num_commands // 10)
    rng.shuffle(journal)
    return tables | {"bank_commands": journal}
