"""Reference implementation of the change rules that applies commands sequentially to dicts."""

import re
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    LongType,
    StringType,
)

from tallybank.schema import REQUEST_TYPES, TABLES
from tests.support.banks import read_rows

TODAY = date(2023, 12, 31)
MONTH_AGO = date(2023, 11, 30)

INSERT_TABLE_BY_KIND = {
    "post_transaction": "card_transactions",
    "issue_card": "bank_cards",
    "open_request": "service_requests",
    "add_feedback": "feedback",
}


def parse_value(text, data_type):
    """Parse a raw string as ``data_type``. Raise ``ValueError`` if it is invalid."""
    if text is None or isinstance(data_type, StringType):
        return text
    text = text.strip(" ")
    if (
        isinstance(data_type, BooleanType)
        and text.isascii()
        and text.lower()
        in (
            "true",
            "false",
        )
    ):
        return text.lower() == "true"
    if isinstance(data_type, DateType) and re.fullmatch(
        r"\d{4}-\d\d-\d\d", text, re.ASCII
    ):
        return date.fromisoformat(text)
    if isinstance(data_type, IntegralType) and re.fullmatch(r"-?\d+", text, re.ASCII):
        limit = 2**63 if isinstance(data_type, LongType) else 2**31
        if -limit <= int(text) < limit:
            return int(text)
    if isinstance(data_type, DecimalType) and re.fullmatch(
        r"-?\d+(\.\d+)?", text, re.ASCII
    ):
        with localcontext() as context:
            context.prec = len(text) + 3
            value = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if abs(value) < 10 ** (data_type.precision - 2):
            return value
    raise ValueError(text)


def find_violated_rules(field, value):
    if value is None:
        return {"not_null"} if field.required else set()
    checks = {
        "width": field.width and len(value) > field.width,
        "domain": field.listed and value not in field.listed,
        "pattern": field.prefix and not value.startswith(field.prefix),
        "length": field.length and len(value.rstrip(" ")) != field.length,
        "range": field.bounds and not field.bounds[0] <= value <= field.bounds[1],
    }
    return {rule for rule, is_violated in checks.items() if is_violated}


class ReferenceModel:
    """In-memory model of the bank, used as a test oracle.

    A job for a single command kind may assign its own IDs, so inserted rows are stored under the
    placeholder key ``("new", seq)``. With ``real_ids``, IDs come from a per-table counter, as in a
    journal replay, so later commands can reference them.
    """

    def __init__(self, input_dir, real_ids=False):
        self.tables = {
            name: {row[table.key]: row for row in read_rows(input_dir, name)}
            for name, table in TABLES.items()
        }
        self.journal = {
            row["seq"]: row for row in read_rows(input_dir, "bank_commands")
        }
        self.real_ids = real_ids
        self.counters = {
            name: max(rows, default=0) for name, rows in self.tables.items()
        }
        self.cards_of = defaultdict(list)
        for card in self.rows("bank_cards"):
            self.cards_of[card["account_id"]].append(card)

    def rows(self, table, **filters):
        matches = self.tables[table].values()
        for column, value in filters.items():
            matches = [row for row in matches if row[column] == value]
        return list(matches)

    def commands(self, *kinds):
        return [cmd for _, cmd in sorted(self.journal.items()) if cmd["kind"] in kinds]

    def run(self, commands):
        """Apply commands in order and return one outcome per command.

        Each outcome holds the command, its rejection ``reason`` and any fields its handler sets.
        """
        outcomes = []
        for cmd in commands:
            outcome = dict(cmd, row_id=None)
            if table := INSERT_TABLE_BY_KIND.get(cmd["kind"]):
                self.counters[table] += 1
            reason = getattr(self, cmd["kind"])(outcome)
            outcomes.append(outcome | {"accepted": reason is None, "reason": reason})
        return outcomes

    def _insert(self, table, row_id, /, **values):
        row = {name: values.get(name) for name in TABLES[table].columns} | {
            TABLES[table].key: row_id
        }
        self.tables[table][row_id] = row
        if table == "bank_cards":
            self.cards_of[row["account_id"]].append(row)

    def _new_id(self, cmd):
        allocated_id = self.counters[INSERT_TABLE_BY_KIND[cmd["kind"]]]
        cmd["row_id"] = allocated_id if self.real_ids else ("new", cmd["seq"])
        return cmd["row_id"]

    def _pass_status_to_cards(self, account):
        if account["account_status"] in ("Open", "Closed", "Frozen"):
            for card in self.cards_of[account["account_id"]]:
                card["validity"] = account["account_status"] == "Open"

    def load_row(self, cmd):
        table = TABLES.get(cmd["target_table"])
        raw_values = cmd["raw_values"]
        cmd["row_id"] = None
        if table is None or raw_values is None or len(raw_values) != len(table.fields):
            return "bad_shape"
        try:
            row = {
                f.name: parse_value(text, f.type)
                for f, text in zip(table.fields, raw_values)
            }
        except ValueError:
            return "bad_type"
        if violations := set().union(
            *(find_violated_rules(f, row[f.name]) for f in table.fields)
        ):
            return (
                "bad_type"
                if "width" in violations
                else "null_value" if "not_null" in violations else "bad_value"
            )
        if abs(row[table.key]) <= 2**62:
            self.counters[table.name] = max(self.counters[table.name], row[table.key])
        non_null_unique_columns = [
            name for name in table.unique_columns if row[name] is not None
        ]
        if row[table.key] in self.tables[table.name] or any(
            self.rows(table.name, **{n: row[n]}) for n in non_null_unique_columns
        ):
            return "duplicate_key"
        if any(
            row[f.name] is not None and row[f.name] not in self.tables[f.parent]
            for f in table.foreign_keys
        ):
            return "missing_parent"
        cmd["row_id"] = row[table.key]
        self._insert(table.name, row[table.key], **row)

    def post_transaction(self, cmd):
        card = self.tables["bank_cards"].get(cmd["card_id"])
        account = card and self.tables["accounts"].get(card["account_id"])
        transaction_type = self.tables["transaction_types"].get(
            cmd["transaction_type_id"]
        )
        is_credit = transaction_type and transaction_type["is_positive"]
        amount = cmd["amount"]
        cmd["account_id"], cmd["balance_after"] = (
            account and account["account_id"],
            account and account["balance"],
        )
        if card and card["validity"] is False:
            return "card_invalid"
        if (
            account
            and amount is not None
            and not is_credit
            and amount > account["balance"]
        ):
            return "insufficient_funds"
        if None in (amount, cmd["value_date"], account, transaction_type):
            return "constraint_violation"
        counterpart_id = cmd["counterpart_id"]
        if (
            counterpart_id is not None
            and counterpart_id not in self.tables["transaction_counterparts"]
        ):
            return "constraint_violation"
        balance = account["balance"] + (amount if is_credit else -amount)
        if abs(balance) >= 100_000_000:
            return "constraint_violation"
        cmd["balance_after"] = account["balance"] = balance
        self._pass_status_to_cards(account)
        transaction = cmd | {
            "bank_card_id": cmd["card_id"],
            "transaction_date": cmd["value_date"],
        }
        self._insert("card_transactions", self._new_id(cmd), **transaction)

    def update_account(self, cmd):
        account = self.tables["accounts"].get(cmd["account_id"])
        cmd["account_id"], cmd["balance_after"] = (
            account and account["account_id"],
            account and account["balance"],
        )
        if not account:
            return "account_not_found"
        if cmd["new_status"] not in (None, "Open", "Closed", "Frozen"):
            return "constraint_violation"
        account["account_status"] = cmd["new_status"] or account["account_status"]
        if cmd["balance"] is not None:
            cmd["balance_after"] = account["balance"] = cmd["balance"]
        self._pass_status_to_cards(account)

    def issue_card(self, cmd):
        card = cmd["new_card"]
        if self.cards_of[cmd["account_id"]]:
            return "card_exists"
        if cmd["account_id"] not in self.tables["accounts"] or card is None:
            return "constraint_violation"
        if any(
            find_violated_rules(TABLES["bank_cards"][name], value)
            for name, value in card.items()
        ):
            return "constraint_violation"
        if card["card_number"] is not None and self.rows(
            "bank_cards", card_number=card["card_number"]
        ):
            return "constraint_violation"
        self._insert(
            "bank_cards", self._new_id(cmd), account_id=cmd["account_id"], **card
        )

    def open_request(self, cmd):
        if cmd["customer_id"] not in self.tables["customers"]:
            return "customer_not_found"
        if cmd["branch_id"] not in self.tables["branches"]:
            return "branch_not_found"
        if cmd["value_date"] is None or cmd["request_type"] not in (
            None,
            *REQUEST_TYPES,
        ):
            return "constraint_violation"
        new_request = cmd | {
            "request_status": "Open",
            "date_requested": cmd["value_date"],
            "employee_id": None,
        }
        self._insert("service_requests", self._new_id(cmd), **new_request)

    def assign_request(self, cmd):
        request = self.tables["service_requests"].get(cmd["request_id"])
        employee = self.tables["employees"].get(cmd["employee_id"])
        cmd["assignee_after"] = request and request["employee_id"]
        if not request or request["request_status"] != "Open":
            return "request_not_open"
        if not employee or employee["branch_id"] != request["branch_id"]:
            return "wrong_branch"
        cmd["assignee_after"] = request["employee_id"] = cmd["employee_id"]

    def update_request(self, cmd):
        request = self.tables["service_requests"].get(cmd["request_id"])
        cmd["duration_days"] = None
        if not request:
            return "request_not_found"
        if cmd["new_status"] not in (None, "Open", "Closed"):
            return "constraint_violation"
        if (
            cmd["employee_id"] is not None
            and cmd["employee_id"] not in self.tables["employees"]
        ):
            return "constraint_violation"
        if cmd["new_status"] == "Closed":
            if None in (cmd["employee_id"], cmd["value_date"]):
                return "incomplete_closure"
            cmd["duration_days"] = (cmd["value_date"] - request["date_requested"]).days
        request.update(
            request_status=cmd["new_status"],
            employee_id=cmd["employee_id"],
            date_resolved=cmd["value_date"],
        )

    def add_feedback(self, cmd):
        cmd.update(customer_id=None, request_id=None, employee_id=None)
        matching_customers = self.rows(
            "customers", identification_code_number=cmd["document_number"]
        )
        if not matching_customers:
            return "customer_not_found"
        cmd["customer_id"] = min(
            customer["customer_id"] for customer in matching_customers
        )
        closed_requests = self.rows(
            "service_requests", customer_id=cmd["customer_id"], request_status="Closed"
        )
        if not closed_requests:
            return "no_closed_request"
        latest = max(
            closed_requests,
            key=lambda request: (request["date_requested"], request["request_id"]),
        )
        cmd.update(request_id=latest["request_id"], employee_id=latest["employee_id"])
        if latest["date_requested"] < MONTH_AGO:
            return "request_outdated"
        if (
            cmd["rating"] not in range(1, 6)
            or cmd["employee_id"] not in self.tables["employees"]
        ):
            return "constraint_violation"
        self._insert("feedback", self._new_id(cmd), date_submitted=TODAY, **cmd)

    def update_customer(self, cmd):
        customer = self.tables["customers"].get(cmd["customer_id"])
        updates = {
            name: cmd[name] for name in ("email", "address") if cmd[name] is not None
        }
        if not customer:
            return "customer_not_found"
        if any(len(text) > 255 for text in updates.values()):
            return "constraint_violation"
        customer.update(updates)

    def delete_customer(self, cmd):
        if cmd["customer_id"] not in self.tables["customers"]:
            return "customer_not_found"
        if any(
            self.rows(t, customer_id=cmd["customer_id"])
            for t in ("accounts", "service_requests", "feedback")
        ):
            return "still_referenced"
        del self.tables["customers"][cmd["customer_id"]]

    def delete_branch(self, cmd):
        branch_id = cmd["branch_id"]
        cmd.update(deleted_requests=0, deleted_employees=0)
        if branch_id not in self.tables["branches"]:
            return "branch_not_found"
        employee_ids = {
            employee["employee_id"]
            for employee in self.rows("employees", branch_id=branch_id)
        }
        if any(
            feedback["employee_id"] in employee_ids
            for feedback in self.rows("feedback")
        ):
            return "blocked_by_feedback"
        if any(
            r["employee_id"] in employee_ids and r["branch_id"] != branch_id
            for r in self.rows("service_requests")
        ):
            return "blocked_by_request"
        cmd.update(
            deleted_requests=len(self.rows("service_requests", branch_id=branch_id)),
            deleted_employees=len(employee_ids),
        )
        for table in ("branches", "employees", "service_requests"):
            for row in self.rows(table, branch_id=branch_id):
                del self.tables[table][row[TABLES[table].key]]
