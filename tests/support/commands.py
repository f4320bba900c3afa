"""Factory functions for journal commands. All numbers and cards are synthetic."""

from tests.support.banks import fill_defaults

CREDIT, DEBIT = 1, 2
TRANSACTION_TYPES = [{"is_positive": True}, {"is_positive": False}]


def make_command(kind, **fields):
    return {"kind": kind, **fields}


def post_transaction_command(transaction_type_id, amount, card_id=1):
    return make_command(
        "post_transaction",
        card_id=card_id,
        transaction_type_id=transaction_type_id,
        amount=amount,
        value_date="2023-12-31",
    )


def issue_card_command(account_id, card_number):
    card = {
        "card_number": card_number,
        "expiration_date": "2030-01-01",
        "cvv_code": "000",
        "name_on_card": "A",
    }
    return make_command("issue_card", account_id=account_id, new_card=card)


def load(table_name, **overrides):
    """Build a ``load_row`` command from valid defaults and possibly invalid ``overrides``."""
    row = fill_defaults(table_name, [overrides])[0]
    raw_values = [None if value is None else str(value) for value in row.values()]
    return make_command("load_row", target_table=table_name, raw_values=raw_values)
