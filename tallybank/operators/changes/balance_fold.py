"""Sequential ledger processing, required for accounts that have hit a limit."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallybank.operators.common.lifetimes import BEGINNING
from tallybank.schema import BALANCE

# Balances are integer cents whose absolute value must be strictly below this limit.
BALANCE_LIMIT_CENTS = 10**BALANCE.precision

# Sentinel for null, because columns containing nulls are slow to read in Python.
UNSET = BEGINNING

# An entry's ``verdict`` is an index into this tuple.
REJECTION_REASONS = (None, "card_invalid", "insufficient_funds", "constraint_violation")
ACCEPTED, CARD_INVALID, INSUFFICIENT_FUNDS, CONSTRAINT_VIOLATION = range(
    len(REJECTION_REASONS)
)

# Per-account state: the balance, the card validity implied by the account status (1, 0 or UNSET),
# and the seq of the last accepted entry, which propagated that validity to the cards.
STATE_COLUMNS = ("cents", "validity", "synced_at")
ENTRY_COLUMNS = (
    "account_id",
    "seq",
    "card_validity",  # 1 or 0 as stored; UNSET for an entry that uses no card
    "card_since",  # seq at which the card was created
    "needs_cents",  # minimum balance required to accept the entry
    "adds_cents",
    "sets_cents",
    "sets_validity",
    "malformed",  # 1 if the entry must be rejected regardless of the balance
)

# Rejections come in bursts, so after a rejection this many entries are processed row by row.
SCALAR_STEPS = 128


def fold(entries: DataFrame) -> DataFrame:
    """Return each entry's ``seq``, ``verdict`` and resulting ``STATE_COLUMNS`` as ``<name>_after``.

    Each account's state is initialized from its first entry. Spark sorts the entries and streams
    them through the task, so an account's entries do not need to fit in memory.
    """
    result_columns = ("verdict", *(f"{name}_after" for name in STATE_COLUMNS))

    def apply_scalar(rows: np.ndarray, state: tuple, out: np.ndarray) -> tuple:
        """Apply the rules row by row, writing results to ``out``, and return the final state."""
        current_account_id, balance, validity, synced_at = state
        for i, entry in enumerate(rows.tolist()):
            (
                account_id,
                seq,
                card_validity,
                card_since,
                min_balance,
                delta,
                new_balance,
                new_validity,
                malformed,
            ) = entry[: len(ENTRY_COLUMNS)]
            if account_id != current_account_id:
                current_account_id, balance, validity, synced_at = (
                    account_id,
                    *entry[len(ENTRY_COLUMNS) :],
                )
            if card_validity != UNSET and validity != UNSET and synced_at > card_since:
                card_validity = validity

            if card_validity == 0:
                verdict = CARD_INVALID
            elif balance < min_balance:
                verdict = INSUFFICIENT_FUNDS
            elif malformed or abs(balance + delta) >= BALANCE_LIMIT_CENTS:
                verdict = CONSTRAINT_VIOLATION
            else:
                verdict, synced_at = ACCEPTED, seq
                balance = balance + delta if new_balance == UNSET else new_balance
                validity = validity if new_validity == UNSET else new_validity
            out[i] = verdict, balance, validity, synced_at
        return current_account_id, balance, validity, synced_at

    def apply_vectorized(rows: np.ndarray, state: tuple, out: np.ndarray) -> int:
        """Bulk-accept postings up to the next rejection or update and return the accepted count."""
        current_account_id, balance, validity, synced_at = state
        (
            account_id,
            seq,
            card_validity,
            card_since,
            min_balance,
            delta,
            _,
            _,
            malformed,
        ) = rows.T[:9]
        balance_after = balance + np.cumsum(delta)
        is_card_valid = (card_validity == 1) | (
            (card_validity == 0) & (validity == 1) & (synced_at > card_since)
        )
        within_limits = (balance_after - delta >= min_balance) & (
            np.abs(balance_after) < BALANCE_LIMIT_CENTS
        )
        accepted = (
            (account_id == current_account_id)
            & is_card_valid
            & (validity != 0)
            & within_limits
            & (malformed == 0)
        )
        n = int(np.append(accepted, False).argmin())
        out[:n] = np.stack(
            np.broadcast_arrays(ACCEPTED, balance_after[:n], validity, seq[:n]), axis=1
        )
        return n

    def process_batches(batches):
        state = None, 0, UNSET, UNSET
        for batch in batches:
            rows = np.stack([column.to_numpy() for column in batch.columns], axis=1)
            out = np.empty((len(rows), len(result_columns)), np.int64)
            offset = 0
            while offset < len(rows):
                state = apply_scalar(
                    rows[offset : offset + SCALAR_STEPS], state, out[offset:]
                )
                offset = offset + SCALAR_STEPS
                chunk_size = SCALAR_STEPS
                while n := apply_vectorized(
                    rows[offset : offset + chunk_size], state, out[offset:]
                ):
                    offset, chunk_size, state = (
                        offset + n,
                        2 * n,
                        (state[0], *out[offset + n - 1, 1:].tolist()),
                    )
            yield pa.record_batch(
                {"seq": batch["seq"], **dict(zip(result_columns, out.T.copy()))}
            )

    return (
        entries.select(*ENTRY_COLUMNS, *STATE_COLUMNS)
        .repartition("account_id")
        .sortWithinPartitions("account_id", "seq")
        .mapInArrow(
            process_batches,
            ", ".join(f"{name} long" for name in ("seq", *result_columns)),
        )
    )
