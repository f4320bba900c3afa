"""Replace an account's card, preserving its id and therefore its transactions.

The new number must not be in use by another card at that time, and the old one is released. Most
commands request a number that no other card ever uses, or one that is never released; these are
resolved immediately. Parallel passes then track the successive holders of each contested number.
Only the remaining conflict chains are processed sequentially, within each connected component of
conflicting cards.
"""

from __future__ import annotations

from collections import Counter
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from tallybank.bank import Bank
from tallybank.edits import TableEdit
from tallybank.functions.rules import any_of, first_failure_reason, violates_constraints
from tallybank.operators.changes.cards import KIND
from tallybank.operators.changes.rule import Rule, to_outcomes, with_decision
from tallybank.operators.common.claims import PARALLEL_PASSES
from tallybank.operators.common.components import build_star_forest, with_component
from tallybank.operators.common.frames import skew_join, union_all
from tallybank.operators.common.lifetimes import BEGINNING, END, look_up_max
from tallybank.operators.common.neighbours import with_next, with_previous
from tallybank.schema import BANK_CARDS
from tallybank.sources.journal import NEW_CARD_SCHEMA, select_commands
from tallybank.sources.scratch import materialize

_MOVE_COLUMNS = ("seq", "card_id", "card_number")


def _decide(bank: Bank, journal: DataFrame) -> DataFrame:
    commands = look_up_max(
        select_commands(journal, KIND), bank.bank_cards, "account_id", "card_id"
    )
    validation_error = first_failure_reason(
        card_not_found=isnull("card_id"),
        constraint_violation=any_of(
            violates_constraints(BANK_CARDS[n], f"new_card.{n}")
            for n in NEW_CARD_SCHEMA.names
        ),
    )
    commands = materialize(commands.withColumn("fault", validation_error))
    stored_numbers = bank.bank_cards.select(
        lit(BEGINNING).alias("seq"), "card_id", "card_number"
    )
    valid_moves = commands.where("fault IS NULL").select(
        "seq", "card_id", "new_card.card_number"
    )
    conflicts = _find_number_conflicts(stored_numbers.union(valid_moves)).withColumn(
        "clash", lit("constraint_violation")
    )
    return to_outcomes(
        with_decision(
            commands.join(conflicts, "seq", "left"), coalesce("fault", "clash")
        )
    )


def _find_number_conflicts(moves: DataFrame) -> DataFrame:
    """Return the ``seq`` of each move whose number is in use by another card.

    A move assigns a number to a card. Stored assignments are ordered first.
    """
    last_moves = moves.groupBy("card_id").agg(F.max("seq").alias("last_seq"))
    moves = skew_join(moves, last_moves, "card_id")
    # The first card to hold a number never releases it if that card has no later move.
    contested_numbers = (
        moves.where("card_number IS NOT NULL")
        .groupBy("card_number")
        .agg(
            expr("min(struct(seq, seq < last_seq AS may_leave)) AS first"),
            expr("min(card_id) < max(card_id) AS contested"),
        )
        .where("contested")
    )
    is_blocked = expr("(seq > first.seq AND NOT first.may_leave) IS TRUE")
    moves = materialize(
        skew_join(moves, contested_numbers, "card_number", "left").withColumn(
            "out", is_blocked
        )
    )

    rejected_dfs = [moves.where("out").select("seq")]
    moves = _filter_relevant_moves(
        moves.where("NOT out"), expr("first.may_leave IS TRUE")
    )
    prev_pending_count = 0
    for pass_number in count(1):
        move_statuses = materialize(_standing(moves))
        rejected_dfs.append(move_statuses.where("out").select("seq"))
        pending_count = move_statuses.where("NOT out AND NOT granted").count()
        if not pending_count:
            return union_all(rejected_dfs)
        moves = materialize(_release_vacated_numbers(move_statuses))
        # Extra passes are only worthwhile while each resolves at least 10% of the pending moves.
        if pass_number >= PARALLEL_PASSES and pending_count > 0.9 * prev_pending_count:
            break
        prev_pending_count = pending_count

    is_unresolved = col("card_number").isNotNull()
    relevant_moves = _filter_relevant_moves(moves, is_unresolved)
    endpoints = "card_id", xxhash64("card_number")
    edges = (
        relevant_moves.where(is_unresolved)
        .select(greatest(*endpoints), least(*endpoints))
        .toDF("higher", "lower")
    )
    grouped_moves = with_component(
        relevant_moves, "card_id", build_star_forest(edges), "group"
    )
    return union_all([*rejected_dfs, _clashes_in_order(grouped_moves)])


def _filter_relevant_moves(moves: DataFrame, is_unresolved: Column) -> DataFrame:
    """Keep unresolved moves and their successors. No other move can release a contested number."""
    flagged = with_previous(moves, ["card_id"], "after_open", is_unresolved)
    return materialize(
        flagged.where(is_unresolved | col("after_open")).select(*_MOVE_COLUMNS)
    )


def _standing(moves: DataFrame) -> DataFrame:
    """Resolve the moves to each number up to the point where its first holder may release it.

    Resolved moves are flagged ``granted`` or ``out`` (rejected). A granted move holds its number
    at least until the move at ``leaves_at``.
    """
    moves = with_next(
        moves, ["card_id"], "next", struct("seq", "card_number")
    ).selectExpr(
        *_MOVE_COLUMNS,
        f"coalesce(next.seq, {END}) AS next_seq",
        "next.card_number <=> card_number stays",
    )
    contested_numbers = (
        moves.where("card_number IS NOT NULL")
        .groupBy("card_number", "card_id")
        .agg(
            expr("min(seq) AS since"),
            expr("min(if(stays, NULL, next_seq)) AS until"),
            expr(f"max(if(seq = {BEGINNING}, next_seq, NULL)) AS stored_until"),
        )
        .groupBy("card_number")
        .agg(
            expr(
                "min(struct(since, ~until AS longest_first, until, card_id)) AS first"
            ),
            # Stored cards may share a number. If so, they also block each other's requests for it.
            expr("count(stored_until) > 1 AS shared"),
            expr("max(stored_until) AS shared_until"),
            expr("count(*) AS cards"),
        )
        .where("cards > 1")
    )
    in_first_hold = f"seq > {BEGINNING} AND seq <= first.until"
    return skew_join(moves, contested_numbers, "card_number", "left").selectExpr(
        "seq",
        "card_id",
        "if(first IS NULL, NULL, card_number) AS card_number",
        f"({in_first_hold} AND (card_id <> first.card_id OR seq < shared_until)) IS TRUE AS out",
        f"first IS NULL OR seq = {BEGINNING} "
        f"OR ({in_first_hold} AND card_id = first.card_id AND NOT shared) AS granted",
        "if(shared, next_seq, first.until) AS leaves_at",
    )


def _release_vacated_numbers(move_statuses: DataFrame) -> DataFrame:
    """Drop rejected moves and null out granted numbers that a later granted move supersedes."""
    granted_moves = move_statuses.where(f"granted AND seq > {BEGINNING}").selectExpr(
        "card_id", "seq AS leaves_at", "true AS leaves"
    )
    return skew_join(
        move_statuses.where("NOT out"), granted_moves, ["card_id", "leaves_at"], "left"
    ).selectExpr(
        "seq", "card_id", "if(granted AND leaves, NULL, card_number) AS card_number"
    )


def _clashes_in_order(moves: DataFrame) -> DataFrame:
    def find_partition_conflicts(batches):
        current_group = None
        number_by_card = {}
        holder_counts = Counter()
        for batch in batches:
            rejected_seqs = []
            for group, group_rows in groupby(
                zip(*batch.to_pydict().values()), itemgetter(0)
            ):
                if group != current_group:
                    current_group = group
                    number_by_card = {}
                    holder_counts = Counter()
                for _, seq, card_id, number in group_rows:
                    old_number = number_by_card.get(card_id)
                    if (
                        seq > BEGINNING
                        and number is not None
                        and holder_counts[number] > (old_number == number)
                    ):
                        rejected_seqs.append(seq)
                    else:
                        holder_counts[old_number] -= 1
                        holder_counts[number] += 1
                        number_by_card[card_id] = number
            yield pa.record_batch({"seq": pa.array(rejected_seqs, pa.int64())})

    projected = moves.select("group", "seq", "card_id", "card_number")
    sorted_moves = projected.repartition("group").sortWithinPartitions("group", "seq")
    return sorted_moves.mapInArrow(find_partition_conflicts, "seq long")


def _build_edits(bank: Bank, accepted: DataFrame) -> dict[str, TableEdit]:
    latest_cards = accepted.groupBy("card_id").agg(
        max_by("new_card", "seq").alias("new_card")
    )
    card_exprs = {
        n: expr(f"if(new_card IS NULL, {n}, new_card.{n})")
        for n in NEW_CARD_SCHEMA.names
    }
    return {
        "bank_cards": TableEdit(
            bank.bank_cards.join(latest_cards, "card_id", "left").withColumns(
                card_exprs
            )
        )
    }


def with_old_numbers(outcomes: DataFrame, initial_bank: Bank) -> DataFrame:
    """Add ``old_card_number``, the card's number immediately before each command."""
    accepted_number = when(col("accepted"), struct("new_card.card_number"))
    stored_numbers = initial_bank.bank_cards.select(
        "card_id", struct("card_number").alias("stored")
    )
    joined = skew_join(
        with_previous(outcomes, ["card_id"], "given", accepted_number),
        stored_numbers,
        "card_id",
        "left",
    )
    return joined.withColumn(
        "old_card_number", coalesce("given", "stored")["card_number"]
    )


REPLACE_CARDS = Rule((KIND,), ("bank_cards",), _decide, _build_edits)
