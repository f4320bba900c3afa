"""Replay all kinds of change commands in a single sequence order.

Ids are allocated to new rows first, so that later commands can reference them. After that, the
dependencies between kinds run one way: inserts, then request changes, then reviews; inserts, then
the ledger. Each kind is therefore decided in bulk, by its own rule, against tables whose rows carry
lifetimes. Only deletions create a cycle, as they depend on the other kinds and vice versa.

Deletions are resolved by fixed-point iteration, initially assuming there are none. All other
commands are decided under that assumption, and the deletions are recomputed. Commands that a wrong
assumption may have affected are then re-evaluated, until the computed deletions match the assumed
ones. A command depends only on earlier ones, so each pass corrects at least the earliest wrong
assumption, and the fixed point equals the result of running the commands sequentially.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, coalesce, col, when

from tallybank.bank import Bank
from tallybank.edits import TableEdit
from tallybank.operators.changes import (
    branches,
    cards,
    customers,
    ledger,
    loading,
    numbering,
    requests,
    reviews,
)
from tallybank.operators.changes.inserts import ID_COLUMN, id_claim, with_key_conflicts
from tallybank.operators.changes.ripples import affected_commands, readers_of
from tallybank.operators.changes.rule import (
    Rule,
    to_outcomes,
    filter_by_kind,
    with_decision,
)
from tallybank.operators.changes.timeline import (
    DELETED_BY,
    extract_deletions,
    insert_deletion_key,
    build_timeline,
)
from tallybank.operators.common.claims import MARKS
from tallybank.operators.common.frames import skew_join, union_all
from tallybank.operators.common.lifetimes import BEGINNING, END, look_up
from tallybank.schema import BANK_CARDS, TABLES
from tallybank.session import map_concurrently, run_concurrently
from tallybank.sources.journal import ARGUMENTS, OUTCOME_SCHEMA, select_commands
from tallybank.sources.scratch import materialize

KINDS = tuple(kind for kind in ARGUMENTS if not kind.startswith("ask_"))

# Tables whose inserts can affect a deletion's outcome. Other inserts are decided once, afterwards.
_INTERDEPENDENT_TABLES = (
    "cities",
    "customers",
    "accounts",
    "feedback",
    *branches.CASCADE_TABLES,
)
_REQUEST_CHANGE_KINDS = {requests.ASSIGNMENT, requests.UPDATE}
_DELETION_KINDS = {branches.KIND, customers.DELETION}


def replay_journal(today: date) -> Rule:
    """Build the rule that replays all change kinds, with reviews submitted on ``today``."""
    decide = partial(_decide, today=today)
    return Rule(KINDS, tuple(TABLES), decide, _build_edits, last_ids=numbering.last_ids)


@dataclass(frozen=True)
class _ReplayContext:
    """Materialized inputs shared by all passes. Steps with no commands to process are skipped.

    ``commands`` holds only the service desk commands and deletions from ``journal``, and ``drawn``
    excludes posting ids. Ledger commands make up most of a journal, and no pass has to shuffle them.
    """

    bank: Bank
    journal: DataFrame
    commands: DataFrame
    kinds: set[str]
    inserts: DataFrame
    drawn: DataFrame
    today: date

    def decide_interlocked(
        self,
        assumed_deletions: DataFrame,
        unaffected_outcomes: DataFrame,
        affected: DataFrame | None = None,
    ) -> DataFrame:
        """Decide the interdependent inserts and service desk commands under ``assumed_deletions``.

        Later passes re-evaluate only the ``affected`` commands and reuse ``unaffected_outcomes``.
        """
        commands, inserts, kinds = (
            self.commands,
            self.inserts.where("interlocked"),
            self.kinds,
        )
        if affected is not None:
            pending = (
                df.join(affected, "seq", "left_semi") for df in (commands, inserts)
            )
            commands, inserts = run_concurrently(
                affected.sparkSession, *(partial(materialize, df) for df in pending)
            )
            kinds = _collect_kinds(commands, inserts)
        outcomes = [unaffected_outcomes]

        def build_current_timeline() -> Bank:
            return build_timeline(self.bank, assumed_deletions, union_all(outcomes))

        if kinds & {loading.KIND, requests.OPENING}:
            key_columns = loading.get_keyed_columns(_INTERDEPENDENT_TABLES)
            outcomes.append(
                _decide_inserts(
                    build_current_timeline(), inserts, assumed_deletions, key_columns
                )
            )
        if kinds & _REQUEST_CHANGE_KINDS:
            timeline = build_current_timeline()
            if affected is not None:
                request_ids = filter_by_kind(commands, *_REQUEST_CHANGE_KINDS).select(
                    "request_id"
                )
                referenced_requests = skew_join(
                    timeline.service_requests, request_ids, "request_id", "left_semi"
                )
                timeline = timeline.with_tables(service_requests=referenced_requests)
            outcomes.append(
                materialize(requests.decide_assignments_and_updates(timeline, commands))
            )
        if reviews.KIND in kinds:
            timeline = build_current_timeline()
            history = self._with_states(
                timeline,
                union_all(outcomes),
                _find_reviewable_requests(timeline, commands),
            )
            review_outcomes = reviews.decide_reviews(history, commands, self.today)
            outcomes.append(_with_allocated_ids(review_outcomes, self.drawn))
        return materialize(self._refuse_ids_in_use(union_all(outcomes), reviews.KIND))

    def leavers(self) -> Bank:
        """Return the stored customers targeted by a deletion, and the rows that reference them."""
        if customers.DELETION not in self.kinds:
            return self.bank
        delete_commands = filter_by_kind(self.commands, customers.DELETION)
        customer_ids = materialize(delete_commands.select("customer_id").distinct())

        def fetch_customer_rows(name: str) -> DataFrame:
            return materialize(
                skew_join(self.bank[name], customer_ids, "customer_id", "left_semi")
            )

        tables = ("customers", *customers.DEPENDENT_TABLES)
        return self.bank.narrowed_to(
            **map_concurrently(customer_ids.sparkSession, fetch_customer_rows, tables)
        )

    def decide_deletions(
        self,
        assumed_deletions: DataFrame,
        decided: DataFrame,
        deletion_candidates: Bank,
    ) -> DataFrame:
        """Decide deletions from the ``decide_interlocked`` outcomes under ``assumed_deletions``."""
        timeline = build_timeline(self.bank, assumed_deletions, decided)
        outcomes = [self.no_outcomes()]
        deletion_candidates = build_timeline(
            deletion_candidates, assumed_deletions, decided
        )
        if branches.KIND in self.kinds:
            branch_ids = (
                filter_by_kind(self.commands, branches.KIND)
                .select("branch_id")
                .distinct()
            )
            staff = materialize(
                timeline.employees.join(branch_ids, "branch_id", "left_semi")
            )
            assigned_requests = skew_join(
                timeline.service_requests, staff, "employee_id", "left_semi"
            )
            history = self._with_states(
                timeline, decided, assigned_requests
            ).with_tables(employees=staff)
            closures, new_closures = branches.decide_from_history(
                history, self.commands
            )
            truncated_requests = branches.truncate_lifetimes_at_closure(
                new_closures, deletion_candidates.service_requests, "branch_id"
            )
            deletion_candidates = deletion_candidates.with_tables(
                service_requests=truncated_requests
            )
            outcomes.append(closures)
        if customers.DELETION in self.kinds:
            outcomes.append(
                customers.DELETE_CUSTOMERS.decide(deletion_candidates, self.commands)
            )
        return materialize(union_all(outcomes))

    def decide_rest(self, deletions: DataFrame, decided: DataFrame) -> DataFrame:
        """Decide the commands no deletion depends on: other inserts, ledger and contact updates."""
        timeline = build_timeline(self.bank, deletions, decided)
        outcomes = [self.no_outcomes()]
        if self.kinds & {loading.KIND, cards.KIND}:
            key_columns = loading.get_keyed_columns(
                name for name in TABLES if name not in _INTERDEPENDENT_TABLES
            )
            key_columns["bank_cards"].append("account_id")
            inserts = self.inserts.where("NOT interlocked")
            outcomes.append(_decide_inserts(timeline, inserts, deletions, key_columns))
            timeline = build_timeline(
                self.bank, deletions, union_all([decided, *outcomes])
            )
        if self.kinds & set(ledger.KINDS):
            ledger_outcomes, posting_ids = run_concurrently(
                self.journal.sparkSession,
                partial(ledger.RUN_LEDGER.decide, timeline, self.journal),
                partial(
                    _allocate_ids_for_kinds,
                    self.bank,
                    self.journal,
                    self.inserts,
                    ledger.POSTING,
                ),
            )
            outcomes.append(_with_allocated_ids(ledger_outcomes, posting_ids))
        if customers.UPDATE in self.kinds:
            outcomes.append(customers.UPDATE_CONTACTS.decide(timeline, self.journal))
        return self._refuse_ids_in_use(union_all(outcomes), ledger.POSTING)

    def no_outcomes(self) -> DataFrame:
        return self.commands.sparkSession.createDataFrame([], OUTCOME_SCHEMA).limit(0)

    def _with_states(
        self, timeline: Bank, decided: DataFrame, selected_requests: DataFrame
    ) -> Bank:
        """Add request history: all changes, but initial states only for ``selected_requests``."""
        filtered_timeline = timeline.with_tables(service_requests=selected_requests)
        if not self.kinds & _REQUEST_CHANGE_KINDS:
            return filtered_timeline
        states = requests.build_request_history(
            filtered_timeline, filter_by_kind(decided, *_REQUEST_CHANGE_KINDS)
        )
        return timeline.with_tables(service_requests=states)

    def _refuse_ids_in_use(self, outcomes: DataFrame, kind: str) -> DataFrame:
        if {kind, loading.KIND} <= self.kinds:
            return numbering.reject_ids_in_use(outcomes, kind)
        return outcomes


def _decide(bank: Bank, journal: DataFrame, today: date) -> DataFrame:
    replay = _prepare_replay(bank, filter_by_kind(journal, *KINDS), today)
    deletion_outcomes = replay.no_outcomes()
    assumed_deletions = extract_deletions(deletion_outcomes)
    run_first_pass = partial(
        replay.decide_interlocked, assumed_deletions, replay.no_outcomes()
    )
    if not replay.kinds & _DELETION_KINDS:
        decided = run_first_pass()
        return to_outcomes(
            union_all([decided, replay.decide_rest(assumed_deletions, decided)])
        )

    decided, deletion_candidates, readers = run_concurrently(
        journal.sparkSession,
        run_first_pass,
        replay.leavers,
        partial(readers_of, bank, replay.inserts.where("interlocked"), replay.commands),
    )
    while True:
        deletion_outcomes = replay.decide_deletions(
            assumed_deletions, decided, deletion_candidates
        )
        previous_deletions = assumed_deletions
        assumed_deletions = materialize(
            extract_deletions(deletion_outcomes.where("accepted"))
        )
        changed = (
            union_all([previous_deletions, assumed_deletions])
            .groupBy("fate", "deleted_at")
            .count()
            .where("count = 1")
        )
        if (changed := materialize(changed.select("fate"))).isEmpty():
            break
        if (affected := affected_commands(readers, changed)).isEmpty():
            break
        unaffected_outcomes = decided.join(affected, "seq", "left_anti")
        decided = replay.decide_interlocked(
            assumed_deletions, unaffected_outcomes, affected
        )
    return to_outcomes(
        union_all(
            [decided, deletion_outcomes, replay.decide_rest(assumed_deletions, decided)]
        )
    )


def _collect_kinds(*tables: DataFrame) -> set[str]:
    kinds = union_all(commands.select("kind") for commands in tables)
    return {kind for (kind,) in kinds.distinct().collect()}


def _allocate_ids_for_kinds(
    bank: Bank, journal: DataFrame, inserts: DataFrame, *kinds: str
) -> DataFrame:
    """Allocate and materialize ids for ``kinds``. Loads in ``inserts`` advance the id counters."""
    auto_id_commands = filter_by_kind(journal, *kinds).select("seq", "kind").distinct()
    counter_events = union_all(
        [filter_by_kind(inserts, loading.KIND), auto_id_commands]
    )
    tables = [numbering.AUTO_ID_TABLES[kind] for kind in kinds]
    return materialize(numbering.allocate_ids(bank, counter_events, tables))


def _with_allocated_ids(outcomes: DataFrame, allocated_ids: DataFrame) -> DataFrame:
    """Set ``new_id`` on accepted outcomes from ``allocated_ids`` and materialize the result."""
    joined = outcomes.join(allocated_ids, "seq", "left")
    return materialize(
        to_outcomes(joined, new_id=when(col("accepted"), col("drawn_id")))
    )


def _prepare_replay(bank: Bank, journal: DataFrame, today: date) -> _ReplayContext:
    """Allocate ids and add key claims to loads, card issues and request openings."""
    # A load may add a second card to an account, but it blocks later card issues for that account.
    is_card = col("target_table") == BANK_CARDS.name
    account_id = when(
        is_card, loading.parse_raw_id(BANK_CARDS.columns.index("account_id"))
    )
    load_claims = array_append(
        "claims", id_claim("bank_cards", "account_id", account_id, MARKS)
    )
    loads = loading.as_inserts(select_commands(journal, loading.KIND)).withColumn(
        "claims", load_claims
    )
    commands = select_commands(
        journal, reviews.KIND, *sorted(_REQUEST_CHANGE_KINDS | _DELETION_KINDS)
    )
    loads, commands, kinds = run_concurrently(
        journal.sparkSession,
        partial(materialize, loads),
        partial(materialize, commands),
        partial(_collect_kinds, journal),
    )

    allocated_ids = _allocate_ids_for_kinds(
        bank, journal, loads, cards.KIND, requests.OPENING, reviews.KIND
    )
    commands_with_ids = select_commands(journal, cards.KIND, requests.OPENING).join(
        allocated_ids, "seq"
    )
    card_claims = array_append(
        "claims", id_claim("bank_cards", ID_COLUMN, col("drawn_id"), MARKS)
    )
    card_issues = cards.with_insert_claims(
        filter_by_kind(commands_with_ids, cards.KIND)
    ).withColumn("claims", card_claims)
    openings = requests.as_inserts(filter_by_kind(commands_with_ids, requests.OPENING))

    is_interdependent = col("target_table").isin(*_INTERDEPENDENT_TABLES) | (
        col("kind") == requests.OPENING
    )
    inserts = union_all([loads, card_issues, openings]).withColumns(
        {
            "turn": col("seq"),
            "fate": insert_deletion_key(),
            "interlocked": is_interdependent.eqNullSafe(True),
        }
    )
    return _ReplayContext(
        bank, journal, commands, kinds, materialize(inserts), allocated_ids, today
    )


def _decide_inserts(
    timeline: Bank,
    inserts: DataFrame,
    deletions: DataFrame,
    key_columns: dict[str, list[str]],
) -> DataFrame:
    inserts = materialize(look_up(inserts, deletions, "fate", "deleted_at AS until"))
    reason = (
        when(col("kind") == loading.KIND, loading.reason())
        .when(col("kind") == cards.KIND, cards.reason())
        .otherwise(requests.insert_rejection_reason())
    )
    decided = with_decision(with_key_conflicts(timeline, inserts, key_columns), reason)
    row_id = when(col("accepted"), coalesce("drawn_id", loading.parse_raw_id()))
    return materialize(to_outcomes(decided, new_id=row_id))


def _find_reviewable_requests(timeline: Bank, commands: DataFrame) -> DataFrame:
    """Return the requests of customers who ever held an identification code used in a review."""
    review_codes = (
        filter_by_kind(commands, reviews.KIND)
        .selectExpr("document_number AS code")
        .distinct()
    )
    customer_codes = timeline.customers.selectExpr(
        "customer_id", "identification_code_number AS code"
    )
    reviewers = materialize(
        skew_join(customer_codes, review_codes, "code", "left_semi").select(
            "customer_id"
        )
    )
    return skew_join(timeline.service_requests, reviewers, "customer_id", "left_semi")


def _build_edits(bank: Bank, accepted: DataFrame) -> dict[str, TableEdit]:
    """Build each rule's edits against the rows left after all deletions, including new rows."""
    deletions = materialize(extract_deletions(accepted))
    is_live = col("deleted_at") == END
    timeline = build_timeline(bank, deletions, accepted)
    live_tables = Bank(lambda name: timeline[name].where(is_live))

    def filter_live_changes(table: str, *kinds: str) -> DataFrame:
        """Return the changes of these kinds, excluding those to rows that were later deleted."""
        changes = filter_by_kind(accepted, *kinds)
        return look_up(
            changes, live_tables[table], TABLES[table].key, "true AS kept"
        ).where("kept")

    request_changes = filter_live_changes(
        "service_requests", requests.ASSIGNMENT, requests.UPDATE
    )
    updates = {
        **ledger.RUN_LEDGER.edits(live_tables, accepted),
        **requests.request_edits(live_tables, request_changes),
        **customers.UPDATE_CONTACTS.edits(
            live_tables, filter_live_changes("customers", customers.UPDATE)
        ),
    }

    def build_table_edit(name: str) -> TableEdit:
        if name in updates and updates[name].revised is not None:
            return TableEdit(revised=updates[name].revised)
        if name in DELETED_BY:
            return TableEdit(revised=live_tables[name])
        inserted = live_tables[name].where(col("inserted_at") > BEGINNING)
        return TableEdit(inserted=inserted.select(*TABLES[name].columns))

    return {name: build_table_edit(name) for name in TABLES}
