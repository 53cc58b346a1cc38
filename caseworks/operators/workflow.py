"""The write workflow as batch transforms over a command log.

Applying commands one at a time in ``seq`` order is equivalent to the set
computation below, because whether a command is accepted never depends on
another command's effect, only on its own body and on whether its case
exists at that moment. Cases are never deleted, so a case exists at ``seq``
when it is in the snapshot or was created by an accepted create with a lower
``seq``; new ids are consecutive in ``seq`` order, so each is known up front.

Effects per case then follow from aggregates over the accepted commands:

* status and updated_at come from the highest-``seq`` command;
* the officer from the highest-``seq`` status change that names one;
* closed_at: with ``r`` the last change to an open status, a terminal final
  status keeps the time of the first terminal change after ``r``; without
  ``r`` it keeps the stored closed_at, else that first terminal time; an open
  final status clears it.

Aggregates combine map-side, so a case targeted by a third of all commands
still sends one partial row per task; the only join on the case id pairs
commands with one row per case, which adaptive execution splits when skewed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseworks import policy
from caseworks.functions.columns import case_number, in_domain, is_terminal, nonempty, sla_due
from caseworks.plans.ordering import number_by_key, number_within, stable
from caseworks.sources.schemas import CASE_COLUMNS

WHITE_SPACE = r"\p{IsWhite_Space}"

# Status changes of one case are compared within spans of 2^20 seq values.
SPAN_BITS = 20


def _empty(col: Column) -> Column:
    return col.isNull() | (col == "")


def validate_intake(commands: DataFrame) -> DataFrame:
    """Create commands with their validated fields and reject reason."""
    name, kind = F.col("citizen_name"), F.col("case_type")
    reason = (
        F.when(F.col("decode_error").isNotNull(), F.lit("malformed_body"))
        .when(_empty(name) | _empty(kind), F.lit("missing_name_or_type"))
        .when(~in_domain(kind, policy.CASE_TYPES), F.lit("unknown_case_type"))
    )
    priority = F.when(in_domain(F.col("priority"), policy.PRIORITIES), F.col("priority")).otherwise(
        F.lit(policy.DEFAULT_PRIORITY)
    )
    return commands.where(F.col("op") == "create").select(
        "seq", "citizen_name", "case_type", priority.alias("priority"), reason.alias("reject_reason")
    )


def validate_status(commands: DataFrame) -> DataFrame:
    """Status-change commands: domain check and empty officer as none."""
    reason = (
        F.when(F.col("decode_error").isNotNull(), F.lit("malformed_body"))
        .when(~F.coalesce(in_domain(F.col("status"), policy.STATUSES), F.lit(False)), F.lit("invalid_status"))
    )
    return commands.where(F.col("op") == "set_status").select(
        "seq", "case_id", "status", nonempty(F.col("actor")).alias("officer"), reason.alias("reject_reason")
    )


def strip_white_space(text: Column) -> Column:
    """Leading and trailing Unicode white space removed."""
    return F.regexp_replace(text, rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def validate_notes(commands: DataFrame, trim: bool = False) -> DataFrame:
    """Add-note commands: non-empty body and default author."""
    body = strip_white_space(F.col("note_body")) if trim else F.col("note_body")
    reason = F.when(F.col("decode_error").isNotNull(), F.lit("malformed_body")).when(_empty(body), F.lit("empty_body"))
    return commands.where(F.col("op") == "add_note").select(
        "seq",
        "case_id",
        F.coalesce(nonempty(F.col("actor")), F.lit(policy.DEFAULT_NOTE_AUTHOR)).alias("author"),
        body.alias("body"),
        reason.alias("reject_reason"),
    )


def _content_reason() -> Column:
    """The first reason a command is refused on its own content."""
    op = F.col("op")
    return (
        F.when(op == "unknown", F.lit("unknown_route"))
        .when(F.col("decode_error").isNotNull(), F.lit("malformed_body"))
        .when((op == "create") & (_empty(F.col("citizen_name")) | _empty(F.col("case_type"))), F.lit("missing_name_or_type"))
        .when((op == "create") & ~in_domain(F.col("case_type"), policy.CASE_TYPES), F.lit("unknown_case_type"))
        .when(
            (op == "set_status") & ~F.coalesce(in_domain(F.col("status"), policy.STATUSES), F.lit(False)),
            F.lit("invalid_status"),
        )
        .when((op == "add_note") & _empty(F.col("note_body")), F.lit("empty_body"))
    )


class Replay:
    """The result of applying ``commands`` (decoded, one row per seq) to the
    distinct ``cases`` and ``notes`` snapshots.

    ``max_case_id`` and ``max_note_id`` override the id bases, for callers
    that keep them elsewhere (the streaming job) or read them from narrower
    tables, and ``case_ids`` names the known cases where reading ``cases``
    for that would move all its columns.
    """

    def __init__(
        self,
        cases: DataFrame,
        notes: DataFrame | None,
        commands: DataFrame,
        intake_body: str = policy.INTAKE_AUDIT_BODY,
        max_case_id: Column | None = None,
        max_note_id: Column | None = None,
        case_ids: DataFrame | None = None,
    ):
        self.cases = cases
        self.notes = notes
        self.commands = commands
        self.intake_body = intake_body
        self._max_case_id = max_case_id
        self._max_note_id = max_note_id
        self.case_ids = cases.select("id") if case_ids is None else case_ids

    # Acceptance -------------------------------------------------------------

    @cached_property
    def max_case_id(self) -> Column:
        if self._max_case_id is not None:
            return self._max_case_id
        return self.cases.select(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()

    @cached_property
    def max_note_id(self) -> Column:
        if self._max_note_id is not None:
            return self._max_note_id
        if self.notes is None:
            return F.lit(0).cast("long")
        return self.notes.select(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()

    @cached_property
    def judged(self) -> DataFrame:
        """Every command with ``content_reason``, the refusal on its own terms.

        Every later step reads this set, so it is materialized once."""
        return stable(self.commands.withColumn("content_reason", _content_reason()))

    @cached_property
    def created(self) -> DataFrame:
        """Accepted creates with their new ids: (seq, ts, id, ...)."""
        valid = self.judged.where((F.col("op") == "create") & F.col("content_reason").isNull())
        numbered = number_by_key(valid.select("seq", "ts", "citizen_name", "case_type", "priority"), "seq", "_r")
        return stable(
            numbered.select("seq", "ts", (self.max_case_id + F.col("_r")).alias("id"), "citizen_name", "case_type", "priority")
        )

    @cached_property
    def new_cases(self) -> DataFrame:
        """Rows of the created cases, as they stand right after creation."""
        valid_priority = F.when(in_domain(F.col("priority"), policy.PRIORITIES), F.col("priority")).otherwise(
            F.lit(policy.DEFAULT_PRIORITY)
        )
        return self.created.select(
            "id",
            case_number(F.col("id")).alias("case_number"),
            "citizen_name",
            "case_type",
            F.lit("New").alias("status"),
            valid_priority.alias("priority"),
            F.lit(None).cast("string").alias("assigned_officer"),
            sla_due(F.col("ts"), valid_priority).alias("sla_due_date"),
            F.col("ts").alias("created_at"),
            F.col("ts").alias("updated_at"),
            F.lit(None).cast("timestamp").alias("closed_at"),
            F.col("seq").alias("created_seq"),
        )

    @cached_property
    def targeted(self) -> DataFrame:
        """Status changes and notes with their final reason (NULL = accepted)."""
        known = self.case_ids.select("id", F.lit(None).cast("long").alias("created_seq")).unionByName(
            self.new_cases.select("id", "created_seq")
        )
        cmds = self.judged.where(F.col("op").isin("set_status", "add_note"))
        joined = cmds.join(known, cmds["case_id"] == known["id"], "left")
        exists = F.col("id").isNotNull() & (F.col("created_seq").isNull() | (F.col("created_seq") < F.col("seq")))
        reason = F.coalesce(F.col("content_reason"), F.when(~exists, F.lit("case_not_found")))
        keep = ["seq", "ts", "op", "case_id", "status", "actor", "note_body"]
        return stable(joined.select(*[F.col(c) for c in keep], reason.alias("reason")))

    @cached_property
    def rejects(self) -> DataFrame:
        """(seq, op, reason) for every refused command."""
        others = self.judged.where(~F.col("op").isin("set_status", "add_note") & F.col("content_reason").isNotNull()).select(
            "seq", "op", F.col("content_reason").alias("reason")
        )
        return others.unionByName(self.targeted.where(F.col("reason").isNotNull()).select("seq", "op", "reason"))

    @cached_property
    def status_changes(self) -> DataFrame:
        return self.targeted.where((F.col("op") == "set_status") & F.col("reason").isNull()).select(
            "seq", "ts", "case_id", "status", nonempty(F.col("actor")).alias("officer")
        )

    @cached_property
    def added_notes(self) -> DataFrame:
        return self.targeted.where((F.col("op") == "add_note") & F.col("reason").isNull()).select(
            "seq", "ts", "case_id", "actor", "note_body"
        )

    # Effects ----------------------------------------------------------------

    @cached_property
    def case_updates(self) -> DataFrame:
        """One row per touched case with its new status, officer, closing
        time and last update."""
        s = self.status_changes
        terminal = is_terminal(F.col("status"))
        per_case = s.groupBy("case_id").agg(
            F.max_by("status", "seq").alias("new_status"),
            F.max(F.when(~terminal, F.col("seq"))).alias("last_open_seq"),
            F.max_by("officer", F.when(F.col("officer").isNotNull(), F.col("seq"))).alias("new_officer"),
            F.min_by("ts", F.when(terminal, F.col("seq"))).alias("first_terminal_ts"),
        )
        # The first closing after the last opening is sought in spans of seq
        # first, so that no task gets all changes of one case.
        spans = (
            s.withColumn("_span", F.shiftright("seq", SPAN_BITS))
            .repartition("case_id", "_span")
            .withColumn("_open", F.max(F.when(~terminal, F.col("seq"))).over(Window.partitionBy("case_id", "_span")))
            .withColumn("_closes", terminal & (F.col("_open").isNull() | (F.col("seq") > F.col("_open"))))
            .groupBy("case_id", "_span")
            .agg(F.max("_open").alias("_open"), F.min(F.when(F.col("_closes"), F.struct("seq", "ts"))).alias("_closing"))
        )
        after_reopen = (
            spans.withColumn("_last_open", F.max("_open").over(Window.partitionBy("case_id")))
            .where(F.col("_closing.seq") > F.col("_last_open"))
            .groupBy("case_id")
            .agg(F.min("_closing")["ts"].alias("closed_after_reopen"))
        )
        touches = (
            s.select("seq", "ts", "case_id")
            .unionByName(self.added_notes.select("seq", "ts", "case_id"))
            .groupBy("case_id")
            .agg(F.max_by("ts", "seq").alias("new_updated_at"))
        )
        return touches.join(per_case, "case_id", "left").join(after_reopen, "case_id", "left")

    @cached_property
    def result_cases(self) -> DataFrame:
        """The cases table after the replay, one row per case."""
        base = self.cases.select(*CASE_COLUMNS).unionByName(self.new_cases.select(*CASE_COLUMNS))
        u = self.case_updates.withColumnRenamed("case_id", "id")
        joined = base.join(u, "id", "left")
        changed = F.col("new_status").isNotNull()
        closed = (
            F.when(~changed, F.col("closed_at"))
            .when(~is_terminal(F.col("new_status")), F.lit(None).cast("timestamp"))
            .when(F.col("last_open_seq").isNull(), F.coalesce(F.col("closed_at"), F.col("first_terminal_ts")))
            .otherwise(F.col("closed_after_reopen"))
        )
        return joined.select(
            "id",
            "case_number",
            "citizen_name",
            "case_type",
            F.coalesce(F.col("new_status"), F.col("status")).alias("status"),
            "priority",
            F.coalesce(F.col("new_officer"), F.col("assigned_officer")).alias("assigned_officer"),
            "sla_due_date",
            "created_at",
            F.coalesce(F.col("new_updated_at"), F.col("updated_at")).alias("updated_at"),
            closed.alias("closed_at"),
        )

    @cached_property
    def note_rows(self) -> DataFrame:
        """Notes the accepted commands add, before numbering: (seq, op, ...)."""
        creates = self.created.select(
            "seq",
            F.lit("create").alias("op"),
            F.col("id").alias("case_id"),
            F.lit(policy.INTAKE_AUTHOR).alias("author"),
            F.lit(self.intake_body).alias("body"),
            F.col("ts").alias("created_at"),
        )
        changes = self.status_changes.select(
            "seq",
            F.lit("set_status").alias("op"),
            "case_id",
            F.coalesce(F.col("officer"), F.lit(policy.DEFAULT_NOTE_AUTHOR)).alias("author"),
            F.format_string(policy.STATUS_NOTE, F.col("status")).alias("body"),
            F.col("ts").alias("created_at"),
        )
        notes = self.added_notes.select(
            "seq",
            F.lit("add_note").alias("op"),
            "case_id",
            F.coalesce(nonempty(F.col("actor")), F.lit(policy.DEFAULT_NOTE_AUTHOR)).alias("author"),
            F.col("note_body").alias("body"),
            F.col("ts").alias("created_at"),
        )
        return creates.unionByName(changes).unionByName(notes)

    @cached_property
    def appended_notes(self) -> DataFrame:
        """(seq, op, id, case_id, author, body, created_at), ids consecutive
        after the largest existing note id in seq order."""
        numbered = number_by_key(self.note_rows, "seq", "_r")
        return numbered.select(
            "seq", "op", (self.max_note_id + F.col("_r")).alias("id"), "case_id", "author", "body", "created_at"
        )

    # History ----------------------------------------------------------------

    @cached_property
    def transitions(self) -> DataFrame:
        """Accepted status changes with the status just before each:
        (seq, ts, case_id, from_status, to_status, officer)."""
        s = number_within(self.status_changes, ["case_id"], ["seq"], "_n")
        prev = s.select("case_id", (F.col("_n") + 1).alias("_n"), F.col("status").alias("_prev"))
        base = self.cases.select(F.col("id").alias("case_id"), F.col("status").alias("_base")).unionByName(
            self.new_cases.select(F.col("id").alias("case_id"), F.col("status").alias("_base"))
        )
        firsts = s.where(F.col("_n") == 1).select("seq", "case_id").join(base, "case_id", "left")
        joined = s.join(prev, ["case_id", "_n"], "left").join(firsts.select("seq", "_base"), "seq", "left")
        return joined.select(
            "seq",
            "ts",
            "case_id",
            F.coalesce(F.col("_prev"), F.col("_base")).alias("from_status"),
            F.col("status").alias("to_status"),
            "officer",
        )

    @cached_property
    def status_history(self) -> DataFrame:
        """One row per case and unbroken stretch of one status: (id, period,
        status, valid_from, valid_to, set_by).

        A case's first stretch needs no numbering, so only moves to another
        status are ordered, and a busy case's moves are split over tasks."""
        moves = number_within(self.transitions.where("from_status <> to_status"), ["case_id"], ["seq"], "_n")
        by = F.coalesce("officer", F.lit(policy.DEFAULT_NOTE_AUTHOR))
        moves = stable(moves.select(F.col("case_id").alias("id"), "_n", F.col("to_status").alias("status"), "ts", by.alias("set_by")))
        known = self.cases.select("id", F.lit(0).alias("_n"), "status")
        created = self.new_cases.select(
            "id", F.lit(0).alias("_n"), "status", F.col("created_at").alias("ts"), F.lit(policy.INTAKE_AUTHOR).alias("set_by")
        )
        periods = known.unionByName(created, allowMissingColumns=True).unionByName(moves)
        ends = moves.select("id", (F.col("_n") - 1).alias("_n"), F.col("ts").alias("valid_to"))
        period = (F.col("_n") + 1).cast("long").alias("period")
        return periods.join(ends, ["id", "_n"], "left").select(
            "id", period, "status", F.col("ts").alias("valid_from"), "valid_to", "set_by"
        )


def status_transitions(replay: Replay) -> DataFrame:
    """Counts of (from_status, to_status) moves made by accepted changes."""
    return replay.transitions.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("n"))


def reopened_cases(replay: Replay) -> DataFrame:
    """Cases moved from a terminal status to any other, with the count, the
    time of the last such move and the final status."""
    reopens = is_terminal(F.col("from_status")) & ~is_terminal(F.col("to_status"))
    per_case = replay.transitions.groupBy(F.col("case_id").alias("id")).agg(
        F.count_if(reopens).alias("reopen_count"),
        F.max_by("ts", F.when(reopens, F.col("seq"))).alias("last_reopened_at"),
        F.max_by("to_status", "seq").alias("final_status"),
    )
    return per_case.where("reopen_count > 0")


def case_status_history(replay: Replay) -> DataFrame:
    """Which status each case had from when to when, and who set it."""
    return replay.status_history


def assign_ids(replay: Replay) -> DataFrame:
    """(seq, id) of the accepted creates."""
    return replay.created.select("seq", "id")


def create_cases(replay: Replay) -> DataFrame:
    """The new cases only."""
    return replay.new_cases.select(*CASE_COLUMNS)


def audit_notes(replay: Replay) -> DataFrame:
    """Audit notes of accepted creates and status changes."""
    return replay.note_rows.where(F.col("op").isin("create", "set_status")).select(
        "seq", "case_id", "author", "body", "created_at"
    )


def replayed_notes(replay: Replay) -> DataFrame:
    return replay.appended_notes.select("id", "case_id", "author", "body", "created_at")


def command_rejects(replay: Replay) -> DataFrame:
    return replay.rejects
