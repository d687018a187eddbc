"""Replaying the append-only ledger into current state, and summaries of it.

The ledger is one table of state changes with a total write order ``seq``.
``changed_at`` is the writer's clock and may run backwards, so it never orders
anything. Each view below is one grouped aggregation on the entity's key, with
``min_by``/``max_by`` picking the first or last event by ``seq``: partial
aggregation runs map-side, so only one small row per key and map task crosses
the shuffle, however many events a key has. Replayed events (same content, a
new ``seq``) rewrite a value with itself and so change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_RUNNING = "running"
RUN_FINAL = ("succeeded", "partial_failure", "failed")
WORK_PENDING = "pending"
WORK_COMPLETED = "completed"
WORK_FAILED = ("failed", "retryable_failed", "terminal_failed")
NO_COURSE = ""


def _last(value: Column, when: Column | None = None) -> Column:
    order = F.col("seq") if when is None else F.when(when, F.col("seq"))
    return F.max_by(value, order)


def _first(value: Column, when: Column | None = None) -> Column:
    order = F.col("seq") if when is None else F.when(when, F.col("seq"))
    return F.min_by(value, order)


def run_aggregates(events: DataFrame) -> DataFrame:
    """Per run_id, the mergeable pieces of run state (also usable on a stream).

    Every piece is a first- or last-by-``seq`` aggregate, so partial results
    of any split of the events merge into the same state.
    """
    ev = events.filter(F.col("entity") == "run")
    is_reg = F.col("op") == "register"
    is_upd = F.col("op") == "update"
    return ev.groupBy("run_id").agg(
        F.count_if(is_reg).alias("registers"),
        _first(F.struct("seq", "vendor", "changed_at"), is_reg).alias("r"),
        _last(F.struct("seq", "status", "changed_at", "error_message"), is_upd).alias("u"),
        _last(F.struct("seq", "catalog_completed"), F.col("catalog_completed").isNotNull()).alias("c"),
    )


def run_view(aggregates: DataFrame) -> DataFrame:
    """Current run state from :func:`run_aggregates` rows."""
    return aggregates.filter(F.col("registers") > 0).select(
        "run_id",
        F.col("r.vendor").alias("vendor"),
        F.coalesce(F.col("u.status"), F.lit(RUN_RUNNING)).alias("status"),
        F.col("r.changed_at").alias("started_at"),
        F.col("u.changed_at").alias("finished_at"),
        F.col("u.error_message").alias("error_message"),
        F.coalesce(F.col("c.catalog_completed"), F.lit(False)).alias("catalog_completed"),
    )


def runs(events: DataFrame) -> DataFrame:
    """Current state of every registered run.

    vendor and started_at come from the first register event; the last run
    update sets status, finished_at and error_message; a run without updates
    is running. catalog_completed is the last non-null value, else false.
    Updates of never-registered runs are ignored.
    """
    return run_view(run_aggregates(events))


def checkpoints(events: DataFrame, run_state: DataFrame) -> DataFrame:
    """Current state of every page checkpoint, keyed by run, domain, course and offset.

    The first page event fixes started_at; the last one sets the outcome. A
    completed page keeps its count and clears the error; any other status
    zeroes the count. vendor always comes from the run.
    """
    ev = events.filter(F.col("entity") == "page").withColumn(
        "course_id", F.coalesce(F.col("course_id"), F.lit(NO_COURSE))
    )
    last = _last(F.struct("status", "changed_at", "records_count", "error_message"))
    agg = ev.groupBy("run_id", "data_domain", "course_id", "page_offset").agg(
        _first(F.col("changed_at")).alias("started_at"), last.alias("l")
    )
    completed = F.col("l.status") == WORK_COMPLETED
    state = agg.select(
        "run_id", "data_domain", "course_id", "page_offset",
        F.col("l.status").alias("status"),
        "started_at",
        F.col("l.changed_at").alias("finished_at"),
        F.when(completed, F.col("l.records_count")).otherwise(F.lit(0)).cast("bigint").alias("records_count"),
        F.when(~completed, F.col("l.error_message")).alias("error_message"),
    )
    vendors = run_state.select("run_id", "vendor")
    return state.join(vendors, "run_id", "left").select(
        "run_id", "data_domain", "course_id", "page_offset", "vendor", "status",
        "started_at", "finished_at", "records_count", "error_message",
    )


def run_courses(events: DataFrame) -> DataFrame:
    """Status of every course registered for a run.

    Registering inserts a pending key once; an update changes a registered key
    and is ignored when it comes before the first registration.
    """
    ev = events.filter(F.col("entity") == "course")
    is_reg = F.col("op") == "register"
    is_upd = F.col("op") == "update"
    agg = ev.groupBy("run_id", "course_id").agg(
        F.min(F.when(is_reg, F.col("seq"))).alias("reg_seq"),
        _last(F.struct("seq", "status", "error_message"), is_upd).alias("u"),
    )
    applies = F.col("u.seq") > F.col("reg_seq")
    return agg.filter(F.col("reg_seq").isNotNull()).select(
        "run_id", "course_id",
        F.when(applies, F.col("u.status")).otherwise(F.lit(WORK_PENDING)).alias("status"),
        F.when(applies, F.col("u.error_message")).alias("error_message"),
    )


def run_domains(events: DataFrame) -> DataFrame:
    """Status of every data domain of each run: updates upsert, registers insert once."""
    ev = events.filter(F.col("entity") == "domain")
    is_upd = F.col("op") == "update"
    agg = ev.groupBy("run_id", "data_domain").agg(
        _last(F.struct("status", "error_message"), is_upd).alias("u")
    )
    return agg.select(
        "run_id", "data_domain",
        F.coalesce(F.col("u.status"), F.lit(WORK_PENDING)).alias("status"),
        F.col("u.error_message").alias("error_message"),
    )


def ingested_files(events: DataFrame) -> DataFrame:
    """Source files already ingested per vendor and domain; the last event sets run and time."""
    ev = events.filter(F.col("entity") == "source_file")
    agg = ev.groupBy("vendor", "data_domain", "source_key").agg(
        _last(F.struct("run_id", "changed_at")).alias("l")
    )
    return agg.select(
        "vendor", "data_domain", "source_key",
        F.col("l.run_id").alias("run_id"), F.col("l.changed_at").alias("completed_at"),
    )


def completed_records_by_domain(checkpoint_state: DataFrame) -> DataFrame:
    """(run_id, data_domain, records) over completed checkpoints."""
    return (
        checkpoint_state.filter(F.col("status") == WORK_COMPLETED)
        .groupBy("run_id", "data_domain")
        .agg(F.coalesce(F.sum("records_count"), F.lit(0)).cast("bigint").alias("records"))
    )


def run_summary(run_state: DataFrame, checkpoint_state: DataFrame, course_state: DataFrame) -> DataFrame:
    """Per run: record counters, course counts and completed records by domain.

    The map holds only domains with a completed checkpoint; a domain whose
    completed pages hold no records maps to 0. A map key cannot be null, so
    checkpoints without a domain count in no map entry.
    """
    by_domain = completed_records_by_domain(checkpoint_state)
    records = by_domain.groupBy("run_id").agg(
        F.sum(F.when(F.col("data_domain") == "course_catalog", F.col("records"))).alias("catalog"),
        F.sum(F.when(F.col("data_domain") == "learning_history", F.col("records"))).alias("history"),
        F.map_from_entries(F.collect_list(
            F.when(F.col("data_domain").isNotNull(), F.struct("data_domain", "records"))
        )).alias("records_by_domain"),
    )
    courses = course_state.groupBy("run_id").agg(
        F.count_if(F.col("status") == WORK_COMPLETED).alias("courses_succeeded"),
        F.count_if(F.col("status").isin(*WORK_FAILED)).alias("courses_failed"),
    )
    return (
        run_state.join(records, "run_id", "left")
        .join(courses, "run_id", "left")
        .select(
            "run_id", "vendor", "status", "started_at", "finished_at", "error_message",
            F.coalesce(F.col("catalog"), F.lit(0)).cast("bigint").alias("course_catalog_records"),
            F.coalesce(F.col("history"), F.lit(0)).cast("bigint").alias("enrollment_records"),
            F.coalesce(F.col("courses_succeeded"), F.lit(0)).cast("bigint").alias("courses_succeeded"),
            F.coalesce(F.col("courses_failed"), F.lit(0)).cast("bigint").alias("courses_failed"),
            F.coalesce(
                F.col("records_by_domain"), F.create_map().cast("map<string,bigint>")
            ).alias("records_by_domain"),
        )
    )


def latest_runs(run_state: DataFrame) -> DataFrame:
    """Each vendor's newest run by started_at, running runs included; ties to the greater run_id.

    A grouped ``max_by`` on the vendor: map-side partial aggregation leaves one
    row per vendor and task, so a vendor holding most runs costs nothing extra.
    """
    newest = run_state.filter(F.col("vendor").isNotNull()).groupBy("vendor").agg(
        F.max_by(F.struct("run_id", "status", "started_at", "finished_at", "error_message"),
                 F.struct("started_at", "run_id")).alias("r")
    )
    return newest.select(
        "vendor", "r.run_id", "r.status", "r.started_at", "r.finished_at", "r.error_message"
    )


def pending_work(course_state: DataFrame, domain_state: DataFrame) -> DataFrame:
    """Courses and domains still to process (pending, failed, retryable_failed), ordered by key."""
    todo = (WORK_PENDING, "failed", "retryable_failed")
    courses = course_state.filter(F.col("status").isin(*todo)).select(
        "run_id", F.lit("course").alias("kind"), F.col("course_id").alias("item"), "status"
    )
    domains = domain_state.filter(F.col("status").isin(*todo)).select(
        "run_id", F.lit("domain").alias("kind"), F.col("data_domain").alias("item"), "status"
    )
    return courses.unionByName(domains).orderBy("run_id", "kind", "item")


def vendor_daily_health(run_state: DataFrame, checkpoint_state: DataFrame, time_zone: str) -> DataFrame:
    """Runs per vendor and local start day, by final status, with completed records."""
    records = (
        checkpoint_state.filter(F.col("status") == WORK_COMPLETED)
        .groupBy("run_id").agg(F.sum("records_count").alias("records"))
    )
    day = F.to_date(F.from_utc_timestamp(F.col("started_at"), time_zone))
    return (
        run_state.join(records, "run_id", "left")
        .groupBy("vendor", day.alias("day"))
        .agg(
            F.count("*").alias("runs"),
            F.count_if(F.col("status") == "succeeded").alias("succeeded"),
            F.count_if(F.col("status") == "partial_failure").alias("partial_failure"),
            F.count_if(F.col("status") == "failed").alias("failed"),
            F.count_if(F.col("status") == RUN_RUNNING).alias("running"),
            F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records"),
        )
    )
