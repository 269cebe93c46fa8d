"""Reports on employees, their attendance, reviews and claims."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lead,
    length,
    lit,
    regexp_replace,
    struct,
    translate,
    trim,
    when,
)

from tillhouse.analytics.dashboard import ATTENDANCE_STATUSES
from tillhouse.entities import EMPLOYEE
from tillhouse.operators.bags import union_all
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import look_up
from tillhouse.operators.timelines import find_consecutive_days
from tillhouse.sources.changes import as_inserts, sign

MIN_PHONE_LENGTH = 7


def _is_absent() -> Column:
    return col("status") == ATTENDANCE_STATUSES["absent"]


def scorecard(
    employees: DataFrame, attendance: DataFrame, reviews: DataFrame, expenses: DataFrame
) -> DataFrame:
    """Return one row of metrics per employee ID, pre-aggregating sources to avoid join fan-out."""
    attendance_stats_df = attendance.groupBy("employee_id").agg(
        count("*").alias("shifts"), count_if(_is_absent()).alias("absences")
    )
    dated_score = when(
        col("evaluation_date").isNotNull(),
        struct("evaluation_date", "performance_score"),
    )
    review_stats_df = reviews.groupBy("employee_id").agg(
        count("*").alias("reviews"),
        avg("performance_score").alias("mean_score"),
        F.max(dated_score)["performance_score"].alias("latest_score"),
    )
    expense_totals_df = expenses.groupBy("employee_id").agg(
        F.sum("amount").alias("expense_total")
    )
    return (
        employees.select("employee_id")
        .distinct()
        .join(attendance_stats_df, "employee_id", "left")
        .join(review_stats_df, "employee_id", "left")
        .join(expense_totals_df, "employee_id", "left")
        .fillna(0, ["shifts", "absences", "reviews", "expense_total"])
    )


def find_long_absences(attendance: DataFrame, min_days: int = 3) -> DataFrame:
    """Return employee absences lasting at least ``min_days`` consecutive calendar days."""
    streaks_df = find_consecutive_days(
        attendance.filter(_is_absent()), "employee_id", "date_atten"
    )
    return streaks_df.filter(col("days") >= min_days)


def department_history(raw_employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each employee's department memberships as ranges of change set batch numbers.

    The raw table is batch 0. ``to_batch`` is exclusive, and null for current memberships.
    """
    snapshot_df = as_inserts(raw_employees).withColumn("batch_no", lit(0))
    history_window = Window.partitionBy("employee_id", "department").orderBy("batch_no")
    running_count = F.sum("net").over(history_window)
    transitions_df = (
        union_all([snapshot_df, changes])
        .filter(EMPLOYEE.is_complete())
        .groupBy("employee_id", "department", "batch_no")
        .agg(F.sum(sign()).alias("net"))
        .withColumns(
            {"belongs": running_count > 0, "belonged": running_count - col("net") > 0}
        )
        .filter(col("belongs") != col("belonged"))
    )
    return (
        transitions_df.withColumn("to_batch", lead("batch_no").over(history_window))
        .filter("belongs")
        .select(
            "employee_id", "department", col("batch_no").alias("from_batch"), "to_batch"
        )
    )


def resolve_employee_identities(employees: DataFrame) -> DataFrame:
    """Group employee IDs that are transitively linked by shared emails or phone numbers.

    Returns each ID with its ``person_id`` (the lowest ID in its group) and the group size.
    """
    components_df = connected_components(_build_shared_contact_edges(employees))
    identities_df = components_df.groupBy("component").agg(
        F.min("node").alias("person_id"), count("*").alias("linked_ids")
    )
    id_mapping_df = look_up(
        components_df, identities_df, ["component"]
    ).withColumnRenamed("node", "employee_id")
    return (
        employees.select("employee_id")
        .distinct()
        .join(id_mapping_df, "employee_id", "left")
        .select(
            "employee_id",
            coalesce("person_id", "employee_id").alias("person_id"),
            coalesce("linked_ids", lit(1)).alias("linked_ids"),
        )
    )


def _build_shared_contact_edges(employees: DataFrame) -> DataFrame:
    """Link each employee to the lowest ID per shared contact, avoiding an edge for every pair."""
    email = translate(trim("email"), string.ascii_uppercase, string.ascii_lowercase)
    phone_digits = regexp_replace("phone", "[^0-9]", "")
    # Emails contain "@" and phones only digits, so they can share a column without collisions.
    valid_contacts = array(
        when(email.contains("@"), email),
        when(length(phone_digits) >= MIN_PHONE_LENGTH, phone_digits),
    )
    contacts_df = employees.select(
        col("employee_id").alias("node"), explode(valid_contacts).alias("contact")
    ).filter(col("contact").isNotNull())
    shared_contacts_df = (
        contacts_df.groupBy("contact")
        .agg(F.min("node").alias("other"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    return look_up(contacts_df, shared_contacts_df, ["contact"]).select("node", "other")
