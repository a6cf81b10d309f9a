from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortflow import Settings, Wording
from cohortflow.plans.agenda import jobs
from cohortflow.plans.agenda.events import event_label
from cohortflow.sinks.tables import StoredTable
from tests.support import make_course, make_df, collect_sorted_rows


def test_items_sort_lexicographically_by_time_with_recurring_first_on_ties(spark):
    course = make_course(
        spark,
        agenda_rows=[
            (
                "Q&A",
                1,
                "1/16/2024",
                "1830",
                "1930",
                "Clinic",
                "Kit",
                "listen",
                None,
                "Any",
            ),
            ("Recurring", 1, None, "930", "1000", "Late"),
            ("Recurring", 2, None, "1830", "1930", "Solo"),
            ("Recurring", 3, None, "0930", "1000", "Early"),
            ("Workshops", 1, "1/16/2024", "1830", "1930", "Unknown tab"),
        ],
    )
    settings = Settings(demo_room=9, wording=Wording(agenda_intros=["Today:"]))
    assert collect_sorted_rows(
        jobs.daily_agenda(spark, course, settings), "agenda"
    ) == [
        (
            "Today:\n"
            "- 0930-1000: Early\n"
            "- 1830-1930: Solo\n"
            "- 1830-1930: Q&A with Kit. Kit will listen. The session will be hosted in room 9. \n"
            "- 930-1000: Late\n\n",
        )
    ]


def test_day_without_events_includes_recurring_items(spark):
    course = make_course(
        spark, agenda_rows=[("Recurring", 1, None, "1830", None, "Solo")]
    )
    agendas = jobs.daily_agenda(spark, course, Settings(as_of=date(2030, 5, 5)))
    assert collect_sorted_rows(agendas, "day", "item_lines") == [
        (date(2030, 5, 5), "- 1830-: Solo\n")
    ]


def test_event_label_rejects_unknown_event_type(spark):
    events = make_df(spark, "agenda_rows", [("Workshops", 1)]).withColumn(
        "event_type", F.col("tab")
    )
    with pytest.raises(PySparkException, match="unknown event type: Workshops"):
        events.select(event_label(demo_room=3)).collect()


def test_invalid_dates_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    rows = [("Demos", 1, "2024-01-16"), ("Demos", 2, " "), ("Demos", 3, " tbc ")]
    course = make_course(spark, agenda_rows=rows)
    jobs.event_calendar(spark, course, output_dir=str(tmp_path))
    quarantine = StoredTable(spark, f"{tmp_path}/event_quarantine").read()
    assert collect_sorted_rows(quarantine, "source_row", "event_date") == [(3, " tbc ")]

    with pytest.raises(ValueError, match="' tbc ' in Demos, row 3"):
        jobs.event_calendar(spark, course, strict=True)
    valid_course = make_course(spark, agenda_rows=rows[:2])
    assert jobs.event_calendar(spark, valid_course, strict=True).count() == 2
