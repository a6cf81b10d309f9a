"""Run configuration: the run date, course rules and message templates."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from pathlib import Path

DEFAULT_ROOM_SIZES = {"project": 4, "cohort": 3}


@dataclass(frozen=True)
class Wording:
    """Message templates. Placeholders in braces are filled in for each recipient."""

    personal_greetings: Sequence[str] = (
        "Good evening, {name}!",
        "Welcome back, {name}!",
        "Nice to have you with us, {name}!",
        "Ready for tonight, {name}?",
        "Hello again, {name}!",
        "Glad you can make it, {name}!",
        "Hope the day was kind to you, {name}!",
        "Time to get building, {name}!",
    )
    group_greetings: Sequence[str] = (
        "Good evening, everyone!",
        "Welcome back, all of you!",
        "Ready for tonight, folks?",
        "Great to see the whole group!",
        "Here we go again, friends!",
        "Evening, builders!",
    )
    agenda_intros: Sequence[str] = (
        "On the programme:",
        "This is how the day runs:",
        "Coming up:",
        "The day at a glance:",
        "Our timetable:",
        "What lies ahead:",
    )
    room_sentence: str = "You are in Room {room} tonight."
    roommates_sentence: str = "You will be working with {roommates}."
    office_hours_notice: str = (
        "Office hours are on today: drop in for advice on your career."
    )
    code_room_notice: str = (
        "Fancy a coding puzzle? Practice is in room {code_room} tonight."
    )
    footer: str = (
        "Stuck on something? Ask in the help channel, and lend a hand there if you can."
    )
    footer_links: Mapping[str, str] = field(default_factory=dict)
    rooms_heading: str = "Tonight's rooms:"
    # The lines before and after the agenda in the message to staff.
    staff_header: str = "Hey team, this is what users will be doing today:"
    staff_reminder: str = (
        "Please, make sure to open the checklist before the meetup starts!"
    )

    def __post_init__(self) -> None:
        if not (
            self.personal_greetings and self.group_greetings and self.agenda_intros
        ):
            raise ValueError("every list of phrases needs at least one entry")


@dataclass(frozen=True)
class Settings:
    """Run parameters. The defaults match the sample course on its export date.

    Attributes:
        as_of: Logical run date (the evening being prepared). Jobs never read the system clock.
        project_order: Core projects in course order. Any other project is an elective.
        include_starting_today: Whether to include students who start at 00:00 on ``as_of``.
        grouping: Whether students are grouped into rooms by ``project`` or by ``cohort``.
        room_size: Students per room. Defaults to 4 when grouping by project and 3 by cohort.
        first_room: Lowest room number to assign. Lower numbers are reserved for events.
        demo_room: Room for demos and Q&A sessions.
        channel_demo_room: Demo room shown in agendas for chat channels.
        fold_from: Project merged into ``fold_into`` if it has fewer than ``fold_below`` students.
        cohort_aliases: Mapping from cohort label to display name.
        support_bot: ID of the chat bot that posts support requests.
        staff_channel: Chat channel for instructors.
    """

    as_of: date = date(2024, 1, 16)
    project_order: Sequence[str] = ("Maze", "Beacon", "Harbour", "Regatta", "Lantern")
    include_starting_today: bool = False
    grouping: str = "project"
    room_size: int | None = None
    first_room: int = 4
    demo_room: int = 3
    channel_demo_room: int = 2
    fold_from: str = "Maze"
    fold_into: str = "Beacon"
    fold_below: int = 4
    cohort_aliases: Mapping[str, str] = field(
        default_factory=lambda: {
            "June 23": "Amber",
            "July 23": "Blue",
            "August 23": "Coral",
        }
    )
    support_bot: str = "B_SUPPORT"
    staff_channel: str = "staff"
    wording: Wording = field(default_factory=Wording)

    def __post_init__(self) -> None:
        if self.grouping not in DEFAULT_ROOM_SIZES:
            raise ValueError(
                f"grouping must be 'project' or 'cohort', not {self.grouping!r}"
            )
        if self.room_size is not None and self.room_size < 1:
            raise ValueError(f"room size must be at least 1, not {self.room_size}")

    @property
    def seats(self) -> int:
        """The effective room size: ``room_size`` if set, otherwise the grouping's default."""
        return self.room_size or DEFAULT_ROOM_SIZES[self.grouping]

    @property
    def yesterday(self) -> date:
        return self.as_of - timedelta(days=1)

    @property
    def week(self) -> list[date]:
        """The dates from Monday to Sunday of the week containing ``as_of``."""
        monday = self.as_of - timedelta(days=self.as_of.weekday())
        return [monday + timedelta(days=offset) for offset in range(7)]

    def updated_from(self, path: str | Path) -> Settings:
        """Return a copy with overrides from a TOML file, including its ``[wording]`` table."""
        overrides = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        return replace(
            self,
            wording=replace(self.wording, **overrides.pop("wording", {})),
            **overrides,
        )


DEFAULTS = Settings()
