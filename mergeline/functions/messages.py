"""Parse the free-text log messages written by sync installations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOGGED_JOBS = ("customers", "survey")

# Message formats: "EVENT NAME", "EVENT NAME: ROWS" and "EVENT NAME: TEXT".
_PLAIN_EVENTS = ("boot", "start", "done", "stale")
_COUNT_EVENTS = ("pulled", "staged")
_ERROR_EVENTS = ("failed", "load_error")
_NAME_PATTERN = "[a-z_]+"
_ROW_COUNT_PATTERN = "[0-9]{1,10}"
_VALID_MESSAGE_PATTERN = (
    rf"\A(?:(?:{'|'.join(_PLAIN_EVENTS)}) {_NAME_PATTERN}\z"
    rf"|(?:{'|'.join(_COUNT_EVENTS)}) {_NAME_PATTERN}: {_ROW_COUNT_PATTERN}\z"
    rf"|(?:{'|'.join(_ERROR_EVENTS)}) {_NAME_PATTERN}: )"
)


def parse_event(message: Column) -> Column:
    """Extract EVENT from a message, or return ``other`` if it is malformed or null."""
    first_word = F.substring_index(message, " ", 1)
    return F.when(message.rlike(_VALID_MESSAGE_PATTERN), first_word).otherwise("other")


def parse_subject(message: Column) -> Column:
    """Extract NAME from a message. Assumes the message is well formed."""
    return F.substring_index(F.substring_index(message, ":", 1), " ", -1)


def parse_event_fields(message: Column, event: Column) -> dict[str, Column]:
    """Extract ``subject``, ``row_count`` and ``detail``, given the result of ``parse_event``."""
    after_colon = F.substr(message, F.instr(message, ":") + 2)
    return {
        "subject": F.when(event != "other", parse_subject(message)),
        "row_count": F.when(event.isin(*_COUNT_EVENTS), after_colon.try_cast("long")),
        "detail": F.when(event.isin(*_ERROR_EVENTS), after_colon).when(
            event == "other", message
        ),
    }


def parse_row_count(message: Column, event: str) -> Column:
    """Extract ROWS from an ``EVENT NAME: ROWS`` message for ``event``, otherwise return null."""
    is_match = message.rlike(rf"\A{event} {_NAME_PATTERN}: {_ROW_COUNT_PATTERN}\z")
    return F.when(is_match, F.substring_index(message, " ", -1).try_cast("long"))


def is_warning(message: Column) -> Column:
    """Check whether a message reports a stale source or a load error."""
    return message.startswith("stale ") | message.startswith("load_error ")


def parse_milestone(message: Column) -> Column:
    """Return ``start``, ``done`` or ``failed`` for a job start or end message, otherwise null.

    Use ``parse_subject`` to get the job name from a matching message.
    """
    before_colon = F.substring_index(message, ":", 1)
    is_failure = message.contains(":") & before_colon.isin(
        [f"failed {job}" for job in LOGGED_JOBS]
    )
    return (
        F.when(message.isin([f"start {job}" for job in LOGGED_JOBS]), "start")
        .when(message.isin([f"done {job}" for job in LOGGED_JOBS]), "done")
        .when(is_failure, "failed")
    )
