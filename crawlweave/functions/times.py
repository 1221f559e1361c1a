"""SQL expressions that parse timestamps, upload dates and durations from provider strings."""

from datetime import datetime

from crawlweave.functions import sql
from crawlweave.functions.text import is_filled, matches_fully
from crawlweave.settings import to_utc

_DATE_PATTERN = "(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])-[0-3][0-9]"
_OFFSET_PATTERN = "Z|[+-][0-9]{2}(?::?[0-9]{2})?"
_CANONICAL_ISO_PATTERN = rf"{_DATE_PATTERN}(?:T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(?:\.[0-9]+)?(?:{_OFFSET_PATTERN})?)?"
# ISO 8601 also allows a decimal comma, and omitting the separators, seconds or minutes.
_LENIENT_ISO_PATTERN = rf"(?!0000)(\d{{4}})-?(\d\d)-?(\d\d)T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?({_OFFSET_PATTERN})?"
_MAX_EPOCH_SECONDS = 253402300799


def timestamp(text: str) -> str:
    """Parse an ISO 8601 string or epoch seconds into a timestamp, or return null if invalid.

    A missing offset defaults to UTC, and a missing time to midnight.
    """
    with_separators = f"regexp_replace({text}, {sql.literal(_LENIENT_ISO_PATTERN)}, '$1-$2-$3T$4:$5:$6.$7$8')"
    canonical_iso = f"regexp_replace({with_separators}, '(?<=[:.])(?![0-9])', '00')"
    epoch_seconds = f"try_cast({text} AS bigint)"
    return sql.case_when(
        [
            (
                matches_fully(text, _CANONICAL_ISO_PATTERN),
                f"try_cast({text} AS timestamp)",
            ),
            (
                matches_fully(text, _LENIENT_ISO_PATTERN),
                f"try_cast({canonical_iso} AS timestamp)",
            ),
            (
                f"{matches_fully(text, '[0-9]+')} AND {epoch_seconds} <= {_MAX_EPOCH_SECONDS}",
                f"timestamp_seconds({epoch_seconds})",
            ),
        ]
    )


def parse_iso_timestamp(text: str, run_time: datetime) -> str:
    """Parse like ``timestamp``, falling back to ``run_time`` if the text cannot be parsed."""
    return f"coalesce({timestamp(text)}, {sql.literal(run_time)})"


def upload_date(text: str) -> str:
    """Parse the date before the first T, or else in the first ten characters. Return null if it is invalid.

    The UTC offset is ignored, so it never shifts the date.
    """
    return f"if({matches_fully(text, f'{_DATE_PATTERN}(?:T(?s:.*)|[^T]*)')}, try_cast(substring({text}, 1, 10) AS date), NULL)"


def extract_date_only(text: str, run_time: datetime) -> str:
    """Parse the upload date, falling back to the UTC run date if the text is null or empty."""
    return f"if({is_filled(text)}, {upload_date(text)}, {sql.literal(to_utc(run_time).date())})"


def date_label(date_expr: str, pattern: str = "yyyy-MM-dd") -> str:
    """Format a date, returning 'unknown' for null."""
    return f"coalesce(date_format({date_expr}, {sql.literal(pattern)}), 'unknown')"


def week_start(date_expr: str) -> str:
    """Return the Monday on or before the date."""
    return f"trunc({date_expr}, 'week')"


def previous_week_value(value: str, partition_by: str) -> str:
    """Return the value from the partition's row whose ``week_start`` is seven days earlier, or null if there is none."""
    window = f"OVER (PARTITION BY {partition_by} ORDER BY week_start)"
    return f"if(lag(week_start) {window} = date_sub(week_start, 7), lag({value}) {window}, NULL)"


def micros_between(start: str, end: str) -> str:
    return f"(unix_micros({end}) - unix_micros({start}))"


def _to_seconds(hours: str, minutes: str, seconds: str) -> str:
    units = ((hours, 3600), (minutes, 60), (seconds, 1))
    return " + ".join(
        f"try_cast(concat('0', {digits}) AS double) * {multiplier}"
        for digits, multiplier in units
    )


def clock_seconds(text: str, bare_seconds: bool = False) -> str:
    """Parse H:M:S or M:S into seconds, or return null. With ``bare_seconds``, also accept a plain integer."""
    pattern = f"[0-9]+(?::[0-9]+){{{0 if bare_seconds else 1},2}}"
    parts = (f"split_part({text}, ':', {index})" for index in (-3, -2, -1))
    return f"if({matches_fully(text, pattern)}, {_to_seconds(*parts)}, NULL)"


def duration_seconds(text: str) -> str:
    """Parse PT#H#M#S, H:M:S or M:S into whole seconds, or return 0 if invalid."""
    parts = (f"regexp_extract({text}, '([0-9]+){unit}', 1)" for unit in "HMS")
    is_iso_duration = matches_fully(text, "PT(?:[0-9]+H)?(?:[0-9]+M)?(?:[0-9]+S)?")
    return f"coalesce(try_cast(if({is_iso_duration}, {_to_seconds(*parts)}, {clock_seconds(text)}) AS bigint), 0L)"
