"""Swap durations: text such as ``00:12:34``, ``27:00:00``, ``00:12:34.5``,
``1 day 02:03:04`` or ``0 days 00:12:34`` turned into seconds.

Accepted form: ``[N day |N days ]H:MM:SS[.fraction]`` with any number of hour
digits; the value is ``N*86400 + H*3600 + MM*60 + SS``.  Null stays null.  Any
other text is a data error: the strict parser stops the job rather than guess.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted duration text: optional day part, hours, minutes, seconds, fraction.
# \z is the very end; $ would also match before a final line break.
DURATION_PATTERN = r"^(?:([0-9]+) days? )?([0-9]+):([0-9]{2}):([0-9]{2}(?:\.[0-9]+)?)\z"
_PLAIN = r"^[0-9]+:[0-9]{2}:[0-9]{2}\z"
_FRACTION = r"^[0-9]+:[0-9]{2}:[0-9]{2}\.[0-9]+\z"
_DAY = r"^[0-9]+ days? [0-9]+:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?\z"


def _seconds_of_match(text: Column) -> Column:
    """Seconds of text already known to match the accepted form.

    One regular-expression test guards the row; the parts are then cut out with
    cheap string functions instead of one regex extraction per part.  The
    match fixes the layout of the clock ``H+:MM:SS[.f]``: once the first colon
    is found, minutes and seconds sit at fixed offsets from it, so no array is
    built per row.
    """
    clock = F.substring_index(text, " ", -1)
    colon = F.instr(clock, ":")
    days = F.when(text.contains(" "), F.substring_index(text, " ", 1).cast("long")) \
        .otherwise(F.lit(0))
    hours = clock.substr(F.lit(1), colon - 1)
    minutes = clock.substr(colon + 1, F.lit(2))
    seconds = clock.substr(colon + 4, F.length(clock))
    whole = days * 86400 + hours.cast("long") * 3600 + minutes.cast("long") * 60
    # Whole seconds add exactly in integers; only the seconds field can carry
    # a fraction, so there is a single rounding, as in plain double arithmetic.
    return whole.cast("double") + seconds.cast("double")


def duration_seconds(text: Column | str, strict: bool = True) -> Column:
    """Seconds of a duration text; null for null.

    With ``strict`` a non-null text outside the accepted form raises an error
    that names the bad value; otherwise it becomes null.
    """
    text = F.col(text) if isinstance(text, str) else text
    matched = text.rlike(DURATION_PATTERN)
    bad = (F.raise_error(F.concat(F.lit("unparseable exchange_duration: "), text))
           if strict else F.lit(None))
    return (F.when(text.isNull(), F.lit(None).cast("double"))
            .when(matched, _seconds_of_match(text))
            .otherwise(bad.cast("double")))


DURATION_FORMS = ["null", "day", "fraction", "plain", "other"]


def duration_form(text: Column | str) -> Column:
    """Classify duration text as one of ``DURATION_FORMS``."""
    text = F.col(text) if isinstance(text, str) else text
    return (F.when(text.isNull(), "null")
            .when(text.rlike(_DAY), "day")
            .when(text.rlike(_FRACTION), "fraction")
            .when(text.rlike(_PLAIN), "plain")
            .otherwise("other"))
