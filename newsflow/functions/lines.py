"""Field access and validity rules for raw article lines.

A raw line is one headerless record, fields separated by tab with no quoting. Of its 27
fields the jobs read: 0 record id ``SLOT-serial``, 3 source name, 4 URL, 10 locations
(``;`` between locations, ``#`` between the parts of one: part 0 the location type,
part 2 the country code) and 15 the tone list (7 comma-separated numbers, the first is
the tone).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_COUNT = 27
TONE_COUNT = 7
MIN_LOCATION_PARTS = 3
LOCATION_TYPES = (1, 2, 3, 4, 5)
RECORD_ID_PATTERN = "^[0-9]{14}-[0-9]+\\z"
INTEGER_PATTERN = "^-?[0-9]+\\z"
# A decimal number; casts alone would also take type suffixes and hexadecimal floats.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
REPLACEMENT_CHAR = "\ufffd"  # U+FFFD, left by a failed decode

# Verdict reasons, in the order the checks run; the first failing check names the line.
REASONS = ("decode", "fields", "id", "tone", "location", "type", "filtered_type", "filtered_country")
WARNING_REASONS = ("decode", "fields", "location")
FILTER_REASONS = ("filtered_type", "filtered_country")


def fields(value: Column) -> Column:
    return F.split(value, "\t", -1)


def field(parts: Column, i: int) -> Column:
    return F.get(parts, i)


def tone_parts(parts: Column) -> Column:
    return F.split(field(parts, 15), ",", -1)


def first_location_parts(parts: Column) -> Column:
    first_entry = F.get(F.split(field(parts, 10), ";", -1), 0)
    return F.split(first_entry, "#", -1)


def parse_columns(value: Column) -> dict[str, Column]:
    """Raw pieces of a line, untyped where typing can fail; used by the verdict and extractors."""
    parts = fields(value)
    tones = tone_parts(parts)
    loc = first_location_parts(parts)
    return {
        "undecoded": F.contains(value, F.lit(REPLACEMENT_CHAR)),
        "n_fields": F.size(parts),
        "record_id": field(parts, 0),
        "source": field(parts, 3),
        "url": field(parts, 4),
        "locations": field(parts, 10),
        "n_tones": F.size(tones),
        "tone": F.when(F.get(tones, 0).rlike(NUMBER_PATTERN), F.get(tones, 0).try_cast("double")),
        "n_loc_parts": F.size(loc),
        "loc_type_text": F.get(loc, 0),
        "loc_country": F.get(loc, 2),
    }


def verdict_reason(undecoded: Column, n_fields: Column, record_id: Column, n_tones: Column, tone: Column,
                   locations: Column, n_loc_parts: Column, loc_type_text: Column, known_country: Column) -> Column:
    """The first failing check, or NULL for a kept line. ``known_country`` is true when part 2 is a listed code."""
    loc_type = F.when(loc_type_text.rlike(INTEGER_PATTERN), loc_type_text.try_cast("decimal(38,0)"))
    return (
        F.when(undecoded, F.lit("decode"))
        .when(n_fields != FIELD_COUNT, F.lit("fields"))
        .when(~record_id.rlike(RECORD_ID_PATTERN), F.lit("id"))
        .when((n_tones != TONE_COUNT) | tone.isNull(), F.lit("tone"))
        .when((locations == "") | (n_loc_parts < MIN_LOCATION_PARTS), F.lit("location"))
        .when(loc_type.isNull(), F.lit("type"))
        .when(~loc_type.isin(*LOCATION_TYPES), F.lit("filtered_type"))
        .when(~F.coalesce(known_country, F.lit(False)), F.lit("filtered_country"))
    )


def status_of(reason: Column) -> Column:
    return (F.when(reason.isNull(), F.lit("kept"))
            .when(reason.isin(*FILTER_REASONS), F.lit("filtered"))
            .otherwise(F.lit("rejected")))


def serial_of(record_id: Column) -> Column:
    return F.substring_index(record_id, "-", -1).try_cast("bigint")


def sqldate_of(record_id: Column) -> Column:
    return F.substring(record_id, 1, 8).try_cast("int")
