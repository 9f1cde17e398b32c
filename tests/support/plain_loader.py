"""Pure-Python, character-by-character reference implementation for verifying the Spark loader."""

import re
from collections import namedtuple
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from retailmart.schema import INT, MONEY, STRING

Outcome = namedtuple("Outcome", "status rows rejects")


class MalformedQuotingError(Exception):
    pass


def load_file(content, feed):
    """Return a file's load status, accepted rows, and rejects as (line, reason) pairs."""
    dialect, status, field_count = feed.dialect, "loaded", len(feed.table.fields)
    records = [
        (line, line.split(dialect.separator))
        for line in content.split(dialect.line_ending)
    ]
    if dialect.quoted:
        try:
            records = list(_parse_quoted_records(content, dialect))
        except MalformedQuotingError:
            status, field_count = "keys_only", feed.rescued_columns
            records = [(line, fields[:field_count]) for line, fields in records]

    rows, rejects = [], []
    for line, fields in records[1:] if dialect.header else records:
        row, reason = _validate_record(
            fields, feed, field_count, feed.lenient and status == "loaded"
        )
        if line and reason:
            rejects.append((line, reason))
        elif line:
            rows.append(row)
    if len(rejects) > feed.max_rejects:
        return Outcome("failed", [], rejects)
    return Outcome(status, rows, rejects)


def _parse_quoted_records(content, dialect):
    record_start = pos = 0
    fields, field, state = [], "", "fresh"
    content += dialect.line_ending
    while pos < len(content):
        if state == "inside" and content.startswith('""', pos):
            field, pos = field + '"', pos + 2
        elif state == "inside" and content[pos] == '"':
            field = field.replace(dialect.line_ending, "\n")
            state = "closed"
            pos = pos + 1
        elif state == "inside":
            field, pos = field + content[pos], pos + 1
        elif content.startswith(dialect.separator, pos):
            fields = [*fields, field]
            field = ""
            state = "fresh"
            pos = pos + len(dialect.separator)
        elif content.startswith(dialect.line_ending, pos):
            yield content[record_start:pos], [*fields, field]
            record_start = pos = pos + len(dialect.line_ending)
            fields, field, state = [], "", "fresh"
        elif state == "fresh" and content[pos] == '"':
            state, pos = "inside", pos + 1
        elif state == "closed" or content[pos] == '"':
            raise MalformedQuotingError
        else:
            field = field + content[pos]
            state = "plain"
            pos = pos + 1
    if state == "inside":
        raise MalformedQuotingError


def _validate_record(raw_values, feed, field_count, lenient):
    if len(raw_values) != field_count:
        return None, "field_count"
    row = dict.fromkeys(feed.table.columns)
    too_long = False
    bad_value = False
    for field, text in zip(feed.table.fields, raw_values):
        if field.type != STRING and text.strip(" "):
            row[field.name] = _parse_value(text.strip(" "), field.type)
            bad_value |= row[field.name] is None and not lenient
        elif field.type == STRING and text:
            if field.name in feed.free_text:
                text = text.replace("\x00", "").replace("\x01", "")
            row[field.name] = text
            utf16_length = len(text.encode("utf-16-le")) // 2
            too_long |= utf16_length > (field.max_length or utf16_length)
    return tuple(row.values()), (
        "too_long" if too_long else "bad_value" if bad_value else None
    )


def _parse_value(text, data_type):
    if data_type == INT:
        is_integer = re.fullmatch(r"[-+]?\d+", text, re.ASCII)
        return int(text) if is_integer and -(2**31) <= int(text) < 2**31 else None
    if data_type == MONEY:
        if not re.fullmatch(r"[-+]?\d+(\.\d+)?", text, re.ASCII):
            return None
        amount = Decimal(text).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=1000)
        )
        return amount if -(10**16) < amount < 10**16 else None
    for timestamp_format in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S"):
        try:
            timestamp = datetime.strptime(text, timestamp_format)
        except ValueError:
            continue
        if text in (str(timestamp), str(timestamp.date())):
            return timestamp
    return None
