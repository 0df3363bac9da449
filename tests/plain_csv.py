"""Sequential, character-by-character CSV parser used as a reference for the parallel readers."""

import re

FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'


def split_records(content):
    """Split CSV content into non-empty records. A quote opens a quoted field only at the start of a field."""
    records, state = [[]], "start"
    for character in content:
        if state != "quoted" and character in "\r\n":
            records.append([])
            state = "start"
            continue
        records[-1].append(character)
        if state == "quoted":
            state = "closed" if character == '"' else "quoted"
        elif character == '"' and state != "bare":
            state = "quoted"
        else:
            state = "start" if character == "," else "bare"
    return ["".join(record) for record in records if record]


def split_fields(record):
    """Return the raw fields of a record with quotes preserved, or None if the record is malformed."""
    return (
        re.findall(FIELD_PATTERN, record + ",")
        if re.fullmatch(f"(?:{FIELD_PATTERN})*", record + ",")
        else None
    )
