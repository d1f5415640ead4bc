"""Compare the upload parser with a character-by-character reference parser on synthetic data."""

import random
from collections import Counter

from ledgergate.sources.uploads import MAX_COLUMN_LENGTHS, audit_uploads, load_uploads
from tests.support import HEADER, NEW_YEAR, to_multiset, make_input_df


def split_outside_quotes(text, separator):
    parts, in_quotes = [""], False
    for char in text:
        in_quotes ^= char == '"'
        if char == separator and not in_quotes:
            parts.append("")
        else:
            parts[-1] += char
    return parts


def read_record(record):
    """Parse a CSV record and return its six values, or the rejection reason if it is invalid."""
    values = []
    for field in split_outside_quotes(record, ","):
        if '"' in field:
            is_fully_quoted = len(field) > 1 and field[0] == field[-1] == '"'
            if not is_fully_quoted or '"' in field[1:-1].replace('""', ""):
                return "malformed"
            field = field[1:-1].replace('""', '"')
        values.append(field or None)
    if len(values) != len(MAX_COLUMN_LENGTHS):
        return "malformed"
    if any(
        len(value or "") > max_len
        for value, max_len in zip(values, MAX_COLUMN_LENGTHS.values())
    ):
        return "too_long"
    return tuple(values)


def random_body(rng):
    valid_fields = [
        "007",
        "",
        '""',
        " a ",
        '"x,y"',
        '"a""b"',
        '"1\n2"',
        '""""',
        "\r",
        "😀" * 10,
        "\\",
    ]
    invalid_fields = ['"', 'a"b', '"a"b', ' "a"', '"a"\r', "x" * 11, "\n", ","]
    records = [
        ",".join(
            rng.choice(invalid_fields if rng.random() < 0.04 else valid_fields)
            for _ in range(6)
        )
        for _ in range(rng.randrange(8))
    ]
    header = rng.choice([HEADER, "", "\ufeff" + HEADER, '"a\nb"'])
    return "\n".join([header, *records]) + rng.choice(["", "\n", "\n\n"])


def make_deliveries(spark, bodies):
    return make_input_df(
        spark,
        "sheet_uploads",
        [(upload_id, NEW_YEAR, None, body) for upload_id, body in bodies],
    )


def test_random_records_are_loaded_or_quarantined_exactly_once(spark, tmp_path):
    rng = random.Random(5)
    bodies = list(enumerate([None, "", *(random_body(rng) for _ in range(600))]))
    expected_lines = Counter()
    expected_rejects = Counter()
    for upload_id, body in bodies:
        records = filter(None, split_outside_quotes(body or "", "\n")[1:])
        for record_no, record in enumerate(records, start=1):
            parsed = read_record(record)
            if isinstance(parsed, str):
                expected_rejects[upload_id, record_no, parsed, record] += 1
            else:
                expected_lines[(upload_id, *parsed)] += 1
    assert {reason for _, _, reason, _ in expected_rejects} == {"malformed", "too_long"}

    deliveries_df = make_deliveries(spark, bodies + bodies[::3])
    load_uploads(deliveries_df, str(tmp_path))
    loaded_df, quarantine_df = load_uploads(deliveries_df, str(tmp_path))
    assert to_multiset(loaded_df) == expected_lines
    assert to_multiset(quarantine_df) == expected_rejects


def test_megabyte_records_are_parsed_without_truncation(spark):
    bodies = [
        "h\n" + "a,b,c,d,e,f\n" * 90_000,
        'h\n"' + '""x' * 350_000 + '",b,c,d,e,f\na,b,c,d,e,f',
        'h\na,b,c,d,e,"' + "never closed\n" * 80_000,
    ]
    audit_df = audit_uploads(make_deliveries(spark, enumerate(bodies)))
    assert to_multiset(
        audit_df.select("upload_id", "n_loaded", "n_too_long", "n_malformed", "status")
    ) == to_multiset(
        [(0, 90_000, 0, 0, "loaded"), (1, 1, 1, 0, "partial"), (2, 0, 0, 1, "rejected")]
    )
