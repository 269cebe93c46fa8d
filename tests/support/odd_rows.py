"""Small input tables sampled from edge-case values. All names, phones and files are synthetic."""

import math
import random
from datetime import date, datetime

from tests.support.folders import InputFolder, make_change_feed_row
from tillhouse.entities import CHANGING_ENTITIES, ENTITIES, Entity
from tillhouse.sources.inputs import CHANGE_FEED

_PHONES = [
    "001-555-010-1234x07",
    "+1-555-010-1234x07 ",
    "001-+1-555-010-9999",
    " (555)010-1234x123456",
    "555.010.7777X12",
    "555-010-8888x12\n",
    "555-010-6666 x1",
    "\t555-010-5555",
    "x1",
    "12",
    "call 😀😀😀😀😀",
    "",
]
_VALUES_BY_TYPE = {
    "string": ["a", "A", "a ", "", "  ", "NULL", "é", "é", "￮", "😀"]
    + ['q"\\\n\x01\x1f\x7f'],
    "bigint": [0, 1, 2, -3, 70, -100, -99, 5000, 5001, 250_000],
    "double": [
        0.0,
        -0.0,
        2.5,
        -2.5,
        3.5,
        2.49,
        0.49999999999999994,
        1e15 + 0.5,
        1e19,
        math.nan,
    ],
    "date": [
        date(1900, 1, 1),
        date(2024, 12, 29),
        date(2024, 12, 30),
        date(2024, 12, 31),
    ]
    + [date(2025, 1, 1), date(2025, 1, 5), date(2024, 11, 4), date(2024, 2, 29)],
    # The first three fall in or near New York's daylight saving time gaps and overlaps.
    "timestamp_ntz": [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 1, 59, 59, 999_999),
    ]
    + [
        datetime(2024, 11, 3, 1, 30),
        datetime(2024, 11, 3, 1, 45),
        datetime(2024, 12, 18),
    ]
    + [datetime(1969, 12, 31, 23, 59, 59), datetime(1970, 1, 1)],
}
_VALUES_BY_COLUMN = {
    "store_id": ["ST001", "ST001", "ST002", "ST003", "st001", "ST001 ", ""],
    "employee_id": [f"E{n}" for n in range(12)] + ["e1", "E1 ", ""],
    "device_id": ["D1", "D1", "D2", "D3", "d1", ""],
    "phone": _PHONES,
    "contact_info": _PHONES,
    "email": [f"p{n}@example.com" for n in range(200)]
    + ["P1@EXAMPLE.COM ", "É@example.com", "é@example.com", "a@b@c", "no-at", ""] * 4,
    "status": [
        "Present",
        "Absent",
        "Absent",
        "Absent",
        "On Leave",
        "absent",
        "Present ",
    ],
    "event_type": [
        "Login",
        "Error",
        "Error",
        "Shutdown",
        "Device Check",
        "Maintenance",
        "error",
    ],
    "evaluation_date": [
        "2024-02-29",
        "2024-03-01",
        "2024-02-30",
        "2024",
        "",
        "2024-3-1",
    ]
    + [" 2024-03-01", "2024-03-01\n", "2024-03-01 00:00:00"],
    "revenue_amount": [
        "12.5",
        " 7 ",
        "-3",
        "+.5",
        "740.",
        "2.5e3",
        "1E6",
        "10000.01",
        "1e999",
    ]
    + [
        "",
        "n/a",
        "$5",
        "1,250.75",
        "12d",
        "NaN",
        "Infinity",
        "0x10",
        "5\n",
        "\t5",
        ".",
        "٣",
    ],
}

# Deliberately malformed files, along with valid files in unusual layouts.
EDGE_CASE_FILES = {
    "sale/plain.csv": "h\nS1,ST001,Pan,2,1.50,3.00,Cash,2025-01-01\n",
    "sale/again.csv": "h\nS1,ST001,Pan,2,1.50,3.00,Cash,2025-01-01\n",
    "sale/quoted.csv": '"id","a,b",id\r\n'
    + '"S2",ST009,"27"" screen,\r\nwide\\",2.5,+1,-1.5,NULL,2025-01-02'
    + '\r\n\r\n"",ST001, padded ,-2.5\r\n#S3,ST001,"""",1,1,1,"\n\n",2025-01-03,surplus,"x\ny"',
    "sale/blank_first_line.csv": '\nS4,ST002\n \n,\n""\nlone\rreturn\n',
    "sale/padded_number.csv": "h\nS5,ST001,Pan,1,1,1,Cash,2025-01-01\nS6,ST001,Pan, 1\n",
    "sale/exponent.csv": "h\nS7,ST001,Pan,1,1e3\n",
    "sale/huge.csv": "h\nS8,ST001,Pan,9223372036854775807.5\n",
    "sale/largest.csv": "h\nS9,ST001,Pan,9223372036854775807.4\nS9,,,0." + "4" * 60,
    "sale/header_only.csv": "sale_id,store_id\n",
    "sale/empty.csv": "",
    "campaign/plain.csv": "h\nC1,Spring,2025-02-01,2025-01-01,-0.5,Live,ST001\n",
    "campaign/bad_date.csv": "h\nC2,Spring,2025-02-29\n",
    "expense/markers.csv": 'h\nX1,NULL,"NULL",NULL,,\\N\nX2,null, NULL,7,2025-01-01,"'
    + 'long, ""quoted""\n' * 20_000
    + '"\n',
    "expense/short_date.csv": "h\nX3,E1,Meals,5,2025-1-1,lunch\n",
    "revenue/quotes_stay.csv": 'a,"b"\nR1,"ST001, 12d ,2025-01-01,North"\r\nR2,NULL,,NULL\n',
    "revenue/shifted.csv": 'h\nR3,ST001,"1,250.75",2025-01-01,North\n',
    "device/markers.csv": 'a,b,c,d,e,f\nD9,\\N,"\\N",null,NULL ,\\N,2025-01-01,"Hall, east"\n',
    "store/object.json": '\n {"store_id": "ST009", "city": "", "contact_info": "x1", "region": "R",'
    + '\n "store_manager": "\\u00e9\\ud83d\\ude00\\n", "store_name": "N", "STORE_ID": "no"}\n',
    "store/array.json": '[{}, {"store_id": null, "extra": {"a": [1, null, 2.50]}}, {}]',
    "store/cut_off.json": '[{"store_id": "ST010"}, {"store_id": "ST0',
    "store/unclosed.json": '[{"store_id": "ST010"}',
    "store/two_lines.json": '{"store_id": "ST011"}\n{"store_id": "ST012"}',
    "store/two_objects.json": '{"store_id": "ST011"},{"store_id": "ST012"}',
    "store/closed_twice.json": '[{"store_id": "ST013"}]]',
    "store/trailing_text.json": '[{"store_id": "ST013"}] done',
    "store/with_number.json": '[{"store_id": "ST014"}, 5]',
    "store/with_null.json": '[{"store_id": "ST014"}, null]',
    "store/nested.json": '[[{"store_id": "ST015"}]]',
    "store/single_quotes.json": "{'store_id': 'ST016'}",
    "store/text.json": '"{}"',
    "store/null.json": "null",
    "store/spaces.json": " \n",
    "store/no_records.json": "[ ]",
    "store/empty.json": "",
    "attendance/renamed.json": '[{"employee_id": "E1", "date": "2025-01-01", "shift_time": "Early",'
    + ' "status": "Absent"}, {"date_atten": "2025-01-01", "DATE": "junk", "": 1, "é": true}]',
    "attendance/empty_date.json": '[{"date": "2025-01-01"}, {"date": ""}]',
    "attendance/number_date.json": '{"date": 20250101}',
    "review/scores.json": '[{"performance_score": 79.5}, {"performance_score": "-2.5"},'
    + ' {"performance_score": 2.5e1}, {"performance_score": 25e-1}, {"performance_score": -100},'
    + ' {"performance_score": 0.00000001}, {"performance_score": 9007199254740993}]',
    "review/whole_decimal.json": '{"performance_score": 80.0, "big": 123456789012345678901234}',
    "review/text_exponent.json": '{"performance_score": "2.5e1"}',
    "review/boolean.json": '{"performance_score": true}',
    "review/list.json": '{"performance_score": [1]}',
    "review/huge.json": '{"performance_score": 1e300}',
    "device_event/partial.json": '[{"event_id": 1, "device_id": "D1", "event_type": "Error",'
    + ' "event_timestamp": "2025-03-09 02:30:00"}, {"event_id": "bad"}, {"event_id": "2.5"},'
    + ' {"event_timestamp": "2025-01-01T00:00:00"}, {"event_timestamp": "2025-01-01 24:00:00"}]',
    "device_event/all_bad.json": '{"event_timestamp": "2025-01-01"}',
    "elsewhere/unknown.txt": "not a stage",
}
LATE_FILES = {
    "device_event/late.json": '[{"event_type": "Login"}, {"event_type": "Error"}]'
}


def fill_with_edge_case_rows(folder: InputFolder, seed: int = 7) -> InputFolder:
    rng = random.Random(seed)
    feed_rows = []
    for entity in ENTITIES:
        rows = [
            _random_row(rng, entity)
            for _ in range(8 if entity.name == "store" else 150)
        ]
        rows += [
            _mutate_row(rng, entity, row) for row in rng.choices(rows, k=len(rows) // 3)
        ]
        rows += rng.choices(rows, k=len(rows) // 3)
        folder.add_raw(entity, rows)
        if entity in CHANGING_ENTITIES:
            feed_rows += [
                make_change_feed_row(entity, *change)
                for change in generate_edge_case_changes(rng, entity, rows)
            ]
    folder.add(CHANGE_FEED, feed_rows)
    folder.land(EDGE_CASE_FILES)
    folder.land(LATE_FILES, at=datetime(2025, 1, 22))
    return folder


def generate_edge_case_changes(
    rng: random.Random, entity: Entity, rows: list[tuple]
) -> list[tuple]:
    """Generate duplicate, offsetting and conflicting changes, some with a null row image."""
    row_images = [None, *rng.choices(rows, k=15)]
    row_images += [_mutate_row(rng, entity, row) for row in row_images[1:]]
    return [
        (rng.randint(1, 4), action, rng.random() < 0.3, rng.choice(row_images))
        for action in ["INSERT"] * 40 + ["DELETE"] * 25
    ]


def _random_value(rng: random.Random, entity: Entity, column: str):
    if rng.random() < 0.04:
        return None
    if column in ("sales_id", "revenue_id", "expense_id", "campaign_id"):
        return f"id{rng.randrange(60)}"
    return rng.choice(
        _VALUES_BY_COLUMN.get(column) or _VALUES_BY_TYPE[entity.raw_columns[column]]
    )


def _random_row(rng: random.Random, entity: Entity) -> tuple:
    return tuple(_random_value(rng, entity, column) for column in entity.raw_columns)


def _mutate_row(rng: random.Random, entity: Entity, row: tuple) -> tuple:
    column = rng.choice(list(entity.raw_columns))
    values = dict(zip(entity.raw_columns, row)) | {
        column: _random_value(rng, entity, column)
    }
    return tuple(values.values())
