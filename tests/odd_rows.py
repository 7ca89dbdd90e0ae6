"""Edge-case rows to append to the test tables. All are synthetic, including the malformed text."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.plans.catalog import MODEL_FEATURES
from tests.support import INF, NAN, read_arrow

EDGE_CASE_STRINGS = [
    "a.b`c",
    "${env:HOME}",
    'it\'s \\ "x"',
    "two\nlines",
    "cr\r\nlf",
    " 😀 ",
    "～",
    "İ",
    "i",
]

_BASE_RECORD = dict.fromkeys(MODEL_FEATURES, 0.5)
_REQUESTS = [
    json.dumps({**_BASE_RECORD, "data": None}),
    json.dumps({**_BASE_RECORD, "flag_phone": "1"}),
    json.dumps({**_BASE_RECORD, "flag_phone": True}),
    json.dumps({**_BASE_RECORD, "flag_phone": {"1": 0, "2": 1}}),
    json.dumps({**_BASE_RECORD, "flag_phone": {'a,"b":}': 1e3}}),
    json.dumps(_BASE_RECORD) + " trailing",
    json.dumps({"data": json.dumps(json.dumps(_BASE_RECORD))}),
]
_RESPONSES = [
    '{"prediction":1,"probability":"[[ .5  5e-1 ]]"}',
    '{"Prediction":"1","probability":"[[0.1 0.2 0.7]]"}',
    '{"prediction":"1","probability":"[[0.1 0.9]]"} trailing',
    "{'prediction':'1'}",
    '[{"prediction":"1"}]',
    '{"prediction":"0","probability":"[[0.1 0.9]]\\n"}',
    '{"prediction":"0","probability":[[0.1, 0.9]]}',
]
_CSV_LINES = [
    '"1",+0,"NA","a ""b"", c",-5,1.,.5e3,-inf',
    "9223372036854775808,0,F,x,1,1,1,1",
    '2,0,F,st"ray,1,1,1,1',
    '3,0,F,"x"y,1,1,1,1',
    "4, 0,F,x,1,1,1,1",
    "5,0,F,x,1,1d,1,1",
    "6,0,F,x,1,Infinity,1,1",
    "7,0,F,x,1,1,1,1,",
    "8,٣,F,x,1,1,1,1",
    ",,,,",
    '9,0,""," ",1,1,1,1',
    " ",
]

EDGE_CASE_ROWS = {
    "application_train": [
        {"sk_id_curr": 1},
        {"sk_id_curr": 2, "target": 2, "amt_annuity": 5.0, "amt_credit": -0.0},
        {
            "sk_id_curr": 3,
            "target": 1,
            "amt_annuity": -5.0,
            "amt_credit": 0.0,
            "days_birth": 0,
        },
        {
            "sk_id_curr": 4,
            "target": 0,
            "amt_annuity": INF,
            "amt_credit": INF,
            "own_car_age": -INF,
        },
        {"sk_id_curr": 5, "target": 1, "ext_source_2": NAN, "days_employed": 365243},
        *(
            {
                "sk_id_curr": 10 + n,
                "target": n % 2,
                "organization_type": text,
                "flag_own_car": text,
            }
            for n, text in enumerate(EDGE_CASE_STRINGS)
        ),
    ],
    "application_test": [
        {"sk_id_curr": 0, "code_gender": "only here", "ext_source_2": 7.0},
        {"sk_id_curr": 3, "segment": "unseen", "ext_source_1": INF},
    ],
    "bureau": [
        {"sk_id_bureau": 1, "sk_id_curr": 1, "credit_active": "Active"},
        {
            "sk_id_bureau": 2,
            "sk_id_curr": 3,
            "credit_active": "Closed",
            "amt_credit_sum": INF,
        },
        {
            "sk_id_bureau": 3,
            "sk_id_curr": 3,
            "credit_type": "nan",
            "amt_credit_sum": -INF,
        },
    ],
    "bureau_balance": [{"sk_id_bureau": 1}, {"sk_id_bureau": 99, "status": "{orphan}"}],
    "previous_application": [
        {
            "sk_id_prev": 1,
            "sk_id_curr": 1,
            "name_contract_status": "Refused",
            "cnt_payment": NAN,
        },
        {"sk_id_prev": 2, "sk_id_curr": 3, "amt_application": 1.0, "amt_credit": 0.0},
        {
            "sk_id_prev": 3,
            "sk_id_curr": 3,
            "amt_application": 1.0,
            "channel_type": "a.b`c",
        },
    ],
    "pos_cash_balance": [{"sk_id_curr": 1, "sk_id_prev": 1, "status": ""}] * 2,
    "installments_payments": [
        {"sk_id_curr": 1, "sk_id_prev": 1},
        {"sk_id_curr": 1, "sk_id_prev": 1, "amt_payment": NAN},
        {"sk_id_curr": 3, "sk_id_prev": 2, "amt_payment": 1.0, "amt_instalment": 0.0},
        {"sk_id_curr": 3, "sk_id_prev": 2, "amt_payment": -1.0, "amt_instalment": 0.0},
    ],
    "credit_card_balance": [
        {"sk_id_curr": 1, "sk_id_prev": 1},
        {"sk_id_curr": 3, "sk_id_prev": 2, "balance": INF, "status": "${env:HOME}"},
        {"sk_id_curr": 3, "sk_id_prev": 2, "balance": 1.0, "status": "it's"},
    ],
    "scoring_calls": [
        {
            "call_id": -n,
            "sent_at": datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
            "request_body": request,
            "status_code": 200,
            "response_body": response,
        }
        for n, (request, response) in enumerate(
            zip(_REQUESTS, _RESPONSES, strict=True), start=1
        )
    ]
    * 2,
    "application_csv": [
        *(
            {"line_id": 10**15 * n - 5, "file_name": "odd.csv", "line": line}
            for n, line in enumerate(_CSV_LINES)
        ),
        {"line_id": -9, "file_name": "only broken.csv", "line": '"'},
        {"line_id": -8, "file_name": "short.csv", "line": "1"},
    ],
    "saved_model": [],
    "column_dictionary": [
        {
            "entry_id": 1000 + n,
            "column_name": text,
            "table_name": "",
            "description": f"{text}\x81€",
        }
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ],
}


def write_tables_with_edge_cases(source_dir: str, target_dir: Path) -> None:
    """Copy the lender's tables to ``target_dir``, appending the edge-case rows to each."""
    for name, rows in EDGE_CASE_ROWS.items():
        table = read_arrow(source_dir, name)
        extended = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(extended, target_dir / f"{name}.parquet")
