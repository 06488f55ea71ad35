"""Small input tables with frequent edge cases. All data is synthetic.

Covers ID collisions across riders and days, nulls in any optional column, duplicate rows, skew (one rider has a third
of the activity), and timestamps on cutoffs or exactly a session gap, day or lapse threshold apart, +/- 1 microsecond.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from farewell import settings
from farewell.functions.codes import VARIANT_CODES
from farewell.operators.features import FEATURES
from farewell.schemas import LONG, MONEY, PROFILE_SCHEMA, DOUBLE, TIMESTAMP
from tests.support import Rows

_CUTOFFS = [value for value in vars(settings).values() if isinstance(value, datetime)]
_TIME_OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 15, 30, 45, 60, 75, 105, 180)
]
_DAY_OFFSETS = [0, 0, 0, 0, 1, 1, 2, 3, 6, 7, 10, 30, 31, 39, 40]
_STATUSES = ["COMPLETED"] * 5 + [
    "CANCELLED",
    "OPEN",
    "completed",
    "COMPLETED ",
    "",
    None,
]
_CANCELLATION_SOURCES = [
    "ByDriver",
    "ByUser",
    "ByMerchant",
    "ByApplication",
    "byuser",
    "Other",
    "",
    None,
]

NAMES = [None, "", " ", "NULL", " Asha ", "ಆಶಾ 🛺", "#1", "a,b", "a\nb", "a\r\nb", "\r"]
NAMES += ['say "hi"', '""', "back\\", '\\"', '"\0']

_VALID_TIMESTAMP_STRINGS = [
    "2024-02-29 23:59:59",
    "2024-03-10 02:30:00.5",
    "2024-11-18 18:30:00.000001",
    "0001-01-01 00:00:00",
    "",
]
_INVALID_TIMESTAMP_STRINGS = [
    "2023-02-29 10:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 10:00:60",
    "2024-1-1 10:00:00",
]
_INVALID_TIMESTAMP_STRINGS += ["0", "2024-01-01"]
_INVALID_TIMESTAMP_STRINGS += [
    "2024-01-01T10:00:00",
    "2024-01-01 10:00:00.",
    "2024-01-01 10:00:00.1234567",
    "0000-01-01 00:00:00",
]
_VALID_NUMBER_STRINGS = ["0", "-0", "7", "007", "-12", "3.0", "3.00", "9" * 14, ""]
_EDGE_CASE_NUMBER_STRINGS = [
    "1.5",
    "1.25",
    "1.125",
    "3.000",
    "1.",
    ".5",
    "+1",
    "-",
    "1e3",
    "NaN",
    "9" * 16,
]
_EDGE_CASE_NUMBER_STRINGS += [
    " 1",
    "1 ",
    "1\N{LINE SEPARATOR}",
    "\N{ARABIC-INDIC DIGIT THREE}",
]
_UPLOAD_VALUES = {
    "rider_id": (["r1", "r2", " r3", 'r"4', "r,5"], [""]),
    "registered_on": (_VALID_TIMESTAMP_STRINGS, _INVALID_TIMESTAMP_STRINGS),
    "last_search_date": (_VALID_TIMESTAMP_STRINGS, _INVALID_TIMESTAMP_STRINGS),
    "total_searches": (_VALID_NUMBER_STRINGS, _EDGE_CASE_NUMBER_STRINGS),
    "total_bookings": (_VALID_NUMBER_STRINGS, _EDGE_CASE_NUMBER_STRINGS),
    "total_dist_travelled_overall": (_VALID_NUMBER_STRINGS, _EDGE_CASE_NUMBER_STRINGS),
    "total_fair_paid": (_VALID_NUMBER_STRINGS, _EDGE_CASE_NUMBER_STRINGS),
    "remark, if any": (["", "fine", 'a "b", c'], ['"long", ' * 3000]),
    "Rider_Id": (["ignored"], [""]),
}


class EdgeCaseTableGenerator:
    """Generate rows for all input tables from a single random seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, Rows]:
        tables_allowing_duplicates = {
            "person": [
                self.account(rider_index, version)
                for rider_index in range(50)
                for version in self.versions()
            ],
            "search_request": self.rows(
                700, id=("s", 500), rider_id=self.rider, created_at=self.moment
            ),
            "booking": [self.booking() for _ in range(700)],
            "booking_cancellation_reason": self.rows(
                350, booking_id=("b", 420), source=_CANCELLATION_SOURCES
            ),
            "ride": self.rows(
                500,
                booking_id=("b", 420),
                vehicle_variant=[*VARIANT_CODES.values(), "bike", "BOAT", None],
                total_fare=lambda: self.value(MONEY),
                chargeable_distance=lambda: self.value(DOUBLE),
                status=_STATUSES,
                created_at=self.moment,
            ),
            "bpp_search_request": self.rows(
                400,
                id=("p", 300),
                transaction_id=lambda: self.maybe(self.id("s", 550)),
                created_at=self.moment,
            ),
            "bpp_search_try": self.rows(
                500,
                id=("t", 250),
                request_id=lambda: self.maybe(self.id("p", 330)),
                created_at=self.moment,
                search_repeat_type=["FIRST", "REPEAT", "first", None],
            ),
            "person_meta": [
                self.profile(rider_index) for rider_index in (0, *range(20, 160))
            ],
        }
        return {
            table: self.with_repeats(rows)
            for table, rows in tables_allowing_duplicates.items()
        } | {
            "churn_label": [
                {"rider_id": f"r{rider_index}", "churn_status": self.pick([0, 1])}
                for rider_index in range(30, 170)
            ],
            "profile_upload": [
                line
                for size in range(12)
                for line in self.upload(f"upload {size}.csv", 8 * size)
            ],
            "churn_model_tree": [
                self.tree(tree_id, ("forest", "boosting")[tree_id % 2])
                for tree_id in range(8)
            ],
        }

    def rows(self, num_rows: int, **columns: object) -> list[dict]:
        """Generate rows. Each column spec is a callable, a list of choices, or an ID ``(prefix, cardinality)`` tuple."""

        def sample_value(spec: object) -> object:
            if isinstance(spec, tuple):
                return self.id(*spec)
            return spec() if callable(spec) else self.pick(spec)

        return [
            {name: sample_value(spec) for name, spec in columns.items()}
            for _ in range(num_rows)
        ]

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows_with_duplicates, len(rows_with_duplicates))

    def maybe(self, value: object) -> object:
        return None if self.random.random() < 0.1 else value

    def id(self, prefix: str, cardinality: int) -> str:
        return f"{prefix}{0 if self.random.random() < 0.05 else self.random.randrange(cardinality)}"

    def rider(self) -> str | None:
        return (
            "r0"
            if self.random.random() < 1 / 3
            else self.maybe(f"r{int(70 * self.random.random() ** 2)}")
        )

    def moment(self, base_time: datetime | None = None) -> datetime:
        day_offset = timedelta(days=self.pick(_DAY_OFFSETS)) * self.pick([1, 1, -1])
        time_offset = self.pick(_TIME_OFFSETS) * self.pick([1, -1])
        return (
            (base_time or self.pick(_CUTOFFS))
            + day_offset
            + time_offset
            + timedelta(microseconds=self.pick([0, 0, 0, 1, -1]))
        )

    def value(self, data_type: object) -> object:
        if data_type == TIMESTAMP:
            return self.maybe(
                datetime(1970, 1, 1) if self.random.random() < 0.02 else self.moment()
            )
        number = self.pick([0, 1, 2, 3, 5, 8, 13, 40] * 8 + [-1])
        return self.maybe(
            {LONG: number, DOUBLE: number * 312.5, MONEY: number * Decimal("17.35")}[
                data_type
            ]
        )

    def versions(self) -> list[int]:
        return self.random.sample(range(1, 12), self.pick([1, 1, 2, 3]))

    def account(self, rider_index: int, version: int) -> dict:
        return {
            "id": f"r{rider_index + rider_index // 4}",
            "first_name": self.pick(NAMES),
            "gender": self.pick(["FEMALE", "MALE", "UNKNOWN", None]),
            "created_at": self.moment(),
            "merchant_operating_city_id": self.pick(
                ["c1", "c1", "c2", "unknown", None]
            ),
            "merchant_id": self.pick(["m1", "m2", None]),
            "version": version,
        }

    def booking(self) -> dict:
        location_ids = ["a", "b", "B", "é", None]
        route_columns = {
            "from_location_id": location_ids,
            "to_location_id": location_ids,
        }
        (row,) = self.rows(
            1, id=("b", 400), rider_id=self.rider, status=_STATUSES, **route_columns
        )
        created_at = self.moment()
        updated_at = self.pick([self.moment(created_at), settings.AS_OF, created_at])
        return row | {"created_at": created_at, "updated_at": updated_at}

    def profile(self, rider_index: int) -> dict:
        return {"rider_id": f"r{rider_index}"} | {
            field.name: self.value(field.dataType) for field in PROFILE_SCHEMA[1:]
        }

    def upload(self, file_name: str, num_records: int) -> list[dict]:
        columns = self.random.sample(list(_UPLOAD_VALUES), self.pick([4, 8, 9, 9]))
        lines = [self.csv_line(columns)]
        for _ in range(num_records):
            line = self.csv_line(
                [
                    self.pick(_UPLOAD_VALUES[column][self.random.random() < 0.1])
                    for column in columns
                ]
            )
            malformed_lines = [
                "",
                " ",
                line[:-1],
                line + ",",
                line + '"',
                '"' + line,
                " " + line,
                line.replace('",', '" ,'),
            ]
            lines.append(
                self.pick(malformed_lines) if self.random.random() < 0.2 else line
            )
        return [
            {"file_name": file_name, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(lines, 1)
        ]

    def csv_line(self, fields: list[str]) -> str:
        quote_all = self.random.random() < 0.3
        return ",".join(
            (
                '"' + text.replace('"', '""') + '"'
                if quote_all or set(text) & set('",')
                else text
            )
            for text in fields
        )

    def tree(self, tree_id: int, learner: str) -> dict:
        num_splits = 2 ** (tree_id // 2) - 1
        num_leaves = num_splits + 1
        return {
            "tree_id": tree_id,
            "learner": learner,
            "feature": self.random.choices(FEATURES, k=num_splits)
            + [None] * num_leaves,
            "threshold": self.random.choices([0.0, 1.0, 2.5, 5.0], k=num_splits)
            + [None] * num_leaves,
            "left_child": [2 * node + 1 for node in range(num_splits)]
            + [-1] * num_leaves,
            "right_child": [2 * node + 2 for node in range(num_splits)]
            + [-1] * num_leaves,
            "leaf_value": [None] * num_splits
            + [
                self.random.uniform(-(learner == "boosting"), 1)
                for _ in range(num_leaves)
            ],
        }
