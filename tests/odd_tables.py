"""Small tables of edge-case values. All data, including the malformed text, is synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta

from cellarsync.operators.reviews import HEADER
from cellarsync.schemas import VECTOR_WIDTH
from tests.support import clustered_vectors

WINE_IDS = [*[0] * 20, *range(1, 38), -5, 2**63 - 1]
COUNTRIES = [
    *["Valdoria"] * 8,
    *[
        "valdoria",
        "Valdoria ",
        "",
        None,
        "unknown",
        "none",
        "Côte d'Ulmer",
        "Upper/Lower",
        "..",
    ],
    *["__HIVE_DEFAULT_PARTITION__", "a=b%20*[x]", "Long" * 100],
]
VARIETIES = ["Zelbalino", "Zelbalino", "Dreorlet", "None", "", None]
NUMBERS = [
    88.0,
    88.0,
    90.1,
    15.0,
    -1.0,
    0.0,
    1e300,
    math.inf,
    -math.inf,
    math.nan,
    None,
]
WORDS = "red white layered fig tar oak plum 2031 crisp Lemon ZEST".split()
EDGE_CASE_TEXTS = [
    *[
        None,
        None,
        "",
        "  ",
        "Tasting note to follow.",
        "tasting note to follow",
        "зорвел κορμελ",
    ],
    *['say "dry", \\ then\r\nrest\n', "crème brûlée", "WHİTE RED Kelvin", "a\0b"],
    *["🍷" * 80 + " red", "plum " * 8000 + "ending"],
]
RAW_IDS = [
    "",
    " 7 ",
    "+8",
    "-5",
    "007",
    "1.0",
    "1e1",
    "x9",
    "\t3",
    "4\n",
    "٣",
    "9" * 19,
    "9" * 18,
]
RAW_NUMBERS = [
    *[
        "90",
        " 91 ",
        "12.50",
        "-.5",
        "5.",
        "1.5e2",
        "1E-2",
        "",
        "N/A",
        "$25.00",
        "12,50",
    ],
    *["NaN", "Infinity", "12d", "0x10", "1_000", ".", "9" * 30, "7\n"],
]
START = datetime(2026, 3, 6, 22, tzinfo=UTC)


def build(seed: int) -> dict[str, list[dict]]:
    return _Builder(seed).tables()


class _Builder:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.vectors = clustered_vectors(150, clusters=5, seed=seed).tolist()
        self.texts = EDGE_CASE_TEXTS + [
            " ".join(self.random.sample(WORDS, 5)) for _ in range(25)
        ]
        self.moments = sorted(self.moment() for _ in range(28))

    def tables(self) -> dict[str, list[dict]]:
        timeline = self.timeline()
        writes = self.writes(timeline)
        return {
            "commit_timeline": timeline,
            "wine_writes": self.with_copies(writes),
            "review_csv": self.records(writes),
            "index_entries": self.entries(writes),
            "index_patches": self.with_copies(self.patches()),
            "wine_edits": self.with_copies(self.edits()),
            "search_probes": self.probes(),
            "search_requests": self.with_copies(self.requests()),
        }

    def timeline(self) -> list[dict]:
        commit_times = [
            f"{timestamp:%Y%m%d%H%M%S%f}"[:17] for timestamp in self.moments
        ]
        commit_times = sorted([*commit_times, "20260307256100000", "20260308101060000"])
        states = {
            3: "failed",
            8: "inflight",
            13: "failed",
            24: "failed",
            29: "inflight",
        }
        bookmarks = {
            2: commit_times[1],
            3: commit_times[2],
            6: commit_times[5],
            7: commit_times[5],
            10: commit_times[0],
            12: commit_times[15],
            17: commit_times[17],
            20: commit_times[19],
            22: str(int(commit_times[18]) + 1),
            24: commit_times[23],
            27: "",
        }
        return [
            {
                "commit_time": commit_time,
                "commit_state": states.get(i, "completed"),
                "write_kind": "upsert" if i else "bulk_insert",
                "bookmark": bookmarks.get(i),
            }
            for i, commit_time in enumerate(commit_times)
        ]

    def writes(self, timeline: list[dict]) -> list[dict]:
        commit_times = [
            row["commit_time"] for row in timeline if row["bookmark"] is None
        ]
        commit_times = sorted(
            [*commit_times, timeline[17]["commit_time"], "20260307000000001"]
        )
        rows = []
        for write_id in self.random.sample(range(1000), 320):
            commit_idx = self.random.randrange(len(commit_times))
            is_update = rows and self.random.random() < 0.3
            values = (
                self.pick(rows) | {"price": self.pick([15.0, 16.0])}
                if is_update
                else self.wine()
            )
            ts = commit_idx // 3 + self.pick([0, 0, 0, 1, -4])
            rows.append(
                values
                | {
                    "write_id": write_id,
                    "commit_time": commit_times[commit_idx],
                    "ts": ts,
                }
            )
        new_wines = [
            self.wine()
            | {
                "wine_id": 100 + n,
                "write_id": 1000 + n,
                "commit_time": commit_times[-3],
                "ts": 1,
            }
            for n in range(6)
        ]
        return rows + new_wines

    def records(self, writes: list[dict]) -> list[dict]:
        texts = [HEADER, "", ",", '""', " ", HEADER + ",extra"]
        for _ in range(120):
            row = self.pick(writes)
            raw_id = (
                self.pick(RAW_IDS)
                if self.random.random() < 0.3
                else str(row["wine_id"])
            )
            points, price = (
                self.pick([self.pick(RAW_NUMBERS), str(row[column])])
                for column in ("points", "price")
            )
            fields = [
                raw_id,
                row["country"],
                row["description"],
                None,
                points,
                price,
                "12",
            ]
            fields += [row["variety"], "1.5", "surplus"]
            texts.append(
                ",".join(map(self.quoted, fields[: self.pick([2, 3, 6, 9, 9, 9, 10])]))
            )
        rows = [
            {
                "record_id": 3 * i,
                "file_name": self.pick(["a.csv", "A.csv"]),
                "csv_text": text,
            }
            for i, text in enumerate(texts)
        ]
        return [
            *rows,
            {"record_id": -1, "file_name": "header-only.csv", "csv_text": HEADER},
        ]

    def entries(self, writes: list[dict]) -> list[dict]:
        rows = []
        for entry_id in self.random.sample(range(1000), 90):
            row = self.pick(writes) | {
                "entry_id": entry_id,
                "vector": self.vector() or [1.0, 2.0],
            }
            defaults = {"country": "unknown", "variety": "unknown", "description": ""}
            for column, default in defaults.items():
                row[column] = default if row[column] is None else row[column]
            for column in ("points", "price"):
                row[column] = (
                    0.0
                    if row[column] is None or math.isnan(row[column])
                    else row[column]
                )
            rows.append(row)
        return [*rows, rows[0] | {"entry_id": 1000, "wine_id": 500}]

    def patches(self) -> list[dict]:
        kinds = ["replace", "replace", "replace", "delete"]
        return [
            self.wine()
            | {
                "patch_id": patch_id,
                "patch_kind": self.pick(kinds),
                "vector": self.vector(),
            }
            | ({"wine_id": 600 + patch_id % 4} if patch_id % 5 == 0 else {})
            for patch_id in self.random.sample(range(1000), 70)
        ]

    def edits(self) -> list[dict]:
        return [
            {
                "edit_id": edit_id,
                "wine_id": self.pick([*WINE_IDS, 700]),
                "new_description": (text := self.pick(self.texts)),
                "probe_text": self.pick([text, text, "red", "?!", None]),
            }
            for edit_id in self.random.sample(range(1000), 50)
        ]

    def probes(self) -> list[dict]:
        return [
            {
                "probe_id": probe_id,
                "query_text": self.pick(self.texts),
                "query_vector": self.vector(),
                "country": self.pick([None, None, "Valdoria", self.pick(COUNTRIES)]),
                "variety": self.pick([None, None, self.pick(VARIETIES)]),
                "min_points": self.pick([None, None, self.pick(NUMBERS)]),
                "max_price": self.pick([None, None, self.pick(NUMBERS)]),
            }
            for probe_id in range(60)
        ]

    def requests(self) -> list[dict]:
        boundary_times = [
            t + timedelta(microseconds=offset)
            for t in self.moments
            for offset in (-1, 0, 999)
        ]
        dst_gap_time = datetime(2026, 3, 8, 2, 30, tzinfo=UTC)
        times = [
            *boundary_times,
            None,
            dst_gap_time,
            START - timedelta(3),
            START + timedelta(30),
        ]
        return [
            {
                "request_id": request_id,
                "requested_at": timestamp,
                "query_text": self.pick(self.texts),
                "query_vector": self.vector(),
            }
            for request_id, timestamp in enumerate(
                times + [self.moment() for _ in range(30)]
            )
        ]

    def wine(self) -> dict:
        return {
            "wine_id": self.pick(WINE_IDS),
            "country": self.pick(COUNTRIES),
            "variety": self.pick(VARIETIES),
            "points": self.pick(NUMBERS),
            "price": self.pick(NUMBERS),
            "description": self.pick(self.texts),
        }

    def vector(self) -> list | None:
        valid = self.pick(self.vectors)
        base = self.vectors[0]
        if self.random.random() < 0.55:
            return valid
        invalid = [
            [bad_value, *valid[1:]]
            for bad_value in (math.nan, math.inf, -math.inf, None)
        ]
        factors = 1, 1, 1, 2, 2.0**100, 2.0**-100
        scaled = [[value * factor for value in base] for factor in factors]
        zeros = [[0.0] * VECTOR_WIDTH, [-0.0] * VECTOR_WIDTH]
        return self.pick(
            [None, [], valid[1:], valid * 2, *zeros, *invalid, *scaled, *scaled]
        )

    def moment(self) -> datetime:
        return START + timedelta(
            milliseconds=self.random.randrange(4 * 24 * 3600 * 1000)
        )

    def quoted(self, field: str | None) -> str:
        field = field or ""
        if any(char in field for char in ',"\r\n') or self.random.random() < 0.1:
            return '"' + field.replace('"', '""') + '"'
        return field

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=len(rows) // 5)
