"""Generate small test tables dense in edge cases: boundary values, ties, nulls and duplicates.

All ids, texts and corrupted lines are synthetic.
"""

from __future__ import annotations

import json
import random

from tests.support import DAY, HOUR, NOW

EDGE_CASE_USER_IDS = ["", "Zed", "zed", "9", "é", "\uff5e", "\U0001f3b2"]
TAGS = [
    None,
    "",
    "ai",
    "AI",
    " ai",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "\uff5e",
    "\U0001f3b2",
]
TAGS += [f"tag{n}" for n in range(25)]
OUTCOME_TYPES = ["BINARY"] * 6 + [
    "binary",
    "BINARY ",
    "MULTIPLE_CHOICE",
    "free_response",
    "POLL",
    None,
]
IDLE_DAYS = [-1, 0, 2, 6, 15, 23, 24, 29, 30, 31, 37, 60, 90, 112, 113, 119, 120, 300]
SPECIAL_CHARS_TEXT = (
    'a "quote", a ] and a },{ then \\ and \\" and \N{LINE SEPARATOR} \U0001f3b2\n'
)


def generate_edge_case_tables(seed: int, num_users: int = 90) -> dict[str, list[dict]]:
    """Generate rows for every input table, skewed so one user and one market each have about a third of the bets."""
    generator = _RandomDataGenerator(seed, num_users)
    traded_ids = [f"m{n}" for n in range(40)]
    untraded_ids = [f"quiet{n}" for n in range(num_users // 3)]
    tables = {
        "bets": generator.bets(),
        "contracts": [generator.market(id) for id in [*traded_ids, *untraded_ids]],
        "market_comments": generator.repeat_some(
            [generator.comment(f"c{n}") for n in range(400)]
        ),
    }
    exports = {
        "bet_lines": [generator.delivered_bet() for _ in range(250)],
        "contract_lines": [
            generator.market(f"m{generator.randrange(25, 48)}") for _ in range(40)
        ],
        "comment_lines": [
            generator.written_comment(f"c{generator.randrange(370, 430)}")
            for _ in range(90)
        ],
    }
    exports["contract_lines"] += tables["contracts"][:3] + [
        tables["contracts"][3] | {"volume": 1.5}
    ]
    for name, records in exports.items():
        lines = enumerate(map(generator.line, records))
        tables[name] = [
            {"line_id": n, "shard": generator.randint(1, 5), "line": line}
            for n, line in lines
        ]
    table_by_kind = {
        "bets": "bets",
        "contracts": "contracts",
        "comments": "market_comments",
    }
    tables["dump_chunks"] = [
        chunk
        for kind, name in table_by_kind.items()
        for chunk in generator.chunks(kind, tables[name])
    ]
    return tables


class _RandomDataGenerator(random.Random):
    def __init__(self, seed: int, num_users: int) -> None:
        super().__init__(seed)
        self.users = [*EDGE_CASE_USER_IDS, *(f"user{n}" for n in range(num_users))]
        self.idle = {user: self.choice(IDLE_DAYS) for user in self.users} | {"user0": 0}
        self.placed: list[dict] = []

    def maybe(self, value):
        return None if self.random() < 0.03 else value

    def repeat_some(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 15)
        self.shuffle(rows)
        return rows

    def time(self, days_ago: int) -> int:
        offset_ms = self.choice([0, 0, 0, 1, -1, 60_000, 59_999, HOUR, 12 * HOUR])
        return NOW - days_ago * DAY + offset_ms

    def bet(self, user: str, days_ago: int) -> dict:
        market_id = "m0" if self.random() < 0.33 else f"m{self.randrange(45)}"
        return {
            "userId": self.maybe(user),
            "contractId": self.maybe(market_id),
            "amount": self.maybe(
                self.choice([0.0, 1.0, 1.0, 10.75, -3.5, 0.25, 200.0])
            ),
            "outcome": self.choice(["YES", "NO"] * 4 + ["yes", "2", None]),
            "shares": self.choice([0.0, 1.0, 2.0, -2.0, 17.5]),
            "createdTime": self.maybe(self.time(days_ago)),
            "isRedemption": self.choice([None, False, False, False, True]),
        }

    def bets(self) -> list[dict]:
        for user, idle_days in self.idle.items():
            history_days = self.choice([3, 12, 33, 33, 70, 1000])
            for _ in range(700 if user == "user0" else self.choice([1, 2, 5, 20, 45])):
                offset_days = self.choice(
                    [0, 7, 30, 31, *(self.randrange(history_days) for _ in range(12))]
                )
                self.placed.append(self.bet(user, idle_days + offset_days))
        return self.repeat_some(self.placed)

    def market(self, id: str) -> dict:
        return {
            "id": id,
            "creatorId": self.maybe(self.choice(self.users)),
            "totalLiquidity": self.maybe(100.5),
            "volume": self.maybe(-1.0),
            "outcomeType": "BINARY" if id == "m0" else self.choice(OUTCOME_TYPES),
            "groupSlugs": self.choices(TAGS, k=self.choice([0, 1, 2, 3, 4, 6])),
            "isResolved": self.choice([True, True, True, True, False, None]),
            "resolution": self.choice(
                ["YES", "NO"] * 4 + ["CANCEL", "MKT", "2", "", None]
            ),
            "createdTime": self.maybe(self.time(self.choice(IDLE_DAYS))),
            "resolutionTime": self.choice([None, *map(self.time, IDLE_DAYS)]),
            "closeTime": self.choice([None, 10**15, *map(self.time, IDLE_DAYS)]),
        }

    def comment(self, id: str) -> dict:
        related_bet = self.choice(self.placed)
        delay_ms = self.choice([-1, 0, 1, HOUR - 1, HOUR, HOUR + 1, 3 * DAY])
        return {
            "id": id,
            "userId": related_bet["userId"],
            "contractId": related_bet["contractId"],
            "likes": self.maybe(self.choice([0, 0, 1, 5])),
            "createdTime": related_bet["createdTime"]
            and related_bet["createdTime"] + delay_ms,
        }

    def delivered_bet(self) -> dict:
        id = self.choice([None, 7, *(f"b{self.randrange(200)}" for _ in range(20))])
        return self.bet(self.choice(self.users), self.choice([-6, -3, -1, 0, 40])) | {
            "id": id
        }

    def node(self, depth: int) -> dict:
        if not depth or self.random() < 0.3:
            node_type = self.choice(["text", "text", "mention"])
            return {"type": node_type, "text": self.choice(["x ", "", 3, "é\n"])}
        children = [self.node(depth - 1) for _ in range(self.randrange(4))]
        return {
            "type": self.choice(["paragraph", "paragraph", "quote"]),
            "content": children,
        }

    def written_comment(self, id: str) -> dict:
        bodies = [
            {},
            {"text": SPECIAL_CHARS_TEXT},
            {"content": "flat", "text": 4},
            {"content": None, "text": ""},
        ]
        bodies += [{"content": self.node(4), "text": "ignored"} for _ in range(5)]
        return self.comment(self.maybe(id)) | self.choice(bodies)

    def flawed(self, record: dict) -> dict:
        record = record | {
            "note": SPECIAL_CHARS_TEXT,
            "nested": [{"amount": "x", "id": [1, {}]}],
        }
        for _ in range(self.choice([0] * 12 + [1, 2])):
            key = self.choice(list(record))
            if self.random() < 0.5:
                del record[key]
            else:
                record[key] = self.choice([None, "2.5e1", "1_0", 3, True, ["a", 1], {}])
        return record

    def line(self, record: dict) -> str:
        text = json.dumps(self.flawed(record), ensure_ascii=self.random() < 0.5)
        malformed_lines = [text[:-1], text + text, f"[{text}]", f"{text},", "", "null"]
        return (
            self.choice(malformed_lines)
            if self.random() < 0.08
            else self.choice([text, f" \t{text} "])
        )

    def chunks(self, kind: str, records: list[dict]) -> list[dict]:
        chunks = []
        for file_index, file_records in enumerate([records[7:], records[:7], []]):
            text = json.dumps(
                [self.flawed(r) for r in file_records],
                indent=file_index or None,
                ensure_ascii=False,
            )
            offsets = sorted(
                {
                    0,
                    len(text),
                    *(self.randrange(len(text)) for _ in range(len(text) // 300 + 1)),
                }
            )
            for chunk_no, (start, stop) in enumerate(
                zip(offsets, offsets[1:], strict=False)
            ):
                chunk_key = {
                    "kind": kind,
                    "file_name": f"{kind}-{file_index}.json",
                    "chunk_no": chunk_no,
                }
                chunks.append(chunk_key | {"body": text[start:stop]})
        return chunks
