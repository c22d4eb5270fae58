"""Generate a synthetic adversarial dataset that still conforms to the table schemas.

It covers nulls, duplicates, ties, extreme values, edge-case strings, deliberately corrupted documents and data skew:
one player appears in a third of the rows, and some match ids have far more than ten participants.
"""

import json
import random

from matchmill.sources.schemas import METRICS, SOLO_QUEUE
from tests.builders import BASE_TIME, at, entry

PLAYERS = [f"player-{number:02d}-of-many" for number in range(45)] + [
    "",
    " ",
    "null",
    "a|b",
    "\uffff",
    "😀" * 14,
]
CHAMPIONS = [
    "Ana",
    "Bo",
    "Cy",
    "Dee",
    "Eli",
    "Fay",
    "ana",
    "Ana ",
    "",
    '"Q", \\u001F\x1f\n',
    "\uffff",
    "😀",
]
MATCHES = [
    f"{platform}_{number}"
    for number in range(40)
    for platform in ("EUW1", "EUW1_x", "na1", "JP1", "KR")
]
MATCHES += ["EUW1", "", "_", "EUW1\n", "EUW10_1", "#1"]
VERSIONS = [
    "31.9.1",
    "31.10",
    "31.010.2",
    "30.24.",
    "31",
    "31.x",
    "1234567890.1",
    "31.9\n",
    "٣١.٩",
    "",
]
DAYS = [0, 6, 7, 20, 45]
MINUTES = [0, 30, 60, 90, 180, 271, 1439]
EDGE_CASE_START_TIMES = [
    0,
    -1,
    10**12,
    10**12 + 1,
    2**63 - 1,
    -(2**63),
    253402300799999,
    253402300800000,
    -62135596801,
]
EDGE_CASE_JSON_VALUES = [None, "7", "true", 1.5, 3.0, True, 5, [], {}, "", 2**70]


class _RowGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def one(self, values, null_rate=0.04):
        return None if self.chance(null_rate) else self.random.choice(values)

    def some(self, factory, max_size):
        return (
            None
            if self.chance(0.1)
            else [factory() for _ in range(self.random.randint(0, max_size))]
        )

    def chance(self, probability):
        return self.random.random() < probability

    def repeated(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def player(self, null_rate=0.02):
        return "BOT" if self.chance(0.3) else self.one(PLAYERS, null_rate)

    def moment(self):
        return at(days=self.random.choice(DAYS), minutes=self.random.choice(MINUTES))

    def header(self, match_id):
        start = int(self.moment().timestamp()) * self.random.choice(
            [1, 1000]
        ) + self.random.choice([0, 0, 1])
        start = self.one(EDGE_CASE_START_TIMES) if self.chance(0.15) else start
        duration = self.one([0, -5, 1, 599, 600, 1799, 1800, 2400, 10**7])
        return (
            match_id,
            self.one(["CLASSIC", "CLASSIC", "ARAM", "classic", ""]),
            self.one(VERSIONS),
            duration,
            start,
        )

    def seats(self, match_id, size=5, humans=False):
        rows = []
        for win in (True, False):
            champions = (
                self.random.sample(CHAMPIONS, size)
                if size <= 5
                else self.random.choices(CHAMPIONS, k=size)
            )
            for champion in champions:
                metrics = [self.one([0, 0, 1, 2, 3, 700, 1000], 0.02) for _ in METRICS]
                metrics[4] = (
                    self.one([10**12, -(10**6)]) if self.chance(0.02) else metrics[4]
                )
                puuid = self.one(PLAYERS) if humans else self.player()
                rows.append(
                    (
                        match_id,
                        puuid,
                        self.one([champion], 0.01),
                        *metrics,
                        self.one([win], 0.01),
                    )
                )
        return rows

    def team(self):
        objectives = {
            name: self.one([0, 1, -2])
            for name in ("tower", "dragon", "inhibitor", "baron")
        }
        bans = self.some(lambda: self.one([*CHAMPIONS, "[a]", "\x0b\x7f/"], 0.2), 3)
        team = {
            "win": self.one([True, False]),
            "teamId": 100,
            "objectives": self.one([objectives], 0.3),
            "bans": bans,
        }
        return self.one([team], 0.1)

    def spoil(self, value, rate):
        if self.chance(rate):
            return self.random.choice(EDGE_CASE_JSON_VALUES)
        if isinstance(value, dict):
            keys = self.random.sample(list(value), len(value))
            return {
                key: self.spoil(value[key], rate)
                for key in keys
                if not self.chance(rate / 2)
            }
        return (
            [self.spoil(item, rate) for item in value]
            if isinstance(value, list)
            else value
        )

    def body(self, match_id):
        _, mode, version, duration, start = self.header(match_id)
        participants = [
            entry(
                self.player(),
                championName=self.one(CHAMPIONS),
                teamId=self.one([100, 200]),
                teamPosition=self.one(["TOP", "", "NONE"]),
                totalMinionsKilled=self.one([0, 9]),
                win=self.chance(0.3),
            )
            for _ in range(self.random.randint(0, 6))
        ]
        objectives = {
            name: {"first": self.chance(0.5), "kills": self.one([0, 1])}
            for name in ("tower", "Tower", "a.b")
        }
        teams = [{"win": win, "objectives": objectives} for win in (True, False)]
        info = {
            "gameMode": mode,
            "gameVersion": version,
            "gameDuration": duration,
            "gameStartTimestamp": start,
        }
        payload_id = self.one(MATCHES) if self.chance(0.1) else match_id
        document = {
            "metadata": {"matchId": payload_id},
            "info": {**info, "participants": participants, "teams": teams},
        }
        corrupted = self.spoil(document, self.random.choice([0, 0.02, 0.15]))
        text = json.dumps(
            corrupted, ensure_ascii=self.chance(0.5), indent=self.one([2], 0.7)
        )
        malformed = [
            text[:-1],
            text + "}",
            text + " x",
            text + text,
            f"[{text}]",
            text.replace('"', "'"),
        ]
        return (
            self.random.choice([*malformed, "", "<html>", None])
            if self.chance(0.12)
            else text
        )

    def ladder_entry(self):
        fields = {
            "puuid": self.player(0.1),
            "summonerId": self.one(["s1", "s2", "S1", "s3", ""]),
            "summonerName": self.one(CHAMPIONS),
            "leaguePoints": self.one([0, 10, 10, 20, -5, 2**40], 0.1),
        }
        return self.one([fields])


def generate_adversarial_tables(seed=0):
    """Generate rows for all ten input tables, keyed by table name."""
    gen = _RowGenerator(seed)
    stored, fetched = MATCHES[20:], MATCHES[:60]
    participants = [
        row
        for match_id in [*stored, None]
        for row in gen.seats(match_id, humans=gen.chance(0.3))
    ]
    participants += [
        row
        for match_id in stored[:4]
        for row in gen.seats(match_id, size=40, humans=True)
    ]
    participants += [
        row for number in range(9) for row in gen.seats(f"KR_small{number}", size=1)
    ]
    headers = [
        gen.header(match_id)
        for match_id in [*stored[6:], *stored[:40], None, None, "NA1_unplayed"]
    ]
    extract_rows = [
        row for row in participants if row[0] in stored[4:24] and gen.chance(0.97)
    ]
    extract_rows += [
        row
        for match_id in [*MATCHES[14:30], None]
        for row in gen.seats(match_id, size=2)
    ]
    return {
        "players": gen.repeated(
            [(puuid,) for puuid in [*PLAYERS[2:], "BOT", "BOT", None]]
        ),
        "match_headers": gen.repeated(headers),
        "participants": gen.repeated(participants),
        "players_extract": gen.repeated(
            [(gen.player(), gen.one(CHAMPIONS, 0.5)) for _ in range(40)]
        ),
        "match_headers_extract": gen.repeated(
            [(*row, None, None) for row in headers[:15]]
            + [
                (*gen.header(gen.one(fetched)), gen.one([420]), gen.some(gen.team, 2))
                for _ in range(60)
            ]
        ),
        "participants_extract": gen.repeated(
            [
                (
                    (*row, None, None)
                    if gen.chance(0.5)
                    else (*row, 100, gen.some(lambda: gen.one([1, 2], 0.2), 2))
                )
                for row in extract_rows
            ]
        ),
        "ladders": [
            (
                ladder_id,
                gen.one(["euw1", "na1"], 0),
                gen.one([SOLO_QUEUE] * 3 + ["FLEX"], 0),
                gen.moment(),
                entries,
            )
            for ladder_id, entries in enumerate(
                gen.some(gen.ladder_entry, 26) for _ in range(30)
            )
        ],
        "summoners": [
            ("s1", "euw1", "first"),
            ("s1", "euw1", "first"),
            ("s1", "na1", "second"),
            ("s2", "kr", "third"),
        ],
        "histories": [
            (
                history_id,
                gen.player(0),
                gen.moment(),
                gen.some(lambda: gen.one(MATCHES[:70] + ["JP1_new"]), 24),
            )
            for history_id in range(80)
        ],
        "match_documents": [
            (
                fetch_id,
                match_id,
                gen.moment(),
                gen.one([200] * 9 + [404, 429, 503]),
                gen.body(match_id),
            )
            for fetch_id, match_id in enumerate(
                gen.random.choices(fetched[3:] + fetched[3:4] * 25, k=260)
            )
        ]
        + [
            (900, fetched[0], BASE_TIME, 429, None),
            (901, fetched[0], BASE_TIME, None, None),
        ],
    }
