"""Small synthetic input tables in which almost every row is an edge case.

All data is generated for the tests, and malformed JSON and log lines are intentional. IDs and timestamps are
drawn from small pools, so that ties, duplicates and exact boundary values are common.
"""

import itertools
import json
import random
from datetime import datetime, timedelta

API_BASE_URL = "https://api.bestiary.example/v2"
BIG_ID = 5_000_000_001

NAMES = [
    *(
        None,
        "",
        "ash",
        "Ash",
        " ash ",
        "o'hara",
        'say "hi"',
        "both ' and \"",
        "a,b",
        "back\\slash\\",
        "None",
        "#1",
    ),
    *(
        "two\nlines",
        "dos\r\nline",
        "tab\t",
        "True: {'x': None}",
        "12.0",
        "é",
        "é",
        "～",
        "\U0001f409",
    ),
]
INVALID_NUMBERS = [
    None,
    "",
    "n/a",
    12.5,
    12.0,
    1e20,
    -3,
    "+3",
    " 3",
    "3\n",
    "٣",
    "1" * 19,
    True,
    [],
    {"id": 3},
]
WRONG_TYPE_VALUES = [None, "text", "", 7, False, {}, [], [[1]], {"id": "4"}]
INVALID_JSON_OBJECTS = [
    None,
    "",
    " \n",
    "[]",
    "null",
    "42",
    '"text"',
    "<html>",
    '{"id": 1} x',
    '{"id": 1}{}',
    "{'id': 1}",
]

# The first hour falls in a daylight saving time gap in the test session's time zone.
START = datetime(2024, 3, 10, 2)
OFFSETS = [
    0,
    0,
    0.000001,
    0.999999,
    1,
    1.5,
    9.5,
    10,
    299,
    300,
    600,
    901,
    3600,
    3600.000001,
]


class EdgeCaseGenerator(random.Random):
    def mostly(self, default, edge_cases, probability=0.12):
        return self.choice(edge_cases) if self.random() < probability else default

    def moment(self, days=(0, 0, 0, 1, 4)):
        return START + timedelta(days=self.choice(days), seconds=self.choice(OFFSETS))

    def name(self):
        return self.choice(NAMES)

    def number(self, max_value):
        value = self.mostly(self.randint(1, max_value), [0, BIG_ID], 0.06)
        return self.mostly(self.choice([value, str(value)]), INVALID_NUMBERS)

    def record(self, **fields):
        sampled_fields = {
            key: value for key, value in fields.items() if self.random() > 0.04
        }
        return self.mostly(sampled_fields, WRONG_TYPE_VALUES, 0.04)

    def some(self, factory, max_count):
        return self.mostly(
            [factory() for _ in range(self.randint(0, max_count))],
            WRONG_TYPE_VALUES,
            0.06,
        )

    def url(self, resource, max_id):
        url = f"{API_BASE_URL}/{resource}/{self.randint(1, max_id)}/"
        return self.mostly(
            url,
            [
                url[:-1],
                f"{url}?section=2",
                f"{API_BASE_URL}/{resource}/x/",
                "status",
                "7/",
                "",
            ],
        )

    def link(self, resource, max_id):
        return self.record(
            name=self.name(), url=self.mostly(self.url(resource, max_id), [None], 0.05)
        )

    def text(self, value):
        text = json.dumps(
            value, ensure_ascii=self.random() < 0.5, indent=self.choice([None, None, 1])
        )
        return self.mostly(
            text, [text[:-1], text[: len(text) // 2], *INVALID_JSON_OBJECTS]
        )

    def answer(self, row_id, url, body):
        status = self.mostly(200, [None, 404, 429, 500], 0.2)
        return (
            row_id,
            self.mostly(self.randint(1, 3), [None]),
            url,
            self.moment(),
            status,
            self.text(body),
        )

    def listing(self, row_id):
        feed = self.choice(
            ["creature", "creature", "generation", "type", "move", "berry"]
        )
        query_string = self.choice(
            [
                "",
                "?section=1",
                "?section=2&limit=5",
                "?subsection=1&section=x&section=2",
            ]
        )
        body = self.record(
            count=self.number(4), results=self.some(lambda: self.link(feed, 9), 6)
        )
        return self.answer(
            row_id,
            self.mostly(f"{API_BASE_URL}/{feed}/{query_string}", ["status"], 0.03),
            body,
        )

    def fetched_creature(self):
        def make_types():
            return self.some(lambda: self.record(type=self.link("type", 11), slot=1), 3)

        return self.record(
            id=self.number(25),
            name=self.name(),
            species=self.link("species", 5),
            moves=self.some(lambda: self.record(move=self.link("move", 12)), 5),
            types=make_types(),
            stats=self.some(
                lambda: self.record(
                    base_stat=self.number(3), stat=self.link("stat", 3)
                ),
                5,
            ),
            past_types=self.some(
                lambda: self.record(
                    generation=self.link("generation", 4), types=make_types()
                ),
                2,
            ),
            **{
                self.choice(["lore", "Name", "a.b", "size`s"]): self.choice(
                    [*WRONG_TYPE_VALUES, 1.5, 2.0]
                )
            },
        )

    def response(self, row_id):
        resource = self.choice(
            [
                "creature",
                "creature",
                "creature",
                "generation",
                "Creature",
                "generation/v2/creature",
            ]
        )
        species = self.some(lambda: self.link("species", 5), 4)
        generation = self.record(
            id=self.number(4), name=self.name(), creature_species=species
        )
        body = self.mostly(
            generation if resource == "generation" else self.fetched_creature(),
            [{"id": 1}],
        )
        return self.answer(row_id, self.url(resource, 8), body)

    def document(self, feed):
        def make_id_records(max_id, max_count):
            return self.some(lambda: self.record(id=self.number(max_id)), max_count)

        def make_named_records(max_id):
            return self.some(
                lambda: self.record(id=self.number(max_id), name=self.name()), 4
            )

        def make_creature():
            return self.record(
                id=self.number(9),
                name=self.name(),
                species=self.record(id=self.number(30)),
                moves=make_id_records(12, 5),
                types=make_id_records(9, 3),
                stats=self.some(
                    lambda: self.record(
                        base_stat=self.number(3), name=self.name(), id=self.number(3)
                    ),
                    4,
                ),
                past_types=self.some(
                    lambda: self.record(
                        generation={"id": self.number(4)}, types=make_id_records(5, 2)
                    ),
                    2,
                ),
            )

        if feed in ("type", "move"):
            return self.record(
                type=make_named_records(6), move=make_named_records(9), note="ignored"
            )
        records = {}
        for _ in range(self.randint(0, 4)):
            key = self.mostly(
                str(self.randint(1, 40 if feed == "creature" else 5)),
                ["x", "", "-1", str(BIG_ID)],
            )
            generation = self.record(
                name=self.name(), creature_species=make_named_records(40), extra=2.0
            )
            records[key] = (
                self.mostly(make_creature(), [None, {"name": "ash"}], 0.3)
                if feed == "creature"
                else generation
            )
        return records

    def feed(self):
        return self.choice(
            ["creature", "creature", "creature", "generation", "type", "move"]
        )

    def landed_file(self, row_id):
        feed = self.feed()
        name = self.mostly(
            f"{feed}.json",
            [f"{feed}.JSON", f"old_{feed}.json", f"{feed}.json.tmp", "fetch.log"],
            0.2,
        )
        directory = self.mostly(
            f"lake://main/inbox/batch-{self.randint(1, 30)}/", ["", "/", "lake://main/"]
        )
        first = self.document(feed)
        second = self.document(feed)
        value = self.mostly(
            first, [[first, second], [first, second], [], [first, 3], [None]], 0.3
        )
        literal = self.mostly(
            repr(value), [repr(value)[:-2], f"\n {value!r}\n", "{'1': Nonesuch}"]
        )
        return (
            row_id,
            directory + name,
            self.moment(),
            self.choice([literal, self.text(value)]),
        )

    def staged_document(self, row_id):
        feed = self.feed()
        text = self.text(
            self.mostly(
                self.document(feed), [{"1": None}, {"1": {"types": [{"id": 2}]}}]
            )
        )
        return (
            row_id,
            feed,
            text,
            self.moment([0, 1, 7, 8, 30]),
            self.choice(["loader", "backfill"]),
        )

    def log_line(self):
        count = self.choice(["0", "2", "3", "007", "1" * 19])
        list_msg = f"Listed {count} {self.choice(['urls', 'names'])} at {API_BASE_URL}/{self.feed()}/?limit=2"
        start_msg = f"Fetch begins for {count} urls"
        message = self.choice(
            [
                list_msg,
                f"{list_msg} again/x/",
                start_msg,
                "Fetch ends with 0 urls",
                "",
                "a] b\nc 5",
            ]
        )
        level = self.mostly(
            "INFO", ["DEBUG", "WARNING", "ERROR", "CRITICAL", "info", "A: B", ""], 0.4
        )
        ts = self.moment().strftime("%d-%m-%Y %H:%M:%S")
        ts = self.mostly(
            ts,
            [
                "30-02-2024 10:00:00",
                "01-04-2024 25:00:00",
                "01-04-2024 10:00:60",
                ts[1:],
            ],
        )
        line = f"[{ts}: {level}] {message}"
        return self.mostly(
            line,
            [None, "", "  ", "\t", line[:25], f" {line}", "  File x.py, line 3"],
            0.15,
        )

    def run_log(self):
        for run_id, num_lines in [(1, 120), (2, 25), (3, 12), (4, 1)]:
            line = None
            for line_no in sorted(
                self.sample(range(65_500, 65_500 + num_lines + 4), num_lines)
            ):
                yield run_id, line_no, line
                line = self.mostly(self.log_line(), [line])

    def fact_rows(self, creature_id):
        def sample_values(values, max_count):
            return self.sample(values, self.randint(0, max_count)) or [None]

        def sample_pairs(first, second, max_count):
            return [
                pair or (None, None)
                for pair in sample_values(
                    list(itertools.product(first, second)), max_count
                )
            ]

        species_generations = sample_pairs(
            [None, *range(1, 40)], [None, 1, 2, 3, 4, 9], self.mostly(1, [2])
        )
        moves = self.choice(
            [
                [1, 2, 3, 4],
                [1, 2, 3, 4, 65],
                [1, 2, 3, 4, *sample_values([0, -1, 64, None], 2)],
                [None],
            ]
        )
        moves += self.sample(range(100, 130), self.choice([0, 0, 1, 3]))
        stats = [(stat_id, self.choice([10, 20, 1200])) for stat_id in (1, 2, 3)]
        stats = self.mostly(
            stats, [sample_pairs([None, 1, 2, 9], [None, 10, 20], 3)], 0.4
        )
        past_types = sample_pairs([None, 1, 2, 6], [None, 1, 2, 4], self.choice([0, 3]))
        rows = [
            (creature_id, *species_generation, move_id, type_id, *past_type, *stat)
            for species_generation, move_id, type_id, past_type, stat in itertools.product(
                species_generations,
                moves,
                sample_values([None, 1, 2, 3, 4, 5, 99], 2),
                past_types,
                stats,
            )
        ]
        return self.mostly(rows, [rows * 2, rows[: len(rows) // 2 + 1]], 0.2)

    def dimension(self, max_id):
        return [
            (self.mostly(self.randint(1, max_id), [None]), self.name())
            for _ in range(max_id + 3)
        ]

    def redelivered(self, rows):
        rows = list(rows)
        rows += self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))


def tables(seed=1):
    """Generate rows for all input tables, keyed by table name."""
    gen = EdgeCaseGenerator(seed)
    creature_ids = [None, None, BIG_ID, *range(15, 75)]
    return {
        "api_listings": gen.redelivered(map(gen.listing, range(150))),
        "api_responses": gen.redelivered(map(gen.response, range(300))),
        "run_log": gen.redelivered(gen.run_log()),
        "landing_files": gen.redelivered(map(gen.landed_file, range(120))),
        "staged_documents": list(map(gen.staged_document, range(150))),
        "fact_table": gen.redelivered(
            row for creature_id in creature_ids for row in gen.fact_rows(creature_id)
        ),
        "dim_creature": gen.dimension(80),
        "dim_species": gen.dimension(35),
        "dim_move": gen.dimension(115),
        "dim_type": [
            (1, "ash"),
            (2, "ash"),
            (3, None),
            (4, "b"),
            (4, "a"),
            (5, ""),
            (6, "x"),
            (7, "y"),
            (8, "y"),
        ],
        "dim_generation": [
            (1, "it's"),
            (2, "a.b `c`"),
            (3, "IT'S"),
            (4, None),
            (5, "it's"),
            (None, "z"),
            (9, "late"),
        ],
        "dim_stat": [
            (1, "vigor"),
            (2, "vigor"),
            (3, "ward"),
            (3, "might"),
            (None, "haste"),
        ],
        "later_responses": gen.redelivered(map(gen.response, range(300, 450))),
    }
